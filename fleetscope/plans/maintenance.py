"""Maintenance-window jobs over a fleet folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import maintenance as mw
from fleetscope.plans import site
from fleetscope.session import run_folder
from fleetscope.sinks.tables import replace_table as _replace_table


def upcoming_windows(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Enabled windows starting within the next fourteen days."""
    return mw.upcoming_windows(site.open_fleet(spark, fleet_dir), site.AS_OF)


def plan_windows(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """This year's monthly update windows of every policy collection."""
    return mw.plan_windows(site.open_fleet(spark, fleet_dir), site.PLAN_YEAR, site.PLAN_MONTHS)


def replace_windows(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Existing windows kept or removed, and planned windows added."""
    fleet = site.open_fleet(spark, fleet_dir)
    planned = mw.plan_windows(fleet, site.PLAN_YEAR, site.PLAN_MONTHS)
    return mw.replace_windows(mw.all_windows(fleet), planned)


def maintenance_window_rollout(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Swap this year's planned windows in and store the result and the removals.

    Returns the resulting window table as read back.
    """
    fleet = site.open_fleet(spark, fleet_dir)
    planned = mw.plan_windows(fleet, site.PLAN_YEAR, site.PLAN_MONTHS)
    result, removed = mw.rolled_out_windows(mw.all_windows(fleet), planned)
    out = run_folder(spark, "window_rollout")
    result.write.mode("overwrite").parquet(out + "/windows")
    removed.write.mode("overwrite").parquet(out + "/removed")
    return spark.read.parquet(out + "/windows").select(*mw.WINDOW_TABLE_COLUMNS)


def replace_table(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Fill a window table with every window, then replace it with the upcoming ones.

    The replacement is made twice to show that it leaves nothing of the
    earlier content and is idempotent; returns the table as read back.
    """
    fleet = site.open_fleet(spark, fleet_dir)
    path = run_folder(spark, "window_table") + "/windows"
    every = mw.all_windows(fleet).select("collection_name", "name", "description", "start_time", "end_time")
    _replace_table(every, path)
    upcoming = mw.upcoming_windows(fleet, site.AS_OF)
    for _ in range(2):
        _replace_table(upcoming, path)
    return spark.read.parquet(path)

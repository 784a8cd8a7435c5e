"""Maintenance windows: upcoming windows, monthly planning and replacement.

Windows are elements of the collections' ``service_windows`` arrays, a
fixed-size configuration table; planning multiplies the policy collections
by the requested months with ``explode``, all inside one projection.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.common import add_minutes, ts_lit
from fleetscope.sources.fleet import Fleet

DEFAULT_OFFSET_DAYS = 3
DEFAULT_OFFSET_WEEKS = 1
WINDOW_START_MINUTES = 30          # 00:30
WINDOW_LENGTH_MINUTES = 5 * 60 + 30  # until 06:00
UPDATES_ONLY = 1


def all_windows(fleet: Fleet) -> DataFrame:
    """Every service window of every collection, with its end time."""
    return (fleet.device_collections
            .select("collection_id", F.col("name").alias("collection_name"),
                    F.explode("service_windows").alias("w"))
            .select("collection_id", "collection_name", "w.window_id", "w.name", "w.description",
                    "w.start_time", add_minutes(F.col("w.start_time"), F.col("w.duration_minutes")).alias("end_time"),
                    "w.enabled", "w.window_type"))


def upcoming_windows(fleet: Fleet, as_of: dt.datetime, days: int = 14) -> DataFrame:
    """Enabled windows starting strictly between as_of and as_of + ``days``."""
    start = F.col("start_time")
    return (all_windows(fleet)
            .where(F.col("enabled") & (start > ts_lit(as_of))
                   & (start < ts_lit(as_of + dt.timedelta(days=days))))
            .select("collection_name", "name", "description", "start_time", "end_time"))


def second_tuesday(first_of_month):
    """The second Tuesday of the month starting on ``first_of_month`` (a date)."""
    return F.date_add(F.next_day(F.date_sub(first_of_month, 1), "Tue"), 7)


def plan_windows(fleet: Fleet, year: int, months: Sequence[int]) -> DataFrame:
    """One planned update window per (policy collection, month).

    Start: the month's second Tuesday at 00:30, plus the collection's offset
    days (3 when unset) and 7 times its offset weeks (1 when unset); the
    window lasts until 06:00 of that day.  Named ``MW.<Month>.Week<weeks>``.
    """
    d = F.coalesce(F.col("window_policy.offset_days"), F.lit(DEFAULT_OFFSET_DAYS))
    w = F.coalesce(F.col("window_policy.offset_weeks"), F.lit(DEFAULT_OFFSET_WEEKS))
    first = F.make_date(F.lit(year), F.col("month"), F.lit(1))
    day = F.date_add(second_tuesday(first), d + 7 * w)
    start = F.make_timestamp(F.year(day), F.month(day), F.dayofmonth(day), F.lit(0),
                             F.lit(WINDOW_START_MINUTES), F.lit(0), F.lit("UTC"))
    return (fleet.device_collections.where(F.col("window_policy").isNotNull())
            .select("collection_id", "window_policy",
                    F.explode(F.array(*[F.lit(m) for m in months])).alias("month"))
            .select("collection_id", "month",
                    F.concat(F.lit("MW."), F.date_format(first, "MMMM"), F.lit(".Week"),
                             w.cast("string")).alias("name"),
                    start.alias("start_time"),
                    F.timestamp_add("MINUTE", F.lit(WINDOW_LENGTH_MINUTES), start).alias("end_time")))


def replace_windows(existing: DataFrame, planned: DataFrame) -> DataFrame:
    """Every window labelled kept, removed or added by swapping in the plan.

    A collection with planned rows loses all its existing windows (removed)
    and gets the planned ones (added, without a window id); other
    collections keep theirs.
    """
    planned_colls = planned.select("collection_id").distinct()
    cols = ["collection_id", "window_id", "name", "start_time", "end_time"]
    kept = existing.join(planned_colls, "collection_id", "left_anti").select(*cols).withColumn("change", F.lit("kept"))
    removed = (existing.join(planned_colls, "collection_id", "left_semi").select(*cols)
               .withColumn("change", F.lit("removed")))
    added = planned.select("collection_id", F.lit(None).cast("string").alias("window_id"), "name",
                           "start_time", "end_time", F.lit("added").alias("change"))
    return kept.unionByName(removed).unionByName(added)


WINDOW_TABLE_COLUMNS = ["collection_id", "window_id", "name", "description", "start_time", "end_time",
                        "enabled", "window_type"]


def rolled_out_windows(existing: DataFrame, planned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(resulting window table, removed windows) after swapping in the plan."""
    planned_colls = planned.select("collection_id").distinct()
    kept = existing.join(planned_colls, "collection_id", "left_anti").select(*WINDOW_TABLE_COLUMNS)
    removed = existing.join(planned_colls, "collection_id", "left_semi").select(*WINDOW_TABLE_COLUMNS)
    added = planned.select("collection_id", F.lit(None).cast("string").alias("window_id"), "name",
                           F.lit(None).cast("string").alias("description"), "start_time", "end_time",
                           F.lit(True).alias("enabled"), F.lit(UPDATES_ONLY).alias("window_type"))
    return kept.unionByName(added), removed

"""The metric collectors: one run renders every metric as line-protocol text.

Each run builds all of its metrics into one union and writes the lines in a
single job, so a failing metric fails the whole run; no line of an earlier
result can appear under another metric's name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import distribution, health, inventory, maintenance, patching, trends
from fleetscope.plans import site
from fleetscope.plans.patching import refresh_snapshot
from fleetscope.session import run_folder
from fleetscope.sinks import metric_lines as ml
from fleetscope.sinks.tables import replace_table
from fleetscope.sources.fleet import Fleet

VERSION_MEASUREMENTS = {site.SERVER_COLLECTION: "Servers", site.WORKSTATION_COLLECTION: "Workstations"}


def client_metric_lines(fleet: Fleet) -> DataFrame:
    """Lines of the client collector: connectivity, versions, OS census, distribution, content."""
    status = distribution.distribution_status(fleet)
    parts = [
        ml.connectivity_lines(health.connectivity(fleet, site.AS_OF)),
        ml.client_version_lines(inventory.client_versions(fleet, site.DASHBOARD_COLLECTIONS),
                                VERSION_MEASUREMENTS),
        ml.os_census_lines(inventory.os_census(fleet)),
        ml.distribution_summary_lines(distribution.distribution_summary(status)),
        ml.content_source_lines(distribution.content_source_totals(fleet, site.AS_OF)),
    ]
    return _union(parts)


def update_metric_lines(fleet: Fleet, snapshot: DataFrame) -> DataFrame:
    """Lines of the update collector: verdict counts per slice and per configured collection, signatures."""
    config = inventory.read_collection_config(fleet)
    parts = [
        ml.compliance_count_lines(patching.compliance_counts(snapshot)),
        ml.collection_compliance_lines(
            patching.collection_compliance(fleet, snapshot, config.where(F.col("updates_last")))),
        ml.signature_lines(inventory.signature_versions(fleet, config)),
    ]
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _with_measurement(lines: DataFrame) -> DataFrame:
    return lines.select(ml.measurement_of(F.col("line")).alias("measurement"), "line")


def to_metric_lines(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """All eight metric line shapes from one snapshot refresh, written as text and read back."""
    fleet = site.open_fleet(spark, fleet_dir)
    out = run_folder(spark, "metric_lines")
    snapshot = refresh_snapshot(fleet, out + "/snapshot")
    ml.write_lines(client_metric_lines(fleet).unionByName(update_metric_lines(fleet, snapshot)),
                   out + "/lines")
    return ml.read_lines(spark, out + "/lines")


def client_metrics_collect(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """One poll of the client collector, written as text; returns (measurement, line)."""
    fleet = site.open_fleet(spark, fleet_dir)
    out = run_folder(spark, "client_metrics") + "/lines"
    ml.write_lines(client_metric_lines(fleet), out)
    return _with_measurement(ml.read_lines(spark, out))


def update_metrics_collect(spark: SparkSession, fleet_dir: str, store: str | None = None) -> DataFrame:
    """One run of the update collector, written as text; also refreshes the upcoming-window table.

    The snapshot and window tables lie in ``store``, or in a folder of its own for each run.
    """
    fleet = site.open_fleet(spark, fleet_dir)
    fleet.require_promises("device_collections")
    out = run_folder(spark, "update_metrics")
    snapshot = refresh_snapshot(fleet, (store or out) + "/snapshot")
    ml.write_lines(update_metric_lines(fleet, snapshot), out + "/lines")
    replace_table(maintenance.upcoming_windows(fleet, site.AS_OF), (store or out) + "/windows")
    return _with_measurement(ml.read_lines(spark, out + "/lines"))


def metric_backfill(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Write every stored snapshot run as time-stamped metric lines per virtual-machine host; the metrics as read back."""
    metrics = trends.host_metrics(site.open_fleet(spark, fleet_dir))
    out = run_folder(spark, "metric_backfill") + "/lines"
    c = F.col
    ml.write_timed_lines(metrics.select(ml.timed_line(c("filter"), {"host": c("host")}, c("compliance"), c("rows"),
                                                      c("snapshot_minute"))), out)
    return ml.parsed_lines(spark, out).select(
        c("measurement").alias("filter"), c("tags")["host"].alias("host"), c("field").alias("compliance"),
        c("time").alias("snapshot_minute"), c("value").alias("rows"))

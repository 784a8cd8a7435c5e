"""The fleet health dashboard: every dataset of one render in a single long table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import distribution, health, inventory, patching
from fleetscope.plans import site
from fleetscope.sources.fleet import Fleet

#: Columns that only some datasets fill, with their types.
EXTRA_COLUMNS = {"share": "double", "name": "string", "resource_id": "bigint", "eval_time": "timestamp",
                 "result_code": "int", "result_type": "int", "result_detail": "string"}
DASHBOARD_COLUMNS = ["dataset", "collection_id", "category", "value", *EXTRA_COLUMNS]


def _long(df: DataFrame, dataset: str, collection, category, value, extra: tuple[str, ...] = ()) -> DataFrame:
    return df.select(F.lit(dataset).alias("dataset"),
                     (F.lit(None).cast("string") if collection is None else F.col(collection)).alias("collection_id"),
                     category.cast("string").alias("category"),
                     (F.lit(None) if value is None else F.col(value)).cast("bigint").alias("value"),
                     *[(F.col(c) if c in extra else F.lit(None)).cast(t).alias(c) for c, t in EXTRA_COLUMNS.items()])


def dashboard_datasets(fleet: Fleet, server_collection: str, workstation_collection: str,
                       as_of: dt.datetime, group_collections: tuple[tuple[str, ...], tuple[str, ...]]
                       ) -> DataFrame:
    """All dashboard datasets as one table of ``DASHBOARD_COLUMNS``.

    Push errors, the five scorecard counts, failed checks per check and one
    by one, agent versions, component errors per component, distribution
    points and packages not installed or in error per status, and this
    month's update-group states.  ``share`` is the compliant part of a
    collection's members; the columns after it describe single failed checks.
    Each dataset is its own operator; the union runs as one job.
    """
    colls = [server_collection, workstation_collection]
    counts = health.health_counts(fleet, colls, as_of)
    score = counts.select("collection_id", F.explode(F.array(*[
        F.struct(F.lit(label).alias("metric"), F.col(c).alias("value"))
        for label, c in zip(health.SCORECARD_METRICS,
                            ["installs", "duplicate_mac_entries", "conflicts", "stale", "fatal_errors"])])).alias("m"))
    versions = (inventory.client_versions(fleet, colls)
                .groupBy("collection_id", "client_version").agg(F.sum("devices").alias("devices")))
    components = (health.component_errors(fleet, as_of)
                  .groupBy("component").agg(F.sum("count").alias("count")))
    checks = health.failed_health_checks(fleet, colls)
    dist = distribution.distribution_by_status(distribution.distribution_status(fleet))
    groups = patching.update_group_status(fleet, as_of, *group_collections)
    group_states = groups.select("collection_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("state"), F.col(c).alias("n"),
                 (F.col("compliant_share") if c == "compliant" else F.lit(None).cast("double")).alias("share"))
        for c in ("total", "unknown", "compliant", "not_compliant")])).alias("s")).select("collection_id", "s.*")
    parts = [
        _long(health.push_errors(fleet, colls), "push_errors", "collection_id", F.col("error_code"), "devices"),
        _long(score, "scorecard", "collection_id", F.col("m.metric"), "m.value"),
        _long(health.failed_health_check_counts(checks), "failed_checks",
              "collection_id", F.col("check_guid"), "results"),
        _long(checks, "failed_check_results", "collection_id", F.col("check_guid"), None,
              ("name", "resource_id", "eval_time", "result_code", "result_type", "result_detail")),
        _long(versions, "client_versions", "collection_id", F.col("client_version"), "devices"),
        _long(components, "component_errors", None, F.col("component"), "count"),
        _long(dist, "distribution_status", None, F.col("status"), "dp_rows"),
        _long(dist, "packages_not_installed", None, F.col("status"), "not_installed"),
        _long(dist, "packages_in_error", None, F.col("status"), "error"),
        _long(group_states, "update_group_status", "collection_id", F.col("state"), "n", ("share",)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fleet_dashboard(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Every dataset of the fleet health dashboard for the server and workstation collections."""
    fleet = site.open_fleet(spark, fleet_dir)
    return dashboard_datasets(fleet, site.SERVER_COLLECTION, site.WORKSTATION_COLLECTION, site.AS_OF,
                              ((site.SERVER_COLLECTION,), (site.WORKSTATION_COLLECTION,)))

"""The device table behind fleet lookups: one row per device with its facts from all tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.rules import REQUIRED
from fleetscope.operators.deployments import deployment_catalog
from fleetscope.operators.distribution import weekly_downloads
from fleetscope.operators.health import fatal_messages_per_device, is_stale
from fleetscope.operators.inventory import classify_os_columns
from fleetscope.operators.trends import is_deployment_error
from fleetscope.sources.fleet import Fleet

CRITICAL = 10
COUNTS = ("collections", "required_updates", "critical_updates", "failed_deployments", "fatal_errors", "week_bytes")


def device_overview(fleet: Fleet, as_of: dt.datetime) -> DataFrame:
    """One row per device with its system, patch, health, deployment, error and download facts.

    Every fact is counted per device before it meets the others.  With tables
    in buckets by device (``sources.bucketed``) none of them is shuffled; only
    the counts of fatal errors, which are found by name, are moved.
    """
    devices = fleet.devices.select(
        "resource_id", F.col("netbios_name").alias("name"), *classify_os_columns(F.col("os_name"), F.col("build")),
        F.greatest(F.array_max(F.transform("discoveries", lambda d: d["agent_time"])), "last_hw_scan",
                   "last_sw_scan").alias("last_contact"),
        F.coalesce(F.col("is_client") & is_stale(as_of), F.lit(False)).alias("stale"))
    memberships = fleet.collection_members.groupBy("resource_id").agg(F.count_distinct("collection_id").alias("collections"))
    critical = fleet.update_catalog.where(F.col("severity") == CRITICAL).select("ci_id", F.lit(1).alias("critical")).distinct()
    required = (fleet.update_states.where(F.col("status") == REQUIRED).select("resource_id", "ci_id").distinct()
                .join(critical, "ci_id", "left").groupBy("resource_id")
                .agg(F.count(F.lit(1)).alias("required_updates"), F.count("critical").alias("critical_updates")))
    deployed = deployment_catalog(fleet).select("assignment_id", "policy_model_id").distinct()
    failed = (fleet.deployment_states.where(is_deployment_error()).join(deployed, ["assignment_id", "policy_model_id"], "left_semi")
              .groupBy("resource_id").agg(F.count_distinct("assignment_id").alias("failed_deployments")))
    downloads = (weekly_downloads(fleet, as_of, copies_by=("client_id", "download_id"))
                 .groupBy(F.col("client_id").alias("resource_id")).agg(F.sum("bytes").alias("week_bytes")))
    fatal = fatal_messages_per_device(fleet).withColumnRenamed("n", "fatal_errors")
    for facts in (memberships, required, failed, downloads, fatal):
        devices = devices.join(facts, "resource_id", "left")
    return devices.fillna(0, COUNTS).select(
        "resource_id", "name", "os", "release", "family", "collections", "required_updates", "critical_updates",
        "last_contact", "stale", "failed_deployments", "fatal_errors", "week_bytes")

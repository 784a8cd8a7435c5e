"""Update groups deployed to collections: which devices are targeted, how far they are, and who will be late.

Everything about one device is brought together first, on ``resource_id``; the
deployments, groups and windows of the site's configuration are attached to it
there.  So a collection that holds every device is spread over all tasks, and
counts per deployment are plain sums over devices.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.common import ts_lit
from fleetscope.functions.rules import INSTALLED, NOT_REPORTED, REQUIRED
from fleetscope.operators.patching import MEMBER_RELATION
from fleetscope.sources.fleet import Fleet


def member_updates(fleet: Fleet) -> DataFrame:
    """(group_ci_id, ci_id) of the updates in every update group."""
    return (fleet.update_catalog.select(F.col("ci_id").alias("group_ci_id"), F.explode("relations").alias("r"))
            .where(F.col("r.relation_type") == MEMBER_RELATION)
            .select("group_ci_id", F.col("r.to_ci_id").alias("ci_id")).distinct())


def next_windows(fleet: Fleet, as_of: dt.datetime) -> DataFrame:
    """Each collection with an enabled window, past or future, and the start of its first one after ``as_of``."""
    windows = fleet.device_collections.select("collection_id", F.explode("service_windows").alias("w")).where("w.enabled")
    start = F.col("w.start_time")
    return windows.groupBy("collection_id").agg(F.min(F.when(start > ts_lit(as_of), start)).alias("next_window"))


def window_coverage(fleet: Fleet, as_of: dt.datetime) -> DataFrame:
    """Members of collections whose next maintenance window starts after the next deadline of an update they require.

    A device is bound by the enabled deployments to any of its collections and
    may use the windows of all of them; without any enabled window, past or
    future, it may patch anytime.  A deadline or window at ``as_of`` has passed.

    Deadlines are not matched with windows by a range join: each update carries
    the first deadline it has in every collection, and a device picks the
    earliest among its own collections.
    """
    due = (fleet.update_deployments.where(F.col("enabled") & (F.col("deadline") > ts_lit(as_of)))
           .join(member_updates(fleet), "group_ci_id")
           .groupBy("ci_id", "collection_id").agg(F.min("deadline").alias("deadline"))
           .groupBy("ci_id").agg(F.collect_list(F.struct("deadline", "collection_id")).alias("due")))
    windows = next_windows(fleet, as_of).withColumn("has_window", F.lit(True))
    devices = (fleet.collection_members.select("collection_id", "resource_id").join(windows, "collection_id", "left")
               .groupBy("resource_id")
               .agg(F.collect_set("collection_id").alias("collections"), F.min("next_window").alias("next_window"),
                    F.max("has_window").alias("has_window"))
               .where("has_window"))
    own = F.filter("due", lambda d: F.array_contains("collections", d["collection_id"]))
    late = (fleet.update_states.where(F.col("status") == REQUIRED).select("resource_id", "ci_id").join(due, "ci_id")
            .join(devices, "resource_id")
            .withColumn("deadline", F.array_min(own)["deadline"])
            .groupBy("resource_id")
            .agg(F.min("deadline").alias("next_deadline"), F.any_value("next_window").alias("next_window"),
                 F.any_value("collections").alias("collections"))
            .where("next_deadline is not null and (next_window is null or next_window > next_deadline)"))
    return (late.join(fleet.devices.select("resource_id", "name"), "resource_id", "left")
            .withColumn("collection_id", F.explode("collections"))
            .join(fleet.device_collections.select("collection_id", F.col("name").alias("collection_name")),
                  "collection_id", "left")
            .select("collection_id", "collection_name", "resource_id", "name", "next_deadline", "next_window"))


def update_deployment_states(fleet: Fleet) -> DataFrame:
    """Targeted devices and device-update pairs per state of every update deployment.

    A device counts in each state that one of the group's updates has on it.
    Devices without a state for any of them form a row without a state.
    """
    deployments = fleet.update_deployments.select("deployment_id", "group_ci_id", "collection_id").distinct()
    updates = member_updates(fleet).join(deployments.select("group_ci_id").distinct(), "group_ci_id", "left_semi")
    state = ["state_type", "state_id"]
    reached = (fleet.update_states.select("resource_id", "ci_id", *state).join(updates.select("ci_id").distinct(), "ci_id", "left_semi")
               .repartition("resource_id").distinct()
               .join(updates, "ci_id")
               .groupBy("resource_id", "group_ci_id", *state).agg(F.count(F.lit(1)).alias("updates")))
    targets = (fleet.collection_members.select("collection_id", "resource_id")
               .join(deployments.select("collection_id").distinct(), "collection_id", "left_semi")
               .repartition("resource_id").distinct()
               .join(deployments, "collection_id"))
    counts = (targets.join(reached, ["resource_id", "group_ci_id"], "left")
              .groupBy("deployment_id", "group_ci_id", "collection_id", *state)
              .agg(F.count(F.lit(1)).alias("devices"), F.coalesce(F.sum("updates"), F.lit(0)).alias("device_updates")))
    names = fleet.state_names.select(F.col("topic_type").alias("state_type"), "state_id", "state_name").distinct()
    return counts.join(names, state, "left").select(
        "deployment_id", "group_ci_id", "collection_id", *state, "state_name", "devices", "device_updates")


def deadline_results(fleet: Fleet, as_of: dt.datetime) -> DataFrame:
    """Targeted devices per result of every enabled deployment whose deadline has passed.

    A device is ``open`` while it requires one of the updates, ``unknown`` when
    it reports none of them or the state of one is unknown, ``late`` when one was
    first seen installed after the deadline, and ``on_time`` otherwise.
    """
    past = (fleet.update_deployments.where(F.col("enabled") & (F.col("deadline") <= ts_lit(as_of)))
            .select("deployment_id", "group_ci_id", "collection_id", "deadline"))
    updates = member_updates(fleet).join(past.select("group_ci_id").distinct(), "group_ci_id", "left_semi")
    status = F.col("status")
    reached = (fleet.update_states.select("resource_id", "ci_id", "status", "last_status_time")
               .join(updates.select("ci_id").distinct(), "ci_id", "left_semi")
               .repartition("resource_id")
               .groupBy("resource_id", "ci_id")
               .agg(F.max(F.coalesce(status == REQUIRED, F.lit(False))).alias("is_open"),
                    F.max(F.coalesce(status == NOT_REPORTED, F.lit(True))).alias("is_unknown"),
                    F.min(F.when(status == INSTALLED, F.col("last_status_time"))).alias("installed"))
               .join(updates, "ci_id")
               .groupBy("resource_id", "group_ci_id")
               .agg(F.max("is_open").alias("is_open"), F.max("is_unknown").alias("is_unknown"),
                    F.max("installed").alias("last_installed")))
    targets = (fleet.collection_members.select("collection_id", "resource_id")
               .join(past.select("collection_id").distinct(), "collection_id", "left_semi")
               .repartition("resource_id").distinct()
               .join(past, "collection_id"))
    result = (F.when(F.col("is_open"), "open").when(F.coalesce("is_unknown", F.lit(True)), "unknown")
              .when(F.col("last_installed") > F.col("deadline"), "late").otherwise("on_time"))
    results = ("on_time", "late", "open", "unknown")
    counts = (targets.join(reached, ["resource_id", "group_ci_id"], "left").withColumn("result", result)
              .groupBy("deployment_id")
              .agg(F.count(F.lit(1)).alias("devices"), *[F.count_if(F.col("result") == r).alias(r) for r in results]))
    # deployments without targets keep their row
    return (past.join(counts, "deployment_id", "left").fillna(0, ["devices", *results])
            .select("deployment_id", "group_ci_id", "collection_id", "deadline", "devices", *results,
                    F.try_divide("on_time", "devices").alias("on_time_share")))

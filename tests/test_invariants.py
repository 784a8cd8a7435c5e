"""Invariants: every member is in its slice once, signature rows add up, partitioning does not matter."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from fleetscope.operators import health, inventory, patching
from fleetscope.plans import site
from tests.conftest import data_dir


def test_every_member_appears_once_per_profile(spark):
    fleet = site.open_fleet(spark, data_dir("sf0.01"))
    snapshot = patching.patch_snapshot(fleet, site.AS_OF)
    per_filter = {r.filter: r.n for r in
                  snapshot.groupBy("filter").agg(F.count_distinct("resource_id").alias("n")).collect()}
    members = {r.filter: r.n for r in patching.profile_members(fleet, patching.STANDARD_PROFILES)
               .groupBy("filter").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per_filter == members
    verdicts = snapshot.groupBy("filter", "resource_id").agg(F.count_distinct("compliance").alias("v"))
    assert verdicts.where(F.col("v") != 1).count() == 0


def test_signature_rows_add_up_to_devices_with_a_version(spark):
    fleet = site.open_fleet(spark, data_dir("sf0.01"))
    config = inventory.read_collection_config(fleet)
    rows = inventory.signature_versions(fleet, config)
    totals = {r.collection_id: r.total for r in rows.groupBy("collection_id")
              .agg(F.sum("devices").alias("total")).collect()}
    with_version = fleet.devices.where(F.col("signature_version").isNotNull()).select("resource_id")
    expected = {r.collection_id: r.n for r in
                fleet.collection_members.select("collection_id", "resource_id").distinct()
                .join(with_version, "resource_id")
                .join(config.where(F.col("scep")).select("collection_id"), "collection_id")
                .groupBy("collection_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert {k: v for k, v in totals.items() if v} == expected


def test_results_do_not_depend_on_partitioning(spark):
    fleet = site.open_fleet(spark, data_dir("sf0.01"))
    results = []
    original = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            snapshot = patching.patch_snapshot(fleet, site.AS_OF)
            results.append((Counter(map(tuple, patching.compliance_counts(snapshot).collect())),
                            Counter(map(tuple, health.health_counts(fleet, site.DASHBOARD_COLLECTIONS,
                                                                    site.AS_OF).collect()))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original)
    assert results[0] == results[1]

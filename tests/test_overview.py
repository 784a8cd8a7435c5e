"""The device overview, and the plan it has over tables stored in buckets by device."""

from __future__ import annotations

import os
import re

import pytest

from fleetscope.operators import overview as operators
from fleetscope.plans import overview, site
from fleetscope.sources.bucketed import DEVICE_KEYS, bucketed_fleet
from tests.conftest import assert_same_rows, data_dir, duck, fleet_of, ts

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(data_dir(f))]


@pytest.mark.parametrize("folder", FOLDERS)
def test_job_matches_sql(spark, folder):
    path = data_dir(folder)
    assert_same_rows(overview.device_overview(spark, path), duck(path), overview.DEVICE_OVERVIEW_SQL)


def test_facts_of_single_devices(spark):
    now = ts("2024-01-30 12:20")
    old, new = ts("2024-01-01 00:00"), ts("2024-01-29 00:00")
    error = {"assignment_id": 7, "policy_model_id": 70, "feed": "error", "status_type": 5, "app_status_type": 5}
    fleet = fleet_of(
        spark,
        devices=[{"resource_id": 1, "netbios_name": "PC1", "is_client": True, "last_hw_scan": old, "last_sw_scan": new,
                  "discoveries": [{"agent_name": "a", "agent_time": new}]},
                 {"resource_id": 2, "netbios_name": "PC2", "is_client": None}],
        collection_members=[{"collection_id": c, "resource_id": 1} for c in "AAB"],
        update_catalog=[{"ci_id": 5, "severity": 10}, {"ci_id": 6, "severity": 8}],
        update_states=[{"resource_id": 1, "ci_id": c, "status": s} for c, s in [(5, 2), (5, 2), (6, 2), (7, 2), (8, 3)]],
        device_collections=[{"collection_id": "A", "deployments": [{"assignment_id": 7, "application_name": "x", "policy_model_id": 70}]}],
        deployment_states=[error | {"resource_id": 1, "error_code": e} for e in (1, 2)] + [error | {"resource_id": 2}],
        status_messages=[{"record_id": r, "machine_name": n, "message_id": 669} for r, n in [(1, "pc1"), (1, "pc1"), (2, "PC1")]],
        downloads=[{"download_id": d, "client_id": 1, "start_time": t, "bytes": 100, "download_type": 0, "boundary_group_id": 1}
                   for d, t in [(1, new), (1, new), (2, new), (3, old)]])
    rows = {r.resource_id: r.asDict() for r in operators.device_overview(fleet, now).collect()}
    assert [rows[1][c] for c in operators.COUNTS] == [2, 3, 1, 1, 2, 200]
    assert rows[1]["stale"] and rows[1]["last_contact"].day == 29
    assert [rows[2][c] for c in operators.COUNTS] == [0] * 6
    assert rows[2]["last_contact"] is None and rows[2]["stale"] is False


def test_bucketed_tables_are_joined_where_they_lie(spark, tmp_path):
    fleet = bucketed_fleet(site.open_fleet(spark, data_dir("sf0.1")), "bucket_test", str(tmp_path), buckets=8)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "200k")
    try:
        plan = operators.device_overview(fleet, site.AS_OF)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moved = re.findall(r"Exchange hashpartitioning\(((?:resource_id|client_id)[^)]*)\)", plan)
    assert len(moved) == 1  # the counts of fatal errors, found by name
    assert len(re.findall(r"Bucketed: true", plan)) >= len(DEVICE_KEYS)

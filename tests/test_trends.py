"""Trend and failure reports against their reference SQL, and worked cases."""

from __future__ import annotations

import os

import pytest

from fleetscope.functions import common
from fleetscope.operators import trends as operators
from fleetscope.plans import trends, trends_sql as sql
from fleetscope.sources.fleet import Fleet
from fleetscope.sources.schemas import REPORT_SCHEMAS
from tests.conftest import assert_same_rows, data_dir, duck, fleet_of, ts

CASES = [
    (trends.compliance_trend, sql.COMPLIANCE_TREND_SQL),
    (trends.unpatched_streaks, sql.UNPATCHED_STREAKS_SQL),
    (trends.component_incidents, sql.COMPONENT_INCIDENTS_SQL),
    (trends.update_install_failures, sql.UPDATE_INSTALL_FAILURES_SQL),
    (trends.failure_patterns, sql.FAILURE_PATTERNS_SQL),
    (trends.deployment_error_codes, sql.DEPLOYMENT_ERROR_CODES_SQL),
]
FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(data_dir(f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, query):
    path = data_dir(folder)
    assert_same_rows(job(spark, path), duck(path), query)


def _history(spark, rows) -> Fleet:
    schema = REPORT_SCHEMAS["snapshot_history"]
    full = [{"resource_id": rid, "name": f"PC{rid}", "state_name": "s", "compliance": verdict, "filter": "F",
             "snapshot_minute": ts(f"2024-01-{day:02d} 12:00")} for day, rid, verdict in rows]
    frame = spark.createDataFrame([{f.name: r.get(f.name) for f in schema.fields} for r in full], schema)
    return fleet_of(spark).replace(snapshot_history=frame)


def test_a_streak_ends_at_a_compliant_or_missing_run(spark):
    fleet = _history(spark, [(1, 1, "Failed"), (2, 1, "Compliant"), (3, 1, "Failed"), (4, 1, "Unknown"), (4, 1, "Unknown"),
                             (1, 2, "Failed"), (2, 2, "Failed"), (4, 2, "Failed"), (3, 3, "Failed"), (4, 3, "Compliant")])
    got = {r.resource_id: (r.since.day, r.runs, r.days) for r in operators.unpatched_streaks(fleet).collect()}
    assert got == {1: (3, 2, 1), 2: (4, 1, 0)}


def test_the_trend_has_zeros_and_changes_since_the_run_before(spark):
    fleet = _history(spark, [(1, 1, "Failed"), (1, 2, "Failed"), (2, 1, "Compliant"), (2, 2, "Failed"), (2, 2, "Failed")])
    got = {(r.snapshot_minute.day, r.compliance): (r.devices, r["rows"], r.total, r.share, r.change)
           for r in operators.compliance_trend(fleet).collect()}
    assert len(got) == 10
    assert got[1, "Failed"] == (2, 2, 2, 1.0, None)
    assert got[2, "Failed"] == (1, 1, 2, 0.5, -1)
    assert got[2, "Compliant"] == (1, 1, 2, 0.5, 1)
    assert got[2, "Unknown"] == (0, 0, 2, 0.0, 0)


def test_a_longer_history_is_dealt_over_more_tasks(spark, monkeypatch, capsys):
    monkeypatch.setattr(common, "TASK_ROWS", 10)
    for devices in (30, 90):
        operators.compliance_trend(_history(spark, [(1, i, "Failed") for i in range(devices)])).explain()
        assert f", {devices // 10}), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_an_incident_lasts_until_more_than_half_an_hour_is_quiet(spark):
    times = ["10:05", "10:35", "10:36", "11:07", "11:07"]
    messages = [{"record_id": min(i, 3), "site_code": "kxa", "machine_name": "SRV", "component": "c", "message_id": i % 2,
                 "severity": -1073741824, "time": ts(f"2024-01-01 {t}"), "ins_strings": []} for i, t in enumerate(times)]
    messages[4]["message_id"] = messages[3]["message_id"]
    fleet = fleet_of(spark, status_messages=messages,
                     site_systems=[{"site_code": "KXA", "machine_name": "srv", "components": ["C"]}])
    got = sorted((r.start_time.strftime("%M"), r.end_time.strftime("%M"), r.errors, r.message_ids)
                 for r in operators.component_incidents(fleet).collect())
    assert got == [("05", "36", 3, 2), ("07", "07", 1, 1)]


def test_a_trait_with_more_failures_than_the_rest_is_lifted(spark):
    devices = [{"resource_id": i, "domain": d, "site_code": "KXA"} for i, d in enumerate(["A", "A", "a", None, "", ""])]
    failing, fine = {"state_type": 500, "state_id": 1}, {"state_type": 500, "state_id": 2}
    states = [{"resource_id": i, "ci_id": 7, "status": 2, **(failing if i in (0, 3, 4, 9) else fine)} for i in (0, 0, 1, 2, 3, 4, 5, 9)]
    fleet = fleet_of(spark, devices=devices, update_states=states,
                     state_names=[{"topic_type": 500, "state_id": 1, "state_name": "General Failure"}])
    rows = operators.failure_patterns(fleet).collect()
    got = {r.value: (r.required, r.failed, r.failed_share, r.lift) for r in rows if r.trait == "domain"}
    # device 9 has no record, and nothing fails in domain "a"
    assert got == {"A": (2, 1, 0.5, 1.0), None: (1, 1, 1.0, 2.0), "": (2, 1, 0.5, 1.0)}
    assert [(r.value, r.required, r.failed, r.lift) for r in rows if r.trait == "site_code"] == [("KXA", 6, 3, 1.0)]

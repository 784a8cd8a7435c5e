"""Update deployments: coverage of deadlines by maintenance windows, and states per deployment."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from fleetscope.operators import update_deployments as operators
from fleetscope.plans import update_deployments as jobs
from fleetscope.sources.schemas import REPORT_SCHEMAS
from tests.conftest import assert_same_rows, data_dir, duck, fleet_of, ts

CASES = [(jobs.window_coverage, jobs.WINDOW_COVERAGE_SQL),
         (jobs.update_deployment_states, jobs.UPDATE_DEPLOYMENT_STATES_SQL),
         (jobs.deadline_results, jobs.DEADLINE_RESULTS_SQL)]
FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(data_dir(f))]
NOW = ts("2024-01-30 12:00")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, query):
    path = data_dir(folder)
    assert_same_rows(job(spark, path), duck(path), query)


def _site(spark, deployments, **tables):
    schema = REPORT_SCHEMAS["update_deployments"]
    rows = [{f.name: r.get(f.name) for f in schema.fields} | {"deployment_id": i} for i, r in enumerate(deployments)]
    return fleet_of(spark, **tables).replace(update_deployments=spark.createDataFrame(rows, schema))


def _late(spark, windows, deadlines, status=2, collections=("A", "B")):
    """The late rows of device 1, a member of A and B, given windows and deadlines by collection."""
    fleet = _site(
        spark, [{"group_ci_id": 90, "collection_id": c, "deadline": ts(d) if d else None, "enabled": on}
                for c, d, on in deadlines],
        device_collections=[{"collection_id": c, "name": c.lower(), "service_windows": [
            {"start_time": ts(t), "duration_minutes": 60, "enabled": on, "window_type": 1}
            for x, t, on in windows if x == c]} for c in ("A", "B", "C")],
        collection_members=[{"collection_id": c, "resource_id": 1} for c in (*collections, "A")],
        update_catalog=[{"ci_id": 90, "relations": [{"to_ci_id": 5, "relation_type": 1}, {"to_ci_id": 6, "relation_type": 2}]}],
        update_states=[{"resource_id": 1, "ci_id": 5, "status": status}, {"resource_id": 1, "ci_id": 6, "status": 2}])
    return sorted((r.collection_id, r.next_deadline.day, r.next_window and r.next_window.day)
                  for r in operators.window_coverage(fleet, NOW).collect())


def test_a_device_is_late_when_its_next_window_follows_its_next_deadline(spark):
    due = [("A", "2024-02-05 10:00", True)]
    assert _late(spark, [("B", "2024-02-06 10:00", True)], due) == [("A", 5, 6), ("B", 5, 6)]
    # a window at the deadline is early enough, and so is one of another collection
    assert _late(spark, [("B", "2024-02-05 10:00", True)], due) == []
    assert _late(spark, [("A", "2024-02-09 10:00", True), ("B", "2024-02-01 10:00", True)], due) == []


def test_past_disabled_and_missing_windows(spark):
    due = [("A", "2024-02-05 10:00", True)]
    # only past windows: never patched in time; the window that starts now has begun
    assert _late(spark, [("B", "2024-01-30 12:00", True)], due) == [("A", 5, None), ("B", 5, None)]
    # no enabled window at all: may patch anytime
    assert _late(spark, [("B", "2024-02-09 10:00", False)], due) == []
    assert _late(spark, [("C", "2024-02-09 10:00", True)], due) == []


def test_only_enabled_future_deadlines_of_required_updates_count(spark):
    window = [("A", "2024-02-09 10:00", True)]
    assert _late(spark, window, [("A", "2024-01-30 12:00", True), ("A", None, True), ("A", "2024-02-01 10:00", False),
                                 ("C", "2024-02-01 10:00", True)]) == []
    assert _late(spark, window, [("A", "2024-02-05 10:00", True), ("B", "2024-02-03 10:00", True)]) == [("A", 3, 9), ("B", 3, 9)]
    assert _late(spark, window, [("A", "2024-02-05 10:00", True)], status=3) == []


def test_deployment_states_equal_counts_of_plain_sets(spark):
    rng = random.Random(6)
    members = [(rng.choice("ABCD"), rng.randrange(40)) for _ in range(150)]
    groups = {90: {1, 2, 3}, 91: {3, 4}, 92: set()}
    states = [(rng.randrange(40), rng.randrange(1, 6), 500, rng.randrange(3)) for _ in range(120)] * 2
    deployed = [(90, "A"), (90, "B"), (91, "A"), (92, "C"), (99, "D"), (90, "none")]
    fleet = _site(
        spark, [{"group_ci_id": g, "collection_id": c} for g, c in deployed],
        collection_members=[{"collection_id": c, "resource_id": r} for c, r in members],
        update_catalog=[{"ci_id": g, "relations": [{"to_ci_id": u, "relation_type": 1} for u in us]} for g, us in groups.items()],
        update_states=[dict(zip(("resource_id", "ci_id", "state_type", "state_id"), s)) for s in states],
        state_names=[{"topic_type": 500, "state_id": 1, "state_name": n} for n in ("one", "one", "uno")])
    expected = set()
    for i, (g, c) in enumerate(deployed):
        targets = {r for x, r in members if x == c}
        pairs = defaultdict(set)
        for r, u, kind, state in states:
            if r in targets and u in groups.get(g, ()):
                pairs[kind, state].add((r, u))
        for (kind, state), found in pairs.items():
            for name in ("one", "uno") if state == 1 else (None,):
                expected.add((i, g, c, kind, state, name, len({r for r, _ in found}), len(found)))
        silent = targets - {r for found in pairs.values() for r, _ in found}
        if silent:
            expected.add((i, g, c, None, None, None, len(silent), 0))
    rows = [tuple(r) for r in operators.update_deployment_states(fleet).collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def _result(spark, states, members=(1,), updates=(5, 6), deadline="2024-01-20 10:00", enabled=True):
    """(devices, on_time, late, open, unknown, share) of one deployment, given (device, update, status, day) rows."""
    fleet = _site(
        spark, [{"group_ci_id": 90, "collection_id": "A", "deadline": ts(deadline) if deadline else None, "enabled": enabled}],
        collection_members=[{"collection_id": "A", "resource_id": r} for r in (*members, *members)],
        update_catalog=[{"ci_id": 90, "relations": [{"to_ci_id": u, "relation_type": 1} for u in updates]}],
        update_states=[{"resource_id": r, "ci_id": u, "status": s, "last_status_time": ts(f"2024-01-{day} 10:00")}
                       for r, u, s, day in states])
    return [tuple(r)[4:] for r in operators.deadline_results(fleet, NOW).collect()]


def test_a_device_counts_once_by_its_worst_update(spark):
    on_time, late, still_open, unknown = (1, 1, 0, 0, 0, 1.0), (1, 0, 1, 0, 0, 0.0), (1, 0, 0, 1, 0, 0.0), (1, 0, 0, 0, 1, 0.0)
    # installed at the deadline; the earliest report of an installation counts
    assert _result(spark, [(1, 5, 3, 20), (1, 5, 3, 25), (1, 6, 1, 29)]) == [on_time]
    assert _result(spark, [(1, 5, 3, 10), (1, 6, 3, 21)]) == [late]
    assert _result(spark, [(1, 5, 3, 21), (1, 6, 0, 10)]) == [unknown]
    assert _result(spark, [(1, 5, 3, 10), (1, 6, None, 10)]) == [unknown]
    assert _result(spark, [(1, 5, None, 10), (1, 6, 2, 10)]) == [still_open]
    # only an update outside the group, or another device, reports anything
    assert _result(spark, [(1, 7, 3, 10), (2, 5, 3, 10)]) == [unknown]


def test_deployments_without_members_or_updates_keep_their_row(spark):
    assert _result(spark, [], members=()) == [(0, 0, 0, 0, 0, None)]
    assert _result(spark, [(1, 5, 3, 10)], members=(1, 2), updates=()) == [(2, 0, 0, 0, 2, 0.0)]
    assert _result(spark, [], deadline="2024-01-30 12:00") == [(1, 0, 0, 0, 1, 0.0)]
    assert _result(spark, [], deadline="2024-01-30 12:01") == _result(spark, [], deadline=None) == []
    assert _result(spark, [], enabled=False) == []

"""Device names over time: owners of messages, and names given up or shared."""

from __future__ import annotations

import os
import random

import pytest

from fleetscope.functions import common
from fleetscope.operators import registrations as operators
from fleetscope.plans import registrations as jobs
from fleetscope.sources.schemas import REPORT_SCHEMAS
from tests.conftest import assert_same_rows, data_dir, duck, fleet_of, ts

CASES = [(jobs.message_owners, jobs.MESSAGE_OWNERS_SQL), (jobs.name_changes, jobs.NAME_CHANGES_SQL)]
FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(data_dir(f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, query):
    path = data_dir(folder)
    assert_same_rows(job(spark, path), duck(path), query)


def _registry(spark, entries, **tables):
    """A fleet whose registry holds (name, resource_id, time, is_current) entries in this order."""
    schema = REPORT_SCHEMAS["site_registry"]
    rows = [dict.fromkeys(schema.fieldNames()) | {"entry_id": i, "name": n, "resource_id": r, "registered_time": t, "is_current": c}
            for i, (n, r, t, c) in enumerate(entries)]
    return fleet_of(spark, **tables).replace(site_registry=spark.createDataFrame(rows, schema))


def _message(number, name, time, severity=0, message_id=1):
    return {"record_id": number, "machine_name": name, "time": time, "severity": severity, "message_id": message_id}


def test_a_message_belongs_to_the_holder_of_its_name_at_that_time(spark):
    entries = [("PC ", 1, ts("2024-01-01 10:20"), False), ("pc", 3, ts("2024-01-05 10:20"), True),
               ("pc", 2, ts("2024-01-05 10:20"), True), (None, 9, ts("2024-01-01 00:00"), True), ("pc", None, ts("2024-01-02 00:00"), True)]
    messages = [_message(1, "pc", ts("2024-01-01 10:19")), _message(2, "Pc", ts("2024-01-01 10:20"), -1073741824),
                _message(3, "pc", ts("2024-01-04 09:00"), message_id=669), _message(3, "pc", ts("2024-01-04 09:00"), message_id=669),
                _message(4, "pc", ts("2024-01-05 10:19")), _message(5, "pc  ", ts("2024-01-05 10:20")), _message(6, "server", ts("2024-01-05 10:20"))]
    got = {tuple(r)[:4] for r in operators.message_owners(_registry(spark, entries, status_messages=messages)).collect()}
    # of two registrations at the same time the later entry holds
    assert got == {(None, 2, 0, 0), (1, 3, 1, 1), (2, 1, 0, 0)}


def test_owners_equal_a_plain_search(spark):
    rng = random.Random(4)

    def some_time():
        return ts(f"2024-01-{rng.randint(1, 3):02d} {rng.randint(0, 3):02d}:{rng.randint(0, 5)}0")

    entries = [(rng.choice("abc"), rng.randrange(5), some_time(), None) for _ in range(40)]
    messages = [_message(i, rng.choice("abcd"), some_time()) for i in range(300)]
    expected: dict = {}
    for m in messages:
        earlier = [(t, i, r) for i, (n, r, t, _) in enumerate(entries) if n == m["machine_name"] and t <= m["time"]]
        owner = max(earlier)[2] if earlier else None
        expected[owner] = expected.get(owner, 0) + 1
    rows = operators.message_owners(_registry(spark, entries, status_messages=messages)).collect()
    assert {r.resource_id: r.messages for r in rows} == expected and len(rows) == len(expected)


def test_more_messages_are_dealt_over_more_tasks(spark, monkeypatch, capsys):
    monkeypatch.setattr(common, "TASK_ROWS", 10)
    for messages in (29, 89):
        rows = [_message(i, "pc", ts("2024-01-01 10:00")) for i in range(messages)]
        operators.message_owners(_registry(spark, [("pc", 1, ts("2024-01-01 09:00"), True)], status_messages=rows)).explain()
        # once by name and hour, once by name
        assert capsys.readouterr().out.count(f", {(messages + 1) // 10}), REPARTITION_BY_NUM") == 2


def test_names_are_renamed_retired_or_shared(spark):
    early, late = ts("2024-01-01 10:00"), ts("2024-01-02 10:00")
    entries = [("Old ", 1, early, False), ("old", 1, late, None), ("new", 1, late, True), ("old", 2, late, True),  # renamed, reused
               ("gone", 3, early, False),  # retired
               ("both", 4, early, True), ("BOTH", 4, late, False), ("both", 5, early, True), ("both", 6, early, False)]
    got = {tuple(r)[:4]: r.last_registered.day for r in operators.name_changes(_registry(spark, entries)).collect()}
    assert got == {("old", 1, "renamed", 1): 2, ("gone", 3, "retired", 0): 1, ("both", 4, "shared", 1): 2,
                   ("both", 5, "shared", 1): 1, ("both", 6, "retired", 2): 1}

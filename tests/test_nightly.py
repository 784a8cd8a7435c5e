"""Snapshot runs added night by night, and counts brought up to date from changed devices alone."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fleetscope.operators import patching as operators
from fleetscope.plans import patch_sql, patching, site
from fleetscope.sinks.tables import snapshot_table
from fleetscope.sources.fleet import Fleet
from fleetscope.streaming import metrics as sm
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_spark

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(data_dir(f))]


@pytest.mark.parametrize("folder", FOLDERS)
def test_job_matches_sql(spark, folder):
    path = data_dir(folder)
    assert_same_rows(patching.nightly_patch_changes(spark, path), duck(path), patch_sql.NIGHTLY_PATCH_CHANGES_SQL)


def test_a_rerun_replaces_tonight_and_keeps_earlier_runs(spark, tmp_path):
    first = rows_of_spark(patching.nightly_patch_changes(spark, data_dir("sf0.001"), str(tmp_path)))
    table = snapshot_table(spark, f"{tmp_path}/history")
    tonight = table.read()
    # a run of the day before, made up from tonight's: every verdict was Failed
    earlier = tonight.withColumns({"compliance": F.lit("Failed"), "snapshot_minute": F.expr("snapshot_minute - interval 1 day")})
    table.replace(earlier, F.lit("earlier"), ["earlier"])
    rows = tonight.count()
    again = patching.nightly_patch_changes(spark, data_dir("sf0.001"), str(tmp_path))
    assert table.read().count() == 2 * rows
    stored_before = {r.before for r in again.where("previous_minute = timestamp'2024-01-29 12:20:00'").collect()}
    newest = spark.read.parquet(data_dir("sf0.001") + "/snapshot_history.parquet").agg(F.max("snapshot_minute")).first()[0]
    if newest.day < 29:
        assert stored_before == {"Failed"}
    assert sum(first.values()) > 0


def _changed(fleet: Fleet, some) -> Fleet:
    """Every update of some devices installed, a device gone from its collections, another renamed."""
    states = fleet.update_states
    done = states.where(some).withColumns({"status": F.lit(3), "last_status_time": F.expr("last_status_time + interval 99 days")})
    members = fleet.collection_members.where(~(some & (F.col("resource_id") % 2 == 0)))
    devices = fleet.devices.withColumn("computer_system", F.when(~(some & (F.col("resource_id") % 3 == 0)), F.col("computer_system")))
    return fleet.replace(update_states=states.where(~some).unionByName(done), collection_members=members, devices=devices)


def test_counts_follow_changed_devices_and_equal_a_full_run(spark):
    before = site.open_fleet(spark, data_dir("sf0.01"))
    some = F.col("resource_id") % 97 < 9
    after = _changed(before, some)
    full = lambda fleet: operators.compliance_counts(operators.patch_snapshot(fleet, site.AS_OF))
    changed = before.devices.where(some).select("resource_id")
    counts = operators.recounted_compliance(full(before), before, after, changed, site.AS_OF)
    expected = rows_of_spark(full(after))
    assert rows_of_spark(counts) == expected != rows_of_spark(full(before))


def test_later_batches_count_only_their_own_devices(spark, tmp_path, monkeypatch):
    fleet = site.open_fleet(spark, data_dir("sf0.01"))
    some = F.col("resource_id") % 97 < 2
    after = _changed(fleet, some).update_states.where(some)
    source, folder = str(tmp_path / "source"), str(tmp_path / "job")
    fleet.update_states.coalesce(1).write.parquet(source + "/a")
    after.coalesce(1).write.parquet(source + "/b")
    looked_at, real = [], operators.patch_snapshot

    def counted(part, *args):
        looked_at.append(part.devices.count())
        return real(part, *args)

    monkeypatch.setattr(operators, "patch_snapshot", counted)
    sm.stream_compliance_counts(sm.table_stream(spark, source + "/*", "update_states", 1), fleet, folder, site.AS_OF)
    everyone, *parts = looked_at
    assert everyone == fleet.devices.count() and len(parts) == 2 and max(parts) < everyone / 20
    kept = sm.latest_status_rows(fleet.update_states, after)
    expected = operators.compliance_counts(real(fleet.replace(update_states=kept), site.AS_OF))
    assert rows_of_spark(sm.latest_version(spark, folder)) == rows_of_spark(expected)

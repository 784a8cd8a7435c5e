"""Physical plans: no Python UDFs, no cartesian products, filters pushed to the scans."""

from __future__ import annotations

import contextlib
import inspect
import io
import re

import pytest

from fleetscope.plans import (
                              patching, update_deployments)
from tests.conftest import data_dir


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_back_fill_does_not_read_update_states(spark):
    assert "update_states.parquet" not in plan_text(patching.backfill_unknown(spark, data_dir("sf0.001")))


def test_snapshot_shuffles_device_sized_inputs_on_resource_id_only(spark):
    from fleetscope.operators import patching as ops
    from fleetscope.plans import site

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fleet = site.open_fleet(spark, data_dir("sf0.01"))
        plan = plan_text(ops.patch_snapshot(fleet, site.AS_OF))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = [line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning(")]
    device_sized = [e for e in exchanges if "resource_id" in e]
    assert device_sized and all(e.startswith("Arguments: hashpartitioning(resource_id") for e in device_sized)


def test_update_states_are_not_shuffled_by_update(spark):
    plan = plan_text(patching.missing_updates(spark, data_dir("sf0.01")))
    # the catalogue's own rows may be; a join that sorts both sides by update would move the states too
    sorted_joins = re.findall(r"SortMergeJoin.*\nLeft keys \[\d+\]: \[([^\]]*)", plan)
    assert "BroadcastHashJoin" in plan and not any("ci_id" in keys for keys in sorted_joins)

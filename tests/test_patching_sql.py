"""Patch-compliance jobs against their reference SQL, on sf0.01 and the odd tables."""

from __future__ import annotations

import os

import pytest

from fleetscope.plans import patch_sql, patching
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (patching.select_update_groups, patch_sql.SELECTED_GROUPS_SQL),
    (patching.encode_state_flags, patch_sql.ENCODED_STATE_FLAGS_SQL),
    (patching.required_update_states, patch_sql.REQUIRED_STATES_SQL),
    (patching.device_patch_states, patch_sql.DEVICE_PATCH_STATES_SQL),
    (patching.device_compliance, patch_sql.DEVICE_COMPLIANCE_SQL),
    (patching.backfill_unknown, patch_sql.BACKFILL_UNKNOWN_SQL),
    (patching.patch_snapshot_refresh, patch_sql.SNAPSHOT_SQL),
    (patching.write_snapshot_slices, patch_sql.SNAPSHOT_AFTER_SLICE_REWRITE_SQL),
    (patching.compliance_counts, patch_sql.COMPLIANCE_COUNTS_SQL),
    (patching.latest_security_compliance, patch_sql.LATEST_SECURITY_COMPLIANCE_SQL),
    (patching.collection_compliance, patch_sql.COLLECTION_COMPLIANCE_SQL),
    (patching.configured_metrics, patch_sql.CONFIGURED_METRICS_SQL),
    (patching.missing_updates, patch_sql.MISSING_UPDATES_SQL),
    (patching.updates_to_apply, patch_sql.UPDATES_TO_APPLY_SQL),
    (patching.update_group_status, patch_sql.UPDATE_GROUP_STATUS_SQL),
    (patching.compliance_by_host, patch_sql.COMPLIANCE_BY_HOST_SQL),
]

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(data_dir(f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    path = data_dir(folder)
    assert_same_rows(job(spark, path), duck(path), sql)

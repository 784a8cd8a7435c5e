"""Deployment, window and agent-settings jobs against their reference SQL."""

from __future__ import annotations

import os

import pytest

from fleetscope.plans import agents, deployment_sql as sql, deployments, maintenance
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (deployments.deployment_catalog, sql.DEPLOYMENT_CATALOG_SQL),
    (deployments.deployment_details, sql.DEPLOYMENT_DETAILS_SQL),
    (deployments.deployment_status_share, sql.DEPLOYMENT_STATUS_SHARE_SQL),
    (deployments.deployment_rollup, sql.DEPLOYMENT_ROLLUP_SQL),
    (deployments.label_codes, sql.LABEL_CODES_SQL),
    (deployments.deployment_report_all, sql.DEPLOYMENT_REPORT_ALL_SQL),
    (maintenance.upcoming_windows, sql.UPCOMING_WINDOWS_SQL),
    (maintenance.plan_windows, sql.PLAN_WINDOWS_SQL),
    (maintenance.replace_windows, sql.REPLACE_WINDOWS_SQL),
    (maintenance.maintenance_window_rollout, sql.MAINTENANCE_WINDOW_ROLLOUT_SQL),
    (maintenance.replace_table, sql.UPCOMING_WINDOWS_SQL),
    (agents.extract_agent_settings, sql.EXTRACT_AGENT_SETTINGS_SQL),
    (agents.agent_settings_fresh, sql.AGENT_SETTINGS_FRESH_SQL),
    (agents.agent_settings_refresh, sql.AGENT_SETTINGS_REFRESH_SQL),
]

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(data_dir(f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, query):
    path = data_dir(folder)
    assert_same_rows(job(spark, path), duck(path), query)

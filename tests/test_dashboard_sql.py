"""Health matrix, fleet load report and dashboard against reference SQL and their parts."""

from __future__ import annotations

import os

import pytest

from fleetscope.plans import dashboard, dashboard_sql, inventory
from tests.conftest import assert_same_rows, data_dir, duck

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(data_dir(f))]


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_fleet_matches_sql(spark, folder):
    path = data_dir(folder)
    assert_same_rows(inventory.load_fleet(spark, path), duck(path), dashboard_sql.LOAD_FLEET_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_dashboard_matches_sql(spark, folder):
    path = data_dir(folder)
    assert_same_rows(dashboard.fleet_dashboard(spark, path), duck(path), dashboard_sql.FLEET_DASHBOARD_SQL)

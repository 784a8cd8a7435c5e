"""Metric lines of the collectors against their reference SQL."""

from __future__ import annotations

import os

import pytest

from fleetscope.plans import collectors, collectors_sql as sql
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (collectors.to_metric_lines, sql.TO_METRIC_LINES_SQL),
    (collectors.client_metrics_collect, sql.CLIENT_METRICS_COLLECT_SQL),
    (collectors.update_metrics_collect, sql.UPDATE_METRICS_COLLECT_SQL),
]

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(data_dir(f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, query):
    path = data_dir(folder)
    assert_same_rows(job(spark, path), duck(path), query)

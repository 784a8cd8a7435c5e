"""Streaming jobs against the reference SQL of their result over the whole table."""

from __future__ import annotations

import os

import pytest

from fleetscope.plans import streams, streams_sql as sql
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (streams.stream_metrics, sql.STREAM_METRICS_SQL),
    (streams.stream_compliance_counts, sql.STREAM_COMPLIANCE_COUNTS_SQL),
    (streams.stream_component_errors, sql.STREAM_COMPONENT_ERRORS_SQL),
    (streams.stream_download_bytes, sql.STREAM_DOWNLOAD_BYTES_SQL),
]

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(data_dir(f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, query):
    path = data_dir(folder)
    assert_same_rows(job(spark, path), duck(path), query)

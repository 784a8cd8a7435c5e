"""Inventory and distribution jobs against their reference SQL, on sf0.01 and the odd tables."""

from __future__ import annotations

import os

import pytest

from fleetscope.plans import inventory, inventory_sql as sql
from fleetscope.plans import patch_sql
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (inventory.read_collection_config, patch_sql.READ_COLLECTION_CONFIG_SQL),
    (inventory.signature_versions, patch_sql.SIGNATURE_VERSIONS_SQL),
    (inventory.scope_to_collections, sql.SCOPE_TO_COLLECTIONS_SQL),
    (inventory.client_versions, sql.CLIENT_VERSIONS_SQL),
    (inventory.classify_os, sql.CLASSIFY_OS_SQL),
    (inventory.os_census, sql.OS_CENSUS_SQL),
    (inventory.classify_servers, sql.CLASSIFY_SERVERS_SQL),
    (inventory.primary_devices, sql.PRIMARY_DEVICES_SQL),
    (inventory.distribution_status, sql.DISTRIBUTION_STATUS_SQL),
    (inventory.distribution_by_status, sql.DISTRIBUTION_BY_STATUS_SQL),
    (inventory.distribution_summary, sql.DISTRIBUTION_SUMMARY_SQL),
    (inventory.download_bytes_by_source, sql.DOWNLOAD_BYTES_BY_SOURCE_SQL),
    (inventory.boundary_group_resources, sql.BOUNDARY_GROUP_RESOURCES_SQL),
    (inventory.content_source_totals, sql.CONTENT_SOURCE_TOTALS_SQL),
    (inventory.remote_content, sql.REMOTE_CONTENT_SQL),
    (inventory.download_source_trend, sql.DOWNLOAD_SOURCE_TREND_SQL),
]

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(data_dir(f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, query):
    path = data_dir(folder)
    assert_same_rows(job(spark, path), duck(path), query)

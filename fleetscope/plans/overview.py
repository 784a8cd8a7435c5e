"""The device overview as a stored table, with the DuckDB statement that restates it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import overview
from fleetscope.plans import inventory_sql, site
from fleetscope.session import run_folder
from fleetscope.sources.bucketed import bucketed_fleet, default_buckets, save_bucketed


def device_overview(spark: SparkSession, fleet_dir: str, database: str | None = None) -> DataFrame:
    """One row per device with all its facts, stored in buckets by device as the catalog table ``device_overview``.

    The device-sized tables are stored in the same ``database``, ready for
    further reports; each run has a database of its own unless one is named.
    """
    fleet, folder = site.open_fleet(spark, fleet_dir), run_folder(spark, "device_overview")
    database = database or f"fleet_{uuid.uuid4().hex[:12]}"
    rows = overview.device_overview(bucketed_fleet(fleet, database, folder), site.AS_OF)
    return save_bucketed(rows, f"`{database}`.device_overview", f"{folder}/device_overview", "resource_id",
                         default_buckets(fleet))


DEVICE_OVERVIEW_SQL = f"""
WITH seen AS (SELECT resource_id, max(a.agent_time) AS t FROM (SELECT resource_id, unnest(discoveries) AS a FROM devices) GROUP BY 1),
m AS (SELECT resource_id, count(DISTINCT collection_id) AS n FROM collection_members GROUP BY 1),
r AS (SELECT resource_id, count(DISTINCT s.ci_id) AS n, count(DISTINCT s.ci_id) FILTER (c.severity = 10) AS critical
      FROM update_states s LEFT JOIN update_catalog c ON c.ci_id = s.ci_id WHERE s.status = 2 GROUP BY 1),
d AS (SELECT unnest(deployments) AS d FROM device_collections),
top AS (SELECT d.assignment_id AS assignment_id, max(d.policy_model_id) AS policy_model_id FROM d GROUP BY 1),
f AS (SELECT resource_id, count(DISTINCT assignment_id) AS n FROM deployment_states SEMI JOIN top USING (assignment_id, policy_model_id)
      WHERE feed = 'error' AND status_type = 5 AND app_status_type = 5 AND error_code IS NOT NULL GROUP BY 1),
e AS (SELECT lower(machine_name) AS name, count(DISTINCT record_id) AS n FROM status_messages WHERE message_id = 669 GROUP BY 1),
w AS (SELECT client_id, sum(bytes) AS bytes FROM (
        SELECT download_id, any_value(client_id) AS client_id, any_value(bytes) AS bytes FROM downloads
        WHERE download_type = 0 AND start_time BETWEEN TIMESTAMPTZ '2024-01-23 00:00:00+00' AND TIMESTAMPTZ '2024-01-30 00:00:00+00'
        GROUP BY 1) GROUP BY 1)
SELECT v.resource_id, v.netbios_name AS name, o.os, o.release, o.family, coalesce(m.n, 0) AS collections,
       coalesce(r.n, 0) AS required_updates, coalesce(r.critical, 0) AS critical_updates,
       greatest(seen.t, v.last_hw_scan, v.last_sw_scan) AS last_contact,
       coalesce(v.is_client AND least(coalesce(seen.t, TIMESTAMPTZ '1980-01-01 00:00:00+00'),
         coalesce(v.last_hw_scan, TIMESTAMPTZ '1980-01-01 00:00:00+00'), coalesce(v.last_sw_scan, TIMESTAMPTZ '1980-01-01 00:00:00+00'))
         < TIMESTAMPTZ '2024-01-16 12:20:00+00', false) AS stale,
       coalesce(f.n, 0) AS failed_deployments, coalesce(e.n, 0) AS fatal_errors, CAST(coalesce(w.bytes, 0) AS BIGINT) AS week_bytes
FROM devices v JOIN ({inventory_sql.CLASSIFY_OS_SQL}) o ON o.resource_id = v.resource_id
LEFT JOIN seen ON seen.resource_id = v.resource_id LEFT JOIN m ON m.resource_id = v.resource_id
LEFT JOIN r ON r.resource_id = v.resource_id LEFT JOIN f ON f.resource_id = v.resource_id
LEFT JOIN e ON e.name = lower(v.netbios_name) LEFT JOIN w ON w.client_id = v.resource_id
"""

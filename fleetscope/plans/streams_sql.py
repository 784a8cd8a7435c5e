"""Reference SQL (DuckDB dialect) for the streaming jobs: their results over the whole table."""

from fleetscope.plans import health_sql, patch_sql

STREAM_METRICS_SQL = f"""
SELECT *, 'Clients CMG_Updates_Scan=' || cmg_updates_scan || ',CMG_Clients=' || cmg_clients
          || ',MP_Clients=' || mp_clients AS line
FROM ({health_sql.CONNECTIVITY_SQL})
"""

_LATEST_STATES = """(SELECT DISTINCT * FROM update_states u
   WHERE u.last_status_time = (SELECT max(v.last_status_time) FROM update_states v
                               WHERE v.resource_id = u.resource_id AND v.ci_id = u.ci_id))"""

STREAM_COMPLIANCE_COUNTS_SQL = patch_sql.COMPLIANCE_COUNTS_SQL.replace(
    "FROM update_states us", "FROM " + _LATEST_STATES + " us")

STREAM_COMPONENT_ERRORS_SQL = """
WITH reg AS (SELECT DISTINCT site_code, machine_name, unnest(components) AS component FROM site_systems),
m AS (SELECT DISTINCT record_id, message_id, timezone('UTC', time) AS t, lower(site_code) AS ks,
             lower(machine_name) AS km, lower(component) AS kc
      FROM status_messages WHERE severity = -1073741824),
w AS (SELECT m.*, date_trunc('hour', t) - to_hours(h) AS window_start
      FROM m, range(0, 24) r(h))
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, reg.site_code, reg.machine_name,
       reg.component, w.message_id, CAST(count(DISTINCT w.record_id) AS BIGINT) AS count
FROM w JOIN reg ON lower(reg.site_code) = w.ks AND lower(reg.machine_name) = w.km
               AND lower(reg.component) = w.kc
GROUP BY 1, 2, 3, 4, 5, 6
"""

STREAM_DOWNLOAD_BYTES_SQL = """
WITH d AS (SELECT DISTINCT download_id, CAST(timezone('UTC', start_time) AS DATE) AS day, boundary_group_id,
                  source_type, bytes
           FROM downloads WHERE download_type = 0)
SELECT day, boundary_group_id,
       CAST(coalesce(sum(bytes) FILTER (WHERE source_type = 1), 0) AS BIGINT) AS cloud_dp_bytes,
       CAST(coalesce(sum(bytes) FILTER (WHERE source_type = 3), 0) AS BIGINT) AS peer_cache_bytes,
       CAST(coalesce(sum(bytes) FILTER (WHERE source_type = 4), 0) AS BIGINT) AS dp_bytes,
       CAST(coalesce(sum(bytes) FILTER (WHERE source_type = 5), 0) AS BIGINT) AS branch_cache_bytes,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes
FROM d GROUP BY day, boundary_group_id
"""

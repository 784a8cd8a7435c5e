"""Reference SQL (DuckDB dialect) for the collectors' metric lines."""

from fleetscope.plans import health_sql, inventory_sql, patch_sql

_CLIENT_LINES = f"""
SELECT 'connectivity' AS source, 'Clients CMG_Updates_Scan=' || cmg_updates_scan || ',CMG_Clients=' || cmg_clients
       || ',MP_Clients=' || mp_clients AS line
FROM ({health_sql.CONNECTIVITY_SQL})
UNION ALL
SELECT 'client_versions', CASE collection_id WHEN 'KXA00012' THEN 'Servers' ELSE 'Workstations' END
       || ',ClientVersion=' || coalesce(client_version, '') || ' Count=' || sum(devices)
FROM ({inventory_sql.CLIENT_VERSIONS_SQL}) GROUP BY collection_id, client_version
UNION ALL
SELECT 'os_census', family || 'Versions,OS=_' || replace(coalesce(os, ''), ' ', '_') || ',OSVersion=_'
       || replace(release, ' ', '_') || ' Count=' || count
FROM ({inventory_sql.OS_CENSUS_SQL})
UNION ALL
SELECT 'distribution_summary', 'DistributionPoints DP_OK=' || dp_ok || ',PKG_Not_Installed=' || pkg_not_installed
       || ',PKG_Error=' || pkg_error || ',DP_In_Progress=' || dp_in_progress || ',DP_Error=' || dp_error
FROM ({inventory_sql.DISTRIBUTION_SUMMARY_SQL})
UNION ALL
SELECT 'content_source_totals', 'Content_WKS BranchCache=' || branch_cache_gib || ',CloudDP=' || cloud_dp_gib
       || ',DP=' || dp_gib || ',PeerCache=' || peer_cache_gib
FROM ({inventory_sql.CONTENT_SOURCE_TOTALS_SQL})
"""

_UPDATE_LINES = f"""
SELECT 'compliance_counts' AS source, filter || ' ' || replace(compliance, ' ', '_') || '=' || rows AS line
FROM ({patch_sql.COMPLIANCE_COUNTS_SQL})
UNION ALL
SELECT 'collection_compliance', label || '.Last ' || replace(category, ' ', '_') || '=' || "count"
FROM ({patch_sql.CONFIGURED_METRICS_SQL}) WHERE metric = 'compliance'
UNION ALL
SELECT 'signature_versions', label || '.SCEP,AntivirusSignatureVersion=_' || category || ' Count=' || "count"
FROM ({patch_sql.CONFIGURED_METRICS_SQL}) WHERE metric = 'signature'
"""

TO_METRIC_LINES_SQL = f"SELECT source, line FROM ({_CLIENT_LINES} UNION ALL {_UPDATE_LINES})"

CLIENT_METRICS_COLLECT_SQL = (f"SELECT regexp_extract(line, '^[^, ]*', 0) AS measurement, line "
                              f"FROM ({_CLIENT_LINES})")

UPDATE_METRICS_COLLECT_SQL = (f"SELECT regexp_extract(line, '^[^, ]*', 0) AS measurement, line "
                              f"FROM ({_UPDATE_LINES})")

METRIC_BACKFILL_SQL = """
SELECT filter, nullif(host, '') AS host, replace(compliance, ' ', '_') AS compliance, snapshot_minute, count(name) AS "rows"
FROM (SELECT DISTINCT * FROM snapshot_history) GROUP BY 1, 2, 3, 4
"""

"""Reference SQL (DuckDB dialect) for the inventory and distribution jobs."""

_OS = """CASE
  WHEN os_name ILIKE '%Workstation 5.%' THEN 'WindowsXP'
  WHEN os_name ILIKE '%Workstation 6.0%' THEN 'WindowsVista'
  WHEN os_name ILIKE '%Workstation 6.1%' OR lower(os_name) = 'windows_7 entreprise 6.1'
       OR lower(os_name) = 'windows embedded standard 6.1' THEN 'Windows7'
  WHEN os_name ILIKE '%Workstation 6.2%' THEN 'Windows8'
  WHEN os_name ILIKE '%Workstation 6.3%' THEN 'Windows8_1'
  WHEN os_name ILIKE '%Workstation 10%' THEN 'Windows10'
  WHEN os_name ILIKE '%Server 5.%' THEN 'WindowsServer2003'
  WHEN os_name ILIKE '%Server 6.0%' THEN 'WindowsServer2008'
  WHEN os_name ILIKE '%Server 6.1%' THEN 'WindowsServer2008R2'
  WHEN os_name ILIKE '%Server 6.2%' THEN 'WindowsServer2012'
  WHEN os_name ILIKE '%Server 6.3%' THEN 'WindowsServer2012R2'
  WHEN os_name ILIKE '%Server 10%' THEN
    CASE WHEN TRY_CAST(replace(build, '.', '') AS BIGINT) > 10017763 THEN 'WindowsServer2019'
         ELSE 'WindowsServer2016' END
  ELSE os_name END"""

_RELEASE = """CASE
  WHEN os_name ILIKE '%Workstation 10%' THEN
    CASE TRY_CAST(replace(build, '.', '') AS BIGINT)
      WHEN 10010240 THEN '1507' WHEN 10010586 THEN '1511' WHEN 10014393 THEN '1607'
      WHEN 10015063 THEN '1703' WHEN 10016299 THEN '1709' WHEN 10017134 THEN '1803'
      WHEN 10017763 THEN '1809' WHEN 10018362 THEN '1903' WHEN 10018363 THEN '1909'
      WHEN 10019041 THEN '20H1' WHEN 10019042 THEN '20H2' WHEN 10019043 THEN '21H1'
      ELSE 'N/A' END
  WHEN os_name ILIKE '%Server 10%' THEN
    CASE TRY_CAST(replace(build, '.', '') AS BIGINT)
      WHEN 10014393 THEN '1607' WHEN 10016299 THEN '1709' WHEN 10017134 THEN '1803'
      WHEN 10017763 THEN '1809' ELSE 'N/A' END
  ELSE 'N/A' END"""


def _family(label: str) -> str:
    return (f"CASE WHEN {label} ILIKE 'WindowsServer%' THEN 'Servers' "
            f"WHEN {label} ILIKE 'Windows%' THEN 'Workstations' ELSE 'Unknowns' END")


CLASSIFY_OS_SQL = (f"SELECT resource_id, os, release, {_family('os')} AS family FROM "
                   f"(SELECT resource_id, {_OS} AS os, {_RELEASE} AS release FROM devices)")

OS_CENSUS_SQL = f"""
WITH raw AS (SELECT os_name, build, count(DISTINCT lower(name)) AS n FROM devices
             WHERE directory_os IS NOT NULL GROUP BY os_name, build),
lab AS (SELECT DISTINCT {_OS} AS os, {_RELEASE} AS release, n, coalesce(build, '0') AS bkey FROM raw)
SELECT os, release, {_family('os')} AS family, CAST(sum(n) AS BIGINT) AS count
FROM lab GROUP BY os, release
"""

CLIENT_VERSIONS_SQL = """
SELECT m.collection_id, d.client_version, d.client_type, CAST(count(*) AS BIGINT) AS devices
FROM (SELECT DISTINCT collection_id, resource_id FROM collection_members
      WHERE collection_id IN ('KXA00012', 'KXA00013')) m
JOIN devices d ON d.resource_id = m.resource_id
WHERE d.is_client
GROUP BY 1, 2, 3
"""

CLASSIFY_SERVERS_SQL = """
SELECT resource_id,
  CASE WHEN lower(operating_system.caption) LIKE '%2003%' THEN '2003'
       WHEN lower(operating_system.caption) LIKE '%2008 r2%' THEN '2008 R2'
       WHEN lower(operating_system.caption) LIKE '%2008%' THEN '2008'
       WHEN lower(operating_system.caption) LIKE '%2012 r2%' THEN '2012 R2'
       WHEN lower(operating_system.caption) LIKE '%2012%' THEN '2012'
       ELSE 'Other' END AS os_generation,
  CASE WHEN computer_system.roles ILIKE '%Domain_Controller%' THEN 'DC'
       WHEN distinguished_name ILIKE '%DC=dmz,DC=kestrel,DC=example%' THEN 'dmz'
       WHEN domain ILIKE '%KLAB%' THEN 'lab'
       ELSE 'Other' END AS role,
  CASE WHEN operating_system.service_pack LIKE '%1%' THEN '1'
       WHEN operating_system.service_pack LIKE '%2%' THEN '2'
       WHEN operating_system.service_pack LIKE '%3%' THEN '3'
       WHEN operating_system.service_pack LIKE '%4%' THEN '4'
       WHEN operating_system.service_pack LIKE '%5%' THEN '5' END AS service_pack
FROM devices WHERE operating_system IS NOT NULL
"""

PRIMARY_DEVICES_SQL = """
SELECT resource_id, resource_type, name, unique_id, domain, is_client, u.user_name AS user_name
FROM (SELECT *, unnest(user_affinities) AS u FROM devices)
WHERE u.active AND list_contains(list_transform(u.user_groups, lambda x: lower(x)), 'kestrel\\gg-finance')
"""

SCOPE_TO_COLLECTIONS_SQL = """
SELECT m.collection_id, m.resource_id, d.name
FROM (SELECT DISTINCT collection_id, resource_id FROM collection_members
      WHERE collection_id IN ('KXA00012', 'KXA00013', 'KXA00020')) m
JOIN devices d ON d.resource_id = m.resource_id
"""

DISTRIBUTION_STATUS_SQL = """
WITH e AS (SELECT server_path, c.state AS state
           FROM (SELECT server_path, unnest(content) AS c FROM site_systems) WHERE c.package_type <> 4)
SELECT server_path, state,
  CASE WHEN instr(server_path, '.') > 0
       THEN upper(substring(server_path, 13, instr(server_path, '.') - 13)) END AS dp_name,
  CAST(count(*) AS BIGINT) AS targeted,
  CAST(count(*) FILTER (WHERE state = 0) AS BIGINT) AS installed,
  CAST(count(*) FILTER (WHERE state NOT IN (0, 3, 6)) AS BIGINT) AS not_installed,
  CAST(count(*) FILTER (WHERE state IN (3, 6)) AS BIGINT) AS error,
  CASE WHEN state = 0 THEN 'OK' WHEN state IN (3, 6) THEN 'Error'
       WHEN state IS NOT NULL THEN 'In Progress' END AS status,
  CAST(CASE WHEN state = 0 THEN 1 WHEN state IN (3, 6) THEN 3
            WHEN state IS NOT NULL THEN 2 END AS INTEGER) AS status_code
FROM e GROUP BY server_path, state
"""

DISTRIBUTION_BY_STATUS_SQL = f"""
SELECT status, CAST(count(*) AS BIGINT) AS dp_rows, CAST(sum(not_installed) AS BIGINT) AS not_installed,
       CAST(sum(error) AS BIGINT) AS error
FROM ({DISTRIBUTION_STATUS_SQL})
WHERE status IS NOT NULL AND server_path NOT ILIKE '%role00%' AND server_path NOT ILIKE '%bdp00%'
GROUP BY status
"""

DISTRIBUTION_SUMMARY_SQL = f"""
SELECT CAST(coalesce(sum(not_installed), 0) AS BIGINT) AS pkg_not_installed,
       CAST(coalesce(sum(error), 0) AS BIGINT) AS pkg_error,
       CAST(count(*) FILTER (WHERE status_code = 1 AND dp_name IS NOT NULL) AS BIGINT) AS dp_ok,
       CAST(count(*) FILTER (WHERE status_code = 2 AND dp_name IS NOT NULL) AS BIGINT) AS dp_in_progress,
       CAST(count(*) FILTER (WHERE status_code = 3 AND dp_name IS NOT NULL) AS BIGINT) AS dp_error,
       CAST(count(DISTINCT dp_name) FILTER (WHERE status_code = 1) AS BIGINT) AS ok_servers,
       CAST(count(DISTINCT dp_name) FILTER (WHERE status_code = 2) AS BIGINT) AS in_progress_servers,
       CAST(count(DISTINCT dp_name) FILTER (WHERE status_code = 3) AS BIGINT) AS error_servers
FROM ({DISTRIBUTION_STATUS_SQL})
"""

_WEEK = """
wk AS (SELECT DISTINCT download_id, client_id, boundary_group_id, source_type, bytes FROM downloads
       WHERE download_type = 0 AND start_time >= TIMESTAMPTZ '2024-01-23 00:00:00+00'
         AND start_time <= TIMESTAMPTZ '2024-01-30 00:00:00+00'),
bg AS (SELECT boundary_group_id,
         CAST(coalesce(sum(bytes) FILTER (WHERE source_type = 1), 0) AS BIGINT) AS cloud_dp_bytes,
         CAST(coalesce(sum(bytes) FILTER (WHERE source_type = 3), 0) AS BIGINT) AS peer_cache_bytes,
         CAST(coalesce(sum(bytes) FILTER (WHERE source_type = 4), 0) AS BIGINT) AS dp_bytes,
         CAST(coalesce(sum(bytes) FILTER (WHERE source_type = 5), 0) AS BIGINT) AS branch_cache_bytes,
         CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes
       FROM wk GROUP BY boundary_group_id)"""

DOWNLOAD_BYTES_BY_SOURCE_SQL = "WITH " + _WEEK + """
SELECT bg.boundary_group_id, g.name, cloud_dp_bytes, peer_cache_bytes, dp_bytes, branch_cache_bytes,
       total_bytes
FROM bg LEFT JOIN boundary_groups g ON g.boundary_group_id = bg.boundary_group_id
"""

BOUNDARY_GROUP_RESOURCES_SQL = "WITH " + _WEEK + """,
peers AS (SELECT wk.boundary_group_id, count(DISTINCT wk.client_id) AS n FROM wk
          JOIN devices d ON d.resource_id = wk.client_id WHERE d.is_peer_source GROUP BY 1),
listed AS (SELECT DISTINCT boundary_group_id, unnest(site_systems) AS server_path FROM boundary_groups),
pts AS (SELECT l.boundary_group_id,
               count(*) FILTER (WHERE s.resource_type = 'Windows Azure') AS cloud,
               count(*) FILTER (WHERE s.resource_type <> 'Windows Azure') AS onprem
        FROM listed l JOIN site_systems s ON s.server_path = l.server_path
        WHERE list_contains(s.roles, 3) GROUP BY 1)
SELECT g.boundary_group_id, g.name, CAST(coalesce(peers.n, 0) AS BIGINT) AS peer_clients,
       CAST(coalesce(pts.cloud, 0) AS BIGINT) AS cloud_dps, CAST(coalesce(pts.onprem, 0) AS BIGINT) AS dps
FROM boundary_groups g
LEFT JOIN peers ON peers.boundary_group_id = g.boundary_group_id
LEFT JOIN pts ON pts.boundary_group_id = g.boundary_group_id
"""

CONTENT_SOURCE_TOTALS_SQL = "WITH " + _WEEK + """
SELECT CAST(coalesce(sum(branch_cache_bytes), 0) // 1073741824 AS BIGINT) AS branch_cache_gib,
       CAST(coalesce(sum(cloud_dp_bytes), 0) // 1073741824 AS BIGINT) AS cloud_dp_gib,
       CAST(coalesce(sum(dp_bytes), 0) // 1073741824 AS BIGINT) AS dp_gib,
       CAST(coalesce(sum(peer_cache_bytes), 0) // 1073741824 AS BIGINT) AS peer_cache_gib
FROM bg JOIN boundary_groups g ON g.boundary_group_id = bg.boundary_group_id
WHERE bg.total_bytes > 0 AND g.name NOT ILIKE '%servers%'
"""

DOWNLOAD_SOURCE_TREND_SQL = """
WITH d AS (SELECT DISTINCT download_id, start_time, source_type, bytes FROM downloads
           WHERE download_type = 0 AND start_time >= TIMESTAMPTZ '2023-12-31 00:00:00+00'
             AND start_time < TIMESTAMPTZ '2024-01-30 00:00:00+00')
SELECT CAST(timezone('UTC', start_time) AS DATE) AS day, source_type,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes, CAST(count(*) AS BIGINT) AS downloads
FROM d GROUP BY 1, 2
"""

REMOTE_CONTENT_SQL = """
WITH d AS (SELECT DISTINCT download_id, client_id, boundary_group_id, content_id, host_name, bytes FROM downloads
           WHERE download_type = 0 AND source_type = 4),
marked AS (SELECT d.*, EXISTS (
    SELECT 1 FROM boundary_groups g, site_systems s WHERE g.boundary_group_id = d.boundary_group_id
      AND lower(s.machine_name) = lower(d.host_name) AND list_contains(g.site_systems, s.server_path)) AS is_local FROM d)
SELECT m.boundary_group_id, g.name, m.content_id, count(DISTINCT client_id) FILTER (NOT is_local) AS devices,
       count(*) FILTER (NOT is_local) AS remote_downloads,
       CAST(coalesce(sum(bytes) FILTER (NOT is_local), 0) AS BIGINT) AS remote_bytes, count(*) FILTER (is_local) AS local_downloads
FROM marked m LEFT JOIN boundary_groups g USING (boundary_group_id)
GROUP BY ALL HAVING remote_downloads > 0
"""

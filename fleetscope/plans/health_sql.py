"""Reference SQL (DuckDB dialect) for the client-health jobs.

Written per collection over the raw tables, the way the dashboard's
datasets ask their questions, independently of the Spark plans.
"""

_REQ = "(VALUES ('KXA00012'), ('KXA00013')) req(collection_id)"

_CLIENT_MEMBERS = """
cm AS (SELECT DISTINCT m.collection_id, m.resource_id FROM collection_members m
       JOIN devices d ON d.resource_id = m.resource_id
       WHERE m.collection_id IN ('KXA00012', 'KXA00013') AND d.is_client)"""

PUSH_ERRORS_SQL = """
WITH m AS (SELECT DISTINCT collection_id, resource_id FROM collection_members
           WHERE collection_id IN ('KXA00012', 'KXA00013')),
c AS (SELECT m.collection_id, d.push_attempt.last_error_code AS error_code, count(*) AS devices
      FROM m JOIN devices d ON d.resource_id = m.resource_id
      WHERE d.push_attempt IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY collection_id ORDER BY devices DESC,
                                   error_code ASC NULLS LAST) AS rk FROM c)
SELECT collection_id, error_code, CAST(devices AS BIGINT) AS devices, CAST(rk AS INTEGER) AS rank
FROM r WHERE rk <= 5
"""

RECENT_INSTALLS_SQL = "WITH " + _CLIENT_MEMBERS + """
SELECT req.collection_id, CAST(count(d.resource_id) AS BIGINT) AS installs
FROM """ + _REQ + """
LEFT JOIN cm ON cm.collection_id = req.collection_id
LEFT JOIN devices d ON d.resource_id = cm.resource_id AND d.client_deployment_end IS NOT NULL
  AND date_diff('hour', date_trunc('hour', timezone('UTC', d.client_deployment_end)),
                TIMESTAMP '2024-01-30 12:00:00') <= 24
GROUP BY req.collection_id
"""

FAILED_HEALTH_CHECKS_SQL = """
WITH m AS (SELECT DISTINCT collection_id, name, resource_id FROM collection_members
           WHERE collection_id IN ('KXA00012', 'KXA00013')),
f AS (SELECT resource_id, health_checks FROM devices WHERE health.last_evaluation_healthy = 2),
x AS (SELECT resource_id, unnest(health_checks) AS c FROM f
      UNION ALL
      SELECT resource_id, NULL FROM f WHERE health_checks IS NULL OR len(health_checks) = 0)
SELECT DISTINCT m.collection_id, m.name, m.resource_id, x.c.check_guid AS check_guid,
       timezone('UTC', x.c.eval_time) AS eval_time, x.c.result_code AS result_code,
       x.c.result_type AS result_type, x.c.result_detail AS result_detail
FROM m JOIN x ON x.resource_id = m.resource_id
"""

FAILED_HEALTH_CHECK_COUNTS_SQL = ("SELECT collection_id, check_guid, CAST(count(name) AS BIGINT) AS results "
                                  "FROM (" + FAILED_HEALTH_CHECKS_SQL + ") GROUP BY 1, 2")

DUPLICATE_MACS_SQL = """
WITH e AS (SELECT resource_id, lower(mac) AS mac
           FROM (SELECT resource_id, unnest(mac_addresses) AS mac FROM devices) WHERE mac IS NOT NULL),
dup AS (SELECT mac FROM e GROUP BY mac HAVING count(*) > 1),
m AS (SELECT DISTINCT collection_id, resource_id FROM collection_members
      WHERE collection_id IN ('KXA00012', 'KXA00013')),
c AS (SELECT m.collection_id, count(*) AS n FROM m JOIN e ON e.resource_id = m.resource_id
      WHERE e.mac IN (SELECT mac FROM dup) GROUP BY 1)
SELECT req.collection_id, CAST(coalesce(c.n, 0) AS BIGINT) AS duplicate_mac_entries
FROM """ + _REQ + " LEFT JOIN c ON c.collection_id = req.collection_id"

IDENTITY_CONFLICTS_SQL = "WITH " + _CLIENT_MEMBERS + """,
d AS (SELECT * FROM devices WHERE is_client),
t AS (
  SELECT d.resource_id, d.hardware_system.domain AS domain, d.hardware_system.name AS name,
         d.installed_sites, h.domain AS previous_domain, h.name AS previous_name,
         d.hardware_system.unique_id AS unique_id
  FROM d JOIN inventory_history h ON h.resource_id = d.resource_id
  WHERE d.hardware_system.name IS NOT NULL AND h.name IS NOT NULL
    AND lower(rtrim(d.hardware_system.name)) <> lower(rtrim(h.name))
  UNION ALL
  SELECT d.resource_id, d.domain, d.name, d.installed_sites, d.hardware_system.domain,
         d.hardware_system.name, d.unique_id
  FROM d WHERE d.name IS NOT NULL AND d.hardware_system.name IS NOT NULL
    AND lower(rtrim(d.name)) <> lower(rtrim(d.hardware_system.name))
  UNION ALL
  SELECT d.resource_id, d.domain, d.name, d.installed_sites, h.domain, h.name, d.unique_id
  FROM d JOIN inventory_history h ON h.resource_id = d.resource_id
  WHERE d.name IS NOT NULL AND h.name IS NOT NULL AND lower(rtrim(d.name)) <> lower(rtrim(h.name))),
ts AS (SELECT DISTINCT resource_id, domain, name, unnest(installed_sites) AS site, previous_domain,
              previous_name, unique_id FROM t),
c AS (SELECT cm.collection_id, count(*) AS n FROM cm JOIN ts ON ts.resource_id = cm.resource_id GROUP BY 1)
SELECT req.collection_id, CAST(coalesce(c.n, 0) AS BIGINT) AS conflicts
FROM """ + _REQ + " LEFT JOIN c ON c.collection_id = req.collection_id"

STALE_CLIENTS_SQL = "WITH " + _CLIENT_MEMBERS + """,
disc AS (SELECT resource_id, max(a.agent_time) AS t
         FROM (SELECT resource_id, unnest(discoveries) AS a FROM devices) GROUP BY resource_id),
s AS (SELECT d.resource_id FROM devices d LEFT JOIN disc ON disc.resource_id = d.resource_id
      WHERE coalesce(disc.t, TIMESTAMPTZ '1980-01-01 00:00:00+00') < TIMESTAMPTZ '2024-01-16 12:20:00+00'
         OR coalesce(d.last_hw_scan, TIMESTAMPTZ '1980-01-01 00:00:00+00') < TIMESTAMPTZ '2024-01-16 12:20:00+00'
         OR coalesce(d.last_sw_scan, TIMESTAMPTZ '1980-01-01 00:00:00+00') < TIMESTAMPTZ '2024-01-16 12:20:00+00'),
c AS (SELECT cm.collection_id, count(*) AS n FROM cm JOIN s ON s.resource_id = cm.resource_id GROUP BY 1)
SELECT req.collection_id, CAST(coalesce(c.n, 0) AS BIGINT) AS stale
FROM """ + _REQ + " LEFT JOIN c ON c.collection_id = req.collection_id"

FATAL_ERRORS_SQL = "WITH " + _CLIENT_MEMBERS + """,
p AS (SELECT DISTINCT cm.collection_id, s.record_id, d.resource_id
      FROM status_messages s JOIN devices d ON lower(d.netbios_name) = lower(s.machine_name)
      JOIN cm ON cm.resource_id = d.resource_id
      WHERE s.message_id = 669),
c AS (SELECT collection_id, count(*) AS n FROM p GROUP BY 1)
SELECT req.collection_id, CAST(coalesce(c.n, 0) AS BIGINT) AS fatal_errors
FROM """ + _REQ + " LEFT JOIN c ON c.collection_id = req.collection_id"

CONNECTIVITY_SQL = """
SELECT TIMESTAMP '2024-01-30 00:20:00' AS cutoff,
  (SELECT CAST(count(DISTINCT resource_id) AS BIGINT) FROM devices
   WHERE update_scan.last_scan > TIMESTAMPTZ '2024-01-30 00:20:00+00'
     AND lower(update_scan.package_location) LIKE '%cmg%') AS cmg_updates_scan,
  (SELECT CAST(count(DISTINCT lower(presence.name)) AS BIGINT) FROM devices
   WHERE presence.online AND presence.on_internet AND lower(presence.access_point) LIKE '%cmg%') AS cmg_clients,
  (SELECT CAST(count(DISTINCT lower(presence.name)) AS BIGINT) FROM devices
   WHERE presence.online AND NOT presence.on_internet) AS mp_clients
"""

HEALTH_SCORECARD_SQL = """
WITH v AS (
  SELECT 'Recent installs' AS metric, * FROM (""" + RECENT_INSTALLS_SQL + """)
  UNION ALL SELECT 'Duplicate MACs', * FROM (""" + DUPLICATE_MACS_SQL + """)
  UNION ALL SELECT 'Identity conflicts', * FROM (""" + IDENTITY_CONFLICTS_SQL + """)
  UNION ALL SELECT 'Stale clients', * FROM (""" + STALE_CLIENTS_SQL + """)
  UNION ALL SELECT 'Fatal errors', * FROM (""" + FATAL_ERRORS_SQL + """))
SELECT metric,
  CAST(sum(CASE WHEN collection_id = 'KXA00012' THEN installs ELSE 0 END) AS BIGINT) AS servers,
  CAST(sum(CASE WHEN collection_id = 'KXA00013' THEN installs ELSE 0 END) AS BIGINT) AS workstations,
  CAST(sum(installs) AS BIGINT) AS total
FROM v GROUP BY metric
"""

COMPONENT_ERRORS_SQL = """
WITH reg AS (SELECT DISTINCT site_code, machine_name, unnest(components) AS component FROM site_systems)
SELECT reg.site_code, reg.machine_name, reg.component, s.message_id,
       CAST(count(DISTINCT s.record_id) AS BIGINT) AS count
FROM status_messages s JOIN reg
  ON lower(reg.site_code) = lower(s.site_code) AND lower(reg.machine_name) = lower(s.machine_name)
 AND lower(reg.component) = lower(s.component)
WHERE s.severity = -1073741824 AND s.time > TIMESTAMPTZ '2024-01-29 12:20:00+00'
GROUP BY 1, 2, 3, 4
"""

SHARED_MACS_SQL = """
WITH e AS (SELECT resource_id, lower(mac) AS mac
           FROM (SELECT resource_id, unnest(mac_addresses) AS mac FROM devices) WHERE mac IS NOT NULL)
SELECT mac, CAST(count(*) AS BIGINT) AS entries, CAST(count(DISTINCT resource_id) AS BIGINT) AS devices
FROM e GROUP BY mac HAVING count(*) > 1
"""

STALE_CLIENT_DETAILS_SQL = "WITH " + _CLIENT_MEMBERS + """,
disc AS (SELECT resource_id, max(a.agent_time) AS t
         FROM (SELECT resource_id, unnest(discoveries) AS a FROM devices) GROUP BY resource_id)
SELECT cm.collection_id, d.resource_id, d.netbios_name AS name, timezone('UTC', disc.t) AS newest_discovery,
       timezone('UTC', d.last_hw_scan) AS last_hw_scan, timezone('UTC', d.last_sw_scan) AS last_sw_scan
FROM cm JOIN devices d ON d.resource_id = cm.resource_id
LEFT JOIN disc ON disc.resource_id = d.resource_id
WHERE coalesce(disc.t, TIMESTAMPTZ '1980-01-01 00:00:00+00') < TIMESTAMPTZ '2024-01-16 12:20:00+00'
   OR coalesce(d.last_hw_scan, TIMESTAMPTZ '1980-01-01 00:00:00+00') < TIMESTAMPTZ '2024-01-16 12:20:00+00'
   OR coalesce(d.last_sw_scan, TIMESTAMPTZ '1980-01-01 00:00:00+00') < TIMESTAMPTZ '2024-01-16 12:20:00+00'
"""

FAILED_PUSH_DEVICES_SQL = """
SELECT m.collection_id, d.push_attempt.last_error_code AS error_code, d.resource_id, d.netbios_name AS name,
       d.push_attempt.attempts AS attempts
FROM (SELECT DISTINCT collection_id, resource_id FROM collection_members
      WHERE collection_id IN ('KXA00012', 'KXA00013')) m
JOIN devices d ON d.resource_id = m.resource_id
WHERE d.push_attempt IS NOT NULL
"""

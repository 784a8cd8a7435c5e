"""DuckDB statements that restate the trend and failure reports over the same tables."""

from fleetscope.plans.inventory_sql import CLASSIFY_OS_SQL

COMPLIANCE_TREND_SQL = """
WITH h AS (SELECT DISTINCT * FROM snapshot_history),
runs AS (SELECT filter, snapshot_minute, count(DISTINCT resource_id) AS total FROM h GROUP BY ALL),
counts AS (
  SELECT r.filter, r.snapshot_minute, v.compliance, count(DISTINCT h.resource_id) AS devices,
         count(h.name) AS "rows", any_value(r.total) AS total
  FROM runs r CROSS JOIN (VALUES ('Compliant'), ('In Progress'), ('Failed'), ('State Unknown'), ('Unknown')) v(compliance)
  LEFT JOIN h ON h.filter = r.filter AND h.snapshot_minute = r.snapshot_minute AND h.compliance = v.compliance
  GROUP BY 1, 2, 3)
SELECT *, devices / total AS share,
       devices - lag(devices) OVER (PARTITION BY filter, compliance ORDER BY snapshot_minute) AS change
FROM counts
"""

UNPATCHED_STREAKS_SQL = """
WITH runs AS (SELECT DISTINCT filter, snapshot_minute FROM snapshot_history),
latest AS (SELECT filter, max(snapshot_minute) AS latest FROM runs GROUP BY 1),
bad AS (SELECT DISTINCT filter, snapshot_minute, resource_id FROM snapshot_history WHERE compliance <> 'Compliant'),
now_bad AS (SELECT filter, resource_id, latest FROM bad JOIN latest USING (filter) WHERE snapshot_minute = latest),
good AS (  -- the newest run in which such a device was not unpatched
  SELECT n.filter, n.resource_id, max(r.snapshot_minute) AS ended
  FROM now_bad n JOIN runs r USING (filter) ANTI JOIN bad b
    ON b.filter = n.filter AND b.resource_id = n.resource_id AND b.snapshot_minute = r.snapshot_minute
  GROUP BY 1, 2)
SELECT n.filter, n.resource_id, any_value(d.netbios_name) AS name, min(r.snapshot_minute) AS since, count(*) AS runs,
       CAST(floor(epoch(any_value(n.latest) - min(r.snapshot_minute)) / 86400) AS BIGINT) AS days
FROM now_bad n JOIN runs r USING (filter) LEFT JOIN good g ON g.filter = n.filter AND g.resource_id = n.resource_id
LEFT JOIN devices d ON d.resource_id = n.resource_id
WHERE g.ended IS NULL OR r.snapshot_minute > g.ended
GROUP BY 1, 2
"""

COMPONENT_INCIDENTS_SQL = """
WITH reg AS (SELECT DISTINCT site_code, machine_name, unnest(components) AS component FROM site_systems),
errors AS (
  SELECT DISTINCT r.site_code, r.machine_name, r.component, m.record_id, m.time, m.message_id
  FROM status_messages m JOIN reg r ON lower(m.site_code) = lower(r.site_code)
    AND lower(m.machine_name) = lower(r.machine_name) AND lower(m.component) = lower(r.component)
  WHERE m.severity = -1073741824),
marked AS (
  SELECT *, time - lag(time) OVER w <= INTERVAL 30 MINUTE AS goes_on FROM errors
  WINDOW w AS (PARTITION BY site_code, machine_name, component ORDER BY time, record_id)),
numbered AS (
  SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER
    (PARTITION BY site_code, machine_name, component ORDER BY time, record_id) AS incident FROM marked)
SELECT site_code, machine_name, component, min(time) AS start_time, max(time) AS end_time, count(*) AS errors,
       count(DISTINCT message_id) AS message_ids
FROM numbered GROUP BY site_code, machine_name, component, incident
"""

_NEEDED = """needed AS (
  SELECT u.ci_id, u.resource_id, EXISTS (
    SELECT 1 FROM state_names n WHERE n.topic_type = u.state_type AND n.state_id = u.state_id AND lower(n.state_name)
      IN ('failed to download update', 'failed to install update', 'general failure')) AS fails
  FROM update_states u WHERE u.status = 2)"""

UPDATE_INSTALL_FAILURES_SQL = f"""
WITH {_NEEDED},
counts AS (SELECT ci_id, count(DISTINCT resource_id) AS required,
                  count(DISTINCT resource_id) FILTER (fails) AS failed FROM needed GROUP BY 1)
SELECT k.ci_id, c.article_id, c.title,
       CASE c.severity WHEN 10 THEN 'Critical' WHEN 8 THEN 'Important' WHEN 6 THEN 'Moderate' WHEN 2 THEN 'Low'
         ELSE '(Unknown)' END AS severity, required, failed, failed / required AS failed_share
FROM counts k LEFT JOIN update_catalog c USING (ci_id) WHERE failed > 0
"""

FAILURE_PATTERNS_SQL = f"""
WITH {_NEEDED},
by_device AS (SELECT ci_id, resource_id, bool_or(fails) AS fails FROM needed GROUP BY 1, 2),
facts AS (SELECT b.ci_id, b.fails, o.os, o.release, d.client_version, d.site_code, d.domain
          FROM by_device b JOIN devices d USING (resource_id) JOIN ({CLASSIFY_OS_SQL}) o USING (resource_id)),
traits AS (
  SELECT ci_id, fails, 'os' AS trait, os AS value FROM facts UNION ALL SELECT ci_id, fails, 'release', release FROM facts
  UNION ALL SELECT ci_id, fails, 'client_version', client_version FROM facts
  UNION ALL SELECT ci_id, fails, 'site_code', site_code FROM facts UNION ALL SELECT ci_id, fails, 'domain', domain FROM facts),
average AS (SELECT ci_id, count(*) FILTER (fails) / count(*) AS average FROM facts GROUP BY 1)
SELECT ci_id, trait, value, count(*) AS required, count(*) FILTER (fails) AS failed,
       count(*) FILTER (fails) / count(*) AS failed_share, count(*) FILTER (fails) / count(*) / any_value(average) AS lift
FROM traits JOIN average USING (ci_id) GROUP BY 1, 2, 3 HAVING count(*) FILTER (fails) > 0
"""

DEPLOYMENT_ERROR_CODES_SQL = """
WITH d AS (SELECT unnest(deployments) AS d FROM device_collections),
top AS (SELECT d.assignment_id AS assignment_id, max(d.policy_model_id) AS policy_model_id FROM d GROUP BY 1),
apps AS (SELECT DISTINCT d.application_name AS application_name, top.* FROM d JOIN top
         ON d.assignment_id = top.assignment_id AND d.policy_model_id = top.policy_model_id)
SELECT a.application_name, a.assignment_id, CAST(s.error_code AS BIGINT) AS error_code,
       coalesce(max(m.message), CAST(s.error_code AS VARCHAR)) AS message, count(DISTINCT lower(s.machine_name)) AS machines
FROM deployment_states s JOIN apps a USING (assignment_id, policy_model_id)
LEFT JOIN error_messages m ON m.error_code = s.error_code AND m.language = 'en-US'
WHERE s.feed = 'error' AND s.status_type = 5 AND s.app_status_type = 5 AND s.error_code IS NOT NULL
GROUP BY a.application_name, a.assignment_id, s.error_code
"""

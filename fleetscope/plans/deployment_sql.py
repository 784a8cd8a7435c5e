"""Reference SQL (DuckDB dialect) for the deployment, window and agent-settings jobs."""

DEPLOYMENT_CATALOG_SQL = """
WITH e AS (SELECT DISTINCT d.application_name AS application_name, collection_id, name AS collection_name,
                  d.assignment_id AS assignment_id, d.policy_model_id AS policy_model_id
           FROM (SELECT collection_id, name, unnest(deployments) AS d FROM device_collections))
SELECT * FROM e
WHERE policy_model_id = (SELECT max(policy_model_id) FROM e e2 WHERE e2.assignment_id = e.assignment_id)
"""

_DETAILS_CTE = """
cat AS (""" + DEPLOYMENT_CATALOG_SQL + """),
s AS (SELECT ds.* FROM deployment_states ds
      JOIN (SELECT DISTINCT assignment_id, policy_model_id FROM cat) p
        ON p.assignment_id = ds.assignment_id AND p.policy_model_id = ds.policy_model_id),
u AS (SELECT assignment_id, resource_id, machine_name, description_id, status_type,
             CAST(NULL AS BIGINT) AS error_code, enforcement_state, changes_persisted
      FROM s WHERE feed IN ('asset', 'unmet') AND status_type = app_status_type AND status_type <> 5
      UNION ALL
      SELECT assignment_id, resource_id, machine_name, 0, 4, NULL, 4000, changes_persisted
      FROM s WHERE feed = 'unknown'
      UNION ALL
      SELECT assignment_id, resource_id, machine_name, description_id, status_type, error_code,
             enforcement_state, changes_persisted
      FROM s WHERE feed = 'error' AND status_type = app_status_type AND status_type = 5
        AND error_code IS NOT NULL),
det AS (SELECT DISTINCT u.assignment_id, u.machine_name, u.description_id, u.status_type, u.error_code,
               u.enforcement_state, u.changes_persisted,
               d.health.client_state_description AS client_state_description,
               CASE u.status_type WHEN 1 THEN 'Compliant' WHEN 2 THEN 'In_Progress'
                    WHEN 3 THEN 'Requirements_Not_Met' WHEN 4 THEN 'Unknown' WHEN 5 THEN 'Error' END AS status
        FROM u LEFT JOIN devices d ON d.resource_id = u.resource_id),
one AS (SELECT * EXCLUDE (assignment_id) FROM det WHERE assignment_id = 16785000)"""

DEPLOYMENT_DETAILS_SQL = "WITH " + _DETAILS_CTE + " SELECT * FROM one"

DEPLOYMENT_STATUS_SHARE_SQL = "WITH " + _DETAILS_CTE + """,
c AS (SELECT status, count(DISTINCT lower(machine_name)) AS machines FROM one GROUP BY status)
SELECT status, CAST(machines AS BIGINT) AS machines, machines / sum(machines) OVER () AS share FROM c
"""

DEPLOYMENT_ROLLUP_SQL = "WITH " + _DETAILS_CTE + """
SELECT 'detail' AS level, status, enforcement_state,
       CAST(count(DISTINCT lower(machine_name)) AS BIGINT) AS machines
FROM one GROUP BY status, enforcement_state
UNION ALL
SELECT 'status', status, NULL, count(DISTINCT lower(machine_name)) FROM one GROUP BY status
UNION ALL
SELECT 'total', NULL, NULL, count(DISTINCT lower(machine_name)) FROM one HAVING count(*) > 0
"""

LABEL_CODES_SQL = """
SELECT ds.enforcement_state, coalesce(sn.state_name, CAST(ds.enforcement_state AS VARCHAR)) AS text
FROM (SELECT DISTINCT enforcement_state FROM deployment_states WHERE enforcement_state IS NOT NULL) ds
LEFT JOIN (SELECT DISTINCT state_id, state_name FROM state_names WHERE topic_type = 1702) sn
  ON sn.state_id = ds.enforcement_state
"""

DEPLOYMENT_REPORT_ALL_SQL = "WITH " + _DETAILS_CTE + """
SELECT det.*, coalesce(sn.state_name, CAST(det.enforcement_state AS VARCHAR)) AS enforcement_text
FROM det LEFT JOIN (SELECT DISTINCT state_id, state_name FROM state_names WHERE topic_type = 1702) sn
  ON sn.state_id = det.enforcement_state
"""

_WINDOWS = """
win AS (SELECT collection_id, collection_name, w.window_id AS window_id, w.name AS name,
               w.description AS description, timezone('UTC', w.start_time) AS start_time,
               timezone('UTC', w.start_time + to_minutes(w.duration_minutes)) AS end_time,
               w.enabled AS enabled, w.window_type AS window_type
        FROM (SELECT collection_id, name AS collection_name, unnest(service_windows) AS w
              FROM device_collections)),
pol AS (SELECT collection_id, coalesce(window_policy.offset_days, 3) AS d,
               coalesce(window_policy.offset_weeks, 1) AS w
        FROM device_collections WHERE window_policy IS NOT NULL),
mon AS (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)),
firsts AS (SELECT pol.*, mon.month, make_date(2024, mon.month, 1) AS first FROM pol, mon),
plan AS (SELECT collection_id, month, 'MW.' || strftime(first, '%B') || '.Week' || CAST(w AS VARCHAR) AS name,
                CAST(first + CAST((9 - dayofweek(first)) % 7 AS INTEGER) + 7 + d + 7 * w AS TIMESTAMP)
                  + INTERVAL 30 MINUTE AS start_time
         FROM firsts),
planned AS (SELECT collection_id, month, name, start_time,
                   start_time + INTERVAL 330 MINUTE AS end_time FROM plan)"""

UPCOMING_WINDOWS_SQL = "WITH " + _WINDOWS + """
SELECT collection_name, name, description, start_time, end_time FROM win
WHERE enabled AND start_time > TIMESTAMP '2024-01-30 12:20:00' AND start_time < TIMESTAMP '2024-02-13 12:20:00'
"""

PLAN_WINDOWS_SQL = "WITH " + _WINDOWS + " SELECT * FROM planned"

REPLACE_WINDOWS_SQL = "WITH " + _WINDOWS + """
SELECT collection_id, window_id, name, start_time, end_time,
       CASE WHEN collection_id IN (SELECT collection_id FROM planned) THEN 'removed' ELSE 'kept' END AS change
FROM win
UNION ALL
SELECT collection_id, NULL, name, start_time, end_time, 'added' FROM planned
"""

MAINTENANCE_WINDOW_ROLLOUT_SQL = "WITH " + _WINDOWS + """
SELECT collection_id, window_id, name, description, start_time, end_time, enabled, window_type FROM win
WHERE collection_id NOT IN (SELECT collection_id FROM planned)
UNION ALL
SELECT collection_id, NULL, name, NULL, start_time, end_time, true, 1 FROM planned
"""

_AGENT_FILES = """
f AS (SELECT resource_id, netbios_name AS host, a.path AS source, a.text AS text
      FROM (SELECT resource_id, netbios_name, unnest(agent_files) AS a FROM devices)),
k AS (SELECT *, list_transform(string_split(text, chr(10)),
                  lambda x: regexp_replace(regexp_replace(x, chr(13) || '$', ''), '^[ \\t]+|[ \\t]+$', '', 'g'))
                AS lines
      FROM f WHERE lower(regexp_extract(source, '([^\\\\]*)$', 1)) IN ('dsm.opt', 'dsm_m.opt', 'dsm_y.opt')),
rec AS (SELECT host, resource_id, source,
               string_split_regex(list_filter(lines, lambda x: lower(x) LIKE '%tcpport%')[-1], '[ \\t]+')[-1]
                 AS tcp_port,
               string_split_regex(list_filter(lines, lambda x: lower(x) LIKE '%tcpserveraddr%')[-1], '[ \\t]+')[-1]
                 AS server_address,
               TIMESTAMP '2024-01-30 12:20:00' AS date
        FROM k),
fresh AS (SELECT d.resource_id, d.netbios_name AS host, n.newest,
                 coalesce(n.newest IS NOT NULL
                          AND TIMESTAMP '2024-01-30 12:20:00' - n.newest < INTERVAL 48 HOUR, false) AS fresh
          FROM devices d
          LEFT JOIN (SELECT resource_id, max(date) AS newest FROM rec GROUP BY 1) n
            ON n.resource_id = d.resource_id)"""

EXTRACT_AGENT_SETTINGS_SQL = "WITH " + _AGENT_FILES + " SELECT * FROM rec"

AGENT_SETTINGS_FRESH_SQL = "WITH " + _AGENT_FILES + " SELECT * FROM fresh"

AGENT_SETTINGS_REFRESH_SQL = "WITH " + _AGENT_FILES + """
SELECT fr.resource_id, fr.host,
       CAST((SELECT count(*) FROM rec WHERE rec.resource_id = fr.resource_id) AS BIGINT) AS records, fr.fresh
FROM fresh fr
"""

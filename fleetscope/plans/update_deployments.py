"""Jobs over a fleet folder about update groups deployed to collections, with the DuckDB statements that restate them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import update_deployments as ud
from fleetscope.plans import site


def window_coverage(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Devices that cannot patch in time, as their next window starts after their next deadline."""
    return ud.window_coverage(site.open_fleet(spark, fleet_dir), site.AS_OF)


def update_deployment_states(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Devices and updates in each state, for every deployment of an update group."""
    return ud.update_deployment_states(site.open_fleet(spark, fleet_dir))


def deadline_results(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Devices patched on time, late or not yet, for every deployment whose deadline has passed."""
    return ud.deadline_results(site.open_fleet(spark, fleet_dir), site.AS_OF)


_MEMBER_UPDATES = """(SELECT DISTINCT ci_id AS group_ci_id, r.to_ci_id AS ci_id
  FROM (SELECT ci_id, unnest(relations) AS r FROM update_catalog) WHERE r.relation_type = 1)"""

WINDOW_COVERAGE_SQL = f"""
WITH m AS (SELECT DISTINCT collection_id, resource_id FROM collection_members),
windows AS (SELECT collection_id, unnest(service_windows) AS w FROM device_collections),
free AS (SELECT m.resource_id, min(w.start_time) FILTER (w.start_time > TIMESTAMPTZ '2024-01-30 12:20:00+00') AS next_window
         FROM m JOIN windows USING (collection_id) WHERE w.enabled GROUP BY 1),
due AS (SELECT m.resource_id, min(d.deadline) AS next_deadline
        FROM update_deployments d JOIN m USING (collection_id) JOIN {_MEMBER_UPDATES} u USING (group_ci_id)
        JOIN update_states s ON s.resource_id = m.resource_id AND s.ci_id = u.ci_id AND s.status = 2
        WHERE d.enabled AND d.deadline > TIMESTAMPTZ '2024-01-30 12:20:00+00' GROUP BY 1)
SELECT m.collection_id, c.name AS collection_name, m.resource_id, v.name, next_deadline, next_window
FROM m JOIN due USING (resource_id) JOIN free USING (resource_id)
LEFT JOIN device_collections c ON c.collection_id = m.collection_id
LEFT JOIN devices v ON v.resource_id = m.resource_id
WHERE next_window IS NULL OR next_window > next_deadline
"""

UPDATE_DEPLOYMENT_STATES_SQL = f"""
WITH m AS (SELECT DISTINCT collection_id, resource_id FROM collection_members),
t AS (SELECT d.*, m.resource_id FROM update_deployments d JOIN m USING (collection_id)),
s AS (SELECT DISTINCT t.deployment_id, t.resource_id, u.ci_id, s.state_type, s.state_id
      FROM t JOIN {_MEMBER_UPDATES} u USING (group_ci_id)
      JOIN update_states s ON s.resource_id = t.resource_id AND s.ci_id = u.ci_id),
counts AS (
  SELECT deployment_id, state_type, state_id, count(DISTINCT resource_id) AS devices, count(*) AS device_updates
  FROM s GROUP BY ALL
  UNION ALL
  SELECT deployment_id, NULL, NULL, count(*), 0 FROM t ANTI JOIN s USING (deployment_id, resource_id) GROUP BY 1)
SELECT deployment_id, d.group_ci_id, d.collection_id, c.state_type, c.state_id, n.state_name, devices, device_updates
FROM counts c JOIN update_deployments d USING (deployment_id)
LEFT JOIN (SELECT DISTINCT * FROM state_names) n ON n.topic_type = c.state_type AND n.state_id = c.state_id
"""

DEADLINE_RESULTS_SQL = f"""
WITH d AS (SELECT * FROM update_deployments WHERE enabled AND deadline <= TIMESTAMPTZ '2024-01-30 12:20:00+00'),
t AS (SELECT DISTINCT d.deployment_id, d.group_ci_id, d.deadline, m.resource_id FROM d JOIN collection_members m USING (collection_id)),
by_update AS (
  SELECT t.deployment_id, t.resource_id, t.deadline, bool_or(s.status IS NOT DISTINCT FROM 2) AS open,
         bool_or(coalesce(s.status, 0) = 0) AS unknown, min(s.last_status_time) FILTER (s.status = 3) AS installed
  FROM t JOIN {_MEMBER_UPDATES} u USING (group_ci_id) JOIN update_states s ON s.resource_id = t.resource_id AND s.ci_id = u.ci_id
  GROUP BY t.deployment_id, t.resource_id, t.deadline, u.ci_id),
by_device AS (
  SELECT deployment_id, resource_id, CASE WHEN bool_or(open) THEN 'open' WHEN bool_or(unknown) THEN 'unknown'
    WHEN bool_or(installed > deadline) THEN 'late' ELSE 'on_time' END AS result
  FROM by_update GROUP BY 1, 2)
SELECT d.deployment_id, d.group_ci_id, d.collection_id, d.deadline, count(t.resource_id) AS devices,
       count(*) FILTER (result = 'on_time') AS on_time, count(*) FILTER (result = 'late') AS late,
       count(*) FILTER (result = 'open') AS open, count(*) FILTER (t.resource_id IS NOT NULL AND coalesce(result, 'unknown') = 'unknown') AS unknown,
       CASE WHEN count(t.resource_id) > 0 THEN count(*) FILTER (result = 'on_time') / count(t.resource_id) END AS on_time_share
FROM d LEFT JOIN t USING (deployment_id) LEFT JOIN by_device b ON b.deployment_id = t.deployment_id AND b.resource_id = t.resource_id
GROUP BY ALL
"""

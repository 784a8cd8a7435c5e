"""Jobs over a fleet folder about device names and their owners, with the DuckDB statements that restate them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import registrations
from fleetscope.plans import site


def message_owners(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Status messages per device that held the sender's name at the time."""
    return registrations.message_owners(site.open_fleet(spark, fleet_dir))


def name_changes(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """What became of device names that were given up or are disputed."""
    return registrations.name_changes(site.open_fleet(spark, fleet_dir))


_REGISTRATIONS = """r AS (SELECT lower(rtrim(name, ' ')) AS name, resource_id, registered_time, entry_id, is_current
  FROM site_registry WHERE name IS NOT NULL AND resource_id IS NOT NULL)"""

MESSAGE_OWNERS_SQL = f"""
WITH {_REGISTRATIONS},
held AS (SELECT name, registered_time, arg_max(resource_id, entry_id) AS resource_id FROM r GROUP BY 1, 2),
m AS (SELECT DISTINCT record_id, lower(rtrim(machine_name, ' ')) AS name, time, severity, message_id FROM status_messages)
SELECT h.resource_id, count(*) AS messages, count(*) FILTER (m.severity = -1073741824) AS errors,
       count(*) FILTER (m.message_id = 669) AS fatal_errors, max(m.time) AS last_time
FROM m ASOF LEFT JOIN held h ON m.name = h.name AND m.time >= h.registered_time
GROUP BY 1
"""

NAME_CHANGES_SQL = f"""
WITH {_REGISTRATIONS},
held AS (SELECT name, resource_id, bool_or(is_current IS TRUE) AS bears, max(registered_time) AS last_registered
         FROM r GROUP BY 1, 2),
seen AS (SELECT *, (SELECT count(*) FROM held o WHERE o.name = h.name AND o.bears AND o.resource_id <> h.resource_id) AS bearers,
                EXISTS (SELECT 1 FROM held o WHERE o.resource_id = h.resource_id AND o.bears) AS is_named FROM held h)
SELECT name, resource_id, CASE WHEN bears THEN 'shared' WHEN is_named THEN 'renamed' ELSE 'retired' END AS change,
       bearers, last_registered
FROM seen WHERE NOT bears OR bearers > 0
"""

"""Jobs over a fleet folder about viewers and their grants, with the DuckDB statements that restate them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import inventory, scope, viewers
from fleetscope.plans import inventory_sql, site


def apply_access_scope(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Operating systems of the devices that the site's standing viewer may see."""
    fleet = site.open_fleet(spark, fleet_dir)
    return scope.apply_access_scope(inventory.classify_os(fleet), fleet, viewers.registered_grants(fleet),
                                    site.VIEWER_TOKENS, viewers.collection_limits(fleet))


def viewer_patch_report(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Devices that still require updates, for every viewer and every collection their grants cover."""
    return viewers.viewer_patch_report(site.open_fleet(spark, fleet_dir))


_COVERED = """
WITH RECURSIVE limits AS (
  SELECT collection_id, limiting_id FROM site_registry UNION SELECT collection_id, limit_to_collection_id FROM device_collections),
grants AS (SELECT token, admin_id, collection_id FROM site_registry WHERE token IS NOT NULL AND admin_id IS NOT NULL),
covered AS (
  SELECT DISTINCT a.token, b.collection_id FROM grants a JOIN grants b USING (admin_id) WHERE b.collection_id IS NOT NULL
  UNION
  SELECT c.token, l.collection_id FROM covered c JOIN limits l ON l.limiting_id = c.collection_id WHERE l.collection_id IS NOT NULL)
"""

APPLY_ACCESS_SCOPE_SQL = f"""{_COVERED}
SELECT o.* FROM ({inventory_sql.CLASSIFY_OS_SQL}) o WHERE o.resource_id IN (
  SELECT resource_id FROM collection_members JOIN covered USING (collection_id) WHERE token IN ('{"', '".join(site.VIEWER_TOKENS)}'))
"""

VIEWER_PATCH_REPORT_SQL = f"""{_COVERED},
m AS (SELECT DISTINCT c.token, c.collection_id, m.resource_id,
             m.resource_id IN (SELECT resource_id FROM update_states WHERE status = 2) AS unpatched
      FROM covered c LEFT JOIN collection_members m USING (collection_id))
SELECT m.token, m.collection_id, d.name AS collection_name, count(resource_id) AS devices, count(*) FILTER (unpatched) AS unpatched
FROM m LEFT JOIN device_collections d USING (collection_id) GROUP BY ALL
UNION ALL
SELECT g.token, NULL, NULL, count(DISTINCT resource_id), count(DISTINCT resource_id) FILTER (unpatched)
FROM (SELECT DISTINCT token FROM grants) g LEFT JOIN m USING (token) GROUP BY 1
"""

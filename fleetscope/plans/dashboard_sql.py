"""Reference SQL (DuckDB dialect) for the health matrix, the fleet load report and the dashboard."""

from pyspark.sql import types as T

from fleetscope.plans import health_sql, inventory_sql, patch_sql
from fleetscope.sources.schemas import NOT_NULL, SCHEMAS

_TWO = "IN ('KXA00012', 'KXA00013')"
_ALL = "IN (SELECT collection_id FROM device_collections)"
_REQ_TWO = "(VALUES ('KXA00012'), ('KXA00013')) req(collection_id)"
_REQ_ALL = "(SELECT collection_id FROM device_collections) req"


def _every_collection(sql: str) -> str:
    return sql.replace(_TWO, _ALL).replace(_REQ_TWO, _REQ_ALL)


COLLECTION_HEALTH_MATRIX_SQL = f"""
SELECT c.collection_id, c.name, ri.installs AS recent_installs, dm.duplicate_mac_entries,
       ic.conflicts AS identity_conflicts, st.stale AS stale_clients, fe.fatal_errors
FROM device_collections c
JOIN ({_every_collection(health_sql.RECENT_INSTALLS_SQL)}) ri ON ri.collection_id = c.collection_id
JOIN ({_every_collection(health_sql.DUPLICATE_MACS_SQL)}) dm ON dm.collection_id = c.collection_id
JOIN ({_every_collection(health_sql.IDENTITY_CONFLICTS_SQL)}) ic ON ic.collection_id = c.collection_id
JOIN ({_every_collection(health_sql.STALE_CLIENTS_SQL)}) st ON st.collection_id = c.collection_id
JOIN ({_every_collection(health_sql.FATAL_ERRORS_SQL)}) fe ON fe.collection_id = c.collection_id
"""


def _duck_type(t: T.DataType) -> str:
    if isinstance(t, T.StructType):
        return "struct(" + ", ".join(f"{f.name.lower()} {_duck_type(f.dataType)}" for f in t.fields) + ")"
    if isinstance(t, T.ArrayType):
        return _duck_type(t.elementType) + "[]"
    return {T.LongType: "bigint", T.IntegerType: "integer", T.StringType: "varchar",
            T.BooleanType: "boolean", T.TimestampType: "timestamp with time zone"}[type(t)]


def _table_report(name: str) -> str:
    expected = " UNION ALL ".join(f"SELECT '{f.name.lower()}' AS c, '{_duck_type(f.dataType)}' AS t"
                                  for f in SCHEMAS[name].fields)
    nulls = " AND ".join(f"count(*) FILTER (WHERE {c} IS NULL) = 0" for c in NOT_NULL[name]) or "true"
    return f"""
SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       ({nulls}) AND (SELECT count(*) FROM ({expected}) e
                     LEFT JOIN information_schema.columns i
                       ON i.table_name = '{name}' AND lower(i.column_name) = e.c
                      AND lower(replace(i.data_type, '"', '')) = e.t
                     WHERE i.column_name IS NULL) = 0 AS conforms
FROM {name}"""


LOAD_FLEET_SQL = " UNION ALL ".join(_table_report(n) for n in SCHEMAS)

_GROUP_STATUS_FOR_DASHBOARD = (patch_sql.UPDATE_GROUP_STATUS_SQL
                               .replace("(VALUES ('KXA00020'), ('KXA00024'))", "(VALUES ('KXA00012'))")
                               .replace("(VALUES ('KXA00023'), ('KXA00025'))", "(VALUES ('KXA00013'))"))

_DASHBOARD_COUNTS_SQL = f"""
SELECT 'push_errors' AS dataset, collection_id, CAST(error_code AS VARCHAR) AS category,
       CAST(devices AS BIGINT) AS value
FROM ({health_sql.PUSH_ERRORS_SQL})
UNION ALL SELECT 'scorecard', collection_id, 'Recent installs', installs FROM ({health_sql.RECENT_INSTALLS_SQL})
UNION ALL SELECT 'scorecard', collection_id, 'Duplicate MACs', duplicate_mac_entries
          FROM ({health_sql.DUPLICATE_MACS_SQL})
UNION ALL SELECT 'scorecard', collection_id, 'Identity conflicts', conflicts FROM ({health_sql.IDENTITY_CONFLICTS_SQL})
UNION ALL SELECT 'scorecard', collection_id, 'Stale clients', stale FROM ({health_sql.STALE_CLIENTS_SQL})
UNION ALL SELECT 'scorecard', collection_id, 'Fatal errors', fatal_errors FROM ({health_sql.FATAL_ERRORS_SQL})
UNION ALL SELECT 'failed_checks', collection_id, check_guid, results
          FROM ({health_sql.FAILED_HEALTH_CHECK_COUNTS_SQL})
UNION ALL SELECT 'client_versions', collection_id, client_version, CAST(sum(devices) AS BIGINT)
          FROM ({inventory_sql.CLIENT_VERSIONS_SQL}) GROUP BY collection_id, client_version
UNION ALL SELECT 'component_errors', NULL, component, CAST(sum("count") AS BIGINT)
          FROM ({health_sql.COMPONENT_ERRORS_SQL}) GROUP BY component
UNION ALL SELECT 'distribution_status', NULL, status, dp_rows FROM ({inventory_sql.DISTRIBUTION_BY_STATUS_SQL})
UNION ALL SELECT 'packages_not_installed', NULL, status, not_installed
          FROM ({inventory_sql.DISTRIBUTION_BY_STATUS_SQL})
UNION ALL SELECT 'packages_in_error', NULL, status, error FROM ({inventory_sql.DISTRIBUTION_BY_STATUS_SQL})
UNION ALL SELECT 'update_group_status', collection_id, s.state, s.n
          FROM (SELECT collection_id, unnest([{{'state': 'total', 'n': total}}, {{'state': 'unknown', 'n': unknown}},
                                              {{'state': 'compliant', 'n': compliant}},
                                              {{'state': 'not_compliant', 'n': not_compliant}}]) AS s
                FROM ({_GROUP_STATUS_FOR_DASHBOARD}))
"""

FLEET_DASHBOARD_SQL = f"""
SELECT c.*, g.compliant_share AS share, NULL AS name, NULL AS resource_id, NULL AS eval_time, NULL AS result_code,
       NULL AS result_type, NULL AS result_detail
FROM ({_DASHBOARD_COUNTS_SQL}) c
LEFT JOIN ({_GROUP_STATUS_FOR_DASHBOARD}) g
  ON c.dataset = 'update_group_status' AND c.category = 'compliant' AND g.collection_id = c.collection_id
UNION ALL SELECT 'failed_check_results', collection_id, check_guid, NULL, NULL, name, resource_id, eval_time,
                 result_code, result_type, result_detail
FROM ({health_sql.FAILED_HEALTH_CHECKS_SQL})
"""

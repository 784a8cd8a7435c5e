"""Declared schemas of the twelve fleet tables and the columns promised filled.

The site database hands these tables out as Parquet.  Every job reads them
with the schemas below, so a changed export fails on load rather than as a
wrong count later.  Side views of a device (computer system, operating
system, presence, health, ...) arrive as struct columns of ``devices``; a NULL
struct means the device has no row in that view.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_B = T.BooleanType()
_TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def _array(element: T.DataType) -> T.ArrayType:
    return T.ArrayType(element, True)


DEVICES = _struct(
    ("resource_id", _L), ("resource_type", _I), ("name", _S), ("netbios_name", _S),
    ("domain", _S), ("full_domain", _S), ("distinguished_name", _S), ("unique_id", _S),
    ("is_client", _B), ("client_version", _S), ("client_type", _I), ("os_name", _S),
    ("directory_os", _S), ("build", _S), ("vm_host", _S), ("site_code", _S),
    ("installed_sites", _array(_S)), ("mac_addresses", _array(_S)),
    ("computer_system", _struct(("domain", _S), ("roles", _S))),
    ("operating_system", _struct(("caption", _S), ("service_pack", _S))),
    ("hardware_system", _struct(("name", _S), ("domain", _S), ("unique_id", _S))),
    ("discoveries", _array(_struct(("agent_name", _S), ("agent_time", _TS)))),
    ("last_hw_scan", _TS), ("last_sw_scan", _TS),
    ("update_scan", _struct(("last_scan", _TS), ("package_location", _S))),
    ("presence", _struct(("name", _S), ("online", _B), ("on_internet", _B), ("access_point", _S))),
    ("signature_version", _S),
    ("push_attempt", _struct(("last_error_code", _I), ("attempts", _I))),
    ("client_deployment_end", _TS),
    ("health", _struct(("last_evaluation_healthy", _I), ("client_state", _I),
                       ("client_state_description", _S))),
    ("health_checks", _array(_struct(("check_guid", _S), ("eval_time", _TS), ("result_code", _I),
                                     ("result_type", _I), ("result_detail", _S)))),
    ("is_peer_source", _B),
    ("user_affinities", _array(_struct(("user_name", _S), ("active", _B),
                                       ("user_groups", _array(_S))))),
    ("agent_files", _array(_struct(("path", _S), ("text", _S)))),
)

COLLECTION_MEMBERS = _struct(
    ("collection_id", _S), ("resource_id", _L), ("name", _S), ("is_client", _B))

UPDATE_STATES = _struct(
    ("resource_id", _L), ("ci_id", _L), ("status", _I), ("state_type", _I), ("state_id", _I),
    ("last_status_time", _TS))

STATUS_MESSAGES = _struct(
    ("record_id", _L), ("site_code", _S), ("machine_name", _S), ("component", _S),
    ("message_id", _I), ("severity", _I), ("time", _TS), ("ins_strings", _array(_S)))

DOWNLOADS = _struct(
    ("download_id", _L), ("client_id", _L), ("start_time", _TS), ("end_time", _TS),
    ("bytes", _L), ("content_id", _S), ("source_type", _I), ("download_type", _I),
    ("host_name", _S), ("boundary_group_id", _L))

INVENTORY_HISTORY = _struct(
    ("resource_id", _L), ("revision_id", _I), ("name", _S), ("domain", _S),
    ("recorded_time", _TS))

DEPLOYMENT_STATES = _struct(
    ("resource_id", _L), ("machine_name", _S), ("feed", _S), ("assignment_id", _L),
    ("policy_model_id", _L), ("status_type", _I), ("app_status_type", _I),
    ("enforcement_state", _I), ("description_id", _I), ("error_code", _L),
    ("changes_persisted", _B), ("last_status_time", _TS))

SERVICE_WINDOW = _struct(
    ("window_id", _S), ("name", _S), ("description", _S), ("start_time", _TS),
    ("duration_minutes", _I), ("enabled", _B), ("window_type", _I))

DEVICE_COLLECTIONS = _struct(
    ("collection_id", _S), ("name", _S), ("collection_type", _I),
    ("limit_to_collection_id", _S),
    ("config", _struct(("collection_type", _S), ("label", _S), ("updates_last", _S),
                       ("updates_overall", _S), ("scep", _S))),
    ("window_policy", _struct(("offset_days", _I), ("offset_weeks", _I))),
    ("service_windows", _array(SERVICE_WINDOW)),
    ("deployments", _array(_struct(("assignment_id", _L), ("application_name", _S),
                                   ("policy_model_id", _L)))),
)

UPDATE_CATALOG = _struct(
    ("ci_id", _L), ("ci_type", _I), ("unique_id", _S), ("title", _S), ("description", _S),
    ("bulletin_id", _S), ("article_id", _S), ("severity", _I), ("date_created", _TS),
    ("date_revised", _TS), ("is_expired", _B),
    ("relations", _array(_struct(("to_ci_id", _L), ("relation_type", _I)))))

STATE_NAMES = _struct(("topic_type", _I), ("state_id", _L), ("state_name", _S))

SITE_SYSTEMS = _struct(
    ("server_path", _S), ("site_code", _S), ("machine_name", _S), ("resource_type", _S),
    ("roles", _array(_I)), ("components", _array(_S)),
    ("content", _array(_struct(("package_id", _S), ("package_type", _I), ("state", _I)))))

BOUNDARY_GROUPS = _struct(
    ("boundary_group_id", _L), ("name", _S), ("description", _S), ("site_systems", _array(_S)))

#: Declared schema of every fleet table, by table name.
SCHEMAS: dict[str, T.StructType] = {
    "devices": DEVICES,
    "collection_members": COLLECTION_MEMBERS,
    "update_states": UPDATE_STATES,
    "status_messages": STATUS_MESSAGES,
    "downloads": DOWNLOADS,
    "inventory_history": INVENTORY_HISTORY,
    "deployment_states": DEPLOYMENT_STATES,
    "device_collections": DEVICE_COLLECTIONS,
    "update_catalog": UPDATE_CATALOG,
    "state_names": STATE_NAMES,
    "site_systems": SITE_SYSTEMS,
    "boundary_groups": BOUNDARY_GROUPS,
}

#: Columns the export promises never to leave NULL, by table name.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "devices": ("resource_id", "resource_type", "name", "netbios_name", "is_peer_source"),
    "collection_members": ("collection_id", "resource_id", "name"),
    "update_states": ("resource_id", "ci_id", "state_type", "state_id", "last_status_time"),
    "status_messages": ("record_id", "site_code", "machine_name", "component", "message_id",
                        "severity", "time", "ins_strings"),
    "downloads": ("download_id", "client_id", "start_time", "content_id", "download_type",
                  "host_name", "boundary_group_id"),
    "inventory_history": ("resource_id", "revision_id", "recorded_time"),
    "deployment_states": ("resource_id", "machine_name", "feed", "assignment_id",
                          "policy_model_id", "changes_persisted", "last_status_time"),
    "device_collections": ("collection_id", "name", "collection_type", "service_windows",
                           "deployments"),
    "update_catalog": ("ci_id", "ci_type", "unique_id", "title", "date_created", "date_revised",
                       "is_expired"),
    "state_names": ("topic_type", "state_id", "state_name"),
    "site_systems": ("server_path", "site_code", "machine_name", "resource_type", "roles",
                     "components"),
    "boundary_groups": ("boundary_group_id", "name", "site_systems"),
}

#: Tables that only some reports need; a fleet can do without them.
REPORT_SCHEMAS: dict[str, T.StructType] = {
    "snapshot_history": _struct(
        ("resource_id", _L), ("name", _S), ("state_name", _S), ("compliance", _S), ("filter", _S),
        ("snapshot_minute", _TS), ("snapshot_time", _TS), ("host", _S)),
    "error_messages": _struct(("error_code", _L), ("language", _S), ("message", _S)),
    "update_deployments": _struct(
        ("deployment_id", _L), ("group_ci_id", _L), ("collection_id", _S), ("available_time", _TS), ("deadline", _TS),
        ("enabled", _B)),
    "site_registry": _struct(
        ("entry_id", _L), ("registered_time", _TS), ("resource_id", _L), ("name", _S), ("is_current", _B),
        ("token", _S), ("admin_id", _L), ("collection_id", _S), ("limiting_id", _S)),
}


def conforms(actual: T.DataType, declared: T.DataType) -> bool:
    """True when ``actual`` holds every declared field with the declared type.

    Field names compare ignoring case, nested structs and array elements are
    checked the same way, extra fields are allowed and nullability is ignored.
    """
    if isinstance(declared, T.StructType):
        if not isinstance(actual, T.StructType):
            return False
        by_name = {f.name.lower(): f.dataType for f in actual.fields}
        return all(f.name.lower() in by_name and conforms(by_name[f.name.lower()], f.dataType)
                   for f in declared.fields)
    if isinstance(declared, T.ArrayType):
        return isinstance(actual, T.ArrayType) and conforms(actual.elementType, declared.elementType)
    if isinstance(declared, T.MapType):
        return (isinstance(actual, T.MapType) and conforms(actual.keyType, declared.keyType)
                and conforms(actual.valueType, declared.valueType))
    return type(actual) is type(declared)

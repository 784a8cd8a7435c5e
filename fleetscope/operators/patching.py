"""Patch compliance: update-group selection, device states, verdicts, snapshot.

The snapshot answers, per profile (a named pairing of an update-group rule
and a collection), which state every member device is in for the updates of
the chosen groups, and the device's combined verdict.  All profiles run in
one plan with ``filter`` (the profile label) as a key, instead of one copy of
the query per profile.

Grain: the big inputs are ``update_states`` (about 24 rows per device) and
``collection_members``.  Update groups, their member updates and state names
come from fixed-size catalogue tables and are broadcast; everything
device-sized is shuffled on (filter, resource_id), and the verdict is a
window over that same partitioning, so the snapshot needs no further
exchange after the state rows are joined to the members.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.common import round_to_minute, ts_lit
from fleetscope.functions.rules import REQUIRED, compliance_of_mask, severity_label, state_flag
from fleetscope.operators.inventory import classify_servers_columns
from fleetscope.operators.scope import members
from fleetscope.sources.fleet import Fleet

GROUP_TYPE = 9
MEMBER_RELATION = 1
UP_TO_DATE = "Up To Date"
UNKNOWN = "Unknown"

DEFAULT_EXCLUDES = ("office", "pilot", "tmp")


@dataclass(frozen=True)
class Profile:
    """One snapshot slice: which update groups, over which collection.

    ``mode`` is ``latest`` (the newest matching group) or ``all`` (every
    matching group, plus every title matching ``also``, which bypasses the
    exclusions).  ``server_columns`` keeps the host and snapshot time
    columns, which workstation slices leave NULL.
    """
    filter: str
    mode: str
    pattern: str
    collection_id: str
    also: str | None = None
    excludes: tuple[str, ...] = field(default=DEFAULT_EXCLUDES)
    server_columns: bool = True


#: The five standard snapshot profiles with the site's collections.
STANDARD_PROFILES: tuple[Profile, ...] = (
    Profile("Servers.Patching.Required.Last", "latest", "%serv%req%month%sec%", "KXA00020"),
    Profile("Servers.Patching.Required.Overall", "all", "%serv%req%month%", "KXA00024",
            also="%baseline"),
    Profile("Servers.Patching.Excluded.Last", "latest", "%serv%req%month%", "KXA00021"),
    Profile("Servers.Patching.Available.Last", "latest", "%serv%req%month%", "KXA00022"),
    Profile("Workstations.Patching.Required.Last", "latest", "%workst%req%month%", "KXA00023",
            server_columns=False),
)


def profile_by_filter(label: str, profiles: Sequence[Profile] = STANDARD_PROFILES) -> Profile:
    return next(p for p in profiles if p.filter == label)


def _excluded(title, words: Sequence[str]):
    lowered = F.lower(title)
    cond = F.lit(False)
    for w in words:
        cond = cond | lowered.contains(w.lower())
    return cond


def _group_rows(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("ci_type") == GROUP_TYPE)


def select_update_groups(fleet: Fleet, profiles: Sequence[Profile] = STANDARD_PROFILES) -> DataFrame:
    """The update groups each profile reports on: (filter, ci_id, title, date_created).

    One pass over the group rows tags each with every profile it matches;
    ``latest`` profiles then keep their newest match (ties to the highest
    ci_id).  A profile without a match has no rows.
    """
    title = F.col("title")
    tags = []
    for p in profiles:
        cond = title.ilike(p.pattern) & ~_excluded(title, p.excludes)
        if p.also:
            cond = cond | title.ilike(p.also)
        tags.append(F.when(cond, F.struct(F.lit(p.filter).alias("filter"),
                                          F.lit(p.mode == "latest").alias("latest"))))
    tagged = (_group_rows(fleet.update_catalog)
              .select("ci_id", "title", "date_created", F.explode(F.array_compact(F.array(*tags))).alias("p"))
              .select("p.filter", "p.latest", "ci_id", "title", "date_created"))
    newest = Window.partitionBy("filter").orderBy(F.col("date_created").desc(), F.col("ci_id").desc())
    return (tagged.withColumn("_rank", F.row_number().over(newest))
            .where(~F.col("latest") | (F.col("_rank") == 1))
            .select("filter", "ci_id", "title", "date_created"))


def group_updates(fleet: Fleet, groups: DataFrame) -> DataFrame:
    """(filter, ci_id) of the member updates of each chosen group."""
    rel = (_group_rows(fleet.update_catalog)
           .select(F.col("ci_id").alias("group_id"), F.explode("relations").alias("r"))
           .where(F.col("r.relation_type") == MEMBER_RELATION)
           .select("group_id", F.col("r.to_ci_id").alias("ci_id")))
    return (groups.select("filter", F.col("ci_id").alias("group_id"))
            .join(rel, "group_id")
            .select("filter", "ci_id")
            .distinct())


def encode_state_flags(fleet: Fleet) -> DataFrame:
    """Each distinct state-name row with its patch-state bit flag (NULL if none)."""
    return (fleet.state_names.select("topic_type", "state_id", "state_name").distinct()
            .withColumn("flag", state_flag(F.col("state_name"))))


def profile_scopes(spark, profiles: Sequence[Profile]) -> DataFrame:
    """(filter, collection_id, server_columns) of the profiles, a tiny config table."""
    return spark.createDataFrame([(p.filter, p.collection_id, p.server_columns) for p in profiles],
                                 "filter string, collection_id string, server_columns boolean")


def profile_members(fleet: Fleet, profiles: Sequence[Profile]) -> DataFrame:
    """Distinct (filter, resource_id) of each profile's collection."""
    scopes = profile_scopes(fleet.spark, profiles).select("filter", "collection_id")
    m = members(fleet, [p.collection_id for p in profiles])
    return m.join(scopes, "collection_id").select("filter", "resource_id").distinct()


def required_update_states(fleet: Fleet, profiles: Sequence[Profile] = STANDARD_PROFILES,
                           groups: DataFrame | None = None) -> DataFrame:
    """Distinct (filter, resource_id, name, ci_id, state_name) of required updates.

    A state row counts when its status is 2 (required), its update belongs
    to a chosen group of the profile, the device is a member of the profile's
    collection with a computer-system row, and a state name exists for its
    (state type, state id).  ``name`` is the NetBIOS name.
    """
    if groups is None:
        groups = select_update_groups(fleet, profiles)
    updates = group_updates(fleet, groups)
    names = (fleet.state_names.select(F.col("topic_type").alias("state_type"),
                                      "state_id", "state_name").distinct())
    required = (fleet.update_states.where(F.col("status") == REQUIRED)
                .select("resource_id", "ci_id", "state_type", F.col("state_id").cast("bigint"))
                .join(updates, "ci_id")
                .join(names, ["state_type", "state_id"])
                .select("filter", "resource_id", "ci_id", "state_name"))
    devices = (fleet.devices.where(F.col("computer_system").isNotNull())
               .select("resource_id", F.col("netbios_name").alias("name")))
    return (required
            .join(profile_members(fleet, profiles), ["filter", "resource_id"], "left_semi")
            .join(devices, "resource_id")
            .select("filter", "resource_id", "name", "ci_id", "state_name")
            .distinct())


def eligible_members(fleet: Fleet, profiles: Sequence[Profile]) -> DataFrame:
    """Members with devices, computer-system and OS rows: (filter, resource_id, name, host)."""
    devices = (fleet.devices
               .where(F.col("computer_system").isNotNull() & F.col("operating_system").isNotNull())
               .select("resource_id",
                       F.concat(F.col("netbios_name"), F.lit("."), F.col("computer_system.domain")).alias("name"),
                       F.col("vm_host").alias("host")))
    return profile_members(fleet, profiles).join(devices, "resource_id")


def device_patch_states(fleet: Fleet, profiles: Sequence[Profile] = STANDARD_PROFILES,
                        required: DataFrame | None = None) -> DataFrame:
    """Every eligible member with its required states, or one Up To Date row.

    Columns: filter, resource_id, name (NetBIOS name, dot, computer-system
    domain), ci_id, state_name, host.
    """
    if required is None:
        required = required_update_states(fleet, profiles)
    req = required.select("filter", "resource_id", "ci_id", "state_name")
    return (eligible_members(fleet, profiles)
            .join(req, ["filter", "resource_id"], "left")
            .select("filter", "resource_id", "name", "ci_id",
                    F.coalesce(F.col("state_name"), F.lit(UP_TO_DATE)).alias("state_name"),
                    "host"))


def device_compliance(patch_states: DataFrame) -> DataFrame:
    """(filter, resource_id, mask, compliance) per device of ``device_patch_states``.

    The mask ORs the distinct flags of the device's state names (OR is
    idempotent, so repeats do not matter); no flagged name leaves it NULL.
    """
    return (patch_states.groupBy("filter", "resource_id")
            .agg(F.bit_or(state_flag(F.col("state_name"))).alias("mask"))
            .withColumn("compliance", compliance_of_mask(F.col("mask"))))


def backfill_unknown(fleet: Fleet, patch_states: DataFrame,
                     profiles: Sequence[Profile] = STANDARD_PROFILES,
                     existing: DataFrame | None = None) -> DataFrame:
    """Members missing from their own profile's rows, as Unknown rows.

    Judged per profile, so the result does not depend on which other slices
    were written before.  Passing ``existing`` (a stored snapshot table)
    instead judges absence against every row of that table and of
    ``patch_states``, whatever their profile, which is how a back-fill over
    the whole table behaves.  ``name`` is the device name, a dot and the
    full domain; NULL without a devices row.
    """
    devices = fleet.devices.select(
        "resource_id",
        F.concat(F.col("name"), F.lit("."), F.col("full_domain")).alias("name"),
        F.col("vm_host").alias("host"))
    candidates = profile_members(fleet, profiles)
    if existing is None:
        missing = candidates.join(patch_states.select("filter", "resource_id"), ["filter", "resource_id"],
                                  "left_anti")
    else:
        anywhere = existing.select("resource_id").unionByName(patch_states.select("resource_id"))
        missing = candidates.join(anywhere, "resource_id", "left_anti")
    return (missing.join(devices, "resource_id", "left")
            .select("filter", "resource_id", "name", F.lit(UNKNOWN).alias("state_name"),
                    F.lit(UNKNOWN).alias("compliance"), "host"))


SNAPSHOT_COLUMNS = ["name", "resource_id", "state_name", "compliance", "filter",
                    "snapshot_minute", "snapshot_time", "host"]


def required_state_names(fleet: Fleet, profiles: Sequence[Profile],
                         groups: DataFrame | None = None) -> DataFrame:
    """(filter, resource_id, state_name) of required state rows of each profile's updates.

    Not de-duplicated and not yet restricted to members: the snapshot joins
    these rows to its eligible members, which implies both conditions.
    """
    if groups is None:
        groups = select_update_groups(fleet, profiles)
    updates = group_updates(fleet, groups)
    names = (fleet.state_names.select(F.col("topic_type").alias("state_type"),
                                      "state_id", "state_name").distinct())
    return (fleet.update_states.where(F.col("status") == REQUIRED)
            .select("resource_id", "ci_id", "state_type", F.col("state_id").cast("bigint"))
            .join(updates, "ci_id")
            .join(names, ["state_type", "state_id"])
            .select("filter", "resource_id", "state_name"))


def member_devices(fleet: Fleet, profiles: Sequence[Profile]) -> DataFrame:
    """Each distinct profile member with its device columns and eligibility.

    ``eligible`` members have devices, computer-system and OS rows;
    ``name`` and ``host`` are the ones the snapshot reports for them, and
    ``unknown_name`` the one an Unknown back-fill row carries.
    Partitioned by ``resource_id``, which every later join and window of
    the snapshot reuses.
    """
    scopes = profile_scopes(fleet.spark, profiles).select("filter", "collection_id")
    m = (fleet.collection_members.where(F.col("collection_id").isin([p.collection_id for p in profiles]))
         .select("collection_id", "resource_id")
         .join(scopes, "collection_id")
         .select("filter", "resource_id")
         .repartition("resource_id")
         .distinct())
    devices = fleet.devices.select(
        "resource_id",
        (F.col("computer_system").isNotNull() & F.col("operating_system").isNotNull()).alias("eligible"),
        F.concat(F.col("netbios_name"), F.lit("."), F.col("computer_system.domain")).alias("name"),
        F.concat(F.col("name"), F.lit("."), F.col("full_domain")).alias("unknown_name"),
        F.col("vm_host").alias("host"))
    return (m.join(devices, "resource_id", "left")
            .select("filter", "resource_id", F.coalesce(F.col("eligible"), F.lit(False)).alias("eligible"),
                    "name", "unknown_name", "host"))


def patch_snapshot(fleet: Fleet, as_of: dt.datetime,
                   profiles: Sequence[Profile] = STANDARD_PROFILES) -> DataFrame:
    """The snapshot rows of every profile, in the stored table's column order.

    One row per distinct (filter, resource_id, state_name) of the patch
    states, carrying the device's verdict, plus the profile's Unknown
    back-fill, so every distinct member appears exactly once per profile.
    Members, devices and state rows are all shuffled on ``resource_id``
    only; the join to the state rows, the verdict window and the final
    de-duplication reuse that partitioning.
    """
    md = member_devices(fleet, profiles)
    eligible = md.where(F.col("eligible")).select("filter", "resource_id", "name", "host")
    states = (eligible.join(required_state_names(fleet, profiles), ["filter", "resource_id"], "left")
              .select("filter", "resource_id", "name", "host",
                      F.coalesce(F.col("state_name"), F.lit(UP_TO_DATE)).alias("state_name")))
    device = Window.partitionBy("filter", "resource_id")
    verdict = compliance_of_mask(F.bit_or(state_flag(F.col("state_name"))).over(device))
    reported = states.withColumn("compliance", verdict).distinct()
    unknown = md.where(~F.col("eligible")).select(
        "filter", "resource_id", F.col("unknown_name").alias("name"), "host",
        F.lit(UNKNOWN).alias("state_name"), F.lit(UNKNOWN).alias("compliance"))
    rows = reported.unionByName(unknown)
    servers = [p.filter for p in profiles if p.server_columns]
    is_server = F.col("filter").isin(servers)
    return rows.select(
        "name", "resource_id", "state_name", "compliance", "filter",
        ts_lit(round_to_minute(as_of)).alias("snapshot_minute"),
        F.when(is_server, ts_lit(as_of)).alias("snapshot_time"),
        F.when(is_server, F.col("host")).alias("host"))


def compliance_counts(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows with a name and distinct devices per (filter, compliance).

    A device counts once per state name in ``rows``, once in ``devices``.
    """
    return (snapshot.groupBy("filter", "compliance")
            .agg(F.count("name").alias("rows"), F.count_distinct("resource_id").alias("devices")))


def only_devices(fleet: Fleet, devices: DataFrame) -> Fleet:
    """The fleet as far as the patch snapshot of some devices needs it; ``devices`` holds their ``resource_id``."""
    return fleet.replace(**{name: fleet.table(name).join(devices, "resource_id", "left_semi")
                            for name in ("devices", "collection_members", "update_states")})


def recounted_compliance(counts: DataFrame, before: Fleet, after: Fleet, changed: DataFrame, as_of: dt.datetime,
                         profiles: Sequence[Profile] = STANDARD_PROFILES) -> DataFrame:
    """``compliance_counts`` brought up to date by looking at the changed devices only.

    ``changed`` holds each ``resource_id`` once whose rows differ between the
    two fleets.  A device's verdict follows from its own rows, so what it added
    to the counts before is taken back and what it adds now put in; a repaired
    failure thus leaves them.
    """
    def part(fleet: Fleet, sign: int) -> DataFrame:
        own = compliance_counts(patch_snapshot(only_devices(fleet, changed), as_of, profiles))
        return own.select("filter", "compliance", *[(sign * F.col(c)).alias(c) for c in ("rows", "devices")])

    return (counts.unionByName(part(before, -1)).unionByName(part(after, 1)).groupBy("filter", "compliance")
            .agg(F.sum("rows").alias("rows"), F.sum("devices").alias("devices")).where("devices > 0"))


def verdict_changes(tonight: DataFrame, history: DataFrame, as_of: dt.datetime,
                    profiles: Sequence[Profile] = STANDARD_PROFILES) -> DataFrame:
    """Devices per profile and pair of verdicts: in the profile's last run before tonight's, and tonight.

    A verdict is NULL where that run has no row for the device.  A device with
    two verdicts in one run counts for each.
    """
    minute, filters = ts_lit(round_to_minute(as_of)), [p.filter for p in profiles]
    runs = (history.where(F.col("filter").isin(filters) & (F.col("snapshot_minute") < minute))
            .groupBy("filter").agg(F.max("snapshot_minute").alias("previous_minute")))
    last = history.join(runs, (history["filter"] == runs["filter"]) & (F.col("snapshot_minute") == F.col("previous_minute")),
                        "left_semi")
    key = ["filter", "resource_id"]
    verdicts = lambda rows, name: rows.select(*key, F.col("compliance").alias(name)).repartition("resource_id").distinct()
    pairs = verdicts(last, "before").join(verdicts(tonight.where(F.col("filter").isin(filters)), "now"), key, "full")
    return (pairs.groupBy("filter", "before", "now").agg(F.count(F.lit(1)).alias("devices"))
            .join(runs, "filter", "left").select("filter", "before", "now", "previous_minute", "devices"))


def collection_compliance(fleet: Fleet, snapshot: DataFrame, config: DataFrame) -> DataFrame:
    """Latest-profile snapshot counts per compliance for each configured collection.

    A collection of type ``T`` reads the slice ``T.Patching.Required.Last``
    (ignoring case), restricted to the collection's members.  ``config`` is
    the output of ``read_collection_config``.
    """
    slices = config.select("collection_id", "label",
                           F.lower(F.concat(F.col("collection_type"), F.lit(".patching.required.last")))
                           .alias("_slice"))
    m = fleet.collection_members.select("collection_id", "resource_id")
    scoped = m.join(slices.select("collection_id"), "collection_id", "left_semi").distinct()
    snap = snapshot.select(F.lower("filter").alias("_slice"), "resource_id", "name", "compliance")
    return (scoped.join(slices, "collection_id")
            .join(snap, ["_slice", "resource_id"])
            .groupBy("collection_id", "label", "compliance")
            .agg(F.count("name").alias("rows"), F.count_distinct("resource_id").alias("devices")))


def missing_updates(fleet: Fleet, group_id: int, collection_id: str,
                    dmz_pattern: str = "%DC=dmz,DC=kestrel,DC=example%",
                    lab_pattern: str = "%KLAB%") -> DataFrame:
    """Each required update of one group on each member device, with device class.

    Needs a devices row with an operating-system row; the computer-system
    row is optional.  Repeated state rows do not repeat output rows.
    """
    rel = (fleet.update_catalog.where(F.col("ci_id") == group_id)
           .select(F.explode("relations").alias("r"))
           .where(F.col("r.relation_type") == MEMBER_RELATION)
           .select(F.col("r.to_ci_id").alias("ci_id")))
    updates = (fleet.update_catalog.join(rel.distinct(), "ci_id", "left_semi")
               .select("ci_id", "bulletin_id", "article_id", "title", "description", "date_revised",
                       severity_label(F.col("severity")).alias("severity")))
    devices = (fleet.devices.where(F.col("operating_system").isNotNull())
               .select("resource_id", F.col("netbios_name").alias("name"),
                       *classify_servers_columns(dmz_pattern, lab_pattern)))
    member_ids = members(fleet, [collection_id]).select("resource_id")
    needed = (fleet.update_states.where(F.col("status") == REQUIRED)
              .select("resource_id", "ci_id")
              .join(updates, "ci_id")
              .join(member_ids, "resource_id", "left_semi"))
    return (needed.join(devices, "resource_id")
            .select("name", "os_generation", "role", "service_pack", "resource_id", "ci_id",
                    "bulletin_id", "article_id", "title", "description", "date_revised", "severity")
            .distinct())


def updates_to_apply(fleet: Fleet, group_id: int) -> DataFrame:
    """Numbered distinct updates of a group that any device still requires.

    Numbered by the severity label as text, then bulletin, article, title,
    description and revision date, NULLs first.  The numbering is a global
    window over the group's updates, a catalogue-sized result.
    """
    rel = (fleet.update_catalog.where(F.col("ci_id") == group_id)
           .select(F.explode("relations").alias("r"))
           .where(F.col("r.relation_type") == MEMBER_RELATION)
           .select(F.col("r.to_ci_id").alias("ci_id")).distinct())
    needed = (fleet.update_states.where(F.col("status") == REQUIRED)
              .join(rel, "ci_id", "left_semi")
              .select("ci_id").distinct())
    cols = ["bulletin_id", "article_id", "title", "description", "date_revised", "severity"]
    rows = (fleet.update_catalog.join(needed, "ci_id", "left_semi")
            .join(rel, "ci_id", "left_semi")
            .select("bulletin_id", "article_id", "title", "description", "date_revised",
                    severity_label(F.col("severity")).alias("severity"))
            .distinct())
    order = Window.orderBy(F.col("severity").asc(), *[F.col(c).asc_nulls_first() for c in cols[:5]])
    return rows.withColumn("row_number", F.row_number().over(order)).select(*cols, "row_number")


def current_month_group(fleet: Fleet, pattern: str, excludes: Sequence[str],
                        as_of: dt.datetime) -> DataFrame:
    """The newest (then highest ci_id) group created in as_of's month matching the rule."""
    month_start = ts_lit(as_of.replace(day=1, hour=0, minute=0, second=0, microsecond=0))
    title = F.col("title")
    newest = Window.orderBy(F.col("date_created").desc(), F.col("ci_id").desc())
    return (_group_rows(fleet.update_catalog)
            .where(title.ilike(pattern) & ~_excluded(title, excludes)
                   & (F.date_trunc("month", "date_created") == month_start))
            .withColumn("_rank", F.row_number().over(newest))
            .where(F.col("_rank") == 1)
            .select(F.col("ci_id").alias("group_id")))


def update_group_status(fleet: Fleet, as_of: dt.datetime,
                        server_collections: Sequence[str], workstation_collections: Sequence[str],
                        server_rule: tuple[str, Sequence[str]] = ("%serv%req%month%", ("office", "pilot", "critical")),
                        workstation_rule: tuple[str, Sequence[str]] = ("%works%req%month%", ("office", "pilot"))
                        ) -> DataFrame:
    """Members per state for this month's required group, per collection.

    A member is missing when any of the group's updates is required (status
    2), else unknown when it has no state rows for them or any with status 0
    or NULL, else compliant.  The per-device state is one aggregate over the
    device's rows for the group's updates.
    """
    spark = fleet.spark
    rules = {"servers": server_rule, "workstations": workstation_rule}
    groups = None
    for kind, (pattern, excludes) in rules.items():
        g = current_month_group(fleet, pattern, excludes, as_of).withColumn("rule", F.lit(kind))
        groups = g if groups is None else groups.unionByName(g)
    assignment = spark.createDataFrame(
        [(c, "servers") for c in server_collections]
        + [(c, "workstations") for c in workstation_collections],
        "collection_id string, rule string")
    # (collection_id, group_id): at most one group per collection
    chosen = assignment.join(groups, "rule", "left").select("collection_id", "group_id")

    rel = (_group_rows(fleet.update_catalog)
           .select(F.col("ci_id").alias("group_id"), F.explode("relations").alias("r"))
           .where(F.col("r.relation_type") == MEMBER_RELATION)
           .select("group_id", F.col("r.to_ci_id").alias("ci_id")).distinct())
    used_groups = chosen.select("group_id").distinct()
    updates = rel.join(used_groups, "group_id", "left_semi")
    states = (fleet.update_states.select("resource_id", "ci_id", "status")
              .join(updates, "ci_id")
              .groupBy("group_id", "resource_id")
              .agg(F.max((F.col("status") == REQUIRED).cast("int")).alias("_missing"),
                   F.max((F.col("status").isNull() | (F.col("status") == 0)).cast("int")).alias("_unknown")))
    colls = list(server_collections) + list(workstation_collections)
    m = members(fleet, colls).join(chosen, "collection_id", "left")
    per_device = (m.join(states, ["group_id", "resource_id"], "left")
                  .select("collection_id", "group_id",
                          F.when(F.col("_missing") == 1, "missing")
                          .when(F.col("_missing").isNull() | (F.col("_unknown") == 1), "unknown")
                          .otherwise("compliant").alias("state")))
    counts = (per_device.groupBy("collection_id")
              .agg(F.count(F.lit(1)).alias("total"),
                   F.count_if(F.col("state") == "unknown").alias("unknown"),
                   F.count_if(F.col("state") == "compliant").alias("compliant"),
                   F.count_if(F.col("state") == "missing").alias("not_compliant")))
    names = fleet.device_collections.select("collection_id", F.col("name").alias("collection_name"))
    req = spark.createDataFrame([(c,) for c in dict.fromkeys(colls)], "collection_id string")
    return (req.join(chosen, "collection_id", "left")
            .join(counts, "collection_id", "left")
            .join(names, "collection_id", "left")
            .select("collection_id", "collection_name", F.col("group_id").alias("ci_id"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("total", "unknown", "compliant", "not_compliant")])
            .withColumn("compliant_share",
                        F.when(F.col("total") > 0, F.col("compliant") / F.col("total"))))


def configured_metrics(fleet: Fleet, snapshot: DataFrame, config: DataFrame) -> DataFrame:
    """The metrics each configured collection's switches ask for, in one long table.

    ``updates_last`` on: its ``collection_compliance`` rows (metric
    ``compliance``, category the verdict, count the rows).  ``scep`` on: its
    ``signature_versions`` rows (metric ``signature``, category the version,
    count the devices).  ``updates_overall`` is not read.
    """
    from fleetscope.operators.inventory import signature_versions

    compliance = (collection_compliance(fleet, snapshot, config.where(F.col("updates_last")))
                  .select("collection_id", "label", F.lit("compliance").alias("metric"),
                          F.col("compliance").alias("category"), F.col("rows").alias("count")))
    signatures = (signature_versions(fleet, config)
                  .select("collection_id", "label", F.lit("signature").alias("metric"),
                          F.col("signature_version").alias("category"), F.col("devices").alias("count")))
    return compliance.unionByName(signatures)


def compliance_by_host(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows and devices per (filter, host, compliance) for slices that carry a host.

    Servers run as virtual machines; grouping the verdicts by their host
    shows which hypervisors hold unpatched guests.  A NULL host (a physical
    server or an unknown one) forms its own group.
    """
    return (snapshot.where(F.col("snapshot_time").isNotNull())
            .groupBy("filter", "host", "compliance")
            .agg(F.count("name").alias("rows"), F.count_distinct("resource_id").alias("devices")))

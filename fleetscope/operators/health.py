"""Client health: push errors, installs, failed checks, identity and staleness.

Every count is per requested collection and gives 0 for a collection
without qualifying devices.  Each works per device first (one row per
device with its own count or flag), then joins the de-duplicated membership
on ``resource_id`` and sums per collection, so the hot keys of the inputs (a
MAC shared by many adapters, the primary site server's messages) never meet
a collection-sized group: per-key counts are combined map-side, and the
join against a hot key is split by adaptive execution's skew handling.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.common import hour_boundaries, ts_lit
from fleetscope.functions.rules import SEVERITY_ERROR
from fleetscope.operators.scope import (Collections, client_members, count_per_collection, members,
                                        requested, _restrict)
from fleetscope.sources.fleet import Fleet

FAILED_EVALUATION = 2
NO_TIME = dt.datetime(1980, 1, 1, tzinfo=dt.timezone.utc)


def push_errors(fleet: Fleet, collections: Collections, k: int = 5) -> DataFrame:
    """Top ``k`` last-error codes of client push attempts per collection, by devices.

    Code 0 and NULL are codes like any other; ties go to the lower code,
    NULL last.  A collection without push attempts has no rows.
    """
    pushes = (fleet.devices.where(F.col("push_attempt").isNotNull())
              .select("resource_id", F.col("push_attempt.last_error_code").alias("error_code")))
    counts = (members(fleet, collections).join(pushes, "resource_id")
              .groupBy("collection_id", "error_code").agg(F.count(F.lit(1)).alias("devices")))
    rank = Window.partitionBy("collection_id").orderBy(F.col("devices").desc(),
                                                       F.col("error_code").asc_nulls_last())
    return (counts.withColumn("rank", F.row_number().over(rank))
            .where(F.col("rank") <= k)
            .select("collection_id", "error_code", "devices", "rank"))


def recent_installs(fleet: Fleet, collections: Collections, as_of: dt.datetime,
                    hours: int = 24) -> DataFrame:
    """Client members whose agent installation ended within ``hours`` hour boundaries.

    Boundaries are counted between the two times truncated to the hour;
    ends in the future count too.
    """
    earliest = as_of.replace(minute=0, second=0, microsecond=0) - dt.timedelta(hours=hours)
    ends = (fleet.devices
            .where(F.col("client_deployment_end") >= ts_lit(earliest))
            .select("resource_id"))
    counts = (client_members(fleet, collections).join(ends, "resource_id", "left_semi")
              .groupBy("collection_id").agg(F.count(F.lit(1)).alias("installs")))
    return count_per_collection(fleet.spark, counts, collections, "installs")


CHECK_FIELDS = ("check_guid", "eval_time", "result_code", "result_type", "result_detail")


def failed_health_checks(fleet: Fleet, collections: Collections) -> DataFrame:
    """Every health-check result of members whose last evaluation failed.

    The name is the membership row's spelling, so a member listed under two
    spellings gives rows for each.  A device without check results gives one
    row with NULL check fields.
    """
    named = (_restrict(fleet.collection_members, collections)
             .select("collection_id", "name", "resource_id").distinct())
    failed = (fleet.devices.where(F.col("health.last_evaluation_healthy") == FAILED_EVALUATION)
              .select("resource_id", F.explode_outer("health_checks").alias("c")))
    checks = failed.select("resource_id", *[F.col(f"c.{f}").alias(f) for f in CHECK_FIELDS])
    return named.join(checks, "resource_id").select(
        "collection_id", "name", "resource_id", *CHECK_FIELDS).distinct()


def failed_health_check_counts(checks: DataFrame) -> DataFrame:
    """Failed-evaluation check results with a member name, per (collection, check)."""
    return checks.groupBy("collection_id", "check_guid").agg(F.count("name").alias("results"))


def _mac_entries(fleet: Fleet) -> DataFrame:
    return (fleet.devices.select("resource_id", F.explode("mac_addresses").alias("mac"))
            .where(F.col("mac").isNotNull())
            .select("resource_id", F.lower("mac").alias("mac")))


#: Partitions over which the entries of each MAC address are spread.
MAC_SALT = 32


def duplicate_mac_entries_per_device(fleet: Fleet, salt: int = MAC_SALT) -> DataFrame:
    """(resource_id, entries) counting a device's MAC entries that appear on more than one entry.

    Duplication is judged over the whole devices table.  Entries are counted
    per MAC and salt, the salt being taken from the device, and the few
    counts of a MAC are added up.  The entries then meet the shared MACs on
    both columns, so an address that a large part of the fleet carries is
    spread over ``salt`` partitions.
    """
    entries = _mac_entries(fleet).withColumn("salt", F.pmod(F.xxhash64("resource_id"), F.lit(salt)))
    counts = entries.groupBy("mac", "salt").agg(F.count(F.lit(1)).alias("n"))
    shared = counts.groupBy("mac").agg(F.sum("n").alias("n"), F.collect_list("salt").alias("salts")).where("n > 1")
    return (entries.join(shared.select("mac", F.explode("salts").alias("salt")), ["mac", "salt"], "left_semi")
            .groupBy("resource_id").agg(F.count(F.lit(1)).alias("entries")))


def duplicate_macs(fleet: Fleet, collections: Collections) -> DataFrame:
    """Member MAC entries whose address is on more than one entry fleet-wide."""
    counts = (members(fleet, collections)
              .join(duplicate_mac_entries_per_device(fleet), "resource_id")
              .groupBy("collection_id").agg(F.sum("entries").alias("duplicate_mac_entries")))
    return count_per_collection(fleet.spark, counts, collections, "duplicate_mac_entries")


def _differs(a: Column, b: Column) -> Column:
    """Both names present and unequal ignoring case and trailing blanks."""
    return a.isNotNull() & b.isNotNull() & (F.lower(F.rtrim(a)) != F.lower(F.rtrim(b)))


TUPLE = ("resource_id", "domain", "name", "site", "previous_domain", "previous_name", "unique_id")


def identity_tuples(fleet: Fleet) -> DataFrame:
    """Name disagreements of client devices between discovery, hardware inventory and history.

    One tuple per disagreeing pair and installed site: hardware versus each
    history record, discovery versus hardware, discovery versus each history
    record.
    """
    dev = (fleet.devices.where(F.col("is_client"))
           .select("resource_id", "domain", "name", "unique_id", "hardware_system", "installed_sites"))
    hist = fleet.inventory_history.select("resource_id", F.struct("domain", "name").alias("earlier"))
    hw, earlier = F.col("hardware_system"), F.col("earlier")
    found = F.struct("domain", "name", "unique_id")

    def pair(now: Column, before: Column) -> Column:
        return F.when(_differs(now["name"], before["name"]), F.struct(
            now["domain"].alias("domain"), now["name"].alias("name"), before["domain"].alias("previous_domain"),
            before["name"].alias("previous_name"), now["unique_id"].alias("unique_id")))

    pairs = F.array_compact(F.array(pair(hw, earlier), pair(found, hw), pair(found, earlier)))
    return (dev.join(hist, "resource_id", "left")
            .select("resource_id", "installed_sites", F.inline(pairs))
            .select("*", F.explode("installed_sites").alias("site"))
            .select(*TUPLE)
            .repartition("resource_id")
            .distinct())


def identity_conflicts(fleet: Fleet, collections: Collections) -> DataFrame:
    """Distinct identity-conflict tuples of client members, per collection."""
    counts = (client_members(fleet, collections).join(identity_tuples(fleet), "resource_id")
              .groupBy("collection_id").agg(F.count(F.lit(1)).alias("conflicts")))
    return count_per_collection(fleet.spark, counts, collections, "conflicts")


def is_stale(as_of: dt.datetime, days: int = 14) -> Column:
    """A devices row's newest discovery, hardware scan or software scan is older than the cutoff.

    A missing time counts as 1980-01-01, so a device never scanned is stale.
    """
    cutoff = ts_lit(as_of - dt.timedelta(days=days))
    never = ts_lit(NO_TIME)
    discovered = F.coalesce(F.array_max(F.transform("discoveries", lambda d: d["agent_time"])), never)
    hw = F.coalesce(F.col("last_hw_scan"), never)
    sw = F.coalesce(F.col("last_sw_scan"), never)
    return (discovered < cutoff) | (hw < cutoff) | (sw < cutoff)


def stale_devices(fleet: Fleet, as_of: dt.datetime, days: int = 14) -> DataFrame:
    """Client devices that are stale (``is_stale``)."""
    return fleet.devices.where(F.col("is_client") & is_stale(as_of, days)).select("resource_id")


def stale_clients(fleet: Fleet, collections: Collections, as_of: dt.datetime,
                  days: int = 14) -> DataFrame:
    """Client members that are stale, per collection."""
    counts = (client_members(fleet, collections)
              .join(stale_devices(fleet, as_of, days), "resource_id", "left_semi")
              .groupBy("collection_id").agg(F.count(F.lit(1)).alias("stale")))
    return count_per_collection(fleet.spark, counts, collections, "stale")


def fatal_messages_per_device(fleet: Fleet, message_id: int = 669) -> DataFrame:
    """(resource_id, n): distinct records of a message id whose machine name is the device's.

    Names match ignoring case; a name shared by two devices counts for
    both.  A record carries one machine name, so the distinct
    (record, device) pairs of a device are the distinct records of its
    name: records are counted per name first (redelivered copies collapse,
    and a machine sending a third of all messages is one row after the
    map-side count), and only those per-name counts meet the devices.
    """
    per_name = (fleet.status_messages.where(F.col("message_id") == message_id)
                .groupBy(F.lower("machine_name").alias("key"))
                .agg(F.count_distinct("record_id").alias("n")))
    devices = fleet.devices.select("resource_id", F.lower("netbios_name").alias("key"))
    return devices.join(per_name, "key").select("resource_id", "n")


def fatal_errors(fleet: Fleet, collections: Collections, message_id: int = 669) -> DataFrame:
    """Fatal-error messages reported by client members, per collection."""
    counts = (client_members(fleet, collections).join(fatal_messages_per_device(fleet, message_id), "resource_id")
              .groupBy("collection_id").agg(F.sum("n").alias("fatal_errors")))
    return count_per_collection(fleet.spark, counts, collections, "fatal_errors")


def connectivity(fleet: Fleet, as_of: dt.datetime, hours: int = 12, pattern: str = "cmg") -> DataFrame:
    """One row: clients scanning through the cloud gateway, online internet and intranet clients.

    A single aggregate over the devices table; NULL flags never match.
    """
    cutoff = as_of - dt.timedelta(hours=hours)
    scan = F.col("update_scan")
    p = F.col("presence")
    name = F.lower(p["name"])
    gateway_scan = (scan["last_scan"] > ts_lit(cutoff)) & F.lower(scan["package_location"]).contains(pattern)
    on_gateway = p["online"] & p["on_internet"] & F.lower(p["access_point"]).contains(pattern)
    intranet = p["online"] & ~p["on_internet"]
    return fleet.devices.agg(
        ts_lit(cutoff).alias("cutoff"),
        F.count_distinct(F.when(gateway_scan, F.col("resource_id"))).alias("cmg_updates_scan"),
        F.count_distinct(F.when(on_gateway, name)).alias("cmg_clients"),
        F.count_distinct(F.when(intranet, name)).alias("mp_clients"))


SCORECARD_METRICS = ("Recent installs", "Duplicate MACs", "Identity conflicts", "Stale clients",
                     "Fatal errors")


def device_health(fleet: Fleet, as_of: dt.datetime) -> DataFrame:
    """One row per device with everything the five health counts need.

    ``installs`` and ``stale`` are 0/1 flags, ``duplicate_mac_entries``,
    ``conflicts`` and ``fatal_errors`` the device's own counts; all are
    joined on ``resource_id``, so they share one partitioning.
    """
    end = F.col("client_deployment_end")
    recent = (end.isNotNull() & (hour_boundaries(ts_lit(as_of), end) <= 24)).cast("int")
    conflicts = identity_tuples(fleet).groupBy("resource_id").agg(F.count(F.lit(1)).alias("conflicts"))
    fatal = fatal_messages_per_device(fleet).groupBy("resource_id").agg(F.sum("n").alias("fatal_errors"))
    devices = fleet.devices.select("resource_id", F.coalesce(F.col("is_client"), F.lit(False)).alias("is_client"),
                                   recent.alias("installs"), is_stale(as_of).cast("int").alias("stale"))
    out = devices
    for part in (duplicate_mac_entries_per_device(fleet).withColumnRenamed("entries", "duplicate_mac_entries"),
                 conflicts, fatal):
        out = out.join(part, "resource_id", "left")
    return out.fillna(0, ["duplicate_mac_entries", "conflicts", "fatal_errors"])


def health_counts(fleet: Fleet, collections: Collections, as_of: dt.datetime) -> DataFrame:
    """The five client-health counts per requested collection, one row each.

    The membership is read once: each distinct member brings its device's
    health row, and one conditional aggregate per collection sums them.
    Duplicate MACs count every member, the other four client members only.
    """
    client = F.col("is_client")
    per = members(fleet, collections).join(device_health(fleet, as_of), "resource_id")
    counts = per.groupBy("collection_id").agg(
        F.sum(F.when(client, F.col("installs")).otherwise(0)).alias("installs"),
        F.sum("duplicate_mac_entries").alias("duplicate_mac_entries"),
        F.sum(F.when(client, F.col("conflicts")).otherwise(0)).alias("conflicts"),
        F.sum(F.when(client, F.col("stale")).otherwise(0)).alias("stale"),
        F.sum(F.when(client, F.col("fatal_errors")).otherwise(0)).alias("fatal_errors"))
    columns = ["installs", "duplicate_mac_entries", "conflicts", "stale", "fatal_errors"]
    return (requested(fleet.spark, collections).join(counts, "collection_id", "left")
            .select("collection_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in columns]))


def health_scorecard(fleet: Fleet, server_collection: str, workstation_collection: str,
                     as_of: dt.datetime) -> DataFrame:
    """The dashboard scorecard: five metrics for servers, workstations and their total."""
    counts = health_counts(fleet, [server_collection, workstation_collection], as_of)
    columns = ["installs", "duplicate_mac_entries", "conflicts", "stale", "fatal_errors"]
    stacked = counts.select("collection_id", F.explode(F.array(*[
        F.struct(F.lit(label).alias("metric"), F.col(c).alias("value"))
        for label, c in zip(SCORECARD_METRICS, columns)])).alias("m"))
    out = (stacked.groupBy(F.col("m.metric").alias("metric"))
           .agg(F.sum(F.when(F.col("collection_id") == server_collection, F.col("m.value"))
                      .otherwise(0)).alias("servers"),
                F.sum(F.when(F.col("collection_id") == workstation_collection, F.col("m.value"))
                      .otherwise(0)).alias("workstations")))
    return out.select("metric", F.col("servers").cast("bigint"), F.col("workstations").cast("bigint"),
                      (F.col("servers") + F.col("workstations")).cast("bigint").alias("total"))


def collection_health_matrix(fleet: Fleet, as_of: dt.datetime) -> DataFrame:
    """The five client-health counts for every collection of the site in one pass."""
    colls = fleet.device_collections.select("collection_id", "name")
    counts = health_counts(fleet, colls.select("collection_id"), as_of)
    return (colls.join(counts, "collection_id", "left")
            .select("collection_id", "name",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(a) for c, a in (
                        ("installs", "recent_installs"), ("duplicate_mac_entries", "duplicate_mac_entries"),
                        ("conflicts", "identity_conflicts"), ("stale", "stale_clients"),
                        ("fatal_errors", "fatal_errors"))]))


def component_errors(fleet: Fleet, as_of: dt.datetime, hours: int = 24) -> DataFrame:
    """Error messages of the last ``hours`` from registered server components.

    Messages later than as_of (clock skew) count.  The registered components
    (a fixed-size site table) are broadcast; counts are distinct record ids
    per (site, machine, component, message id), spelled as registered.
    """
    registered = (fleet.site_systems
                  .select("site_code", "machine_name", F.explode("components").alias("component"))
                  .select("site_code", "machine_name", "component",
                          F.lower("site_code").alias("k_site"), F.lower("machine_name").alias("k_machine"),
                          F.lower("component").alias("k_component"))
                  .distinct())
    recent = (fleet.status_messages
              .where((F.col("severity") == SEVERITY_ERROR)
                     & (F.col("time") > ts_lit(as_of - dt.timedelta(hours=hours))))
              .select("record_id", "message_id", F.lower("site_code").alias("k_site"),
                      F.lower("machine_name").alias("k_machine"), F.lower("component").alias("k_component")))
    return (recent.join(registered, ["k_site", "k_machine", "k_component"])
            .groupBy("site_code", "machine_name", "component", "message_id")
            .agg(F.count_distinct("record_id").alias("count")))


__all__ = ["push_errors", "recent_installs", "failed_health_checks", "failed_health_check_counts",
           "duplicate_macs", "identity_conflicts", "stale_clients", "fatal_errors", "connectivity",
           "health_scorecard", "collection_health_matrix", "component_errors"]


def shared_macs(fleet: Fleet) -> DataFrame:
    """Every MAC address (ignoring case) on more than one device entry, fleet-wide.

    ``entries`` counts the entries carrying it, ``devices`` the distinct
    devices; the list behind the duplicate-MAC count.
    """
    return (_mac_entries(fleet).groupBy("mac")
            .agg(F.count(F.lit(1)).alias("entries"), F.count_distinct("resource_id").alias("devices"))
            .where(F.col("entries") > 1))


def stale_client_details(fleet: Fleet, collections: Collections, as_of: dt.datetime,
                         days: int = 14) -> DataFrame:
    """The stale client members behind the stale count, with their three times.

    Times are as recorded (NULL when missing); a missing time makes the
    device stale.
    """
    times = fleet.devices.select(
        "resource_id", F.col("netbios_name").alias("name"),
        F.array_max(F.transform("discoveries", lambda d: d["agent_time"])).alias("newest_discovery"),
        "last_hw_scan", "last_sw_scan")
    return (client_members(fleet, collections)
            .join(stale_devices(fleet, as_of, days), "resource_id", "left_semi")
            .join(times, "resource_id")
            .select("collection_id", "resource_id", "name", "newest_discovery", "last_hw_scan", "last_sw_scan"))


def failed_push_devices(fleet: Fleet, collections: Collections) -> DataFrame:
    """Member devices per client-push error code, with their push attempt counts.

    The list behind the push-error chart: one row per (collection, device)
    with a push attempt record; code 0 and NULL are kept like any other.
    """
    pushes = (fleet.devices.where(F.col("push_attempt").isNotNull())
              .select("resource_id", F.col("netbios_name").alias("name"),
                      F.col("push_attempt.last_error_code").alias("error_code"),
                      F.col("push_attempt.attempts").alias("attempts")))
    return (members(fleet, collections).join(pushes, "resource_id")
            .select("collection_id", "error_code", "resource_id", "name", "attempts"))

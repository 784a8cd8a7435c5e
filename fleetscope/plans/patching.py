"""Patch-compliance jobs over a fleet folder.

Each function takes a session and the folder holding the fleet tables and
returns the report as a DataFrame, with the site's standing parameters
(``fleetscope.plans.site``).  Jobs that store results write below the
shared work folder and return the table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.common import round_to_minute
from fleetscope.operators import inventory, patching
from fleetscope.plans import site
from fleetscope.session import run_folder
from fleetscope.sinks.tables import read_snapshot, snapshot_table, write_snapshot
from fleetscope.sources.fleet import Fleet

LATEST = "Servers.Patching.Required.Last"
EXCLUDED = "Servers.Patching.Excluded.Last"


def _latest_only(df: DataFrame) -> DataFrame:
    return df.where(F.col("filter") == LATEST).drop("filter")


def select_update_groups(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """The update groups each of the five snapshot profiles reports on."""
    return patching.select_update_groups(site.open_fleet(spark, fleet_dir))


def encode_state_flags(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Every state name with its patch-state bit flag."""
    return patching.encode_state_flags(site.open_fleet(spark, fleet_dir))


def _latest_profile() -> list[patching.Profile]:
    return [patching.profile_by_filter(LATEST)]


def required_update_states(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Required updates of the latest security group on the patch collection."""
    fleet = site.open_fleet(spark, fleet_dir)
    return _latest_only(patching.required_update_states(fleet, _latest_profile()))


def device_patch_states(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Required states, or Up To Date, of every eligible member of the latest profile."""
    fleet = site.open_fleet(spark, fleet_dir)
    return _latest_only(patching.device_patch_states(fleet, _latest_profile()))


def device_compliance(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """State mask and verdict of every eligible member of the latest profile."""
    fleet = site.open_fleet(spark, fleet_dir)
    states = patching.device_patch_states(fleet, _latest_profile())
    return _latest_only(patching.device_compliance(states))


def backfill_unknown(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Members of the latest profile's collection that it cannot report on."""
    fleet = site.open_fleet(spark, fleet_dir)
    reported = patching.eligible_members(fleet, _latest_profile())  # each has a state row, Up To Date at least
    return _latest_only(patching.backfill_unknown(fleet, reported, _latest_profile()))


def refresh_snapshot(fleet: Fleet, path: str, profiles=patching.STANDARD_PROFILES) -> DataFrame:
    """Rebuild the profiles' slices of the snapshot table at ``path``; return the table."""
    fleet.require_promises("devices", "collection_members", "update_states", "update_catalog", "state_names")
    rows = patching.patch_snapshot(fleet, site.AS_OF, profiles)
    write_snapshot(rows, path, [p.filter for p in profiles])
    return read_snapshot(fleet.spark, path)


def patch_snapshot_refresh(spark: SparkSession, fleet_dir: str, store: str | None = None) -> DataFrame:
    """Rebuild all five slices of the snapshot table; the table as read back.

    The table lies in ``store``, or in a folder of its own for each run.
    """
    fleet = site.open_fleet(spark, fleet_dir)
    return refresh_snapshot(fleet, (store or run_folder(spark, "patch_snapshot")) + "/snapshot")


def write_snapshot_slices(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Rewrite two slices of a full snapshot table from the latest profile's rows only.

    The Required.Last slice gets its rows again, the Excluded.Last slice is
    named without rows and so is cleared, and the other three slices stay as
    they were.  The call is made twice to show it is idempotent.
    """
    fleet = site.open_fleet(spark, fleet_dir)
    path = run_folder(spark, "write_snapshot") + "/snapshot"
    table = refresh_snapshot(fleet, path)
    # the rows are read from the table the writes replace, so take them once
    latest_rows = table.where(F.col("filter") == LATEST).checkpoint()
    for _ in range(2):
        write_snapshot(latest_rows, path, [LATEST, EXCLUDED])
    return read_snapshot(spark, path)


def nightly_patch_changes(spark: SparkSession, fleet_dir: str, store: str | None = None) -> DataFrame:
    """Rebuild the snapshot, add it to the stored history and show how verdicts changed since the run before.

    Runs are added to a table in ``store`` (or in a folder of its own), which
    continues the fleet's ``snapshot_history``.  A run for the same minute
    replaces itself; all other runs stay as they were.
    """
    fleet = site.open_fleet(spark, fleet_dir)
    table = snapshot_table(spark, (store or run_folder(spark, "nightly_patch")) + "/history")
    run = F.concat_ws(" ", F.date_format("snapshot_minute", "yyyy-MM-dd HH:mm"), "filter")
    minute = round_to_minute(site.AS_OF).strftime("%Y-%m-%d %H:%M")
    tonight = {f"{minute} {p.filter}" for p in patching.STANDARD_PROFILES}
    table.replace(patching.patch_snapshot(fleet, site.AS_OF), run, sorted(tonight))
    history = fleet.snapshot_history.unionByName(table.read(table.slices() - tonight))
    return patching.verdict_changes(table.read(tonight), history, site.AS_OF)


def compliance_counts(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Snapshot rows and devices per profile and verdict."""
    return patching.compliance_counts(patching.patch_snapshot(site.open_fleet(spark, fleet_dir), site.AS_OF))


def latest_security_compliance(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Servers per verdict on the latest server security update group.

    Computes only the Servers.Patching.Required.Last profile, without
    reading or writing any stored slice.
    """
    fleet = site.open_fleet(spark, fleet_dir)
    rows = patching.patch_snapshot(fleet, site.AS_OF, _latest_profile())
    return patching.compliance_counts(rows).drop("filter")


def collection_compliance(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Latest-profile verdict counts per configured dashboard collection."""
    fleet = site.open_fleet(spark, fleet_dir)
    snapshot = patching.patch_snapshot(fleet, site.AS_OF)
    return patching.collection_compliance(fleet, snapshot, inventory.read_collection_config(fleet))


def configured_metrics(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Compliance and antivirus-signature counts each configured collection asks for."""
    fleet = site.open_fleet(spark, fleet_dir)
    snapshot = patching.patch_snapshot(fleet, site.AS_OF)
    return patching.configured_metrics(fleet, snapshot, inventory.read_collection_config(fleet))


def missing_updates(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Required updates of the patch group per member of the patch collection."""
    fleet = site.open_fleet(spark, fleet_dir)
    return patching.missing_updates(fleet, site.PATCH_GROUP_ID, site.PATCH_COLLECTION)


def updates_to_apply(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Numbered list of the patch group's updates that some device still requires."""
    return patching.updates_to_apply(site.open_fleet(spark, fleet_dir), site.PATCH_GROUP_ID)


def update_group_status(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Members per state for this month's required groups, per collection."""
    fleet = site.open_fleet(spark, fleet_dir)
    return patching.update_group_status(fleet, site.AS_OF, site.GROUP_STATUS_SERVERS,
                                        site.GROUP_STATUS_WORKSTATIONS)


def compliance_by_host(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Server verdicts per virtual-machine host."""
    return patching.compliance_by_host(patching.patch_snapshot(site.open_fleet(spark, fleet_dir), site.AS_OF))

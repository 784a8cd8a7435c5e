"""Each report's rules on a few hand-built rows whose answer is plain to see; all data are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetscope.operators import deployments, distribution, health, inventory, maintenance, patching
from fleetscope.sinks.tables import SNAPSHOT_SCHEMA, replace_table
from fleetscope.sources.config import collection_config
from tests.conftest import fleet_of, table, ts

NOW = ts("2024-01-30 12:20")


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def members(**collections) -> list[dict]:
    return [{"collection_id": c, "resource_id": r, "name": f"PC{r}"} for c, ids in collections.items() for r in ids]


# ---------------------------------------------------------------- patching

def _snapshot(spark, entries):
    full = [{f.name: None for f in SNAPSHOT_SCHEMA.fields} | {
        "resource_id": r, "name": n, "compliance": v, "filter": f, "state_name": s} for r, n, v, f, s in entries]
    return spark.createDataFrame(full, SNAPSHOT_SCHEMA)


def _configured(spark, switches):
    return [{"collection_id": c, "config": {"collection_type": kind, "label": c.lower(), "updates_last": last,
                                            "updates_overall": "True", "scep": scep}} for c, kind, last, scep in switches]


def test_collections_read_the_latest_slice_of_their_type(spark):
    fleet = fleet_of(spark, collection_members=members(A=[1, 1, 2, 3], B=[1]), device_collections=_configured(
        spark, [("A", "servers", "True", None), ("B", "Phones", "True", None)]) + [{"collection_id": "C"}])
    last = "Servers.Patching.Required.Last"
    snapshot = _snapshot(spark, [(1, "n1", "Failed", last, "a"), (1, "n1", "Failed", last, "b"), (2, None, "Failed", last, "a"),
                                 (3, "n3", "Compliant", last, "a"), (4, "n4", "Compliant", last, "a"),
                                 (1, "n1", "Unknown", "Servers.Patching.Required.Overall", "a")])
    found = patching.collection_compliance(fleet, snapshot, collection_config(fleet.device_collections))
    # a row without a name counts for its device only; no slice belongs to phones
    assert rows(found.select("collection_id", "label", "compliance", "rows", "devices")) == [
        ("A", "a", "Compliant", 1, 1), ("A", "a", "Failed", 2, 2)]


def test_switches_choose_the_metrics_of_a_collection(spark):
    switches = [("A", "Servers", "TRUE", "yes"), ("B", "Servers", " True", "true"), ("C", "Servers", None, None)]
    fleet = fleet_of(spark, collection_members=members(A=[1], B=[1], C=[1]), device_collections=_configured(spark, switches),
                     devices=[{"resource_id": 1, "signature_version": "1.2"}])
    snapshot = _snapshot(spark, [(1, "n", "Failed", "Servers.Patching.Required.Last", "a")])
    found = patching.configured_metrics(fleet, snapshot, collection_config(fleet.device_collections))
    assert rows(found) == [("A", "a", "compliance", "Failed", 1), ("B", "b", "signature", "1.2", 1),
                           ("B", "b", "signature", "Other", 0)]


def test_missing_updates_are_required_members_of_the_group_on_devices_with_a_system(spark):
    catalog = [{"ci_id": 90, "ci_type": 9, "relations": [{"to_ci_id": c, "relation_type": t} for c, t in [(1, 1), (2, 1), (3, 2), (9, 1)]]}]
    catalog += [{"ci_id": c, "ci_type": 8, "title": f"T{c}", "severity": s} for c, s in [(1, 10), (2, 5), (3, 8), (4, 8)]]
    system = {"caption": "Windows Server 2012 R2", "service_pack": None}
    fleet = fleet_of(
        spark, update_catalog=catalog, collection_members=members(A=[1, 1, 2, 3], B=[4]),
        devices=[{"resource_id": r, "netbios_name": f"PC{r}", "operating_system": system if r != 2 else None} for r in (1, 2, 4)],
        update_states=[{"resource_id": r, "ci_id": c, "status": s}
                       for r, c, s in [(1, 1, 2), (1, 1, 2), (1, 2, 2), (1, 3, 2), (1, 4, 2), (1, 9, 2), (2, 1, 2), (3, 1, 2), (4, 1, 2)]])
    found = patching.missing_updates(fleet, 90, "A").select("name", "os_generation", "role", "ci_id", "title", "severity")
    assert rows(found) == [("PC1", "2012 R2", "Other", 1, "T1", "Critical"), ("PC1", "2012 R2", "Other", 2, "T2", "(Unknown)")]


# ---------------------------------------------------------------- health

def test_push_errors_rank_codes_and_take_null_as_one(spark):
    codes = [0, 0, 0, 5, 5, 3, 3, None, None, 7, 8]
    devices = [{"resource_id": i, "push_attempt": {"last_error_code": c, "attempts": 1}} for i, c in enumerate(codes)]
    fleet = fleet_of(spark, devices=devices + [{"resource_id": 99}], collection_members=members(A=[*range(11), 0, 99], B=[99]))
    assert [tuple(r) for r in health.push_errors(fleet, ["A", "B"]).orderBy("rank").collect()] == [
        ("A", 0, 3, 1), ("A", 3, 2, 2), ("A", 5, 2, 3), ("A", None, 2, 4), ("A", 7, 1, 5)]


def test_failed_checks_appear_for_every_spelling_and_without_results(spark):
    check = {"check_guid": "g", "eval_time": None, "result_code": 1, "result_type": 2, "result_detail": "d"}
    devices = [{"resource_id": r, "health": {"last_evaluation_healthy": h}, "health_checks": c}
               for r, h, c in [(1, 2, [check, check]), (2, 2, []), (3, 1, [check]), (4, 2, None)]]
    spelled = [{"collection_id": "A", "resource_id": 1, "name": n} for n in ("PC1", "pc1", "PC1")]
    fleet = fleet_of(spark, devices=devices, collection_members=spelled + members(A=[2, 3, 4]))
    checks = health.failed_health_checks(fleet, ["A"])
    assert rows(checks.select("name", "resource_id", "check_guid", "result_code")) == [
        ("PC1", 1, "g", 1), ("PC2", 2, None, None), ("PC4", 4, None, None), ("pc1", 1, "g", 1)]
    unnamed = checks.withColumn("name", F.when(F.col("resource_id") != 2, F.col("name")))
    assert rows(health.failed_health_check_counts(unnamed)) == [("A", "g", 2), ("A", None, 1)]


def test_identity_conflicts_compare_three_sources_at_every_site(spark):
    def device(r, name, hardware, sites=("S1",), client=True):
        return {"resource_id": r, "is_client": client, "name": name, "domain": "D", "installed_sites": list(sites),
                "hardware_system": {"name": hardware, "domain": "D", "unique_id": "u"}}
    fleet = fleet_of(
        spark, collection_members=members(A=[1, 2, 3, 4, 5, 6]),
        devices=[device(1, "new", "NEW ", ("S1", "S2")), device(2, "a", "b"), device(3, "x", None), device(4, "a", "b", ()),
                 device(5, "a", "b", client=False), device(6, "same", "same")],
        inventory_history=[{"resource_id": r, "revision_id": i, "name": n, "domain": "D"} for i, (r, n) in enumerate(
            [(1, "old"), (1, "old"), (2, "A"), (6, None), (6, "SAME")])])
    # 1: hardware and discovery against "old", twice for two sites; 2: hardware against history, discovery against hardware
    assert rows(health.identity_conflicts(fleet, ["A", "B"])) == [("A", 4 + 2), ("B", 0)]


# ---------------------------------------------------------------- inventory

def test_client_versions_group_nulls_and_skip_other_devices(spark):
    devices = [{"resource_id": r, "is_client": c, "client_version": v, "client_type": t}
               for r, c, v, t in [(1, True, "5", 1), (2, True, "5", 1), (3, True, None, None), (4, True, None, None), (5, None, "5", 1), (6, False, "5", 1)]]
    fleet = fleet_of(spark, devices=devices, collection_members=members(A=[1, 1, 2, 3, 4, 5, 6], B=[7]))
    assert rows(inventory.client_versions(fleet, ["A", "B"])) == [("A", "5", 1, 2), ("A", None, None, 2)]


def test_server_classes_take_the_first_match(spark):
    dmz = "CN=x,dc=DMZ,DC=kestrel,DC=example"
    devices = [("windows server 2008 r2", "A,SMS_domain controller", dmz, "KLAB", "Pack 3 of 2"),
               ("Windows Server 2012", None, dmz, "klab1", "none"), (None, "", None, "x-klab-y", None), ("Linux", None, None, None, "7")]
    fleet = fleet_of(spark, devices=[{"resource_id": 9}] + [
        {"resource_id": i, "operating_system": {"caption": c, "service_pack": p}, "computer_system": {"roles": r},
         "distinguished_name": n, "domain": d} for i, (c, r, n, d, p) in enumerate(devices)])
    assert rows(inventory.classify_servers(fleet)) == [
        (0, "2008 R2", "DC", "2"), (1, "2012", "dmz", None), (2, "Other", "lab", None), (3, "Other", "Other", None)]


def test_primary_devices_have_a_row_for_every_active_relationship(spark):
    def user(name, active, groups):
        return {"user_name": name, "active": active, "user_groups": groups}
    users = [user("ann", True, ["x", "K\\GROUP"]), user("ann", True, ["k\\group"]), user("bob", None, ["K\\Group"]),
             user("cat", False, ["K\\Group"]), user("dan", True, ["K\\Group2"]), user("eve", True, None)]
    fleet = fleet_of(spark, devices=[{"resource_id": 1, "name": "PC1", "user_affinities": users}, {"resource_id": 2}])
    assert rows(inventory.primary_devices(fleet, "K\\Group").select("resource_id", "user_name")) == [(1, "ann"), (1, "ann")]


# ---------------------------------------------------------------- distribution

def test_distribution_statuses_leave_out_marked_paths(spark):
    schema = "server_path string, status string, not_installed long, error long"
    status = spark.createDataFrame([("a", "OK", 0, 0), ("b", "OK", 1, 2), ("xROLE00y", "OK", 9, 9), ("bdp001", "OK", 9, 9),
                                    ("c", None, 5, 5), ("d", "Error", 0, 4)], schema)
    assert rows(distribution.distribution_by_status(status)) == [("Error", 1, 0, 4), ("OK", 2, 1, 2)]


def test_boundary_groups_count_peers_that_downloaded_and_listed_points(spark):
    systems = [("p1", [3], "Windows Azure"), ("p2", [3, 5], "Windows NT Server"), ("p3", [5], "Windows NT Server"), ("p4", [3], "Windows NT Server")]
    week, late = ts("2024-01-25 00:00"), ts("2024-01-30 01:00")
    fleet = fleet_of(
        spark, boundary_groups=[{"boundary_group_id": 1, "name": "G1", "site_systems": ["p1", "p2", "p2", "p3", "gone"]},
                                {"boundary_group_id": 2, "name": "G2", "site_systems": []}],
        site_systems=[{"server_path": p, "roles": r, "resource_type": t} for p, r, t in systems],
        devices=[{"resource_id": r, "is_peer_source": p} for r, p in [(1, True), (2, False), (3, True)]],
        downloads=[{"download_id": i, "client_id": c, "start_time": t, "download_type": 0, "boundary_group_id": 1}
                   for i, (c, t) in enumerate([(1, week), (1, week), (2, week), (3, late)])])
    assert rows(distribution.boundary_group_resources(fleet, NOW)) == [(1, "G1", 1, 1, 1), (2, "G2", 0, 0, 0)]


# ---------------------------------------------------------------- deployments

def test_deployment_details_follow_the_rules_of_their_feed(spark):
    def state(name, feed, status, app, code=None, policy=70, **more):
        return {"resource_id": 1, "machine_name": name, "feed": feed, "assignment_id": 7, "policy_model_id": policy, "status_type": status,
                "app_status_type": app, "error_code": code, "enforcement_state": 1000, "description_id": 6} | more
    fleet = fleet_of(
        spark, devices=[{"resource_id": 1, "health": {"client_state_description": "fine"}}],
        deployment_states=[
            state("asset", "asset", 1, 1, 99), state("asset", "asset", 1, 1, 98), state("differs", "asset", 1, 2),
            state("asset5", "asset", 5, 5), state("unmet", "unmet", 3, 3, resource_id=2), state("unknown", "unknown", None, None),
            state("failed", "error", 5, 5, 42), state("codeless", "error", 5, 5), state("error3", "error", 3, 3, 42),
            state("other", "asset", 1, 1, policy=71)])
    pair = spark.createDataFrame([(7, 70)], "assignment_id long, policy_model_id long")
    found = deployments.deployment_details(fleet, pair).select(
        "machine_name", "description_id", "status_type", "error_code", "enforcement_state", "client_state_description", "status")
    assert rows(found) == [("asset", 6, 1, None, 1000, "fine", "Compliant"), ("failed", 6, 5, 42, 1000, "fine", "Error"),
                           ("unknown", 0, 4, None, 4000, "fine", "Unknown"), ("unmet", 6, 3, None, 1000, None, "Requirements_Not_Met")]


# ---------------------------------------------------------------- windows and stored tables

def test_planned_windows_take_the_place_of_a_collections_own(spark):
    existing = spark.createDataFrame(
        [("A", "w1", "old", NOW, None), ("A", "w2", "old", NOW, NOW), ("B", "w3", "stays", NOW, NOW)],
        "collection_id string, window_id string, name string, start_time timestamp, end_time timestamp")
    planned = spark.createDataFrame([("A", "new", NOW, NOW), ("C", "first", NOW, NOW)],
                                    "collection_id string, name string, start_time timestamp, end_time timestamp")
    found = maintenance.replace_windows(existing, planned).select("collection_id", "window_id", "name", "change")
    assert rows(found) == [("A", "w1", "old", "removed"), ("A", "w2", "old", "removed"), ("A", None, "new", "added"),
                           ("B", "w3", "stays", "kept"), ("C", None, "first", "added")]


def test_a_replaced_table_keeps_nothing_of_its_content(spark, tmp_path):
    path = str(tmp_path / "names")
    many = table(spark, "state_names", [{"topic_type": 1, "state_id": i, "state_name": "x"} for i in range(50)])
    replace_table(many.repartition(5), path)
    for _ in range(2):
        replace_table(many.where("state_id < 2"), path)
        assert rows(spark.read.parquet(path)) == [(1, 0, "x"), (1, 1, "x")]
    replace_table(many.limit(0), path)
    assert spark.read.parquet(path).count() == 0

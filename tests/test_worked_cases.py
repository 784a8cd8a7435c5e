"""Worked cases of the health, inventory, distribution, deployment, window and agent rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetscope.operators import (agent_settings, deployments, distribution, health, inventory,
                                  maintenance)
from tests.conftest import fleet_of, ts

AS_OF = ts("2024-01-30 12:20")


def _dev(rid, **extra):
    row = {"resource_id": rid, "resource_type": 5, "name": f"PC{rid}", "netbios_name": f"PC{rid}",
           "is_client": True, "is_peer_source": False}
    row.update(extra)
    return row


def _members(coll, ids):
    return [{"collection_id": coll, "resource_id": r, "name": f"PC{r}"} for r in ids]


def test_recent_installs_count_hour_boundaries(spark):
    devices = [_dev(1, client_deployment_end=ts("2024-01-29 12:00")),
               _dev(2, client_deployment_end=ts("2024-01-29 11:59")),
               _dev(3, client_deployment_end=ts("2024-02-02 00:00")),
               _dev(4, client_deployment_end=None),
               _dev(5, client_deployment_end=ts("2024-01-30 12:00"), is_client=False)]
    fleet = fleet_of(spark, devices=devices, collection_members=_members("A", range(1, 6)))
    got = {r.collection_id: r.installs for r in health.recent_installs(fleet, ["A", "EMPTY"], AS_OF).collect()}
    assert got == {"A": 2, "EMPTY": 0}


def test_duplicate_mac_is_judged_fleet_wide(spark):
    devices = [_dev(1, mac_addresses=["AA:BB"]), _dev(2, mac_addresses=["aa:bb", "CC:DD"]),
               _dev(3, mac_addresses=["EE:FF", None]), _dev(4, mac_addresses=None)]
    fleet = fleet_of(spark, devices=devices, collection_members=_members("A", [1, 3, 4]) + _members("A", [1]))
    got = {r.collection_id: r.duplicate_mac_entries for r in health.duplicate_macs(fleet, ["A"]).collect()}
    assert got == {"A": 1}


def test_stale_when_any_time_is_old_or_missing(spark):
    fresh = ts("2024-01-29 00:00")
    old = ts("2024-01-01 00:00")
    disc = [{"agent_name": "a", "agent_time": old}, {"agent_name": "b", "agent_time": fresh}]
    devices = [_dev(1, discoveries=disc, last_hw_scan=fresh, last_sw_scan=fresh),
               _dev(2, discoveries=disc, last_hw_scan=fresh, last_sw_scan=None),
               _dev(3, discoveries=[], last_hw_scan=fresh, last_sw_scan=fresh),
               _dev(4, discoveries=disc, last_hw_scan=old, last_sw_scan=fresh)]
    fleet = fleet_of(spark, devices=devices, collection_members=_members("A", range(1, 5)))
    assert health.stale_clients(fleet, ["A"], AS_OF).first().stale == 3


def test_fatal_errors_match_names_ignoring_case_and_collapse_redelivery(spark):
    devices = [_dev(1, netbios_name="PC1"), _dev(2, netbios_name="pc1"), _dev(3)]
    msg = {"site_code": "KXA", "component": "c", "severity": 0, "time": AS_OF, "ins_strings": []}
    messages = [{**msg, "record_id": 7, "machine_name": "Pc1", "message_id": 669},
                {**msg, "record_id": 7, "machine_name": "Pc1", "message_id": 669},
                {**msg, "record_id": 8, "machine_name": "PC3", "message_id": 670}]
    fleet = fleet_of(spark, devices=devices, collection_members=_members("A", [1, 2, 3]),
                     status_messages=messages)
    assert health.fatal_errors(fleet, ["A"]).first().fatal_errors == 2


def test_connectivity_counts_are_zero_without_matches(spark):
    fleet = fleet_of(spark, devices=[_dev(1, presence={"name": "PC1", "online": None, "on_internet": True,
                                                       "access_point": "cmg.example"})])
    row = health.connectivity(fleet, AS_OF).first()
    assert (row.cmg_updates_scan, row.cmg_clients, row.mp_clients) == (0, 0, 0)
    assert row.cutoff == dt.datetime(2024, 1, 30, 0, 20)


def test_os_labels_and_releases(spark):
    devices = [_dev(1, os_name="Microsoft Windows NT Server 10.0", build="10.0.17763"),
               _dev(2, os_name="Microsoft Windows NT Server 10.0", build="10.0.20348"),
               _dev(3, os_name="Microsoft Windows NT Server 10.0", build=None),
               _dev(4, os_name="Microsoft Windows NT Workstation 10.0", build="10.0.19042"),
               _dev(5, os_name="Windows_7 Entreprise 6.1", build="6.1.7601"),
               _dev(6, os_name="Linux Ubuntu", build="x.y"),
               _dev(7, os_name="Windows 7 Entreprise 6.1", build="6.1.7601"),
               _dev(8, os_name="WINDOWS EMBEDDED STANDARD 6.1", build="6.1.7601")]
    got = {r.resource_id: (r.os, r.release, r.family)
           for r in inventory.classify_os(fleet_of(spark, devices=devices)).collect()}
    assert got[1] == ("WindowsServer2016", "1809", "Servers")
    assert got[2] == ("WindowsServer2019", "N/A", "Servers")
    assert got[3] == ("WindowsServer2016", "N/A", "Servers")
    assert got[4] == ("Windows10", "20H2", "Workstations")
    assert got[5] == ("Windows7", "N/A", "Workstations")
    assert got[6] == ("Linux Ubuntu", "N/A", "Unknowns")
    assert got[7] == ("Windows 7 Entreprise 6.1", "N/A", "Workstations")
    assert got[8] == ("Windows7", "N/A", "Workstations")


def test_os_census_merges_equal_raw_names(spark):
    devices = ([_dev(i, os_name="Microsoft Windows NT Workstation 6.1", build="6.1.7601", directory_os="w")
                for i in range(3)]
               + [_dev(10 + i, os_name="Microsoft Windows NT Workstation 6.1 (Tablet)", build="6.1.7601",
                       directory_os="w") for i in range(3)])
    fleet = fleet_of(spark, devices=devices)
    assert inventory.os_census(fleet).first()["count"] == 3
    assert inventory.os_census(fleet, merge_equal=False).first()["count"] == 6


def test_signature_top_five_and_other(spark):
    devices, rid = [], 0
    for version, n in zip("ABCDEFG", (9, 8, 7, 6, 5, 4, 3)):
        for _ in range(n):
            devices.append(_dev(rid, signature_version=version))
            rid += 1
    members = _members("A", range(rid))
    config = spark.createDataFrame([("A", "Lab", True), ("EMPTY", "None", True), ("OFF", "x", False)],
                                   "collection_id string, label string, scep boolean")
    fleet = fleet_of(spark, devices=devices, collection_members=members)
    rows = {(r.collection_id, r.signature_version): r.devices
            for r in inventory.signature_versions(fleet, config).collect()}
    assert rows == {("A", "A"): 9, ("A", "B"): 8, ("A", "C"): 7, ("A", "D"): 6, ("A", "E"): 5,
                    ("A", "Other"): 7, ("EMPTY", "Other"): 0}


def test_distribution_short_name_and_state_counts(spark):
    path = '["Display=\\\\dp01.corp.example\\"]MSWNET:["SMS_SITE=KXA"]\\\\dp01.corp.example\\'
    systems = [{"server_path": path, "site_code": "KXA", "machine_name": "dp01", "resource_type": "Windows NT Server",
                "roles": [3], "components": [],
                "content": [{"package_id": "P1", "package_type": 0, "state": 0},
                            {"package_id": "P2", "package_type": 0, "state": 3},
                            {"package_id": "P3", "package_type": 0, "state": 6},
                            {"package_id": "P4", "package_type": 4, "state": 2}]},
               {"server_path": "nodot", "site_code": "KXA", "machine_name": "x", "resource_type": "x",
                "roles": [], "components": [], "content": [{"package_id": "P1", "package_type": 0, "state": None}]}]
    status = distribution.distribution_status(fleet_of(spark, site_systems=systems))
    names = {r.dp_name for r in status.collect()}
    assert names == {"DP01", None}
    summary = distribution.distribution_summary(status).first()
    assert (summary.dp_ok, summary.dp_error, summary.pkg_error, summary.error_servers) == (1, 2, 2, 1)


def test_content_totals_sum_before_dividing(spark):
    gib = 1 << 30
    downloads = [{"download_id": i, "client_id": i, "start_time": ts("2024-01-25 10:00"), "bytes": 3 * gib // 4,
                  "content_id": "c", "source_type": 4, "download_type": 0, "host_name": "h",
                  "boundary_group_id": g} for i, g in ((1, 1), (2, 2), (2, 2))]
    downloads.append({**downloads[0], "download_id": 9, "start_time": ts("2024-01-30 00:00:01")})
    groups = [{"boundary_group_id": 1, "name": "Branch A", "site_systems": []},
              {"boundary_group_id": 2, "name": "Branch B", "site_systems": []}]
    row = distribution.content_source_totals(fleet_of(spark, downloads=downloads, boundary_groups=groups),
                                             AS_OF).first()
    assert (row.dp_gib, row.branch_cache_gib) == (1, 0)


def test_rollup_recounts_a_machine_in_two_statuses(spark):
    details = spark.createDataFrame(
        [(1, "PC1", 1, 1000), (1, "pc1", 2, 2000)],
        "assignment_id long, machine_name string, status_type int, enforcement_state int"
    ).withColumn("status", F.when(F.col("status_type") == 1, "Compliant").otherwise("In_Progress"))
    rows = {(r.level, r.status, r.enforcement_state): r.machines
            for r in deployments.deployment_rollup(details).collect()}
    assert rows[("total", None, None)] == 1
    assert rows[("status", "Compliant", None)] == 1 and rows[("status", "In_Progress", None)] == 1
    shares = {r.status: r.share for r in deployments.deployment_status_share(details).collect()}
    assert shares == {"Compliant": 0.5, "In_Progress": 0.5}
    empty = details.where(F.lit(False))
    assert deployments.deployment_rollup(empty).count() == 0


def test_upcoming_windows_exclude_both_bounds(spark):
    def win(i, start, enabled=True):
        return {"window_id": str(i), "name": f"w{i}", "description": None, "start_time": start,
                "duration_minutes": 60, "enabled": enabled, "window_type": 1}
    colls = [{"collection_id": "A", "name": "Servers ", "collection_type": 2, "deployments": [],
              "service_windows": [win(1, AS_OF), win(2, AS_OF + dt.timedelta(days=14)),
                                  win(3, AS_OF + dt.timedelta(days=1)),
                                  win(4, AS_OF + dt.timedelta(days=2), enabled=False)]}]
    rows = maintenance.upcoming_windows(fleet_of(spark, device_collections=colls), AS_OF).collect()
    assert [(r.name, r.collection_name, r.end_time) for r in rows] == [
        ("w3", "Servers ", dt.datetime(2024, 1, 31, 13, 20))]


def test_plan_windows_from_second_tuesday(spark):
    colls = [{"collection_id": "A", "name": "a", "collection_type": 2, "deployments": [], "service_windows": [],
              "window_policy": {"offset_days": None, "offset_weeks": None}},
             {"collection_id": "B", "name": "b", "collection_type": 2, "deployments": [], "service_windows": [],
              "window_policy": {"offset_days": 0, "offset_weeks": 0}}]
    rows = {(r.collection_id, r.month): r
            for r in maintenance.plan_windows(fleet_of(spark, device_collections=colls), 2024, [4, 10]).collect()}
    april = rows[("A", 4)]
    assert (april.name, april.start_time, april.end_time) == (
        "MW.April.Week1", dt.datetime(2024, 4, 19, 0, 30), dt.datetime(2024, 4, 19, 6, 0))
    assert rows[("B", 10)].start_time == dt.datetime(2024, 10, 8, 0, 30)


def test_agent_settings_take_last_token_of_last_matching_line(spark):
    # made-up option files for the test: tabs, mixed case, CRLF, a comment naming the key, a missing key
    text = "* TCPPORT 1400 (old)\r\ntcpport\t1500  \r\nTCPServeraddress bk1.example\r\n"
    files = [{"path": "C:\\Program Files\\baclient\\dsm.opt", "text": text},
             {"path": "D:\\DSM_M.OPT", "text": "NODENAME x"},
             {"path": "D:\\other.opt", "text": "TCPPORT 9"}]
    fleet = fleet_of(spark, devices=[_dev(1, agent_files=files), _dev(2, agent_files=[])])
    rows = {r.source: (r.tcp_port, r.server_address)
            for r in agent_settings.extract_agent_settings(fleet, AS_OF).collect()}
    assert rows == {"C:\\Program Files\\baclient\\dsm.opt": ("1500", "bk1.example"),
                    "D:\\DSM_M.OPT": (None, None)}


def test_agent_settings_fresh_under_48_hours(spark):
    records = spark.createDataFrame(
        [(1, AS_OF - dt.timedelta(hours=47, minutes=59)), (2, AS_OF - dt.timedelta(hours=48))],
        "resource_id long, date timestamp")
    fleet = fleet_of(spark, devices=[_dev(1), _dev(2), _dev(3)])
    got = {r.resource_id: r.fresh for r in agent_settings.agent_settings_fresh(fleet, records, AS_OF).collect()}
    assert got == {1: True, 2: False, 3: False}


def test_settings_refresh_replaces_only_hosts_in_the_run(spark, tmp_path):
    path = str(tmp_path / "settings")
    schema = agent_settings.SETTINGS_SCHEMA
    first = spark.createDataFrame([("PC1", 1, "a", "1", "x", AS_OF), ("PC2", 2, "a", "2", "y", AS_OF)], schema)
    agent_settings.refresh_settings_table(spark, first, path)
    second = spark.createDataFrame([("PC1", 1, "b", "3", "z", AS_OF)], schema)
    agent_settings.refresh_settings_table(spark, second, path)
    got = {(r.resource_id, r.source) for r in agent_settings.read_settings_table(spark, path).collect()}
    assert got == {(1, "b"), (2, "a")}


def test_config_csv_switches_are_untrimmed(spark, tmp_path):
    from fleetscope.sources.config import read_collection_config_csv

    path = tmp_path / "config.csv"
    path.write_text("collection_id,collection_type,label,updates_last,updates_overall,scep\n"
                    "A,Servers,LC.Servers, True,TRUE,yes\n"
                    "B,Workstations,LC.Workstations,true,,False\n")
    got = {r.collection_id: (r.updates_last, r.updates_overall, r.scep)
           for r in read_collection_config_csv(spark, str(path)).collect()}
    assert got == {"A": (False, True, False), "B": (True, False, False)}


def test_weekly_totals_from_daily_rows_match_batch(spark):
    from fleetscope.streaming.metrics import weekly_content_totals

    gib = 1 << 30
    daily = spark.createDataFrame(
        [(dt.date(2024, 1, 23), 1, 0, 0, gib // 2, 0, gib // 2),
         (dt.date(2024, 1, 29), 1, 0, 0, gib // 2, 0, gib // 2),
         (dt.date(2024, 1, 30), 1, 0, 0, 5 * gib, 0, 5 * gib),
         (dt.date(2024, 1, 25), 2, 0, 0, 9 * gib, 0, 9 * gib)],
        "day date, boundary_group_id long, cloud_dp_bytes long, peer_cache_bytes long, dp_bytes long, "
        "branch_cache_bytes long, total_bytes long")
    groups = spark.createDataFrame([(1, "Branch"), (2, "Servers HQ")], "boundary_group_id long, name string")
    row = weekly_content_totals(daily, groups, AS_OF).first()
    assert (row.dp_gib, row.cloud_dp_gib) == (1, 0)


def test_client_membership_view_keeps_client_rows_only(spark):
    from fleetscope.operators import scope

    members = [{"collection_id": "A", "resource_id": 1, "name": "PC1", "is_client": True},
               {"collection_id": "A", "resource_id": 2, "name": "PC2", "is_client": False},
               {"collection_id": "A", "resource_id": 3, "name": "PC3", "is_client": None}]
    fleet = fleet_of(spark, devices=[_dev(1), _dev(2), _dev(3)], collection_members=members)
    assert scope.scope_to_collections(fleet, ["A"]).count() == 3
    assert [r.resource_id for r in scope.scope_to_collections(fleet, ["A"], membership="client").collect()] == [1]


def test_codes_translate_by_kind_and_locale_with_code_fallback(spark):
    messages = spark.createDataFrame(
        [("error", "-2016410008", "en-US", "Software change returned error"),
         ("error", "-2016410008", "de-DE", "Fehler"),
         ("client_state", "CH_ClientState1", "en-US", "Active")],
        "kind string, code string, locale string, text string")
    rows = spark.createDataFrame([(-2016410008,), (42,)], "error_code long")
    got = {r.error_code: r.text for r in
           deployments.label_codes_text(rows, messages, "error", "error_code", "en-US").collect()}
    assert got == {-2016410008: "Software change returned error", 42: "42"}


def test_catalog_narrows_like_the_report_choices(spark):
    deps = [{"assignment_id": 1, "application_name": "App", "policy_model_id": 10},
            {"assignment_id": 1, "application_name": "App", "policy_model_id": 11},
            {"assignment_id": 2, "application_name": "Other", "policy_model_id": 20}]
    colls = [{"collection_id": "A", "name": "Desktops ", "collection_type": 2, "service_windows": [],
              "deployments": deps}]
    fleet = fleet_of(spark, device_collections=colls)
    rows = deployments.deployment_catalog(fleet, application="App").collect()
    assert [(r.assignment_id, r.policy_model_id, r.collection_name) for r in rows] == [(1, 11, "Desktops ")]
    assert deployments.deployment_catalog(fleet, collection_id="B").count() == 0


def test_update_group_status_states_per_member(spark):
    from fleetscope.operators import patching

    group = {"ci_id": 50, "ci_type": 9, "unique_id": "g", "title": "Servers Required Monthly 2024-01",
             "date_created": ts("2024-01-10 00:00"), "date_revised": AS_OF, "is_expired": False,
             "relations": [{"to_ci_id": 1, "relation_type": 1}, {"to_ci_id": 2, "relation_type": 1}]}
    critical = {**group, "ci_id": 51, "title": "Servers Required Monthly Critical 2024-01",
                "date_created": ts("2024-01-20 00:00")}
    december = {**group, "ci_id": 52, "date_created": ts("2023-12-31 23:00")}

    def st(rid, ci, status):
        return {"resource_id": rid, "ci_id": ci, "status": status, "state_type": 400, "state_id": 1,
                "last_status_time": AS_OF}
    states = [st(1, 1, 2), st(1, 2, 3),          # missing
              st(2, 1, 3), st(2, 2, 1),          # compliant
              st(3, 1, 3), st(3, 2, None),       # unknown: a NULL status
              st(5, 1, 0)]                       # unknown: status 0
    members = _members("S", [1, 2, 3, 4, 5]) + _members("S", [1])
    fleet = fleet_of(spark, update_catalog=[group, critical, december], update_states=states,
                     collection_members=members,
                     device_collections=[{"collection_id": "S", "name": "Servers", "collection_type": 2,
                                          "service_windows": [], "deployments": []}])
    row = {r.collection_id: r for r in patching.update_group_status(fleet, AS_OF, ["S"], ["W"]).collect()}
    s = row["S"]
    assert (s.ci_id, s.total, s.unknown, s.compliant, s.not_compliant) == (50, 5, 3, 1, 1)
    assert s.compliant_share == 0.2 and s.collection_name == "Servers"
    w = row["W"]
    assert (w.ci_id, w.total, w.compliant_share) == (None, 0, None)


def test_download_week_includes_both_midnights_and_drops_copies(spark):
    base = {"client_id": 1, "bytes": 10, "content_id": "c", "source_type": 3, "download_type": 0,
            "host_name": "h", "boundary_group_id": 7}
    downloads = [{**base, "download_id": 1, "start_time": ts("2024-01-23 00:00")},
                 {**base, "download_id": 2, "start_time": ts("2024-01-30 00:00")},
                 {**base, "download_id": 2, "start_time": ts("2024-01-30 00:00")},
                 {**base, "download_id": 3, "start_time": ts("2024-01-30 00:00:01")},
                 {**base, "download_id": 4, "start_time": ts("2024-01-22 23:59:59")},
                 {**base, "download_id": 5, "start_time": ts("2024-01-25 00:00"), "download_type": 1},
                 {**base, "download_id": 6, "start_time": ts("2024-01-25 00:00"), "bytes": None},
                 {**base, "download_id": 7, "start_time": ts("2024-01-25 00:00"), "source_type": 9}]
    fleet = fleet_of(spark, downloads=downloads)
    row = distribution.download_bytes_by_source(fleet, AS_OF).first()
    assert (row.boundary_group_id, row.name, row.peer_cache_bytes, row.total_bytes, row.dp_bytes) == (
        7, None, 20, 30, 0)


def test_component_errors_match_registration_ignoring_case_and_count_future_times(spark):
    systems = [{"server_path": "p", "site_code": "KXA", "machine_name": "Srv01.corp", "resource_type": "x",
                "roles": [], "components": ["SMS_MP_CONTROL_MANAGER"], "content": []}]
    msg = {"site_code": "kxa", "machine_name": "SRV01.CORP", "component": "sms_mp_control_manager",
           "message_id": 5436, "severity": -1073741824, "ins_strings": []}
    messages = [{**msg, "record_id": 1, "time": ts("2024-01-30 12:00")},
                {**msg, "record_id": 1, "time": ts("2024-01-30 12:00")},
                {**msg, "record_id": 2, "time": ts("2024-02-05 00:00")},
                {**msg, "record_id": 3, "time": ts("2024-01-29 12:20")},
                {**msg, "record_id": 4, "time": ts("2024-01-30 11:00"), "severity": -2147483648},
                {**msg, "record_id": 5, "time": ts("2024-01-30 11:00"), "component": "SMS_OTHER"}]
    rows = health.component_errors(fleet_of(spark, site_systems=systems, status_messages=messages), AS_OF).collect()
    assert [(r.site_code, r.machine_name, r.component, r.message_id, r["count"]) for r in rows] == [
        ("KXA", "Srv01.corp", "SMS_MP_CONTROL_MANAGER", 5436, 2)]


def test_hot_mac_split_gives_the_unsplit_counts(spark):
    # one made-up adapter address on most devices, plus ordinary shared and unique ones
    devices = [_dev(r, mac_addresses=["02:00:4C:4F:4F:50", f"AA:{r:04d}"] + (["BB:01"] if r < 3 else []))
               for r in range(40)]
    devices.append(_dev(99, mac_addresses=["aa:0001"]))
    fleet = fleet_of(spark, devices=devices)
    split = {r.resource_id: r.entries for r in
             health.duplicate_mac_entries_per_device(fleet, salt=4).collect()}
    plain = {r.resource_id: r.entries for r in
             health.duplicate_mac_entries_per_device(fleet, salt=1).collect()}
    assert split == plain
    assert split[0] == 2 and split[1] == 3 and split[5] == 1 and split[99] == 1


def test_downloads_are_remote_unless_the_group_lists_their_host(spark):
    def row(number, host, group=1, size=10, content="C", client=1, **extra):
        return {"download_id": number, "client_id": client, "boundary_group_id": group, "content_id": content, "host_name": host,
                "bytes": size, "source_type": 4, "download_type": 0} | extra

    downloads = [row(1, "NEAR"), row(2, "far"), row(2, "far"), row(3, "far", size=None, client=2), row(4, "unlisted"),
                 row(5, "near", group=2, size=None), row(6, "near", content="c"), row(7, "far", source_type=3), row(8, "far", download_type=1)]
    fleet = fleet_of(spark, downloads=downloads,
                     site_systems=[{"server_path": p, "machine_name": m} for p, m in (("p1", "near"), ("p2", "Near"), ("p3", "FAR"))],
                     boundary_groups=[{"boundary_group_id": 1, "name": "one", "site_systems": ["p1", "p2", "P3"]}])
    assert {tuple(r) for r in distribution.remote_content(fleet).collect()} == {
        (1, "one", "C", 2, 3, 20, 1), (2, None, "C", 1, 1, 0, 0)}

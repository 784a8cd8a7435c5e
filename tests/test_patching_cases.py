"""Worked cases of the patch verdict, back-fill, numbering and snapshot slices, on hand-built rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from fleetscope.operators import patching
from fleetscope.plans.patching import refresh_snapshot
from fleetscope.sinks.tables import read_snapshot, write_snapshot
from tests.conftest import fleet_of, ts

AS_OF = ts("2024-01-30 12:20")
GROUP = 900
PROFILE = patching.Profile("Servers.Patching.Required.Last", "latest", "%serv%req%month%sec%", "C1")

STATE_NAMES = [
    {"topic_type": 400, "state_id": 0, "state_name": "Detection state unknown"},
    {"topic_type": 400, "state_id": 2, "state_name": "Update is required"},
    {"topic_type": 400, "state_id": 3, "state_name": "Update is installed"},
    {"topic_type": 300, "state_id": 1, "state_name": "Compliant"},
    {"topic_type": 402, "state_id": 3, "state_name": "Successfully installed update"},
    {"topic_type": 402, "state_id": 4, "state_name": "Failed to install update"},
    {"topic_type": 402, "state_id": 11, "state_name": "Waiting for user input"},
    # same ids under another topic with another meaning; must not be picked up by id alone
    {"topic_type": 500, "state_id": 4, "state_name": "General failure"},
    {"topic_type": 500, "state_id": 4, "state_name": "General failure"},
]


def _device(rid, os=True, cs=True):
    return {"resource_id": rid, "resource_type": 5, "name": f"SRV{rid}", "netbios_name": f"SRV{rid}",
            "full_domain": "corp.example", "vm_host": f"HV{rid % 3}", "is_peer_source": False,
            "computer_system": {"domain": "corp.example", "roles": ""} if cs else None,
            "operating_system": {"caption": "Windows Server 2019", "service_pack": ""} if os else None}


def _catalog(update_ids):
    group = {"ci_id": GROUP, "ci_type": 9, "unique_id": "g", "title": "Servers Required Monthly Security 2024-01",
             "date_created": ts("2024-01-10 19:00"), "date_revised": ts("2024-01-10 19:00"), "is_expired": False,
             "relations": [{"to_ci_id": u, "relation_type": 1} for u in update_ids]
             + [{"to_ci_id": 999, "relation_type": 2}]}
    updates = [{"ci_id": u, "ci_type": 8, "unique_id": f"u{u}", "title": f"KB{u}", "date_created": AS_OF,
                "date_revised": AS_OF, "is_expired": False} for u in update_ids + [999]]
    return [group] + updates


def _state(rid, ci, topic, sid, status=2):
    return {"resource_id": rid, "ci_id": ci, "status": status, "state_type": topic, "state_id": sid,
            "last_status_time": AS_OF}


def _verdict_fleet(spark):
    states = [
        # device 1: Compliant + Update is installed -> mask 1
        _state(1, 1, 300, 1), _state(1, 2, 400, 3),
        # device 2: Failed to install + Detection state unknown -> 1026, Failed
        _state(2, 1, 402, 4), _state(2, 2, 400, 0),
        # device 3: Detection state unknown + Update is required -> 66, State Unknown
        _state(3, 1, 400, 0), _state(3, 2, 400, 2),
        # device 4: Successfully installed update alone -> 256, In Progress
        _state(4, 1, 402, 3), _state(4, 1, 402, 3),
        # device 5: only an unlisted state name -> NULL mask, Compliant
        _state(5, 1, 402, 11),
        # device 6: a state of the non-member relation and a non-required one only -> Up To Date
        _state(6, 999, 402, 4), _state(6, 1, 402, 4, status=3),
    ]
    members = [{"collection_id": "C1", "resource_id": r, "name": f"srv{r}"} for r in range(1, 9)]
    members.append({"collection_id": "C1", "resource_id": 1, "name": "SRV1"})
    devices = [_device(r) for r in range(1, 7)] + [_device(7, os=False)]
    return fleet_of(spark, devices=devices, collection_members=members, update_states=states,
                    update_catalog=_catalog([1, 2]), state_names=STATE_NAMES)


def test_device_verdicts(spark):
    fleet = _verdict_fleet(spark)
    states = patching.device_patch_states(fleet, [PROFILE])
    got = {r.resource_id: (r.mask, r.compliance) for r in patching.device_compliance(states).collect()}
    assert got == {1: (1, "Compliant"), 2: (1026, "Failed"), 3: (66, "State Unknown"),
                   4: (256, "In Progress"), 5: (None, "Compliant"), 6: (None, "Compliant")}
    up_to_date = states.where(F.col("resource_id") == 6).collect()
    assert [(r.ci_id, r.state_name) for r in up_to_date] == [(None, "Up To Date")]


def test_failed_device_gives_a_snapshot_row_per_state(spark):
    rows = patching.patch_snapshot(_verdict_fleet(spark), AS_OF, [PROFILE])
    two = rows.where(F.col("resource_id") == 2).collect()
    assert sorted(r.state_name for r in two) == ["Detection state unknown", "Failed to install update"]
    assert {r.compliance for r in two} == {"Failed"}


def test_members_without_os_or_device_are_backfilled_once(spark):
    fleet = _verdict_fleet(spark)
    rows = patching.patch_snapshot(fleet, AS_OF, [PROFILE])
    unknown = {r.resource_id: r for r in rows.where(F.col("compliance") == "Unknown").collect()}
    assert set(unknown) == {7, 8}
    assert unknown[7].name == "SRV7.corp.example" and unknown[7].state_name == "Unknown"
    assert unknown[8].name is None and unknown[8].host is None
    assert rows.select("resource_id").distinct().count() == 8


def test_latest_profile_takes_newest_group_then_highest_id(spark):
    base = {"ci_type": 9, "unique_id": "x", "date_revised": AS_OF, "is_expired": False, "relations": []}
    catalog = [
        {**base, "ci_id": 10, "title": "Servers Required Monthly Security A", "date_created": ts("2024-01-10 19:00")},
        {**base, "ci_id": 11, "title": "Servers Required Monthly Security B", "date_created": ts("2024-01-10 19:00")},
        {**base, "ci_id": 12, "title": "SERVERS required MONTHLY sec - Office", "date_created": ts("2024-01-20 00:00")},
        {**base, "ci_id": 13, "title": "Server Baseline", "date_created": ts("2023-01-01 00:00")},
        {**base, "ci_id": 14, "title": "Servers Required Monthly TMP", "date_created": ts("2024-01-21 00:00")},
    ]
    fleet = fleet_of(spark, update_catalog=catalog)
    got = {(r.filter, r.ci_id) for r in patching.select_update_groups(fleet).collect()}
    assert ("Servers.Patching.Required.Last", 11) in got
    assert ("Servers.Patching.Required.Last", 10) not in got
    assert ("Servers.Patching.Required.Overall", 13) in got
    assert ("Servers.Patching.Required.Overall", 12) not in got
    assert ("Servers.Patching.Excluded.Last", 11) in got


def test_updates_are_numbered_by_severity_label_text(spark):
    update_ids = [1, 2, 3, 4]
    catalog = _catalog(update_ids)
    for row, sev in zip(catalog[1:], (10, 6, 2, 0)):
        row["severity"] = sev
        row["bulletin_id"] = f"MS{row['ci_id']}"
    states = [_state(1, u, 400, 2) for u in update_ids]
    fleet = fleet_of(spark, update_catalog=catalog, update_states=states)
    got = [r.severity for r in patching.updates_to_apply(fleet, GROUP).orderBy("row_number").collect()]
    assert got == ["(Unknown)", "Critical", "Low", "Moderate"]


def test_snapshot_slices_replace_independently(spark, tmp_path):
    fleet = _verdict_fleet(spark)
    other = patching.Profile("Servers.Patching.Excluded.Last", "latest", "%serv%req%month%", "C1")
    path = str(tmp_path / "snapshot")
    first = refresh_snapshot(fleet, path, [PROFILE, other])
    before = Counter(map(tuple, first.collect()))
    # rewrite one slice from its own rows, name a second slice with no rows: it is cleared
    own = first.where(F.col("filter") == PROFILE.filter).checkpoint()
    write_snapshot(own, path, [PROFILE.filter, other.filter])
    after = Counter(map(tuple, read_snapshot(spark, path).collect()))
    assert not [r for r in after if r[4] == other.filter]
    assert after == Counter(r for r in before if r[4] == PROFILE.filter)
    write_snapshot(own, path, [PROFILE.filter, other.filter])
    assert Counter(map(tuple, read_snapshot(spark, path).collect())) == after


def test_unnamed_slices_stay(spark, tmp_path):
    fleet = _verdict_fleet(spark)
    keep = patching.Profile("Servers.Patching.Available.Last", "latest", "%serv%req%month%", "C1")
    path = str(tmp_path / "snapshot")
    refresh_snapshot(fleet, path, [PROFILE, keep])
    kept = Counter(map(tuple, read_snapshot(spark, path).where(F.col("filter") == keep.filter).collect()))
    refresh_snapshot(fleet, path, [PROFILE])
    again = Counter(map(tuple, read_snapshot(spark, path).where(F.col("filter") == keep.filter).collect()))
    assert kept == again and kept


def test_snapshot_minute_and_workstation_columns(spark):
    ws = patching.Profile("Workstations.Patching.Required.Last", "latest", "%serv%req%month%", "C1",
                          server_columns=False)
    rows = patching.patch_snapshot(_verdict_fleet(spark), AS_OF + dt.timedelta(seconds=31), [ws]).collect()
    assert {r.snapshot_minute for r in rows} == {dt.datetime(2024, 1, 30, 12, 21)}
    assert {r.snapshot_time for r in rows} == {None} and {r.host for r in rows} == {None}

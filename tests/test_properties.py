"""Rules checked against plain-Python brute force over many generated cases."""

from __future__ import annotations

import calendar
import datetime as dt
import random
import re

from pyspark.sql import functions as F

from fleetscope.functions.rules import STATE_FLAGS, compliance_of_mask, state_flag
from fleetscope.operators import maintenance
from tests.conftest import fleet_of


def _verdict(names):
    flags = {STATE_FLAGS[n] for n in STATE_FLAGS if n.lower() in {x.lower() for x in names}}
    if not flags:
        return None, "Compliant"
    mask = 0
    for f in flags:
        mask |= f
    if mask == 1:
        return mask, "Compliant"
    if mask & (512 | 1024 | 2048):
        return mask, "Failed"
    if mask & 2:
        return mask, "State Unknown"
    return mask, "In Progress"


def test_mask_and_verdict_match_brute_force(spark):
    rng = random.Random(11)
    vocabulary = list(STATE_FLAGS) + ["Up To Date", "Waiting for user input", "Preparing installation"]
    rows = []
    for device in range(400):
        names = rng.sample(vocabulary, rng.randint(1, 4))
        names = [n.upper() if rng.random() < 0.2 else n for n in names]
        rows += [(device, n) for n in names]
    df = spark.createDataFrame(rows, "device int, state_name string")
    got = {r.device: (r.mask, r.compliance) for r in
           df.groupBy("device").agg(F.bit_or(state_flag(F.col("state_name"))).alias("mask"))
           .withColumn("compliance", compliance_of_mask(F.col("mask"))).collect()}
    expected = {}
    for device, name in rows:
        expected.setdefault(device, []).append(name)
    assert got == {d: _verdict(names) for d, names in expected.items()}


def _second_tuesday(year, month):
    days = [d for d in calendar.Calendar().itermonthdates(year, month)
            if d.month == month and d.weekday() == calendar.TUESDAY]
    return days[1]


def test_planned_windows_match_calendar_arithmetic(spark):
    rng = random.Random(5)
    policies = [(f"C{i}", rng.choice([None, 0, 1, 2, 3, 4, 5]), rng.choice([None, 0, 1, 2, 3])) for i in range(12)]
    colls = [{"collection_id": c, "name": c, "collection_type": 2, "deployments": [], "service_windows": [],
              "window_policy": {"offset_days": d, "offset_weeks": w}} for c, d, w in policies]
    fleet = fleet_of(spark, device_collections=colls)
    for year in (2023, 2024, 2026):
        got = {(r.collection_id, r.month): (r.name, r.start_time, r.end_time)
               for r in maintenance.plan_windows(fleet, year, range(1, 13)).collect()}
        for c, d, w in policies:
            d = 3 if d is None else d
            w = 1 if w is None else w
            for month in range(1, 13):
                day = _second_tuesday(year, month) + dt.timedelta(days=d + 7 * w)
                start = dt.datetime(day.year, day.month, day.day, 0, 30)
                name = f"MW.{calendar.month_name[month]}.Week{w}"
                assert got[(c, month)] == (name, start, start + dt.timedelta(hours=5, minutes=30))


def _last_token(text, key):
    if text is None:
        return None
    lines = [line[:-1] if line.endswith("\r") else line for line in text.split("\n")]
    lines = [line.strip(" \t") for line in lines]
    hits = [line for line in lines if key in line.lower()]
    if not hits:
        return None
    tokens = re.split(r"[ \t]+", hits[-1])
    return tokens[-1]


def test_agent_settings_match_brute_force(spark):
    from fleetscope.operators import agent_settings

    # made-up option files for the test: mixed case, tabs, CRLF, comments naming the keys, trailing blanks
    rng = random.Random(3)
    pieces = ["TCPPORT 1500", "tcpport\t1600  ", "* TCPPORT 1400 (old)", "TCPServeraddress bk1.example",
              "tcpserveraddress\tbk2.example\t", "NODENAME x", "", "  ", "COMMMETHOD TCPip"]
    devices, expected = [], {}
    for rid in range(60):
        files = []
        for k in range(rng.randint(0, 2)):
            name = rng.choice(["dsm.opt", "DSM_M.OPT", "dsm_y.opt", "other.opt"])
            sep = rng.choice(["\n", "\r\n"])
            text = sep.join(rng.choice(pieces) for _ in range(rng.randint(0, 6)))
            path = f"C:\\agent{k}\\{name}"
            files.append({"path": path, "text": text})
            if name.lower() in ("dsm.opt", "dsm_m.opt", "dsm_y.opt"):
                expected[(rid, path)] = (_last_token(text, "tcpport"), _last_token(text, "tcpserveraddr"))
        devices.append({"resource_id": rid, "resource_type": 5, "name": f"H{rid}", "netbios_name": f"H{rid}",
                        "is_peer_source": False, "agent_files": files})
    got = {(r.resource_id, r.source): (r.tcp_port, r.server_address) for r in
           agent_settings.extract_agent_settings(fleet_of(spark, devices=devices),
                                                 dt.datetime(2024, 1, 30, tzinfo=dt.timezone.utc)).collect()}
    assert got == expected

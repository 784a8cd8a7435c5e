"""Streams over several batches and across a restart give the batch result."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from fleetscope.operators import distribution, health
from fleetscope.sources.fleet import Fleet
from fleetscope.streaming import metrics as sm
from tests.conftest import data_dir

AS_OF = dt.datetime(2024, 1, 30, 12, 20, tzinfo=dt.timezone.utc)


def _split(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files in ``folder`` (one micro-batch each at one file per trigger)."""
    df.repartition(parts).write.mode("overwrite").parquet(folder)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_download_stream_equals_batch_across_restart(spark, tmp_path):
    fleet = Fleet(spark, data_dir("sf0.01"))
    src = str(tmp_path / "src")
    first, second = fleet.downloads.randomSplit([0.5, 0.5], seed=7)
    _split(spark, first, src + "/part1", 3)
    folder = str(tmp_path / "job")
    sm.stream_download_bytes(sm.table_stream(spark, src + "/*", "downloads", 1), folder)
    # a stop, new files arrive (including redelivered copies), then a restart from the checkpoint
    _split(spark, second.unionByName(first.limit(50)), src + "/part2", 2)
    sm.stream_download_bytes(sm.table_stream(spark, src + "/*", "downloads", 1), folder)
    content = (fleet.downloads.where(F.col("download_type") == 0).dropDuplicates(["download_id"])
               .select(F.to_date("start_time").alias("day"), "boundary_group_id", "source_type", "bytes"))
    expected = distribution.bytes_by_source(content, ["day", "boundary_group_id"])
    assert _rows(sm.latest_version(spark, folder)) == _rows(expected.select(*sm.latest_version(spark, folder).columns))


def test_device_stream_keeps_newest_rows(spark, tmp_path):
    fleet = Fleet(spark, data_dir("sf0.01"))
    src = str(tmp_path / "src")
    _split(spark, fleet.devices, src, 4)
    folder = str(tmp_path / "job")
    sm.stream_metrics(sm.table_stream(spark, src, "devices", 1), folder, AS_OF)
    got = sm.latest_version(spark, folder).drop("line").collect()
    assert got == health.connectivity(fleet, AS_OF).collect()


def test_newest_per_key_prefers_later_batches(spark):
    schema = "resource_id long, v string, _arrival long"
    state = spark.createDataFrame([(1, "old", 0), (2, "kept", 0)], schema)
    batch = spark.createDataFrame([(1, "new")], "resource_id long, v string")
    got = {r.resource_id: r.v for r in sm.newest_per_key(state, batch, ["resource_id"], 1).collect()}
    assert got == {1: "new", 2: "kept"}


def test_latest_status_rows_ignore_arrival_order(spark):
    cols = "resource_id long, ci_id long, status int, state_type int, state_id int, last_status_time timestamp"
    t1, t2 = AS_OF - dt.timedelta(hours=1), AS_OF
    late_old = spark.createDataFrame([(1, 5, 2, 402, 4, t1)], cols)
    early_new = spark.createDataFrame([(1, 5, 3, 402, 3, t2), (1, 5, 3, 402, 3, t2)], cols)
    a = sm.latest_status_rows(early_new.where(F.lit(False)), early_new)
    a = sm.latest_status_rows(a, late_old)
    assert [(r.status, r.state_id) for r in a.collect()] == [(3, 3)]


def test_device_stream_restart_uses_rows_of_later_batches(spark, tmp_path):
    fleet = Fleet(spark, data_dir("sf0.01"))
    src = str(tmp_path / "src")
    folder = str(tmp_path / "job")
    fleet.devices.repartition(2).write.parquet(src + "/part1")
    sm.stream_metrics(sm.table_stream(spark, src + "/*", "devices", 1), folder, AS_OF)
    # later rows for a third of the devices take them off the intranet
    changed = (fleet.devices.where(F.col("resource_id") % 3 == 0)
               .withColumn("presence", F.struct(F.col("presence.name").alias("name"), F.lit(False).alias("online"),
                                                F.col("presence.on_internet").alias("on_internet"),
                                                F.col("presence.access_point").alias("access_point"))))
    changed.write.parquet(src + "/part2")
    sm.stream_metrics(sm.table_stream(spark, src + "/*", "devices", 1), folder, AS_OF)
    latest = fleet.devices.where(F.col("resource_id") % 3 != 0).unionByName(changed)
    expected = health.connectivity(Fleet.from_frames(spark, {"devices": latest}), AS_OF).collect()
    assert sm.latest_version(spark, folder).drop("line").collect() == expected


def test_component_error_windows_update_with_late_rows_across_restart(spark, tmp_path):
    from fleetscope.functions.rules import SEVERITY_ERROR

    fleet = Fleet(spark, data_dir("sf0.01"))
    src = str(tmp_path / "src")
    folder = str(tmp_path / "job")
    messages = fleet.status_messages
    cut = messages.agg(F.expr("percentile_approx(time, 0.5)")).first()[0]
    # the newer half arrives first; older (late) rows and redelivered copies come after a restart
    messages.where(F.col("time") >= F.lit(cut)).write.parquet(src + "/part1")
    sm.stream_component_errors(sm.table_stream(spark, src + "/*", "status_messages", 1), fleet, folder)
    messages.where(F.col("time") < F.lit(cut)).unionByName(messages.limit(100)).write.parquet(src + "/part2")
    sm.stream_component_errors(sm.table_stream(spark, src + "/*", "status_messages", 1), fleet, folder)

    registered = (fleet.site_systems.select("site_code", "machine_name", F.explode("components").alias("component"))
                  .distinct())
    errors = messages.where(F.col("severity") == SEVERITY_ERROR).alias("m")
    matched = errors.join(registered.alias("r"), [F.lower(F.col(f"m.{c}")) == F.lower(F.col(f"r.{c}"))
                                                  for c in ("site_code", "machine_name", "component")])
    expected = (matched.groupBy(F.window("m.time", "24 hours", "1 hour"), F.col("r.site_code"),
                                F.col("r.machine_name"), F.col("r.component"), F.col("m.message_id"))
                .agg(F.count_distinct("m.record_id").alias("count"))
                .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                        "site_code", "machine_name", "component", "message_id", "count"))
    assert _rows(sm.latest_version(spark, folder)) == _rows(expected)

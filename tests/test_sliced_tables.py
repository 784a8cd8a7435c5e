"""Tables and stream state whose writers are stopped between any two steps."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.operators import health
from fleetscope.sinks.sliced import SlicedTable
from fleetscope.sources.fleet import Fleet
from fleetscope.streaming import metrics as sm
from tests.conftest import data_dir
from tests.test_streams import AS_OF

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def _rows(table, **how):
    return sorted(map(tuple, table.read(**how).collect()), key=str)


def _put(spark, table, rows, slices, **how):
    table.replace(spark.createDataFrame(rows, SCHEMA), F.col("k"), slices, **how)


def test_named_slices_are_replaced_and_others_stay(spark, tmp_path):
    table = SlicedTable(spark, str(tmp_path / "t"), SCHEMA)
    assert _rows(table) == [] and table.slices() == set()
    _put(spark, table, [("a", 1), ("b b/=%", 2), ("c", 3), ("unnamed", 9), (None, 9)], ["a", "b b/=%", "c"])
    assert _rows(table) == [("a", 1), ("b b/=%", 2), ("c", 3)]
    for _ in range(3):  # over and over, so that both places of a slice are used again
        _put(spark, table, [("a", 4), ("a", 5)], ["a", "c"])
        assert _rows(table) == [("a", 4), ("a", 5), ("b b/=%", 2)]
    assert _rows(table, slices=["b b/=%", "c"]) == [("b b/=%", 2)] and table.slices() == {"a", "b b/=%"}
    # rows of the table itself
    table.replace(table.read().withColumn("v", F.col("v") + 1), F.col("k"), ["a"])
    assert _rows(table, slices=["a"]) == [("a", 5), ("a", 6)]


def test_a_stop_at_any_step_leaves_the_old_table(spark, tmp_path, monkeypatch):
    table = SlicedTable(spark, str(tmp_path / "t"), SCHEMA)
    for v in range(3):
        _put(spark, table, [("a", v), ("b", v)], ["a", "b"])
    old = _rows(table)
    broken = spark.range(8, numPartitions=4).select(
        F.lit("a").alias("k"), F.when(F.col("id") < 7, F.col("id")).otherwise(F.raise_error("stopped")).alias("v"))
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(broken, F.col("k"), ["a"])
    assert _rows(table) == old
    # the rows are there, the manifest is not
    with monkeypatch.context() as m:
        m.setattr(SlicedTable, "_commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            _put(spark, table, [("a", 7)], ["a", "b"])
    assert _rows(table) == old
    # the older manifest has been removed to make room for a new one
    with monkeypatch.context() as m:
        m.setattr(SlicedTable, "_commit", lambda self, place, *_: spark.createDataFrame([], SCHEMA).write.mode(
            "overwrite").parquet(f"{self.path}/manifest/{place}") or 1 / 0)
        with pytest.raises(ZeroDivisionError):
            _put(spark, table, [("a", 7)], ["a", "b"])
    assert _rows(table) == old
    _put(spark, table, [("a", 7)], ["a", "b"])
    assert _rows(table) == [("a", 7)]


def test_a_repeated_version_starts_from_the_one_before(spark, tmp_path):
    table = SlicedTable(spark, str(tmp_path / "t"), SCHEMA)
    _put(spark, table, [("a", 1), ("b", 1)], ["a", "b"], version=0)
    _put(spark, table, [("a", 2)], ["a"], version=3)
    for _ in range(3):
        assert _rows(table, before=5) == [("a", 2), ("b", 1)]
        _put(spark, table, [("b", 3)], ["b"], version=5)
        assert _rows(table) == [("a", 2), ("b", 3)]


@pytest.mark.parametrize("step", ["_commit", "replace", "_point_to"])
def test_a_stream_stopped_inside_a_batch_loses_and_repeats_nothing(spark, tmp_path, monkeypatch, step):
    fleet = Fleet(spark, data_dir("sf0.001"))
    source, folder = str(tmp_path / "source"), str(tmp_path / "job")
    fleet.devices.repartition(3).write.parquet(source)
    owner = sm if step == "_point_to" else SlicedTable
    calls, real = [], getattr(owner, step)

    def once_more(*args, **kwargs):
        calls.append(1)
        if step != "_commit":
            real(*args, **kwargs)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        if step == "_commit":
            real(*args, **kwargs)

    with monkeypatch.context() as m:
        m.setattr(owner, step, once_more)
        with pytest.raises(PySparkException, match="stopped"):
            sm.stream_metrics(sm.table_stream(spark, source, "devices", 1), folder, AS_OF)
    sm.stream_metrics(sm.table_stream(spark, source, "devices", 1), folder, AS_OF)
    assert sm.latest_version(spark, folder).drop("line").collect() == health.connectivity(fleet, AS_OF).collect()
    state = SlicedTable(spark, folder + "/state", sm.DEVICE_STATE_SCHEMA).read()
    assert state.count() == state.select("resource_id").distinct().count() == fleet.devices.count()

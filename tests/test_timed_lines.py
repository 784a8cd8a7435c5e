"""Time-stamped metric lines come back unchanged, whatever characters they hold."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleetscope.plans import collectors, collectors_sql
from fleetscope.sinks import metric_lines as ml
from tests.conftest import assert_same_rows, data_dir, duck, ts

EPOCH, MICROSECOND = ts("1970-01-01 00:00"), dt.timedelta(microseconds=1)


@pytest.mark.parametrize("folder", [f for f in ("sf0.01", "odd") if os.path.isdir(data_dir(f))])
def test_job_matches_sql(spark, folder):
    path = data_dir(folder)
    assert_same_rows(collectors.metric_backfill(spark, path), duck(path), collectors_sql.METRIC_BACKFILL_SQL)


def test_names_and_values_come_back_unchanged(spark, tmp_path):
    signs = ["\\", "\\\\", " ", ",", "=", "\n", "\r\n", "n", "r", "#", '"', "'", "ü€😀", "\t", "%"]
    texts = ["".join(p) for p in itertools.product(signs, repeat=2)] + ["x", "\\n\\\n", "long \\, " * 5000, ""]
    rows = [(t, texts[-i], texts[i // 2], i - 5, ts("1969-12-31 23:59:59" if i % 2 else "2024-01-30 12:20") + i * MICROSECOND) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "m string, t string, f string, v long, at timestamp")
    line = ml.timed_line(F.col("m"), {"host": F.col("t"), "none": F.lit(None).cast("string")}, F.col("f"), F.col("v"), F.col("at"))
    ml.write_timed_lines(table.select(line), str(tmp_path / "lines"))
    assert spark.read.text(str(tmp_path / "lines")).count() == len(rows)
    back = ml.parsed_lines(spark, str(tmp_path / "lines")).select("measurement", "tags", "field", "value", F.unix_micros("time"))
    key = lambda r: r[3]
    assert sorted(map(tuple, back.collect()), key=key) == [
        (m, {"host": t} if t else {}, f, v, (at - EPOCH) // MICROSECOND) for m, t, f, v, at in sorted(rows, key=key)]


def test_other_text_is_refused(spark, tmp_path):
    (tmp_path / "lines").write_text("Servers Failed=3\n")
    with pytest.raises(PySparkException, match="not a metric line"):
        ml.parsed_lines(spark, str(tmp_path / "lines")).collect()

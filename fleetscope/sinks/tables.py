"""Output tables: the patch snapshot, a slice for each profile, and whole-table replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.sinks.sliced import SlicedTable

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("resource_id", T.LongType()),
    T.StructField("state_name", T.StringType()),
    T.StructField("compliance", T.StringType()),
    T.StructField("filter", T.StringType()),
    T.StructField("snapshot_minute", T.TimestampType()),
    T.StructField("snapshot_time", T.TimestampType()),
    T.StructField("host", T.StringType()),
])
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT_SCHEMA.fields]


def snapshot_table(spark: SparkSession, path: str) -> SlicedTable:
    return SlicedTable(spark, path, SNAPSHOT_SCHEMA)


def write_snapshot(df: DataFrame, path: str, filters: Sequence[str]) -> None:
    """Replace the named ``filter`` slices of the snapshot table at ``path``, all of them at once.

    Every named slice is replaced, and cleared when no new row carries it;
    rows of other slices are left as they were.  Rows of ``df`` whose filter
    is not named are not written.  Writing the same call twice gives the
    same table.
    """
    snapshot_table(df.sparkSession, path).replace(df, F.col("filter"), filters)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The snapshot table at ``path`` in its declared column order."""
    return snapshot_table(spark, path).read()


def replace_table(df: DataFrame, path: str) -> None:
    """Replace the whole Parquet table at ``path`` with ``df`` in one write."""
    df.write.mode("overwrite").parquet(path)

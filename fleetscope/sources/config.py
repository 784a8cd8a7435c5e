"""Dashboard collection configuration: which collections get which metrics.

The configuration arrives either inside ``device_collections`` (the
``config`` struct) or as a header CSV file with the columns collection_id,
collection_type, label, updates_last, updates_overall, scep.  Switches are
raw text and are on only when they equal ``true`` ignoring case, untrimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.functions.common import switch_on

CONFIG_CSV_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in (
    "collection_id", "collection_type", "label", "updates_last", "updates_overall", "scep")])


def typed_config(raw: DataFrame) -> DataFrame:
    """Raw configuration rows (all text) with typed switches."""
    return raw.select("collection_id", "collection_type", "label",
                      switch_on(F.col("updates_last")).alias("updates_last"),
                      switch_on(F.col("updates_overall")).alias("updates_overall"),
                      switch_on(F.col("scep")).alias("scep"))


def read_collection_config_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed configuration from a header CSV file, values kept untrimmed."""
    raw = (spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False).schema(CONFIG_CSV_SCHEMA).csv(path))
    return typed_config(raw)


def collection_config(device_collections: DataFrame) -> DataFrame:
    """Typed configuration of every collection whose ``config`` is set."""
    c = F.col("config")
    raw = device_collections.where(c.isNotNull()).select(
        "collection_id", c["collection_type"].alias("collection_type"), c["label"].alias("label"),
        c["updates_last"].alias("updates_last"), c["updates_overall"].alias("updates_overall"),
        c["scep"].alias("scep"))
    return typed_config(raw)

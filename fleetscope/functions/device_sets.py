"""Sets of devices as bitmaps, for exact distinct counts over overlapping collections.

A set is one row per block of 32,768 device ids, with a bit for each device in
it.  Sets are built in one pass over the rows that name their members, without
moving these rows; afterwards they can be merged, intersected and counted at
the cost of a few kilobytes a block, however many rows they came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def device_sets(rows: DataFrame, *keys: str) -> DataFrame:
    """(keys, ``block``, ``devices``): the set of ``resource_id`` for each value of ``keys``; repeats change nothing."""
    return rows.groupBy(*keys, F.bitmap_bucket_number("resource_id").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("resource_id")).alias("devices"))


def merged_sets(sets: DataFrame, *keys: str) -> DataFrame:
    """The union of all sets that share the values of ``keys``."""
    return sets.groupBy(*keys, "block").agg(F.bitmap_or_agg("devices").alias("devices"))


def common_devices(sets: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """For each set, the devices that the single set ``other`` holds too."""
    both = sets.join(other.select("block", F.col("devices").alias("others")), "block")
    return (both.select(*keys, "block", F.explode(F.array("devices", "others")).alias("devices"))
            .groupBy(*keys, "block").agg(F.bitmap_and_agg("devices").alias("devices")))


def device_counts(sets: DataFrame, *keys: str, name: str = "devices") -> DataFrame:
    """The number of devices in each set."""
    return sets.groupBy(*keys).agg(F.sum(F.bitmap_count("devices")).alias(name))

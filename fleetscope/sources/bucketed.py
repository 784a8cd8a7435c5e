"""Device-sized tables stored in buckets by device.

Reports that bring many facts about a device together shuffle each of these
tables on the device's id.  Stored in buckets of that id they are shuffled once,
when they are written, and every later join and count per device reads them as
they lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetscope.sources.fleet import Fleet

#: The column of each device-sized table that holds the device's id.
DEVICE_KEYS = {"devices": "resource_id", "collection_members": "resource_id", "update_states": "resource_id",
               "deployment_states": "resource_id", "downloads": "client_id"}


def save_bucketed(rows: DataFrame, table: str, path: str, key: str, buckets: int) -> DataFrame:
    """Store ``rows`` below ``path`` as the catalog table ``table``, one sorted file for each bucket of ``key``."""
    (rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", path)
     .mode("overwrite").saveAsTable(table))
    return rows.sparkSession.table(table)


def default_buckets(fleet: Fleet) -> int:
    """As many buckets as the session's shuffles have partitions, a number that follows the cluster's size."""
    return int(fleet.spark.conf.get("spark.sql.shuffle.partitions"))


def bucketed_fleet(fleet: Fleet, database: str, folder: str, buckets: int | None = None) -> Fleet:
    """``fleet`` with its device-sized tables stored below ``folder`` and registered in the catalog's ``database``.

    Tables that are joined have to be stored with the same number of buckets.
    """
    fleet.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    buckets = buckets or default_buckets(fleet)
    return fleet.replace(**{
        name: save_bucketed(fleet.table(name), f"`{database}`.{name}", f"{folder}/{name}", key, buckets)
        for name, key in DEVICE_KEYS.items()})

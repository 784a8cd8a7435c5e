"""What viewers may see: grants on collections, and the collections that these cover.

A collection can be limited to another one, whose members alone it may hold.
A grant therefore covers the whole tree below the granted collection.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.device_sets import common_devices, device_counts, device_sets, merged_sets
from fleetscope.functions.rules import REQUIRED
from fleetscope.sources.fleet import Fleet

#: Walks down from the granted collections.  A path never enters a collection twice, so circles end;
#: a tree deeper than the limit raises an error.
COVERED_COLLECTIONS = """
WITH RECURSIVE covered (granted_id, collection_id, path) MAX RECURSION LEVEL 1000 AS (
  SELECT granted_id, granted_id, array(granted_id) FROM {granted}
  UNION ALL
  SELECT c.granted_id, l.collection_id, array_append(c.path, l.collection_id)
  FROM covered c JOIN {limits} l ON l.limiting_id = c.collection_id
  WHERE NOT array_contains(c.path, l.collection_id))
SELECT DISTINCT granted_id, collection_id FROM covered
"""


def collection_limits(fleet: Fleet) -> DataFrame:
    """(collection_id, limiting_id): every collection with those it is directly limited to."""
    registered = fleet.site_registry.select("collection_id", "limiting_id")
    configured = fleet.device_collections.select("collection_id", F.col("limit_to_collection_id").alias("limiting_id"))
    return registered.unionByName(configured).dropna().distinct()


def registered_grants(fleet: Fleet) -> DataFrame:
    """(token, admin_id, collection_id) of the site's administrative grants; the collection may be NULL."""
    return (fleet.site_registry.where("token is not null and admin_id is not null")
            .select("token", "admin_id", "collection_id").distinct())


def covered_collections(granted: DataFrame, limits: DataFrame) -> DataFrame:
    """(granted_id, collection_id): each collection of ``granted`` with itself and all that is limited to it at any depth."""
    roots = granted.select(F.col("collection_id").alias("granted_id")).dropna().distinct()
    return granted.sparkSession.sql(COVERED_COLLECTIONS, granted=roots, limits=limits)


def viewer_collections(grants: DataFrame, limits: DataFrame | None = None) -> DataFrame:
    """(token, collection_id): the collections that each viewer's grants cover.

    A token stands for every administrator in its grants, and these may see the
    collections of all their grants, whatever token those name.  Without
    ``limits`` a grant covers the granted collection alone.
    """
    identities = grants.select("token", "admin_id").distinct()
    granted = (identities.join(grants.select("admin_id", "collection_id").dropna().distinct(), "admin_id")
               .select("token", "collection_id").distinct())
    if limits is None:
        return granted
    below = covered_collections(granted, limits)
    return (granted.withColumnRenamed("collection_id", "granted_id").join(below, "granted_id")
            .select("token", "collection_id").distinct())


def viewer_patch_report(fleet: Fleet) -> DataFrame:
    """Devices and unpatched devices of every collection that each viewer's grants cover, with a total per viewer.

    The total has no collection and counts each device once.  Members are
    gathered into one device set a collection; all counts, totals over any
    number of overlapping collections included, come from these sets.
    """
    grants = registered_grants(fleet)
    covered = viewer_collections(grants, collection_limits(fleet))
    unpatched = device_sets(fleet.update_states.where(F.col("status") == REQUIRED))
    members = device_sets(fleet.collection_members, "collection_id")

    def counted(rows: DataFrame, sets: DataFrame, key: str) -> DataFrame:
        counts = [device_counts(sets, key), device_counts(common_devices(sets, unpatched, key), key, name="unpatched")]
        return reduce(lambda a, b: a.join(b, key, "left"), counts, rows).fillna(0, ["devices", "unpatched"])

    seen = merged_sets(covered.join(members, "collection_id"), "token")
    names = fleet.device_collections.select("collection_id", F.col("name").alias("collection_name"))
    columns = ["token", "collection_id", "collection_name", "devices", "unpatched"]
    each = counted(covered, members, "collection_id").join(names, "collection_id", "left").select(columns)
    total = counted(grants.select("token").distinct(), seen, "token").withColumns(
        {c: F.lit(None).cast("string") for c in ("collection_id", "collection_name")}).select(columns)
    return each.unionByName(total)

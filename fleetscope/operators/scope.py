"""Collection scoping and access scoping.

A collection is a named, possibly overlapping set of devices; most fleet
queries ask about the members of one or more collections.  Membership rows
may repeat, so every scope is de-duplicated on (collection, device).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Union

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.operators import viewers
from fleetscope.sources.fleet import Fleet


Collections = Union[Sequence[str], DataFrame]


def _restrict(df: DataFrame, collections: Collections) -> DataFrame:
    """Rows of ``df`` whose collection_id is requested.

    A list of ids becomes an ``IN`` filter pushed to the scan; a DataFrame of
    collections (one row per collection of the site's configuration, a
    fixed-size table) is broadcast into a semi join.
    """
    if isinstance(collections, DataFrame):
        ids = collections.select("collection_id").distinct()
        return df.join(ids, "collection_id", "left_semi")
    return df.where(F.col("collection_id").isin(list(collections)))


def members(fleet: Fleet, collections: Collections) -> DataFrame:
    """Distinct (collection_id, resource_id) of the requested collections.

    Partitioned by ``resource_id``: the de-duplication and every later join
    of the members to per-device rows reuse that one shuffle, and a
    collection holding most devices is spread over all partitions.
    """
    return (_restrict(fleet.collection_members, collections)
            .select("collection_id", "resource_id")
            .repartition("resource_id")
            .distinct())


def client_members(fleet: Fleet, collections: Collections) -> DataFrame:
    """Distinct members whose devices row says the agent is installed."""
    clients = fleet.devices.where(F.col("is_client")).select("resource_id")
    return members(fleet, collections).join(clients, "resource_id", "left_semi")


def scope_to_collections(fleet: Fleet, collections: Collections, membership: str = "full") -> DataFrame:
    """Tag devices with each requested collection they belong to.

    One row per (collection_id, resource_id) with a membership row and a
    devices row; ``name`` is the devices name.  ``membership="client"``
    uses the client membership view instead: only membership rows flagged
    as clients.
    """
    if membership == "client":
        rows = _restrict(fleet.collection_members.where(F.col("is_client")), collections)
        scoped = rows.select("collection_id", "resource_id").distinct()
    else:
        scoped = members(fleet, collections)
    return (scoped
            .join(fleet.devices.select("resource_id", "name"), "resource_id")
            .select("collection_id", "resource_id", "name"))


def requested(spark, collections: Collections) -> DataFrame:
    """The requested collection ids as a small DataFrame, to left-join counts onto.

    Grouping by collection drops collections without rows; joining the
    counts onto this list gives them a zero instead.
    """
    if isinstance(collections, DataFrame):
        return collections.select("collection_id").distinct()
    return spark.createDataFrame([(c,) for c in dict.fromkeys(collections)], "collection_id string")


def count_per_collection(spark, counts: DataFrame, collections: Collections,
                         column: str) -> DataFrame:
    """Counts per requested collection, 0 for a collection without rows."""
    return (requested(spark, collections)
            .join(counts, "collection_id", "left")
            .select("collection_id", F.coalesce(F.col(column), F.lit(0)).cast("bigint").alias(column)))


def apply_access_scope(df: DataFrame, fleet: Fleet, grants: DataFrame, viewer_tokens: Sequence[str],
                       limits: DataFrame | None = None) -> DataFrame:
    """Limit a fleet result to devices in the collections a viewer may see.

    ``grants`` holds (token, admin_id, collection_id): which administrative
    identities a viewer's security tokens resolve to, and which collections
    each identity may view.  With ``limits`` (see ``viewers.collection_limits``)
    a grant also covers every collection that is limited to the granted one.
    A result row is kept when its ``resource_id`` is a member of any covered
    collection.  The token ``disabled`` turns the scope off.  This is a report
    filter, not a security boundary.
    """
    if "disabled" in viewer_tokens:
        return df
    allowed = (viewers.viewer_collections(grants, limits).where(F.col("token").isin(list(viewer_tokens)))
               .select("collection_id").distinct())
    visible = (fleet.collection_members.select("collection_id", "resource_id")
               .join(allowed, "collection_id", "left_semi")
               .select("resource_id"))
    return df.join(visible, "resource_id", "left_semi")

"""Inventory: agent versions, OS labels and census, server classes, signatures.

All labels are literal ``CASE`` chains over the device row, so classification
is a projection of the devices scan; the census and version counts are one
aggregate each, with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.rules import (first_service_pack_digit, os_family, os_label, os_release,
                                        server_generation)
from fleetscope.operators.scope import client_members
from fleetscope.sources.config import collection_config
from fleetscope.sources.fleet import Fleet

DC_ROLE_PATTERN = "%Domain_Controller%"


def client_versions(fleet: Fleet, collections: Sequence[str]) -> DataFrame:
    """Client member devices per (collection_id, client_version, client_type)."""
    versions = fleet.devices.select("resource_id", "client_version", "client_type")
    return (client_members(fleet, collections)
            .join(versions, "resource_id")
            .groupBy("collection_id", "client_version", "client_type")
            .agg(F.count(F.lit(1)).alias("devices")))


def classify_os_columns(os_name: Column, build: Column) -> list[Column]:
    label = os_label(os_name, build)
    return [label.alias("os"), os_release(os_name, build).alias("release"),
            os_family(label).alias("family")]


def classify_os(fleet: Fleet) -> DataFrame:
    """OS label, release and family of every devices row."""
    return fleet.devices.select("resource_id", *classify_os_columns(F.col("os_name"), F.col("build")))


def os_census(fleet: Fleet, merge_equal: bool = True) -> DataFrame:
    """Devices per (os, release) across the fleet, as the OS census metric reports it.

    Step 1 counts distinct device names (ignoring case) per raw (OS name,
    build) of devices with a directory OS.  With ``merge_equal`` (the
    metric's rule) raw names whose label, release, build and count all agree
    are merged before summing, which undercounts; ``merge_equal=False``
    gives the true sum.
    """
    raw = (fleet.devices.where(F.col("directory_os").isNotNull())
           .groupBy("os_name", "build")
           .agg(F.count_distinct(F.lower("name")).alias("n")))
    labelled = raw.select(*classify_os_columns(F.col("os_name"), F.col("build")), "n",
                          F.coalesce(F.col("build"), F.lit("0")).alias("bkey"))
    if merge_equal:
        labelled = labelled.select("os", "release", "family", "n", "bkey").distinct()
    return (labelled.groupBy("os", "release")
            .agg(F.first("family").alias("family"), F.sum("n").alias("count"))
            .select("os", "release", "family", F.col("count").cast("bigint")))


def classify_servers_columns(dmz_pattern: str, lab_pattern: str) -> list[Column]:
    """Server generation, role and service pack of a devices row."""
    role = (F.when(F.col("computer_system.roles").ilike(DC_ROLE_PATTERN), "DC")
            .when(F.col("distinguished_name").ilike(dmz_pattern), "dmz")
            .when(F.col("domain").ilike(lab_pattern), "lab")
            .otherwise("Other"))
    return [server_generation(F.col("operating_system.caption")).alias("os_generation"),
            role.alias("role"),
            first_service_pack_digit(F.col("operating_system.service_pack")).alias("service_pack")]


def classify_servers(fleet: Fleet, dmz_pattern: str = "%DC=dmz,DC=kestrel,DC=example%",
                     lab_pattern: str = "%KLAB%") -> DataFrame:
    """Generation, role and service pack of every device with an OS row.

    The distinguished-name and domain patterns that mark DMZ and lab servers
    are site settings, passed as parameters.
    """
    return (fleet.devices.where(F.col("operating_system").isNotNull())
            .select("resource_id", *classify_servers_columns(dmz_pattern, lab_pattern)))


def read_collection_config(fleet: Fleet) -> DataFrame:
    """Typed dashboard switches of every collection that has a configuration."""
    return collection_config(fleet.device_collections)


def signature_versions(fleet: Fleet, config: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` antivirus signature versions per scep-enabled collection, plus Other.

    Counts distinct members with a non-NULL version.  Other = all such
    devices minus the kept counts, 0 when there are no more than ``k``
    versions; a collection without such devices has only its Other row.
    Ranking is a per-collection window over (collection, version) counts,
    whose size is bounded by the number of versions, not of devices.
    """
    scep = config.where(F.col("scep")).select("collection_id", "label")
    versions = fleet.devices.where(F.col("signature_version").isNotNull()).select(
        "resource_id", "signature_version")
    m = fleet.collection_members.select("collection_id", "resource_id").join(
        scep.select("collection_id"), "collection_id", "left_semi").distinct()
    counts = (m.join(versions, "resource_id")
              .groupBy("collection_id", "signature_version")
              .agg(F.count(F.lit(1)).alias("devices")))
    rank = Window.partitionBy("collection_id").orderBy(F.col("devices").desc(),
                                                       F.col("signature_version").asc())
    ranked = counts.withColumn("_rank", F.row_number().over(rank))
    top = ranked.where(F.col("_rank") <= k)
    other = (ranked.groupBy("collection_id")
             .agg(F.sum(F.when(F.col("_rank") > k, F.col("devices")).otherwise(0)).alias("devices")))
    other_rows = (scep.join(other, "collection_id", "left")
                  .select("collection_id", "label", F.lit("Other").alias("signature_version"),
                          F.coalesce(F.col("devices"), F.lit(0)).cast("bigint").alias("devices")))
    top_rows = top.join(scep, "collection_id").select(
        "collection_id", "label", "signature_version", F.col("devices").cast("bigint"))
    return top_rows.unionByName(other_rows)


def primary_devices(fleet: Fleet, group: str) -> DataFrame:
    """Devices with an active relationship to a user of a directory group.

    One row per qualifying (device, user relationship) entry, not
    de-duplicated.  The group compares ignoring case.
    """
    g = group.lower()
    return (fleet.devices.select("resource_id", "resource_type", "name", "unique_id", "domain",
                                 "is_client", F.explode("user_affinities").alias("u"))
            .where(F.col("u.active")
                   & F.exists("u.user_groups", lambda x: F.lower(x) == g))
            .select("resource_id", "resource_type", "name", "unique_id", "domain", "is_client",
                    F.col("u.user_name").alias("user_name")))


__all__ = ["client_versions", "classify_os", "os_census", "classify_servers", "read_collection_config",
           "signature_versions", "primary_devices"]

"""Content distribution: package status on distribution points and client downloads.

Package status lives in the fixed-size site-systems table, so its reports
are small aggregates.  Downloads grow with the fleet: the weekly reports
filter the start time at the scan, drop redelivered rows with one shuffle
on ``download_id`` and then aggregate per boundary group with map-side
partial sums, so the head-office group's quarter of all rows is combined
before it is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.common import ts_lit
from fleetscope.functions.rules import (CLOUD_RESOURCE_TYPE, DP_ROLE, GIB, SOURCE_BRANCH_CACHE,
                                        SOURCE_CLOUD_DP, SOURCE_DP, SOURCE_PEER_CACHE)
from fleetscope.sources.fleet import Fleet

EXCLUDED_PACKAGE_TYPE = 4
ERROR_STATES = (3, 6)
DP_NAME_START = 13
DASHBOARD_EXCLUDED_PATHS = ("%role00%", "%bdp00%")


def short_server_name(path):
    """Characters from position 13 of a server path to just before its first dot, upper-cased.

    NULL when the path has no dot.
    """
    dot = F.instr(path, ".")
    return F.when(dot > 0, F.upper(F.substring(path, F.lit(DP_NAME_START), dot - DP_NAME_START)))


def package_status_label(state):
    return (F.when(state == 0, "OK").when(state.isin(*ERROR_STATES), "Error")
            .when(state.isNotNull(), "In Progress"))


def package_status_code(state):
    return F.when(state == 0, 1).when(state.isin(*ERROR_STATES), 3).when(state.isNotNull(), 2)


def distribution_status(fleet: Fleet, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Package distribution per (server path, state), with short name and status.

    ``exclude`` holds ILIKE patterns of server paths to leave out (the
    dashboard drops ``%role00%`` and ``%bdp00%``); none by default.
    """
    systems = fleet.site_systems
    for pattern in exclude:
        systems = systems.where(~F.col("server_path").ilike(pattern))
    entries = (systems.select("server_path", F.explode("content").alias("c"))
               .where(F.col("c.package_type") != EXCLUDED_PACKAGE_TYPE)
               .select("server_path", F.col("c.state").alias("state")))
    state = F.col("state")
    return (entries.groupBy("server_path", "state")
            .agg(F.count(F.lit(1)).alias("targeted"),
                 F.count_if(state == 0).alias("installed"),
                 F.count_if(~state.isin(0, *ERROR_STATES)).alias("not_installed"),
                 F.count_if(state.isin(*ERROR_STATES)).alias("error"))
            .select("server_path", "state", short_server_name(F.col("server_path")).alias("dp_name"),
                    "targeted", "installed", "not_installed", "error",
                    package_status_label(state).alias("status"),
                    package_status_code(state).alias("status_code")))


def distribution_by_status(status: DataFrame,
                           excluded_paths: tuple[str, ...] = DASHBOARD_EXCLUDED_PATHS) -> DataFrame:
    """Distribution-point rows and package problems per status label, as the dashboard shows them."""
    keep = F.lit(True)
    for pattern in excluded_paths:
        keep = keep & ~F.col("server_path").ilike(pattern)
    return (status.where(keep & F.col("status").isNotNull())
            .groupBy("status")
            .agg(F.count(F.lit(1)).alias("dp_rows"), F.sum("not_installed").alias("not_installed"),
                 F.sum("error").alias("error")))


def distribution_summary(status: DataFrame) -> DataFrame:
    """One row of package-problem totals and OK, in-progress and error distribution points.

    A server counts once per state row, so it can be both OK and in error;
    the ``*_servers`` columns count distinct servers instead.
    """
    named = F.col("dp_name").isNotNull()
    code = F.col("status_code")
    return status.agg(
        F.coalesce(F.sum("not_installed"), F.lit(0)).cast("bigint").alias("pkg_not_installed"),
        F.coalesce(F.sum("error"), F.lit(0)).cast("bigint").alias("pkg_error"),
        F.count_if(named & (code == 1)).alias("dp_ok"),
        F.count_if(named & (code == 2)).alias("dp_in_progress"),
        F.count_if(named & (code == 3)).alias("dp_error"),
        F.count_distinct(F.when(code == 1, F.col("dp_name"))).alias("ok_servers"),
        F.count_distinct(F.when(code == 2, F.col("dp_name"))).alias("in_progress_servers"),
        F.count_distinct(F.when(code == 3, F.col("dp_name"))).alias("error_servers"))


def weekly_downloads(fleet: Fleet, as_of: dt.datetime, days: int = 7,
                     copies_by: Sequence[str] = ("download_id",)) -> DataFrame:
    """Content downloads started in the report week, each download once.

    The week runs from midnight ``days`` days before as_of to midnight of
    as_of, both bounds inclusive, so as_of's own day is left out.  Copies
    agree in all columns; naming further ones in ``copies_by`` lets them be
    found where the rows already lie.
    """
    today = as_of.astimezone(dt.timezone.utc).replace(hour=0, minute=0, second=0, microsecond=0)
    start = today - dt.timedelta(days=days)
    return (fleet.downloads
            .where((F.col("download_type") == 0)
                   & (F.col("start_time") >= ts_lit(start)) & (F.col("start_time") <= ts_lit(today)))
            .select("download_id", "client_id", "boundary_group_id", "source_type", "bytes")
            .dropDuplicates(list(copies_by)))


def bytes_by_source(downloads: DataFrame, keys: list) -> DataFrame:
    """Download bytes per key by content source type, and in total; 0 without contributions."""
    def total(cond=None):
        b = F.col("bytes") if cond is None else F.when(cond, F.col("bytes"))
        return F.coalesce(F.sum(b), F.lit(0)).cast("bigint")

    st = F.col("source_type")
    return downloads.groupBy(*keys).agg(
        total(st == SOURCE_CLOUD_DP).alias("cloud_dp_bytes"),
        total(st == SOURCE_PEER_CACHE).alias("peer_cache_bytes"),
        total(st == SOURCE_DP).alias("dp_bytes"),
        total(st == SOURCE_BRANCH_CACHE).alias("branch_cache_bytes"),
        total().alias("total_bytes"))


def download_bytes_by_source(fleet: Fleet, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Bytes downloaded per boundary group in the report week, by source type."""
    sums = bytes_by_source(weekly_downloads(fleet, as_of, days), ["boundary_group_id"])
    names = fleet.boundary_groups.select("boundary_group_id", "name")
    return (sums.join(names, "boundary_group_id", "left")
            .select("boundary_group_id", "name", "cloud_dp_bytes", "peer_cache_bytes", "dp_bytes",
                    "branch_cache_bytes", "total_bytes"))


def boundary_group_resources(fleet: Fleet, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Per boundary group: peer-cache sources that downloaded in the week, cloud and on-site points."""
    groups = fleet.boundary_groups.select("boundary_group_id", "name", "site_systems")
    peers = fleet.devices.where(F.col("is_peer_source")).select(F.col("resource_id").alias("client_id"))
    peer_clients = (weekly_downloads(fleet, as_of, days)
                    .join(peers, "client_id", "left_semi")
                    .groupBy("boundary_group_id")
                    .agg(F.count_distinct("client_id").alias("peer_clients")))
    points = (fleet.site_systems.where(F.array_contains("roles", DP_ROLE))
              .select("server_path", "resource_type"))
    listed = (groups.select("boundary_group_id", F.explode("site_systems").alias("server_path"))
              .distinct())
    dps = (listed.join(points, "server_path")
           .groupBy("boundary_group_id")
           .agg(F.count_if(F.col("resource_type") == CLOUD_RESOURCE_TYPE).alias("cloud_dps"),
                F.count_if(F.col("resource_type") != CLOUD_RESOURCE_TYPE).alias("dps")))
    return (groups.select("boundary_group_id", "name")
            .join(peer_clients, "boundary_group_id", "left")
            .join(dps, "boundary_group_id", "left")
            .select("boundary_group_id", "name",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("peer_clients", "cloud_dps", "dps")]))


def content_source_totals(fleet: Fleet, as_of: dt.datetime, exclude: str = "%servers%",
                          days: int = 7) -> DataFrame:
    """Whole-GiB totals of the week's workstation content by source.

    Groups with traffic whose name does not match ``exclude``; the bytes are
    summed over the groups first and divided once, rounding down.
    """
    per_group = bytes_by_source(weekly_downloads(fleet, as_of, days), ["boundary_group_id"])
    groups = fleet.boundary_groups.where(~F.col("name").ilike(exclude)).select("boundary_group_id")
    kept = per_group.where(F.col("total_bytes") > 0).join(groups, "boundary_group_id",
                                                          "left_semi")

    sums = kept.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in
                      ("branch_cache_bytes", "cloud_dp_bytes", "dp_bytes", "peer_cache_bytes")])
    # exact integer division of the byte totals, rounding down
    return sums.select(*[F.expr(f"{c}_bytes div {GIB}").alias(f"{c}_gib")
                         for c in ("branch_cache", "cloud_dp", "dp", "peer_cache")])


def download_source_trend(fleet: Fleet, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Content bytes per UTC day and source type over the ``days`` days before as_of's day.

    Each download counts once; NULL bytes add nothing and a NULL source type
    forms its own series.  One aggregate with map-side partial sums.
    """
    today = as_of.astimezone(dt.timezone.utc).replace(hour=0, minute=0, second=0, microsecond=0)
    start = today - dt.timedelta(days=days)
    return (fleet.downloads
            .where((F.col("download_type") == 0) & (F.col("start_time") >= ts_lit(start))
                   & (F.col("start_time") < ts_lit(today)))
            .select("download_id", "start_time", "source_type", "bytes")
            .dropDuplicates(["download_id"])
            .groupBy(F.to_date("start_time").alias("day"), "source_type")
            .agg(F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
                 F.count(F.lit(1)).alias("downloads")))


def remote_content(fleet: Fleet) -> DataFrame:
    """Content that clients of a boundary group download from distribution points outside the group.

    A distribution point belongs to a group when the group lists a server path
    of its host; unknown hosts and groups are outside.  Each download counts
    once.  Downloads are reduced to one row per device and content first, so a
    group with a large share of all downloads is spread over many tasks.
    """
    host = F.lower("host_name")
    points = fleet.site_systems.select("server_path", F.lower("machine_name").alias("host"))
    local = (fleet.boundary_groups.select("boundary_group_id", F.explode("site_systems").alias("server_path"))
             .join(points, "server_path").select("boundary_group_id", "host", F.lit(True).alias("is_local")).distinct())
    keys = ["boundary_group_id", "content_id"]
    remote = F.col("is_local").isNull()
    by_device = (fleet.downloads.where((F.col("download_type") == 0) & (F.col("source_type") == SOURCE_DP))
                 .select(*keys, "client_id", "download_id", "bytes", host.alias("host"))
                 .repartition("client_id", "content_id").dropDuplicates(["client_id", "content_id", "download_id"])
                 .join(local, ["boundary_group_id", "host"], "left")
                 .groupBy(*keys, "client_id")
                 .agg(F.count_if(remote).alias("remote"), F.sum(F.when(remote, F.col("bytes"))).alias("bytes"),
                      F.count("is_local").alias("local")))
    return (by_device.groupBy(*keys)
            .agg(F.count_if(F.col("remote") > 0).alias("devices"), F.sum("remote").alias("remote_downloads"),
                 F.coalesce(F.sum("bytes"), F.lit(0)).alias("remote_bytes"), F.sum("local").alias("local_downloads"))
            .where("remote_downloads > 0")
            .join(fleet.boundary_groups.select("boundary_group_id", "name"), "boundary_group_id", "left")
            .select("boundary_group_id", "name", "content_id", "devices", "remote_downloads", "remote_bytes", "local_downloads"))

"""Structured Streaming versions of the collector metrics.

Two patterns:

* **Latest-row state with batch recomputation** (``stream_metrics``,
  ``stream_compliance_counts``).  Exact distinct counts and chained
  aggregates cannot run as streaming aggregations, and a bit-OR mask could
  never forget a failure that was later repaired, so each micro-batch
  merges its rows into a keyed state table (newest row per key, rewriting
  only the key buckets the batch touches) and then reruns the batch
  operator over that state.  The metric is written as one version per
  batch id below the job folder; a re-executed batch rewrites the same
  version, and the stream checkpoint makes a restart neither lose nor
  repeat input rows.
* **Streaming aggregation** (``stream_component_errors``,
  ``stream_download_bytes``).  Redelivered records are dropped with a
  streaming de-duplication on their id, then counts are kept in Spark's
  state store per window or day.  No watermark is set, because every row
  must count however late it arrives; the price is state that grows with
  the number of distinct ids and windows, which a RocksDB state store
  holds on disk.  The complete result of every batch is written as a
  version named by its batch id.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.functions.rules import GIB, SEVERITY_ERROR
from fleetscope.operators import distribution, health, patching
from fleetscope.sinks import metric_lines as ml
from fleetscope.sinks.sliced import SlicedTable
from fleetscope.sources.fleet import Fleet, table_path
from fleetscope.sources.schemas import SCHEMAS

_ORDER = "_arrival"
_PLACE = "_place"


def version_path(folder: str, batch_id: int) -> str:
    return f"{folder}/batch_{batch_id:010d}"


def fleet_table_stream(spark: SparkSession, fleet_dir: str, table: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """A fleet table (``<fleet_dir>/<table>.parquet``, one file or a folder of part files) as a file stream."""
    path = table_path(fleet_dir, table)
    files = spark.read.schema(SCHEMAS[table]).parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{table}.parquet"):
        return table_stream(spark, fleet_dir, table, max_files_per_trigger, f"{table}.parquet")
    return table_stream(spark, path, table, max_files_per_trigger)


def table_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None,
                 only: str | None = None) -> DataFrame:
    """A folder of Parquet files of one fleet table as a file stream.

    Rows carry their place in the stream (file time, file and row number), so
    that the order of two rows does not depend on the batch they fall into.
    ``only`` names the files of the folder to read.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if only:
        reader = reader.option("pathGlobFilter", only)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    place = F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index")
    return reader.parquet(path).withColumn(_PLACE, place)


def newest_per_key(state: DataFrame, batch: DataFrame, keys: list[str], batch_id: int) -> DataFrame:
    """The newest row per key across the stored state and a new batch (later batches win)."""
    cols = [c for c in batch.columns if c not in (_ORDER, _PLACE)]
    if _PLACE in batch.columns:
        batch = batch.groupBy(*keys).agg(F.max_by(F.struct(*cols), _PLACE).alias("_row")).select("_row.*")
    both = state.unionByName(batch.select(*cols, F.lit(batch_id).cast("long").alias(_ORDER)))
    latest = both.groupBy(*keys).agg(F.max_by(F.struct(*cols, _ORDER), _ORDER).alias("_row"))
    return latest.select("_row.*")


def latest_status_rows(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Update-state rows with the latest status time per (resource_id, ci_id), each once.

    The latest time does not depend on arrival order, so neither does the state.
    """
    both = state.unionByName(batch.select(*state.columns))
    newest = (both.groupBy("resource_id", "ci_id")
              .agg(F.max("last_status_time").alias("_newest")))
    return (both.join(newest, ["resource_id", "ci_id"])
            .where(F.col("last_status_time") == F.col("_newest"))
            .drop("_newest").distinct())


def _run(query_builder, checkpoint: str, trigger_once: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="20 seconds")
    q = writer.start()
    if trigger_once:
        q.awaitTermination()
    return q


Recount = Callable[[DataFrame, DataFrame, DataFrame, DataFrame], DataFrame]


def keyed_state_metric(stream: DataFrame, folder: str, state_schema: T.StructType, keys: list[str],
                       merge: Callable[[DataFrame, DataFrame, int], DataFrame],
                       metric: Callable[[DataFrame], DataFrame], trigger_once: bool = True,
                       buckets: int = 32, recount: Recount | None = None, totals_schema: T.StructType | None = None):
    """Run a stream that keeps keyed state and writes one metric version per batch.

    The state is one table at ``<folder>/state`` sliced into ``buckets`` hash
    buckets of the keys.  A batch reads only the buckets its rows fall into,
    merges them (``merge(previous, batch, batch_id)``) and replaces just those,
    as the state's version ``batch_id``.  A batch that is repeated after a stop
    at any point starts again from the version before its own, which is still
    there.  ``metric`` is then computed over the whole state and written to
    ``<folder>/metric/batch_<id>``; progress goes to ``<folder>/checkpoint``.

    With ``recount`` only the first batch of a run does that.  Later ones call
    ``recount(last metric, batch, state before, state after)``, both states as
    far as the batch's buckets go, so that they cost what their own rows cost.
    ``totals_schema`` then names the metric's columns.
    """
    spark = stream.sparkSession
    state = SlicedTable(spark, folder + "/state", state_schema)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("string")
    totals = SlicedTable(spark, folder + "/totals", totals_schema) if recount else None
    counted = False  # tables beside the stream may have changed since the last run

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal counted
        touched = [r.bucket for r in batch.select(bucket.alias("bucket")).distinct().collect()]
        previous = state.read(touched, before=batch_id)
        state.replace(merge(previous, batch, batch_id), bucket, touched, version=batch_id)
        result = (recount(totals.read(before=batch_id), batch, previous, state.read(touched)) if recount and counted
                  else metric(state.read()))
        if recount:
            totals.replace(result, F.lit("all"), ["all"], version=batch_id)
            result, counted = totals.read(), True
        (result.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(version_path(folder + "/metric", batch_id)))
        _point_to(spark, folder, batch_id)

    return _run(stream.writeStream.foreachBatch(on_batch), folder + "/checkpoint", trigger_once)


def complete_versions(aggregated: DataFrame, folder: str, trigger_once: bool = True):
    """Run a streaming aggregation, writing its complete result per batch as a version."""
    def on_batch(result: DataFrame, batch_id: int) -> None:
        (result.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(version_path(folder + "/metric", batch_id)))
        _point_to(result.sparkSession, folder, batch_id)

    return _run(aggregated.writeStream.outputMode("complete").foreachBatch(on_batch),
                folder + "/checkpoint", trigger_once)


def _point_to(spark: SparkSession, folder: str, batch_id: int) -> None:
    """Record ``batch_id`` as the newest complete metric version (written after the version)."""
    (spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"))
     .write.mode("overwrite").parquet(folder + "/latest"))


def latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete metric version written below ``folder``, without its batch id."""
    batch_id = spark.read.parquet(folder + "/latest").first()["batch_id"]
    return spark.read.parquet(version_path(folder + "/metric", batch_id)).drop("batch_id")


DEVICE_STATE_SCHEMA = T.StructType(SCHEMAS["devices"].fields + [T.StructField(_ORDER, T.LongType())])


def connectivity_over(as_of: dt.datetime):
    """The connectivity metric and its rendered line, over a state of device rows."""
    def metric(devices: DataFrame) -> DataFrame:
        fleet = Fleet.from_frames(devices.sparkSession, {"devices": devices.drop(_ORDER)})
        return health.connectivity(fleet, as_of).select("*", ml.connectivity_line().alias("line"))
    return metric


def stream_metrics(devices: DataFrame, folder: str, as_of: dt.datetime, trigger_once: bool = True):
    """Keep the newest device rows from a device stream; re-emit connectivity after every batch."""
    return keyed_state_metric(
        devices, folder, DEVICE_STATE_SCHEMA, ["resource_id"],
        lambda prev, batch, bid: newest_per_key(prev, batch, ["resource_id"], bid),
        connectivity_over(as_of), trigger_once)


COUNTS_SCHEMA = T.StructType([T.StructField("filter", T.StringType()), T.StructField("compliance", T.StringType()),
                              T.StructField("rows", T.LongType()), T.StructField("devices", T.LongType())])


def stream_compliance_counts(update_states: DataFrame, fleet: Fleet, folder: str, as_of: dt.datetime,
                             trigger_once: bool = True):
    """Keep the latest update-state rows; re-emit the snapshot compliance counts after every batch.

    ``fleet`` supplies the other tables, read whole.  The first batch of a run
    counts every device, later ones only those that they have rows for.
    """
    def metric(states: DataFrame) -> DataFrame:
        snapshot = patching.patch_snapshot(fleet.replace(update_states=states), as_of)
        return patching.compliance_counts(snapshot)

    def recount(counts: DataFrame, batch: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
        return patching.recounted_compliance(counts, fleet.replace(update_states=before), fleet.replace(update_states=after),
                                             batch.select("resource_id").distinct(), as_of)

    return keyed_state_metric(update_states, folder, SCHEMAS["update_states"], ["resource_id"],
                              lambda prev, batch, bid: latest_status_rows(prev, batch), metric, trigger_once,
                              recount=recount, totals_schema=COUNTS_SCHEMA)


def stream_component_errors(messages: DataFrame, fleet: Fleet, folder: str, trigger_once: bool = True):
    """Error messages of registered components over sliding 24-hour windows, per hour.

    Windows start on every whole UTC hour and hold ``start <= t < end``.
    Each record id counts once; a record matching two registered spellings
    counts under each.
    """
    registered = (fleet.site_systems
                  .select("site_code", "machine_name", F.explode("components").alias("component"))
                  .select("site_code", "machine_name", "component",
                          F.lower("site_code").alias("k_site"), F.lower("machine_name").alias("k_machine"),
                          F.lower("component").alias("k_component")).distinct())
    errors = (messages.where(F.col("severity") == SEVERITY_ERROR)
              .select("record_id", "message_id", "time", F.lower("site_code").alias("k_site"),
                      F.lower("machine_name").alias("k_machine"), F.lower("component").alias("k_component")))
    counted = (errors.join(registered, ["k_site", "k_machine", "k_component"])
               .dropDuplicates(["record_id", "site_code", "machine_name", "component"])
               .groupBy(F.window("time", "24 hours", "1 hour"), "site_code", "machine_name", "component",
                        "message_id")
               .agg(F.count(F.lit(1)).alias("count"))
               .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                       "site_code", "machine_name", "component", "message_id", "count"))
    return complete_versions(counted, folder, trigger_once)


def stream_download_bytes(downloads: DataFrame, folder: str, trigger_once: bool = True):
    """Content-download bytes per UTC day and boundary group by source type, from the download stream."""
    content = (downloads.where(F.col("download_type") == 0)
               .dropDuplicates(["download_id"])
               .select(F.to_date("start_time").alias("day"), "boundary_group_id", "source_type", "bytes"))
    return complete_versions(distribution.bytes_by_source(content, ["day", "boundary_group_id"]),
                             folder, trigger_once)


def weekly_content_totals(daily: DataFrame, groups: DataFrame, as_of: dt.datetime,
                          exclude: str = "%servers%", days: int = 7) -> DataFrame:
    """Whole-GiB content totals of the ``days`` UTC days before as_of, from the daily stream result.

    The daily rows (``stream_download_bytes``) of the week are summed per
    boundary group, groups with traffic whose name does not match
    ``exclude`` are kept, and the category sums are divided once.  A
    download starting exactly at midnight of as_of's day belongs to that
    day's bucket and is left out here.
    """
    today = as_of.astimezone(dt.timezone.utc).date()
    week = daily.where((F.col("day") >= F.lit(today - dt.timedelta(days=days))) & (F.col("day") < F.lit(today)))
    per_group = week.groupBy("boundary_group_id").agg(
        *[F.sum(c).alias(c) for c in ("cloud_dp_bytes", "peer_cache_bytes", "dp_bytes", "branch_cache_bytes",
                                      "total_bytes")])
    kept = (per_group.where(F.col("total_bytes") > 0)
            .join(groups.where(~F.col("name").ilike(exclude)).select("boundary_group_id"),
                  "boundary_group_id", "left_semi"))
    sums = kept.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in
                      ("branch_cache_bytes", "cloud_dp_bytes", "dp_bytes", "peer_cache_bytes")])
    return sums.select(*[F.expr(f"{c}_bytes div {GIB}").alias(f"{c}_gib")
                         for c in ("branch_cache", "cloud_dp", "dp", "peer_cache")])


__all__ = ["stream_metrics", "stream_compliance_counts", "stream_component_errors", "stream_download_bytes",
           "fleet_table_stream", "table_stream", "latest_version", "weekly_content_totals"]

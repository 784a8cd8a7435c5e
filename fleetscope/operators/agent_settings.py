"""Backup-agent settings: extraction from collected option files, freshness.

Each host's option files are collected as (path, text) entries of its
devices row.  Extraction is a projection with Spark's higher-order array
functions over the whole text of each file, so it runs in the JVM without
a Python UDF: split into lines, trim, keep the lines naming a setting, take
the last token of the last one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.functions.common import ts_lit
from fleetscope.sinks.sliced import SlicedTable
from fleetscope.sources.fleet import Fleet

OPTION_FILES = ("dsm.opt", "dsm_m.opt", "dsm_y.opt")
PORT_KEY = "tcpport"
ADDRESS_KEY = "tcpserveraddr"
FRESH_FOR = dt.timedelta(hours=48)

SETTINGS_SCHEMA = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("resource_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("tcp_port", T.StringType()),
    T.StructField("server_address", T.StringType()),
    T.StructField("date", T.TimestampType()),
])


def _setting(lines: Column, key: str) -> Column:
    """Last blank- or tab-separated token of the last line containing ``key`` (any case)."""
    matching = F.filter(lines, lambda line: F.lower(line).contains(key))
    last = F.try_element_at(matching, F.lit(-1))
    return F.try_element_at(F.split(last, "[ \t]+"), F.lit(-1))


def collected_files(fleet: Fleet) -> DataFrame:
    """(resource_id, ``host``, ``source``, ``text``) of the files that the devices table holds."""
    return (fleet.devices.select("resource_id", F.col("netbios_name").alias("host"), F.explode("agent_files").alias("f"))
            .select("resource_id", "host", F.col("f.path").alias("source"), F.col("f.text").alias("text")))


def files_of_devices(fleet: Fleet, files: DataFrame) -> DataFrame:
    """Files read from folders (``host``, ``source``, ``text``), given to the devices that they come from.

    Host names compare ignoring case.  Where several records bear a name, the
    files go to the client among them, and to the newest record of those.
    Files of hosts without a record are left out.
    """
    host = F.lower("netbios_name").alias("_host")
    newest = F.struct(F.coalesce("is_client", F.lit(False)), "resource_id")
    owners = fleet.devices.groupBy(host).agg(F.max_by("resource_id", newest).alias("resource_id"),
                                             F.max_by("netbios_name", newest).alias("host"))
    return (files.select(F.lower("host").alias("_host"), "source", "text").join(owners, "_host")
            .select("resource_id", "host", "source", "text"))


def extract_agent_settings(fleet: Fleet, as_of: dt.datetime, file_names: Sequence[str] = OPTION_FILES,
                           files: DataFrame | None = None) -> DataFrame:
    """Server port and address of every backup-agent option file, from the devices table or from ``files``.

    ``files`` are rows of ``sources.option_files.read_option_files``.
    Lines split at LF with a trailing CR dropped and blanks and tabs trimmed;
    comment lines that mention a key count like any other.  NULL when no
    line names the setting.
    """
    names = [n.lower() for n in file_names]
    files = collected_files(fleet) if files is None else files_of_devices(fleet, files)
    file_name = F.lower(F.regexp_extract(F.col("source"), r"([^\\]*)$", 1))
    lines = F.transform(F.split(F.col("text"), "\n"),
                        lambda line: F.regexp_replace(F.regexp_replace(line, "\r$", ""),
                                                      "^[ \t]+|[ \t]+$", ""))
    return (files.where(file_name.isin(names))
            .select("host", "resource_id", "source",
                    _setting(lines, PORT_KEY).alias("tcp_port"),
                    _setting(lines, ADDRESS_KEY).alias("server_address"),
                    ts_lit(as_of).alias("date")))


def agent_settings_fresh(fleet: Fleet, records: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per device: its newest settings record and whether that is under 48 hours old.

    No record means not fresh.
    """
    newest = records.groupBy("resource_id").agg(F.max("date").alias("newest"))
    age_us = F.timestamp_diff("MICROSECOND", F.col("newest"), ts_lit(as_of))
    limit_us = int(FRESH_FOR.total_seconds()) * 1_000_000
    return (fleet.devices.select("resource_id", F.col("netbios_name").alias("host"))
            .join(newest, "resource_id", "left")
            .select("resource_id", "host", "newest",
                    (F.col("newest").isNotNull() & (age_us < limit_us)).alias("fresh")))


def refresh_settings_table(spark: SparkSession, records: DataFrame, path: str,
                           buckets: int = 16) -> None:
    """Replace each host's stored settings records with this run's, keeping other hosts'.

    The table at ``path`` is sliced into ``buckets`` host buckets, which are
    replaced together: a run that stops leaves the table as it was.
    """
    table = SlicedTable(spark, path, SETTINGS_SCHEMA)
    merged = (table.read().join(records.select("resource_id").distinct(), "resource_id", "left_anti")
              .select(*SETTINGS_SCHEMA.fieldNames()).unionByName(records.select(*SETTINGS_SCHEMA.fieldNames())))
    table.replace(merged, F.pmod(F.xxhash64("resource_id"), F.lit(buckets)), map(str, range(buckets)))


def read_settings_table(spark: SparkSession, path: str) -> DataFrame:
    return SlicedTable(spark, path, SETTINGS_SCHEMA).read()


def agent_settings_status(fleet: Fleet, records: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per device: this run's record count and whether its settings are fresh."""
    counts = records.groupBy("resource_id").agg(F.count(F.lit(1)).alias("records"))
    return (agent_settings_fresh(fleet, records, as_of)
            .join(counts, "resource_id", "left")
            .select("resource_id", "host", F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
                    "fresh"))

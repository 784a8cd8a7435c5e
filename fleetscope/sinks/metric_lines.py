"""Metric result rows rendered as line-protocol text, in the collectors' eight shapes.

A line is ``measurement[,tag=value...] field=value[,field=value...]`` with
no timestamp and no type suffix; integers print in plain decimal and spaces
in OS, release and compliance values become ``_``.  Rendering is a
projection with ``concat``; every renderer returns ``(source, line)`` so the
lines of several metrics can be written together in one job.

``timed_line`` and ``parsed_lines`` add a time to each line and read lines back
into columns, whatever characters their names and values hold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.rules import literal_map


def _text(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(""))


def _underscored(c: str) -> Column:
    return F.replace(_text(c), F.lit(" "), F.lit("_"))


def _fields(measurement: Column, pairs: list[tuple[str, str]]) -> Column:
    parts = []
    for i, (field, column) in enumerate(pairs):
        parts += [F.lit(("," if i else "") + field + "="), _text(column)]
    return F.concat(measurement, F.lit(" "), *parts)


def _lines(df: DataFrame, source: str, line: Column) -> DataFrame:
    return df.select(F.lit(source).alias("source"), line.alias("line"))


def connectivity_line() -> Column:
    return _fields(F.lit("Clients"), [
        ("CMG_Updates_Scan", "cmg_updates_scan"), ("CMG_Clients", "cmg_clients"), ("MP_Clients", "mp_clients")])


def connectivity_lines(df: DataFrame) -> DataFrame:
    return _lines(df, "connectivity", connectivity_line())


def client_version_lines(df: DataFrame, measurements: dict[str, str]) -> DataFrame:
    """One line per (collection, version), summed over client types.

    ``measurements`` maps a collection id to its measurement name; other
    collections are not rendered.
    """
    summed = (df.where(F.col("collection_id").isin(list(measurements)))
              .groupBy("collection_id", "client_version").agg(F.sum("devices").alias("n")))
    name = literal_map(measurements)[F.col("collection_id")]
    line = F.concat(name, F.lit(",ClientVersion="), _text("client_version"), F.lit(" Count="), _text("n"))
    return _lines(summed, "client_versions", line)


def os_census_lines(df: DataFrame) -> DataFrame:
    line = F.concat(_text("family"), F.lit("Versions,OS=_"), _underscored("os"), F.lit(",OSVersion=_"),
                    _underscored("release"), F.lit(" Count="), _text("count"))
    return _lines(df, "os_census", line)


def distribution_summary_lines(df: DataFrame) -> DataFrame:
    return _lines(df, "distribution_summary", _fields(F.lit("DistributionPoints"), [
        ("DP_OK", "dp_ok"), ("PKG_Not_Installed", "pkg_not_installed"), ("PKG_Error", "pkg_error"),
        ("DP_In_Progress", "dp_in_progress"), ("DP_Error", "dp_error")]))


def content_source_lines(df: DataFrame) -> DataFrame:
    return _lines(df, "content_source_totals", _fields(F.lit("Content_WKS"), [
        ("BranchCache", "branch_cache_gib"), ("CloudDP", "cloud_dp_gib"), ("DP", "dp_gib"),
        ("PeerCache", "peer_cache_gib")]))


def signature_lines(df: DataFrame) -> DataFrame:
    line = F.concat(_text("label"), F.lit(".SCEP,AntivirusSignatureVersion=_"), _text("signature_version"),
                    F.lit(" Count="), _text("devices"))
    return _lines(df, "signature_versions", line)


def collection_compliance_lines(df: DataFrame) -> DataFrame:
    line = F.concat(_text("label"), F.lit(".Last "), _underscored("compliance"), F.lit("="), _text("rows"))
    return _lines(df, "collection_compliance", line)


def compliance_count_lines(df: DataFrame) -> DataFrame:
    line = F.concat(_text("filter"), F.lit(" "), _underscored("compliance"), F.lit("="), _text("rows"))
    return _lines(df, "compliance_counts", line)


def measurement_of(line: Column) -> Column:
    """The measurement of a line: the text before its first comma or blank."""
    return F.regexp_extract(line, r"^[^, ]*", 0)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the lines of one collection run as text files, one folder per source."""
    lines.select("source", "line").write.mode("overwrite").partitionBy("source").text(path)


def read_lines(spark, path: str) -> DataFrame:
    """Lines written by ``write_lines``, as (source, line)."""
    return spark.read.text(path).select("source", F.col("value").alias("line"))


#: A name or value inside a line: signs that end one, and line breaks, stand behind a backslash.
_TOKEN = r"(?:[^\\ ,=]++|\\.)*+"
_ESCAPES = (("\\", "\\\\"), (" ", "\\ "), (",", "\\,"), ("=", "\\="), ("#", "\\#"), ("\n", "\\n"), ("\r", "\\r"))
_LINE = rf"^({_TOKEN})((?:,{_TOKEN}={_TOKEN})*+) ({_TOKEN})=(-?[0-9]+) (-?[0-9]+)$"


def escaped(text: Column) -> Column:
    """``text`` as a name or value of a line."""
    return reduce(lambda c, pair: F.replace(c, F.lit(pair[0]), F.lit(pair[1])), _ESCAPES, text)


def unescaped(token: Column) -> Column:
    """The text that ``escaped`` made ``token`` of."""
    def plain(part: Column) -> Column:  # holds no backslash of the text itself
        for sign, letter in (("\n", "n"), ("\r", "r"), ("", "")):
            part = F.replace(part, F.lit("\\" + letter), F.lit(sign))
        return part

    return F.array_join(F.transform(F.split(token, r"\\\\", -1), plain), "\\")


def timed_line(measurement: Column, tags: dict[str, Column], field: Column, value: Column, time: Column) -> Column:
    """A line with one whole-number field and its time in nanoseconds; a tag that is NULL or empty is left out."""
    marks = [F.when(tag != "", F.concat(F.lit(f",{name}="), escaped(tag))).otherwise("") for name, tag in tags.items()]
    return F.concat(escaped(measurement), *[F.coalesce(m, F.lit("")) for m in marks], F.lit(" "), escaped(field), F.lit("="),
                    value.cast("string"), F.lit(" "), (F.unix_micros(time) * 1000).cast("string"))


def write_timed_lines(lines: DataFrame, path: str) -> None:
    """Write a single column of lines as text files."""
    lines.write.option("lineSep", "\n").text(path)


def parsed_lines(spark: SparkSession, path: str) -> DataFrame:
    """(measurement, tags, field, value, time) of the lines that ``write_timed_lines`` wrote; any other line is an error."""
    part = lambda i: F.regexp_extract("value", _LINE, i)
    tags = lambda i: F.transform(F.regexp_extract_all(part(2), F.lit(f",({_TOKEN})=({_TOKEN})"), i), unescaped)
    known = F.when(F.col("value").rlike(_LINE), F.col("value")).otherwise(F.raise_error(F.concat(F.lit("not a metric line: "), "value")))
    return spark.read.option("lineSep", "\n").text(path).select(known.alias("value")).select(
        unescaped(part(1)).alias("measurement"), F.map_from_arrays(tags(1), tags(2)).alias("tags"), unescaped(part(3)).alias("field"),
        part(4).cast("long").alias("value"), F.timestamp_micros(F.call_function("div", part(5).cast("long"), F.lit(1000))).alias("time"))

"""Helpers shared by the operators: switches, time arithmetic, numbers of partitions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that one task sorts or groups at a time.
TASK_ROWS = 250_000


def partitions_for(*tables: DataFrame) -> int:
    """Partitions over which the rows of all tables are dealt, so that a task gets about ``TASK_ROWS``.

    Adaptive execution goes by compressed bytes, and rows that repeat most of
    their values take few: left to itself it gives a task millions of them.
    """
    return max(1, -(-sum(t.count() for t in tables) // TASK_ROWS))


def switch_on(raw: Column) -> Column:
    """A configuration switch is on only when its raw text equals true, ignoring case.

    No trimming: ``' True'`` and ``yes`` are off, and NULL is off.
    """
    return F.coalesce(F.lower(raw) == "true", F.lit(False))


def utc(ts: dt.datetime) -> dt.datetime:
    """``ts`` as an aware UTC datetime (naive values are taken to be UTC)."""
    return ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts.astimezone(dt.timezone.utc)


def ts_lit(ts: dt.datetime) -> Column:
    """A TIMESTAMP literal for a UTC instant."""
    return F.lit(utc(ts)).cast("timestamp")


def hour_boundaries(later: Column, earlier: Column) -> Column:
    """Hour boundaries crossed from ``earlier`` to ``later``.

    Both sides are truncated to the hour first, so 10:59 to 11:01 is one hour
    (where a plain difference of the instants would give zero).
    """
    return F.timestamp_diff("HOUR", F.date_trunc("hour", earlier), F.date_trunc("hour", later))


def add_minutes(ts: Column, minutes: Column) -> Column:
    return F.timestamp_add("MINUTE", minutes, ts)


def round_to_minute(ts: dt.datetime) -> dt.datetime:
    """Round to the nearest minute, half a minute rounding up."""
    ts = utc(ts) + dt.timedelta(seconds=30)
    return ts.replace(second=0, microsecond=0)

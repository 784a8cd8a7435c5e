"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def per_class_sample(rows: DataFrame, label: str, key: Column, most: int) -> DataFrame:
    """At most ``most`` rows with different keys of every non-null label, chosen by a hash of ``key`` alone.

    The classes are found first, then the largest of the ``most`` smallest
    different hashes of each, and only rows up to it are gathered.  So copies
    take no places from other rows, and no task sorts or gathers more than
    ``most`` different keys of a class however large the class is.  Of rows
    with equal keys the smallest one stands for all.
    """
    marked = rows.where(F.col(label).isNotNull()).withColumns({"__key": key, "__hash": F.xxhash64(key)})
    classes = sorted(r[0] for r in marked.select(label).distinct().collect())
    if not classes:
        return rows.limit(0)
    last = reduce(DataFrame.unionByName, [
        marked.where(F.col(label) == value).select("__hash").distinct().orderBy("__hash").limit(most)
        .agg(F.lit(i).alias("i"), F.max("__hash").alias("hash")) for i, value in enumerate(classes)])
    early = reduce(or_, [(F.col(label) == classes[r.i]) & (F.col("__hash") <= r.hash) for r in last.collect()])
    return (marked.where(early).distinct().groupBy(F.col(label).alias("__label"), "__hash")
            .agg(F.min(F.struct("__key", *rows.columns)).alias("__row")).select(*[f"__row.{c}" for c in rows.columns]))

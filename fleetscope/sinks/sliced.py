"""Parquet tables whose slices are replaced all at once or not at all.

Each slice has two places.  New rows go to the place that no reader is sent to,
and a one-row manifest then names the valid place of every slice.  The manifest
itself has two places as well, of which the one with the higher version counts.
So a run that stops at any point leaves either the old table or the new one, the
table before the last version can still be read, and no old files pile up.

One writer at a time; a reader has to finish before the second write after its
start.  Rows may be read from the table that they replace.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MANIFEST = "version long, places map<string,int>"


class SlicedTable:
    """The table at ``path``; ``schema`` names the columns of its rows."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path, schema

    def _manifest(self, before: int | None = None) -> tuple[int, Row | None]:
        """(its place, the newest manifest), with ``before`` the newest of an earlier version than that."""
        found = []
        for place in (0, 1):
            try:
                row = self.spark.read.schema(_MANIFEST).parquet(f"{self.path}/manifest/{place}").first()
            except AnalysisException:  # nothing was ever written there
                continue
            if row and (before is None or row.version < before):
                found.append((row.version, place, row))
        version, place, row = max(found, key=lambda f: f[:2], default=(None, 1, None))
        return place, row

    def slices(self) -> set[str]:
        """The slices that hold rows."""
        row = self._manifest()[1]
        return set(row.places) if row else set()

    def read(self, slices: Iterable[str] | None = None, before: int | None = None) -> DataFrame:
        """The rows of the table, or of some slices, as they are now or were before version ``before``."""
        row = self._manifest(before)[1]
        places = row.places if row else {}
        wanted = [s for s in places if slices is None or s in set(slices)]
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        at = lambda place: [s for s in wanted if places[s] == place]
        stored = T.StructType(self.schema.fields + [T.StructField("__place", T.IntegerType()),
                                                    T.StructField("__slice", T.StringType())])
        valid = reduce(or_, [(F.col("__place") == p) & F.col("__slice").isin(at(p)) for p in (0, 1) if at(p)])
        return self.spark.read.schema(stored).parquet(f"{self.path}/data").where(valid).select(self.schema.fieldNames())

    def replace(self, rows: DataFrame, slice_of: Column, slices: Iterable[str], version: int | None = None) -> None:
        """Put ``rows`` in place of everything that ``slices`` hold; those without rows become empty.

        Rows of other slices are not written.  ``version`` numbers the write, so
        that a repeated one starts from the same table as the first time.
        """
        named = list(dict.fromkeys(slices))
        if not named:
            return
        place, last = self._manifest(version)
        places = dict(last.places) if last else {}
        free = {s: 1 - places.get(s, 1) for s in named}
        target = F.element_at(F.create_map(*[F.lit(x) for item in free.items() for x in item]), F.col("__slice"))
        counts = Observation()
        (rows.select(*self.schema.fieldNames(), slice_of.cast("string").alias("__slice"))
         .where(F.col("__slice").isin(named)).withColumn("__place", target)
         .observe(counts, *[F.count_if(F.col("__slice") == s).alias(f"n{i}") for i, s in enumerate(named)])
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("__place", "__slice")
         .parquet(f"{self.path}/data"))
        filled = counts.get
        for i, s in enumerate(named):
            if filled.get(f"n{i}"):
                places[s] = free[s]
            else:
                places.pop(s, None)
        self._commit(1 - place, version if version is not None else last.version + 1 if last else 0, places)

    def _commit(self, place: int, version: int, places: dict[str, int]) -> None:
        (self.spark.createDataFrame([(version, places)], _MANIFEST).coalesce(1)
         .write.mode("overwrite").parquet(f"{self.path}/manifest/{place}"))

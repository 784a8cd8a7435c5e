"""Loading the fleet tables.

``Fleet`` reads each table of a fleet folder (``<root>/<table>.parquet``) with
its declared schema, after checking the file schema against it, which costs
only a footer read.  ``load_fleet`` additionally scans the promised-filled
columns and reports, per table, the row count and whether it conforms.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.sources.schemas import NOT_NULL, REPORT_SCHEMAS, SCHEMAS, conforms


class SchemaMismatch(ValueError):
    """A fleet table does not carry its declared columns and types."""


DECLARED = SCHEMAS | REPORT_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


class Fleet:
    """The named fleet tables of one folder, read lazily with declared schemas.

    ``check=True`` compares every table's file schema with the declared one
    on first use and raises ``SchemaMismatch`` instead of reading it, so a
    dependent job stops before it computes anything.
    """

    def __init__(self, spark: SparkSession, root: str, check: bool = True):
        self.spark = spark
        self.root = root
        self.check = check
        self.catalog = False
        self.database: str | None = None
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str | None = None, check: bool = True) -> "Fleet":
        """A fleet whose tables are catalog tables or views named like the fleet tables.

        ``database`` qualifies the names; with None the current database is
        used.  Each table is checked against its declared schema and
        projected to the declared columns (names matched ignoring case).
        """
        fleet = cls(spark, "", check=check)
        fleet.catalog = True
        fleet.database = database
        return fleet

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Fleet":
        """A fleet over DataFrames already in hand (a stream batch, a test)."""
        fleet = cls(spark, "", check=False)
        fleet._frames.update(frames)
        return fleet

    def replace(self, **frames: DataFrame) -> "Fleet":
        """A copy of this fleet with some tables swapped for other DataFrames."""
        fleet = Fleet(self.spark, self.root, self.check)
        fleet.catalog, fleet.database = self.catalog, self.database
        fleet._frames = {**self._frames, **frames}
        return fleet

    def _catalog_table(self, name: str) -> DataFrame:
        declared = DECLARED[name]
        qualified = f"{self.database}.{name}" if self.database else name
        df = self.spark.table(qualified)
        if self.check and not conforms(df.schema, declared):
            raise SchemaMismatch(f"{qualified} does not match its declared schema")
        present = {f.name.lower(): f.name for f in df.schema.fields}
        return df.select(*[F.col(present[f.name.lower()]).alias(f.name) for f in declared.fields
                           if f.name.lower() in present])

    def table(self, name: str) -> DataFrame:
        if name not in self._frames and self.catalog:
            self._frames[name] = self._catalog_table(name)
        if name not in self._frames:
            declared = DECLARED[name]
            path = table_path(self.root, name)
            if self.check:
                actual = self.spark.read.parquet(path).schema
                if not conforms(actual, declared):
                    raise SchemaMismatch(f"{name} at {path} does not match its declared schema")
            self._frames[name] = self.spark.read.schema(declared).parquet(path)
        return self._frames[name]

    def require_promises(self, *names: str) -> None:
        """Raise ``SchemaMismatch`` if a column that is never NULL by promise holds a NULL in one of the tables.

        Jobs that replace stored tables call this before they write.
        """
        require_conforming(reduce(DataFrame.unionByName, [table_conformance(n, self.table(n)) for n in names]))

    def __getattr__(self, name: str) -> DataFrame:
        if name in DECLARED:
            return self.table(name)
        raise AttributeError(name)


def table_conformance(name: str, df: DataFrame) -> DataFrame:
    """One row (table_name, row_count, conforms) for a table as it was read."""
    declared = SCHEMAS[name]
    type_ok = conforms(df.schema, declared)
    present = {f.name.lower(): f.name for f in df.schema.fields}
    promised = NOT_NULL.get(name, ())
    missing = [c for c in promised if c.lower() not in present]
    nulls = [F.count_if(F.col(present[c.lower()]).isNull()) for c in promised
             if c.lower() in present]
    no_nulls = reduce(lambda a, b: a & b, [n == 0 for n in nulls], F.lit(True))
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        (F.lit(type_ok and not missing) & no_nulls).alias("conforms"),
    )


def load_fleet(spark: SparkSession, root: str) -> DataFrame:
    """Row count and conformance of every fleet table in ``root``.

    Each table is read with its own file schema so that a non-conforming
    table is still counted; the null promises cost one aggregate per table,
    which reads only the promised columns.
    """
    parts = [table_conformance(name, spark.read.parquet(table_path(root, name)))
             for name in SCHEMAS]
    return reduce(DataFrame.unionByName, parts)


def require_conforming(report: DataFrame) -> None:
    """Raise ``SchemaMismatch`` naming the tables a ``load_fleet`` report flags."""
    bad = [r.table_name for r in report.where(~F.col("conforms")).select("table_name").collect()]
    if bad:
        raise SchemaMismatch("tables do not conform: " + ", ".join(sorted(bad)))

"""Shared fixtures: one local Spark session, DuckDB views over a fleet folder."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from fleetscope.session import build_session
from fleetscope.sources.schemas import SCHEMAS

FLEET_TABLES = tuple(SCHEMAS)


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fleetscope-test-", dir="/tmp")
    session = build_session("local[4]", shuffle_partitions=4, extra={
        "spark.sql.warehouse.dir": scratch + "/warehouse",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    # use the session's checkpoint folder when one is configured, a scratch folder otherwise
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_sql(con, sql):
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same_rows(df, con, sql):
    cur = con.execute(sql)
    sql_cols = [d[0] for d in cur.description]
    assert df.columns == sql_cols, (df.columns, sql_cols)
    expected = Counter(tuple(_norm(v) for v in r) for r in cur.fetchall())
    got = rows_of_spark(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"missing {sum(missing.values())} e.g. {list(missing)[:3]}; "
        f"extra {sum(extra.values())} e.g. {list(extra)[:3]}")


def table(spark, name: str, rows: list[dict]):
    """A fleet table of hand-built rows; absent columns are NULL."""
    schema = SCHEMAS[name]
    full = [{f.name: r.get(f.name) for f in schema.fields} for r in rows]
    return spark.createDataFrame(full, schema)


def fleet_of(spark, **rows):
    """A fleet whose tables hold the given rows (every other table empty)."""
    from fleetscope.sources.fleet import Fleet

    return Fleet.from_frames(spark, {n: table(spark, n, rows.get(n, [])) for n in SCHEMAS})


def ts(text: str) -> dt.datetime:
    """A UTC instant from 'YYYY-MM-DD HH:MM[:SS]' text."""
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
    return dt.datetime.strptime(text, fmt).replace(tzinfo=dt.timezone.utc)

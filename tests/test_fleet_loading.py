"""Loading: declared schemas are enforced and the load report flags broken promises."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetscope.plans import patching as patch_jobs
from fleetscope.sources.fleet import Fleet, SchemaMismatch, load_fleet, require_conforming
from fleetscope.sources.schemas import SCHEMAS
from tests.conftest import data_dir


def _copy(spark, src, dst, change=None):
    for name in SCHEMAS:
        df = spark.read.parquet(f"{src}/{name}.parquet")
        if change and name in change:
            df = change[name](df)
        df.coalesce(1).write.mode("overwrite").parquet(f"{dst}/{name}.parquet")


def test_a_wrong_column_type_stops_the_job(spark, tmp_path):
    folder = str(tmp_path / "fleet")
    _copy(spark, data_dir("sf0.001"), folder,
          {"update_states": lambda df: df.withColumn("status", F.col("status").cast("string"))})
    with pytest.raises(SchemaMismatch):
        patch_jobs.patch_snapshot_refresh(spark, folder)
    with pytest.raises(SchemaMismatch):
        Fleet(spark, folder).table("update_states")


def test_load_report_flags_nulls_in_promised_columns(spark, tmp_path):
    folder = str(tmp_path / "fleet")
    _copy(spark, data_dir("sf0.001"), folder,
          {"collection_members": lambda df: df.withColumn(
              "name", F.when(F.col("resource_id") == F.lit(None), F.lit("x")).otherwise(F.lit(None).cast("string")))})
    report = {r.table_name: (r.row_count, r.conforms) for r in load_fleet(spark, folder).collect()}
    assert report["collection_members"][1] is False
    assert all(ok for name, (_, ok) in report.items() if name != "collection_members")
    with pytest.raises(SchemaMismatch):
        require_conforming(load_fleet(spark, folder))


def test_extra_columns_and_other_case_still_conform(spark, tmp_path):
    folder = str(tmp_path / "fleet")
    _copy(spark, data_dir("sf0.001"), folder,
          {"state_names": lambda df: df.withColumnRenamed("state_name", "STATE_NAME").withColumn("extra", F.lit(1))})
    report = {r.table_name: r.conforms for r in load_fleet(spark, folder).collect()}
    assert report["state_names"] is True
    assert Fleet(spark, folder).table("state_names").count() > 0


def test_catalog_tables_read_like_the_folder(spark):
    from fleetscope.operators import health
    from fleetscope.plans import site

    folder = data_dir("sf0.01")
    for name in SCHEMAS:
        spark.read.parquet(f"{folder}/{name}.parquet").createOrReplaceTempView(name)
    try:
        catalog = Fleet.from_catalog(spark)
        files = Fleet(spark, folder)
        got = health.health_counts(catalog, site.DASHBOARD_COLLECTIONS, site.AS_OF).collect()
        assert sorted(got) == sorted(health.health_counts(files, site.DASHBOARD_COLLECTIONS, site.AS_OF).collect())
        assert catalog.replace(devices=files.devices).catalog
    finally:
        for name in SCHEMAS:
            spark.catalog.dropTempView(name)


def test_catalog_table_with_wrong_type_stops(spark):
    spark.read.parquet(f"{data_dir('sf0.001')}/state_names.parquet").withColumn(
        "state_id", F.col("state_id").cast("string")).createOrReplaceTempView("bad_state_names_source")
    spark.sql("CREATE OR REPLACE TEMP VIEW state_names AS SELECT * FROM bad_state_names_source")
    with pytest.raises(SchemaMismatch):
        Fleet.from_catalog(spark).table("state_names")
    spark.catalog.dropTempView("state_names")

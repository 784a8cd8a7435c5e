"""Tables stored by one run and refreshed by the next, and streams over both table layouts."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from fleetscope.functions import rules
from fleetscope.operators.agent_settings import read_settings_table, refresh_settings_table
from fleetscope.plans import agents, patching, streams
from fleetscope.sinks.tables import read_snapshot, write_snapshot
from fleetscope.sources.fleet import SchemaMismatch
from fleetscope.sources.schemas import SCHEMAS
from tests.conftest import data_dir, rows_of_spark


@pytest.fixture(scope="module")
def split_fleet(spark, tmp_path_factory):
    """The smallest fleet with its streamed tables as folders of part files."""
    folder = tmp_path_factory.mktemp("fleet")
    for name in SCHEMAS:
        source = os.path.join(data_dir("sf0.001"), f"{name}.parquet")
        if name in ("devices", "status_messages", "downloads", "update_states"):
            spark.read.parquet(source).repartition(3).write.parquet(str(folder / f"{name}.parquet"))
        else:
            shutil.copy(source, folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", [streams.stream_metrics, streams.stream_component_errors,
                                 streams.stream_download_bytes, streams.stream_compliance_counts])
def test_streams_read_files_and_folders_alike(spark, split_fleet, job):
    assert rows_of_spark(job(spark, split_fleet)) == rows_of_spark(job(spark, data_dir("sf0.001")))


def test_stopped_stream_goes_on_in_its_folder(spark, tmp_path):
    store = str(tmp_path / "store")
    first = rows_of_spark(streams.stream_download_bytes(spark, data_dir("sf0.001"), store))
    assert rows_of_spark(streams.stream_download_bytes(spark, data_dir("sf0.001"), store)) == first


def test_refresh_replaces_only_its_own_slices(spark, tmp_path):
    store = str(tmp_path / "store")
    before = rows_of_spark(patching.patch_snapshot_refresh(spark, data_dir("sf0.001"), store))
    table = read_snapshot(spark, store + "/snapshot")
    # a slice of another job, made up for the test
    write_snapshot(table.limit(3).withColumn("filter", F.lit("Other.Profile")), store + "/snapshot", ["Other.Profile"])
    after = patching.patch_snapshot_refresh(spark, data_dir("sf0.001"), store)
    assert after.where("filter = 'Other.Profile'").count() == 3
    assert rows_of_spark(after.where("filter != 'Other.Profile'")) == before


def test_settings_of_hosts_outside_the_run_stay(spark, tmp_path):
    store = str(tmp_path / "store")
    agents.agent_settings_refresh(spark, data_dir("sf0.001"), store)
    path = store + "/settings"
    records = read_settings_table(spark, path).count()
    # a record of a host that no later run sees, made up for the test
    refresh_settings_table(spark, read_settings_table(spark, path).limit(1).withColumn("resource_id", F.lit(-1).cast("long")), path)
    agents.agent_settings_refresh(spark, data_dir("sf0.001"), store)
    assert read_settings_table(spark, path).count() == records + 1


def test_broken_promise_stops_a_refresh_before_it_writes(spark, tmp_path):
    fleet = tmp_path / "fleet"
    fleet.mkdir()
    for name in SCHEMAS:
        shutil.copy(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), fleet / f"{name}.parquet")
    members = spark.read.parquet(os.path.join(data_dir("sf0.001"), "collection_members.parquet"))
    os.remove(fleet / "collection_members.parquet")
    members.withColumn("name", F.lit(None).cast("string")).write.parquet(str(fleet / "collection_members.parquet"))
    with pytest.raises(SchemaMismatch, match="collection_members"):
        patching.patch_snapshot_refresh(spark, str(fleet), str(tmp_path / "store"))
    assert not (tmp_path / "store").exists()


def test_os_family_ignores_case(spark):
    labels = spark.createDataFrame([("WINDOWS CE 5",), ("windowsserver 2019",), ("Linux",)], "label string")
    assert [r[0] for r in labels.select(rules.os_family(F.col("label"))).collect()] == [
        "Workstations", "Servers", "Unknowns"]

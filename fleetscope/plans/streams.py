"""Streaming jobs over a fleet folder.

Each job streams one table of the folder in arrival order (the table file is
the stream's source), runs until everything available is processed and
returns the result version written after the last batch.  ``store`` names
the job's lasting folder, with its state and checkpoint: a later run there
goes on where the last one stopped.  Without it each run begins anew in a
folder of its own below the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.plans import site
from fleetscope.session import run_folder
from fleetscope.streaming import metrics as sm


def stream_metrics(spark: SparkSession, fleet_dir: str, store: str | None = None) -> DataFrame:
    """Connectivity re-emitted after every batch of the device stream; the final version."""
    site.open_fleet(spark, fleet_dir)
    folder = store or run_folder(spark, "stream_metrics")
    sm.stream_metrics(sm.fleet_table_stream(spark, fleet_dir, "devices"), folder, site.AS_OF)
    return sm.latest_version(spark, folder)


def stream_compliance_counts(spark: SparkSession, fleet_dir: str, store: str | None = None) -> DataFrame:
    """Compliance counts re-emitted after every batch of the update-state stream; the final version."""
    fleet = site.open_fleet(spark, fleet_dir)
    folder = store or run_folder(spark, "stream_compliance")
    sm.stream_compliance_counts(sm.fleet_table_stream(spark, fleet_dir, "update_states"), fleet, folder,
                                site.AS_OF)
    return sm.latest_version(spark, folder)


def stream_component_errors(spark: SparkSession, fleet_dir: str, store: str | None = None) -> DataFrame:
    """Sliding 24-hour error counts of registered components from the message stream."""
    fleet = site.open_fleet(spark, fleet_dir)
    folder = store or run_folder(spark, "stream_component_errors")
    sm.stream_component_errors(sm.fleet_table_stream(spark, fleet_dir, "status_messages"), fleet, folder)
    return sm.latest_version(spark, folder)


def stream_download_bytes(spark: SparkSession, fleet_dir: str, store: str | None = None) -> DataFrame:
    """Daily download bytes per boundary group by source type from the download stream."""
    site.open_fleet(spark, fleet_dir)
    folder = store or run_folder(spark, "stream_download_bytes")
    sm.stream_download_bytes(sm.fleet_table_stream(spark, fleet_dir, "downloads"), folder)
    return sm.latest_version(spark, folder)

"""Session settings and the shared work folder.

All fleet times are UTC instants, so every job pins the session time zone to
UTC before it builds a plan; hour and day boundaries then mean UTC hours and
days whatever the cluster's default zone is.

Jobs that write tables or checkpoints put them below the shared folder the
cluster names in ``spark.checkpoint.dir``.  Only when that setting is absent
(a laptop or a test) do they fall back to the session's warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "fleetscope",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the fleet jobs are written for.

    Adaptive execution re-plans joins at run time: a join side whose
    measured shuffle output is small becomes a broadcast, skewed partitions
    (a shared MAC, the primary site server's messages) are split, and small
    shuffle partitions are coalesced.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        **JOB_SETTINGS,
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


#: Settings every fleet job relies on.  UTC: all fleet timestamps are UTC
#: instants and hour and day boundaries are UTC ones.  Co-partitioning on a
#: subset of the join keys: device-sized inputs are shuffled on
#: ``resource_id`` once, and joins on (filter, resource_id) then reuse that
#: partitioning instead of shuffling both sides again.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def apply_job_settings(spark: SparkSession) -> None:
    """Apply ``JOB_SETTINGS`` to a session (UTC time zone, co-partitioned joins)."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints.

    Read from ``spark.checkpoint.dir``; when the cluster names none, the
    warehouse folder is used and registered as the checkpoint folder so that
    ``DataFrame.checkpoint`` and streaming checkpoints land there too.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/fleetscope"
    root = root.rstrip("/")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root + "/checkpoints")
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the work root for one run of ``job``."""
    return f"{work_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"

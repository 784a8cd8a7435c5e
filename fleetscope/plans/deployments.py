"""Application-deployment report jobs over a fleet folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import deployments as dep
from fleetscope.plans import site
from fleetscope.session import run_folder


def deployment_catalog(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Deployed applications, their collections, assignments and policy models."""
    return dep.deployment_catalog(site.open_fleet(spark, fleet_dir))


def _report_details(spark: SparkSession, fleet_dir: str) -> DataFrame:
    fleet = site.open_fleet(spark, fleet_dir)
    chosen = dep.assignment(dep.deployment_catalog(fleet), site.DEPLOYMENT_ASSIGNMENT)
    return dep.deployment_details(fleet, chosen)


def deployment_details(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Labelled machine status rows of the report's application deployment."""
    return _report_details(spark, fleet_dir).drop("assignment_id")


def deployment_status_share(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Distinct machines per status of the report's deployment, with shares."""
    return dep.deployment_status_share(_report_details(spark, fleet_dir)).drop("assignment_id")


def deployment_rollup(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Machines per status and enforcement state of the report's deployment, with subtotals."""
    return dep.deployment_rollup(_report_details(spark, fleet_dir)).drop("assignment_id")


def label_codes(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Display text of every enforcement state in the deployment feeds."""
    return dep.enforcement_state_labels(site.open_fleet(spark, fleet_dir))


def deployment_report_all(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """The deployment detail report for every assignment, stored with its chart tables.

    Writes the detail rows, the status shares and the rollup as three
    Parquet tables below a fresh run folder and returns the detail table as
    read back.
    """
    fleet = site.open_fleet(spark, fleet_dir)
    details = dep.deployment_details(fleet, dep.deployment_catalog(fleet))
    labelled = dep.label_codes(details, dep.enforcement_names(fleet), "enforcement_state", "enforcement_text")
    out = run_folder(spark, "deployment_report")
    labelled.write.mode("overwrite").parquet(out + "/details")
    stored = spark.read.parquet(out + "/details")
    dep.deployment_status_share(stored).write.mode("overwrite").parquet(out + "/status_share")
    dep.deployment_rollup(stored).write.mode("overwrite").parquet(out + "/rollup")
    return stored.select("assignment_id", *dep.DETAIL_COLUMNS, "enforcement_text")

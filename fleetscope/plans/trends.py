"""Jobs over a fleet folder that report trends and failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import trends
from fleetscope.plans import site


def compliance_trend(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Patch progress over all stored snapshot runs."""
    return trends.compliance_trend(site.open_fleet(spark, fleet_dir))


def unpatched_streaks(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Devices that are not compliant now, and since when."""
    return trends.unpatched_streaks(site.open_fleet(spark, fleet_dir))


def component_incidents(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Outages of server components: beginning, end and number of errors."""
    return trends.component_incidents(site.open_fleet(spark, fleet_dir))


def update_install_failures(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Updates that fail on devices which require them."""
    return trends.update_install_failures(site.open_fleet(spark, fleet_dir))


def failure_patterns(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Systems, client versions, sites and domains on which an update fails more often than on the rest."""
    return trends.failure_patterns(site.open_fleet(spark, fleet_dir))


def deployment_error_codes(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Machines per error code of every application deployment."""
    return trends.deployment_error_codes(site.open_fleet(spark, fleet_dir))

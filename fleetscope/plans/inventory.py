"""Inventory, scoping and content-distribution jobs over a fleet folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import distribution, inventory, scope
from fleetscope.plans import site
from fleetscope.sources.fleet import load_fleet as _load_fleet


def load_fleet(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Row count and schema conformance of every fleet table."""
    site.open_fleet(spark, fleet_dir, check=False)
    return _load_fleet(spark, fleet_dir)


def read_collection_config(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Typed dashboard switches of the configured collections."""
    return inventory.read_collection_config(site.open_fleet(spark, fleet_dir))


def scope_to_collections(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Devices tagged with the dashboard and patch collections they belong to."""
    return scope.scope_to_collections(site.open_fleet(spark, fleet_dir), site.SCOPE_COLLECTIONS)


def client_versions(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Client devices per agent version and type in the dashboard collections."""
    return inventory.client_versions(site.open_fleet(spark, fleet_dir), site.DASHBOARD_COLLECTIONS)


def classify_os(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """OS label, release and family of every device."""
    return inventory.classify_os(site.open_fleet(spark, fleet_dir))


def os_census(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Devices per OS label and release, as the census metric counts them."""
    return inventory.os_census(site.open_fleet(spark, fleet_dir))


def signature_versions(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Top five antivirus signature versions per scep-enabled collection, plus Other."""
    fleet = site.open_fleet(spark, fleet_dir)
    return inventory.signature_versions(fleet, inventory.read_collection_config(fleet))


def classify_servers(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Server OS generation, role and service pack of every device with an OS row."""
    return inventory.classify_servers(site.open_fleet(spark, fleet_dir))


def primary_devices(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Primary devices of the finance directory group's users."""
    return inventory.primary_devices(site.open_fleet(spark, fleet_dir), site.DIRECTORY_GROUP)


def distribution_status(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Package distribution per distribution-point path and state."""
    return distribution.distribution_status(site.open_fleet(spark, fleet_dir))


def distribution_by_status(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Distribution-point rows and package problems per status label."""
    return distribution.distribution_by_status(distribution_status(spark, fleet_dir))


def distribution_summary(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """One-row distribution metric."""
    return distribution.distribution_summary(distribution_status(spark, fleet_dir))


def download_bytes_by_source(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Last week's download bytes per boundary group by source type."""
    return distribution.download_bytes_by_source(site.open_fleet(spark, fleet_dir), site.AS_OF)


def boundary_group_resources(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Peer sources and distribution points per boundary group."""
    return distribution.boundary_group_resources(site.open_fleet(spark, fleet_dir), site.AS_OF)


def content_source_totals(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Whole-GiB totals of last week's workstation content by source."""
    return distribution.content_source_totals(site.open_fleet(spark, fleet_dir), site.AS_OF)


def download_source_trend(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Daily content bytes per source type over the thirty days before the report day."""
    return distribution.download_source_trend(site.open_fleet(spark, fleet_dir), site.AS_OF)


def remote_content(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Content per boundary group that comes from distribution points outside it."""
    return distribution.remote_content(site.open_fleet(spark, fleet_dir))

"""Backup-agent settings jobs over a fleet folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import agent_settings as agents
from fleetscope.plans import site
from fleetscope.session import run_folder
from fleetscope.sources.option_files import read_option_files


def extract_agent_settings(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Server port and address from every collected backup-agent option file."""
    return agents.extract_agent_settings(site.open_fleet(spark, fleet_dir), site.AS_OF)


def agent_settings_fresh(spark: SparkSession, fleet_dir: str) -> DataFrame:
    """Whether each host's newest backup-agent settings record is under 48 hours old."""
    fleet = site.open_fleet(spark, fleet_dir)
    return agents.agent_settings_fresh(fleet, agents.extract_agent_settings(fleet, site.AS_OF), site.AS_OF)


def agent_settings_refresh(spark: SparkSession, fleet_dir: str, store: str | None = None,
                           option_files: str | None = None) -> DataFrame:
    """Refresh the stored settings records from this run and report each host's status.

    The records table lies in ``store``, or in a folder of its own for each
    run; the refresh replaces the records of the hosts seen in this run and
    keeps the others.  The option files come from the devices table, or from
    the folder tree ``option_files`` (see ``sources.option_files``).
    """
    fleet = site.open_fleet(spark, fleet_dir)
    fleet.require_promises("devices")
    files = read_option_files(spark, option_files) if option_files else None
    records = agents.extract_agent_settings(fleet, site.AS_OF, files=files)
    agents.refresh_settings_table(spark, records, (store or run_folder(spark, "agent_settings")) + "/settings")
    return agents.agent_settings_status(fleet, records, site.AS_OF)

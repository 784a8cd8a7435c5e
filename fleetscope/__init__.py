"""Fleet analytics on Spark.

Patch compliance, client health, inventory, content distribution, application
deployment, maintenance-window and backup-agent reports over the inventory and
state tables of a managed fleet of servers and workstations.  Every operator
takes DataFrames and returns a lazy DataFrame built from Spark's own
expressions; the jobs in ``fleetscope.plans`` bind them to a fleet folder.
"""

from fleetscope.session import build_session, apply_job_settings, work_root
from fleetscope.sources.fleet import Fleet

__all__ = ["Fleet", "build_session", "apply_job_settings", "work_root"]

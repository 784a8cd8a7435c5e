"""The site's standing report parameters.

Each named job binds the operators to these: the report moment, the server
and workstation collections of the health dashboard, the update group and
collection of the missing-update reports, the application deployment of the
detail report and the directory group of the primary-device report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from fleetscope.session import apply_job_settings
from fleetscope.sources.fleet import Fleet

#: The report moment, in UTC.
AS_OF = dt.datetime(2024, 1, 30, 12, 20, 0, tzinfo=dt.timezone.utc)

SERVER_COLLECTION = "KXA00012"
WORKSTATION_COLLECTION = "KXA00013"
DASHBOARD_COLLECTIONS = (SERVER_COLLECTION, WORKSTATION_COLLECTION)
SCOPE_COLLECTIONS = ("KXA00012", "KXA00013", "KXA00020")

PATCH_GROUP_ID = 16900039
PATCH_COLLECTION = "KXA00020"

GROUP_STATUS_SERVERS = ("KXA00020", "KXA00024")
GROUP_STATUS_WORKSTATIONS = ("KXA00023", "KXA00025")

DEPLOYMENT_ASSIGNMENT = 16785000
DIRECTORY_GROUP = "KESTREL\\GG-Finance"
#: The security tokens of the viewer whose reports are limited to their grants.
VIEWER_TOKENS = ("S-1-5-21-70400118-52008731-93100467-5101",)

PLAN_YEAR = 2024
PLAN_MONTHS = tuple(range(1, 13))


def open_fleet(spark: SparkSession, fleet_dir: str, check: bool = True) -> Fleet:
    """The fleet tables of ``fleet_dir``, in a session pinned to UTC."""
    apply_job_settings(spark)
    return Fleet(spark, fleet_dir, check=check)

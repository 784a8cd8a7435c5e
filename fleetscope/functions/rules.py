"""Rule tables of the fleet reports, as plain data, and the expressions over them.

The values below must stay exactly as the site's reports define them: state
names and their bit flags, severity labels, operating-system labels and
release numbers, deployment status labels and package-state codes.  Each is
turned into a literal Spark expression (a ``CASE`` chain or a literal map),
so lookups stay inside whole-stage code generation and need no join.
"""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F

# Patch-state bit flag of each state name (names compare ignoring case).
# Flag 32 is never assigned.
STATE_FLAGS: dict[str, int] = {
    "Compliant": 1,
    "Update is installed": 1,
    "Detection state unknown": 2,
    "Downloaded update": 4,
    "Installing update": 8,
    "Pending system restart": 16,
    "Update is required": 64,
    "Waiting for another installation to complete": 128,
    "Successfully installed update": 256,
    "Failed to download update": 512,
    "Failed to install update": 1024,
    "General failure": 2048,
    "Waiting for maintenance window before installing": 4096,
}

# Flags that make a device's patch state Failed, and the flag for an unknown
# detection state.
FAILED_MASK = 512 | 1024 | 2048
UNKNOWN_MASK = 2

# Update severity codes and their report labels; anything else is "(Unknown)".
SEVERITY_LABELS: dict[int, str] = {10: "Critical", 8: "Important", 6: "Moderate", 2: "Low"}
SEVERITY_OTHER = "(Unknown)"

# Operating-system labels: (match, OS name pattern or exact name, label),
# first match wins; both kinds ignore case.  "like" patterns use % for any
# text; "equals" names are compared whole.  The "%Server 10%" pattern is
# split by build below.
OS_LABELS: list[tuple[str, str, str]] = [
    ("like", "%Workstation 5.%", "WindowsXP"),
    ("like", "%Workstation 6.0%", "WindowsVista"),
    ("like", "%Workstation 6.1%", "Windows7"),
    ("equals", "Windows_7 Entreprise 6.1", "Windows7"),
    ("equals", "Windows Embedded Standard 6.1", "Windows7"),
    ("like", "%Workstation 6.2%", "Windows8"),
    ("like", "%Workstation 6.3%", "Windows8_1"),
    ("like", "%Workstation 10%", "Windows10"),
    ("like", "%Server 5.%", "WindowsServer2003"),
    ("like", "%Server 6.0%", "WindowsServer2008"),
    ("like", "%Server 6.1%", "WindowsServer2008R2"),
    ("like", "%Server 6.2%", "WindowsServer2012"),
    ("like", "%Server 6.3%", "WindowsServer2012R2"),
]
SERVER_10_PATTERN = "%Server 10%"
WORKSTATION_10_PATTERN = "%Workstation 10%"
# Builds (dots removed) above this are Windows Server 2019, others 2016.
SERVER_2019_AFTER_BUILD = 10017763

# Release names of Windows 10 builds (dots removed).
WORKSTATION_RELEASES: dict[int, str] = {
    10010240: "1507", 10010586: "1511", 10014393: "1607", 10015063: "1703",
    10016299: "1709", 10017134: "1803", 10017763: "1809", 10018362: "1903",
    10018363: "1909", 10019041: "20H1", 10019042: "20H2", 10019043: "21H1",
}
# Release names of Windows Server 10 builds.
SERVER_RELEASES: dict[int, str] = {
    10014393: "1607", 10016299: "1709", 10017134: "1803", 10017763: "1809",
}
RELEASE_OTHER = "N/A"

# Server generation by caption substring, first match wins.
SERVER_GENERATIONS: list[str] = ["2003", "2008 R2", "2008", "2012 R2", "2012"]

# Application deployment status codes and labels.
DEPLOYMENT_STATUS: dict[int, str] = {
    1: "Compliant", 2: "In_Progress", 3: "Requirements_Not_Met", 4: "Unknown", 5: "Error",
}

# State-name topic of application enforcement states.
ENFORCEMENT_TOPIC = 1702

# Content source types of a download.
SOURCE_CLOUD_DP, SOURCE_PEER_CACHE, SOURCE_DP, SOURCE_BRANCH_CACHE = 1, 3, 4, 5

# Status of an update on a device.
NOT_REPORTED, REQUIRED, INSTALLED = 0, 2, 3

# Status-message severities.
SEVERITY_ERROR = -1073741824

# Distribution-point role and the resource type of a cloud distribution point.
DP_ROLE = 3
CLOUD_RESOURCE_TYPE = "Windows Azure"

GIB = 1073741824


def literal_map(mapping: dict) -> Column:
    """A literal MAP column, for keyed lookups without a join."""
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def state_flag(state_name: Column) -> Column:
    """Bit flag of a state name, matched ignoring case; NULL for other names."""
    lowered = {k.lower(): v for k, v in STATE_FLAGS.items()}
    return literal_map(lowered)[F.lower(state_name)].cast("bigint")


def compliance_of_mask(mask: Column) -> Column:
    """Patch verdict of a device's combined state mask, first match wins."""
    return (F.when(mask == 1, "Compliant")
            .when((mask.bitwiseAND(FAILED_MASK)) != 0, "Failed")
            .when((mask.bitwiseAND(UNKNOWN_MASK)) != 0, "State Unknown")
            .when(mask.isNull(), "Compliant")
            .otherwise("In Progress"))


def severity_label(severity: Column) -> Column:
    return F.coalesce(literal_map(SEVERITY_LABELS)[severity], F.lit(SEVERITY_OTHER))


def build_number(build: Column) -> Column:
    """The build with its dots removed, as a number; NULL when absent or not numeric."""
    return F.regexp_replace(build, r"\.", "").try_cast("bigint")


def os_label(os_name: Column, build: Column) -> Column:
    """Short OS label of a raw OS name; unmatched names pass through unchanged."""
    b = build_number(build)
    chain = None
    for kind, pattern, label in OS_LABELS:
        cond = os_name.ilike(pattern) if kind == "like" else F.lower(os_name) == pattern.lower()
        chain = F.when(cond, label) if chain is None else chain.when(cond, label)
    chain = chain.when(os_name.ilike(SERVER_10_PATTERN),
                       F.when(b > SERVER_2019_AFTER_BUILD, "WindowsServer2019")
                       .otherwise("WindowsServer2016"))
    return chain.otherwise(os_name)


def os_release(os_name: Column, build: Column) -> Column:
    b = build_number(build)
    return (F.when(os_name.ilike(WORKSTATION_10_PATTERN),
                   F.coalesce(literal_map(WORKSTATION_RELEASES)[b], F.lit(RELEASE_OTHER)))
            .when(os_name.ilike(SERVER_10_PATTERN),
                  F.coalesce(literal_map(SERVER_RELEASES)[b], F.lit(RELEASE_OTHER)))
            .otherwise(RELEASE_OTHER))


def os_family(label: Column) -> Column:
    return (F.when(label.ilike("WindowsServer%"), "Servers")
            .when(label.ilike("Windows%"), "Workstations")
            .otherwise("Unknowns"))


def server_generation(caption: Column) -> Column:
    lowered = F.lower(caption)
    chain = None
    for gen in SERVER_GENERATIONS:
        cond = lowered.contains(gen.lower())
        chain = F.when(cond, gen) if chain is None else chain.when(cond, gen)
    return chain.otherwise("Other")


def first_service_pack_digit(text: Column) -> Column:
    """The first of the digits 1-5, checked in that order, found anywhere in the text."""
    chain = None
    for d in "12345":
        cond = text.contains(d)
        chain = F.when(cond, d) if chain is None else chain.when(cond, d)
    return chain


def deployment_status_label(status: Column) -> Column:
    return literal_map(DEPLOYMENT_STATUS)[status]

"""Application deployments: catalogue, machine status rows, shares and subtotals.

A deployment's status arrives in four feeds (asset details, requirements
not met, unknown, errors), all rows of ``deployment_states``.  The detail
rows of any number of assignments are built in one plan: the chosen
(assignment, policy model) pairs come from the collection configuration, a
fixed-size table, and are broadcast into the scan of the state rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.rules import ENFORCEMENT_TOPIC, deployment_status_label
from fleetscope.sources.fleet import Fleet

ERROR_STATUS = 5
UNKNOWN_STATUS = 4
UNKNOWN_ENFORCEMENT = 4000

DETAIL_COLUMNS = ["machine_name", "description_id", "status_type", "error_code", "enforcement_state",
                  "changes_persisted", "client_state_description", "status"]


def deployment_catalog(fleet: Fleet, application: str | None = None,
                       collection_id: str | None = None) -> DataFrame:
    """Deployed applications with their collections, assignment ids and policy models.

    When one assignment carries several policy models only the highest is
    kept, so the assignment identifies its row.  ``application`` and
    ``collection_id`` narrow the list the way the report's cascading
    choices do (application, then collection, then assignment).
    """
    elements = (fleet.device_collections
                .select("collection_id", F.col("name").alias("collection_name"),
                        F.explode("deployments").alias("d"))
                .select(F.col("d.application_name").alias("application_name"), "collection_id",
                        "collection_name", F.col("d.assignment_id").alias("assignment_id"),
                        F.col("d.policy_model_id").alias("policy_model_id"))
                .distinct())
    newest = Window.partitionBy("assignment_id")
    catalog = (elements.withColumn("_top", F.max("policy_model_id").over(newest))
               .where(F.col("policy_model_id") == F.col("_top"))
               .drop("_top"))
    if application is not None:
        catalog = catalog.where(F.col("application_name") == application)
    if collection_id is not None:
        catalog = catalog.where(F.col("collection_id") == collection_id)
    return catalog


def deployment_details(fleet: Fleet, assignments: DataFrame, client_state: str = "text") -> DataFrame:
    """Machine status rows of the given (assignment_id, policy_model_id) pairs, labelled.

    Rows keep ``assignment_id`` so that assignments never mix.  Feed rules:
    asset and requirements-not-met rows need status = app status and status
    other than 5, and carry no error code; unknown rows carry description 0,
    status 4 and enforcement 4000; error rows need status = app status = 5
    and an error code.  The client state is the device's health description,
    or with ``client_state="key"`` the message key ``CH_ClientState<code>``
    for a message table to translate (``label_codes``).
    """
    pairs = assignments.select("assignment_id", "policy_model_id").distinct()
    states = fleet.deployment_states.join(pairs, ["assignment_id", "policy_model_id"],
                                          "left_semi")
    feed = F.col("feed")
    same_status = F.col("status_type") == F.col("app_status_type")
    unknown, failed = feed == "unknown", F.col("status_type") == ERROR_STATUS
    labelled = feed.isin("asset", "unmet") & same_status & ~failed
    errors = (feed == "error") & same_status & failed & F.col("error_code").isNotNull()
    rows = states.where(labelled | unknown | errors).select(
        "assignment_id", "resource_id", "machine_name",
        F.when(unknown, F.lit(0)).otherwise(F.col("description_id")).alias("description_id"),
        F.when(unknown, F.lit(UNKNOWN_STATUS)).otherwise(F.col("status_type")).alias("status_type"),
        F.when(feed == "error", F.col("error_code")).alias("error_code"),
        F.when(unknown, F.lit(UNKNOWN_ENFORCEMENT)).otherwise(F.col("enforcement_state")).alias("enforcement_state"),
        "changes_persisted")
    state = (F.col("health.client_state_description") if client_state == "text"
             else F.concat(F.lit("CH_ClientState"), F.col("health.client_state").cast("string")))
    health = fleet.devices.select("resource_id", state.alias("client_state_description"))
    return (rows.join(health, "resource_id", "left")
            .select("assignment_id", *DETAIL_COLUMNS[:-1],
                    deployment_status_label(F.col("status_type")).alias("status"))
            .distinct())


def assignment(catalog: DataFrame, assignment_id: int) -> DataFrame:
    """The (assignment_id, policy_model_id) pair of one assignment in the catalogue."""
    return (catalog.where(F.col("assignment_id") == assignment_id)
            .select("assignment_id", "policy_model_id").distinct())


def deployment_status_share(details: DataFrame) -> DataFrame:
    """Distinct machines (ignoring case) per assignment and status, and each status's share.

    A machine in two statuses counts in both, so shares sum to 1.
    """
    counts = (details.groupBy("assignment_id", "status")
              .agg(F.count_distinct(F.lower("machine_name")).alias("machines")))
    total = F.sum("machines").over(Window.partitionBy("assignment_id"))
    return counts.withColumn("share", F.col("machines") / total)


def deployment_rollup(details: DataFrame) -> DataFrame:
    """Distinct machines per (status, enforcement state), per status and overall, per assignment.

    Subtotals are recounted, not added, so a machine in two statuses counts
    once in the total.  ``grouping_id`` tells a subtotal from a NULL
    enforcement state.
    """
    machine = F.lower("machine_name")
    grouped = (details.rollup("assignment_id", "status", "enforcement_state")
               .agg(F.count_distinct(machine).alias("machines"), F.grouping_id().alias("_g")))
    level = (F.when(F.col("_g") == 0, "detail").when(F.col("_g") == 1, "status")
             .when(F.col("_g") == 3, "total"))
    return (grouped.withColumn("level", level).where(F.col("level").isNotNull())
            .select("assignment_id", "level", "status", "enforcement_state", "machines"))


def enforcement_names(fleet: Fleet) -> DataFrame:
    """(enforcement_state, state_name) of the enforcement-state topic, each pair once."""
    return (fleet.state_names.where(F.col("topic_type") == ENFORCEMENT_TOPIC)
            .select(F.col("state_id").alias("_code"), "state_name").distinct())


def label_codes(df: DataFrame, names: DataFrame, column: str, out: str = "text") -> DataFrame:
    """Add display text for a code column from a (code, name) message table.

    A code without a message keeps its decimal text.  ``names`` is a
    user-supplied message table with columns ``_code`` and ``state_name``
    (here the enforcement-state topic of the state names, a fixed-size table).
    """
    return (df.join(names, F.col(column).cast("bigint") == F.col("_code"), "left")
            .withColumn(out, F.coalesce(F.col("state_name"), F.col(column).cast("string")))
            .drop("_code", "state_name"))


def message_texts(messages: DataFrame, kind: str, locale: str) -> DataFrame:
    """The (code, text) pairs of one kind and locale from a message table.

    ``messages`` has columns kind, code, locale and text: the display texts
    of error codes, enforcement states, client-state keys or health-check
    ids, in each language the site supports.  The result feeds
    ``label_codes``.
    """
    return (messages.where((F.col("kind") == kind) & (F.col("locale") == locale))
            .select(F.col("code").alias("_code"), F.col("text").alias("state_name")).distinct())


def label_codes_text(df: DataFrame, messages: DataFrame, kind: str, column: str, locale: str,
                     out: str = "text") -> DataFrame:
    """Display text for a code column from a message table; the code itself when none exists.

    Codes compare as text, so numeric codes and text keys (a client-state
    key, a check GUID) are handled alike.
    """
    texts = message_texts(messages, kind, locale)
    return (df.join(texts, F.col(column).cast("string") == F.col("_code").cast("string"), "left")
            .withColumn(out, F.coalesce(F.col("state_name"), F.col(column).cast("string")))
            .drop("_code", "state_name"))


def enforcement_state_labels(fleet: Fleet) -> DataFrame:
    """Every distinct enforcement state in the deployment feeds with its display text."""
    codes = (fleet.deployment_states.where(F.col("enforcement_state").isNotNull())
             .select("enforcement_state").distinct())
    return label_codes(codes, enforcement_names(fleet), "enforcement_state")

"""Reports over time and over failures: patch progress, unpatched streaks, outages, failing updates, error codes.

Each report first reduces its rows to one per device (or per half hour of a
component), which spreads over all tasks whatever one profile, update or
component weighs, and only then counts per report row.  Repeated input rows
change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.common import partitions_for
from fleetscope.functions.rules import SEVERITY_ERROR, SEVERITY_OTHER, severity_label
from fleetscope.operators.deployments import ERROR_STATUS, deployment_catalog
from fleetscope.operators.inventory import classify_os_columns
from fleetscope.operators.patching import REQUIRED
from fleetscope.sources.fleet import Fleet

VERDICTS = ("Compliant", "In Progress", "Failed", "State Unknown", "Unknown")
FAILURE_STATES = ("failed to download update", "failed to install update", "general failure")
QUIET_MINUTES = 30


def distinct_history(fleet: Fleet) -> DataFrame:
    """The stored snapshot rows without repeated ones, dealt by device."""
    history = fleet.snapshot_history
    return history.repartition(partitions_for(history), "resource_id").distinct()


def compliance_trend(fleet: Fleet) -> DataFrame:
    """Devices and rows per verdict for every stored snapshot run, with the change since the profile's run before.

    Every run has a row for each verdict, with zeros where none occurs.
    """
    run = ["filter", "snapshot_minute"]
    by_device = (distinct_history(fleet).groupBy(*run, "resource_id")
                 .agg(*[F.count_if(F.col("compliance") == v).alias(f"all_{i}") for i, v in enumerate(VERDICTS)],
                      *[F.count_if((F.col("compliance") == v) & F.col("name").isNotNull()).alias(f"named_{i}")
                        for i, v in enumerate(VERDICTS)]))
    counts = by_device.groupBy(*run).agg(
        F.count(F.lit(1)).alias("total"),
        F.array(*[F.struct(F.lit(v).alias("compliance"), F.count_if(F.col(f"all_{i}") > 0).alias("devices"),
                           F.sum(f"named_{i}").alias("rows")) for i, v in enumerate(VERDICTS)]).alias("verdicts"))
    before = F.lag("devices").over(Window.partitionBy("filter", "compliance").orderBy("snapshot_minute"))
    return (counts.select(*run, "total", F.inline("verdicts"))
            .select(*run, "compliance", "devices", "rows", "total", (F.col("devices") / F.col("total")).alias("share"),
                    (F.col("devices") - before).alias("change")))


def host_metrics(fleet: Fleet) -> DataFrame:
    """Rows with a name per profile, virtual-machine host, verdict and stored snapshot run.

    Blanks in verdicts become ``_``; an empty host is none.
    """
    run = ["filter", "host", "compliance", "snapshot_minute"]
    return (distinct_history(fleet)
            .withColumns({"host": F.when(F.col("host") != "", F.col("host")), "compliance": F.replace("compliance", F.lit(" "), F.lit("_"))})
            .groupBy(*run).agg(F.count("name").alias("rows")))


def unpatched_streaks(fleet: Fleet) -> DataFrame:
    """Devices not compliant in their profile's latest run, and since which run without a break."""
    history = fleet.snapshot_history
    profile = Window.partitionBy("filter")
    runs = (history.select("filter", "snapshot_minute").distinct()
            .withColumns({"age": F.row_number().over(profile.orderBy(F.desc("snapshot_minute"))),
                          "latest": F.max("snapshot_minute").over(profile)}))
    unpatched = (history.where(F.col("compliance") != "Compliant")
                 .select("filter", "resource_id", "snapshot_minute").distinct()
                 .join(runs, ["filter", "snapshot_minute"]))
    # in an unbroken series the n-th newest unpatched run is the n-th newest run
    place = F.row_number().over(Window.partitionBy("filter", "resource_id").orderBy("age"))
    streaks = (unpatched.withColumn("place", place).where("place = age").groupBy("filter", "resource_id")
               .agg(F.min("snapshot_minute").alias("since"), F.count(F.lit(1)).alias("runs"),
                    F.max("latest").alias("latest")))
    names = fleet.devices.select("resource_id", F.col("netbios_name").alias("name"))
    return streaks.join(names, "resource_id", "left").select(
        "filter", "resource_id", "name", "since", "runs", F.timestamp_diff("DAY", "since", "latest").alias("days"))


def component_incidents(fleet: Fleet, quiet_minutes: int = QUIET_MINUTES) -> DataFrame:
    """Error messages of registered components as incidents, which end when ``quiet_minutes`` pass without one.

    Messages within one fixed span of ``quiet_minutes`` always belong
    together, so spans are summed up first and only they are put in order.
    """
    keys = ["site_code", "machine_name", "component"]
    folded = [F.lower(k).alias(f"_{k}") for k in keys]
    registered = (fleet.site_systems.select("site_code", "machine_name", F.explode("components").alias("component"))
                  .distinct().select(*keys, *folded))
    errors = (fleet.status_messages.where(F.col("severity") == SEVERITY_ERROR)
              .select("record_id", "time", "message_id", *folded).dropDuplicates(["record_id"]))
    span = F.floor(F.unix_micros("time") / (quiet_minutes * 60_000_000))
    spans = (errors.join(registered, [f"_{k}" for k in keys]).groupBy(*keys, span.alias("span"))
             .agg(F.min("time").alias("first"), F.max("time").alias("last"), F.count(F.lit(1)).alias("errors"),
                  F.collect_set("message_id").alias("ids")))
    in_order = Window.partitionBy(*keys).orderBy("span")
    quiet = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order)) > quiet_minutes * 60_000_000
    numbered = (spans.withColumn("begins", F.coalesce(quiet, F.lit(True)).cast("int"))
                .withColumn("incident", F.sum("begins").over(in_order)))
    return (numbered.groupBy(*keys, "incident")
            .agg(F.min("first").alias("start_time"), F.max("last").alias("end_time"), F.sum("errors").alias("errors"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("ids")))).cast("long").alias("message_ids"))
            .drop("incident"))


def requiring_devices(fleet: Fleet) -> DataFrame:
    """(ci_id, resource_id, ``fails``): devices that require an update, with the number of its failure states there."""
    failures = (fleet.state_names.where(F.lower("state_name").isin(*FAILURE_STATES))
                .select(F.col("topic_type").alias("state_type"), "state_id", F.lit(True).alias("fails")).distinct())
    return (fleet.update_states.where(F.col("status") == REQUIRED).join(failures, ["state_type", "state_id"], "left")
            .groupBy("ci_id", "resource_id").agg(F.count("fails").alias("fails")))


def update_install_failures(fleet: Fleet) -> DataFrame:
    """Updates that fail to download or install somewhere, with the share of the devices requiring them."""
    counts = (requiring_devices(fleet).groupBy("ci_id").agg(F.count(F.lit(1)).alias("required"), F.count_if(F.col("fails") > 0).alias("failed"))
              .where("failed > 0"))
    updates = fleet.update_catalog.select("ci_id", "article_id", "title", severity_label(F.col("severity")).alias("severity"))
    return counts.join(updates, "ci_id", "left").select(
        "ci_id", "article_id", "title", F.coalesce("severity", F.lit(SEVERITY_OTHER)).alias("severity"), "required", "failed",
        (F.col("failed") / F.col("required")).alias("failed_share"))


def failure_patterns(fleet: Fleet) -> DataFrame:
    """Device traits with which an update fails, and how much more often than on all devices that require it.

    ``lift`` compares the failing share of the devices with a trait to that of
    all devices requiring the update: 1 is average.  Values compare as given;
    a missing value and an empty one are groups of their own.
    """
    os, release, _ = classify_os_columns(F.col("os_name"), F.col("build"))
    traits = fleet.devices.select("resource_id", os, release, "client_version", "site_code", "domain")
    names = traits.columns[1:]
    counts = (requiring_devices(fleet).join(traits, "resource_id")
              .select("ci_id", "fails", F.explode(F.array(*[F.struct(F.lit(n).alias("trait"), F.col(n).alias("value"))
                                                            for n in names])).alias("t"))
              .groupBy("ci_id", "t.trait", "t.value")
              .agg(F.count(F.lit(1)).alias("required"), F.count_if(F.col("fails") > 0).alias("failed")))
    # every device has one value of each trait, so any trait adds up to all devices
    everywhere = Window.partitionBy("ci_id", "trait")
    share = F.col("failed") / F.col("required")
    average = F.sum("failed").over(everywhere) / F.sum("required").over(everywhere)
    return (counts.withColumn("average", average).where("failed > 0")
            .select("ci_id", "trait", "value", "required", "failed", share.alias("failed_share"),
                    (share / F.col("average")).alias("lift")))


def is_deployment_error() -> Column:
    """A deployment state that reports an error of the application with its code."""
    return ((F.col("feed") == "error") & (F.col("status_type") == ERROR_STATUS) & (F.col("app_status_type") == ERROR_STATUS)
            & F.col("error_code").isNotNull())


def deployment_error_codes(fleet: Fleet, language: str = "en-US") -> DataFrame:
    """Machines per error code of every application deployment, with the code's message in one language.

    A code without a message is shown as its number.
    """
    pair = ["assignment_id", "policy_model_id"]
    catalog = deployment_catalog(fleet).select("application_name", *pair).distinct()
    counts = (fleet.deployment_states.where(is_deployment_error())
              .select(*pair, F.col("error_code").cast("long").alias("error_code"), F.lower("machine_name").alias("machine"))
              .distinct().groupBy(*pair, "error_code").agg(F.count("machine").alias("machines")))
    messages = (fleet.error_messages.where(F.col("language") == language)
                .groupBy("error_code").agg(F.max("message").alias("message")))
    return counts.join(catalog, pair).join(messages, "error_code", "left").select(
        "application_name", "assignment_id", "error_code",
        F.coalesce("message", F.col("error_code").cast("string")).alias("message"), "machines")

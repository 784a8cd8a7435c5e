"""Device names over time: who held a name when, and what became of names that were given up.

A registration is an entry of the site registry that gives a device a name.
Names compare ignoring case and trailing blanks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.common import partitions_for
from fleetscope.functions.rules import SEVERITY_ERROR
from fleetscope.sources.fleet import Fleet


def folded_name(name: Column) -> Column:
    return F.lower(F.rtrim(name))


def registrations(fleet: Fleet) -> DataFrame:
    """The registry's entries that name a device, with the name in its compared form."""
    return (fleet.site_registry.where(F.col("name").isNotNull() & F.col("resource_id").isNotNull())
            .select(folded_name(F.col("name")).alias("name"), "resource_id", "registered_time", "entry_id", "is_current"))


def message_owners(fleet: Fleet, fatal_message_id: int = 669) -> DataFrame:
    """Status messages per device that held the sender's name when the message was written.

    A name stays with its last owner until another device registers it.
    Messages written under a name before its first registration, or under one
    that was never registered, are counted in a row without a device.

    Messages and registrations are put in order within one hour of a name
    only, so a machine that sends a large share of all messages is spread over
    many tasks.  What was registered in earlier hours is then carried over the
    hours' totals.
    """
    hour = F.floor(F.unix_micros("time") / 3_600_000_000)
    messages = fleet.status_messages.select(
        folded_name(F.col("machine_name")).alias("name"), "time", "record_id",
        (F.col("severity") == SEVERITY_ERROR).alias("is_error"), (F.col("message_id") == fatal_message_id).alias("is_fatal"))
    registered = registrations(fleet).select(
        "name", F.col("registered_time").alias("time"), F.struct("registered_time", "entry_id", "resource_id").alias("registration"))
    tasks = partitions_for(fleet.status_messages, fleet.site_registry)
    # copies of a message have the same name and time, so they are found where their hour lies
    events = (messages.unionByName(registered, allowMissingColumns=True).withColumn("hour", hour)
              .repartition(tasks, "name", "hour").dropDuplicates(["name", "hour", "record_id", "registration"]))
    in_hour = Window.partitionBy("name", "hour").orderBy("time", F.col("record_id").asc_nulls_first())
    is_message = F.col("record_id").isNotNull()
    totals = (events.withColumn("latest", F.max("registration").over(in_hour.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("name", "hour", "latest")
              .agg(F.count("record_id").alias("messages"), F.count_if("is_error").alias("errors"),
                   F.count_if("is_fatal").alias("fatal_errors"), F.max(F.when(is_message, F.col("time"))).alias("last_time"))
              .repartition(tasks, "name"))
    so_far = Window.partitionBy("name").orderBy("hour", F.col("latest").asc_nulls_first())
    owner = F.max("latest").over(so_far.rowsBetween(Window.unboundedPreceding, 0))["resource_id"]
    return (totals.withColumn("resource_id", owner).where("messages > 0").groupBy("resource_id")
            .agg(*[F.sum(c).alias(c) for c in ("messages", "errors", "fatal_errors")], F.max("last_time").alias("last_time")))


def name_changes(fleet: Fleet) -> DataFrame:
    """Names that a device gave up or shares with another one, and how many others bear them now.

    ``renamed`` devices bear another name, ``retired`` ones none, and ``shared``
    names are borne by this device and others at once.
    """
    held = (registrations(fleet).groupBy("name", "resource_id")
            .agg(F.coalesce(F.bool_or("is_current"), F.lit(False)).alias("bears"),
                 F.max("registered_time").alias("last_registered")))
    current = held.where("bears")
    bearers = current.groupBy("name").agg(F.count(F.lit(1)).alias("all_bearers"))
    named = current.select("resource_id", F.lit(True).alias("is_named")).distinct()
    others = F.coalesce("all_bearers", F.lit(0)) - F.col("bears").cast("int")
    change = F.when(F.col("bears"), "shared").when(F.col("is_named"), "renamed").otherwise("retired")
    return (held.join(bearers, "name", "left").withColumn("bearers", others).where("not bears or bearers > 0")
            .join(named, "resource_id", "left")
            .select("name", "resource_id", change.alias("change"), "bearers", "last_registered"))

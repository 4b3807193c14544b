"""Alerts for links that are still undocumented when their remediation falls due.

A spell is an unbroken series of undocumented entries of one link. As soon as a
spell is seen, its alert is armed with the time at which it falls due; an entry
that documents the link in time disarms it, and a late entry can do either. An
armed alert is raised by time alone, when a reader's date reaches it: no further
entry of the link is needed, and none is read again for it.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warden.functions.dates import MICROS_PER_DAY, utc_date
from warden.functions.rules import risk_range
from warden.operators import remediation
from warden.operators.skew import find_hot_keys, salted_join
from warden.policy import Policy
from warden.session import materialize
from warden.streaming.log_stream import for_new_entries, is_undocumented, read_entries

ALERT = ("log_seq", "connection_id", "app_id", "undocumented_since", "risk_range", "responsible_owner", "due_at")
PART_SCHEMA = ("log_seq bigint, connection_id string, app_id string, undocumented_since timestamp, risk_range string, "
               "responsible_owner string, due_at timestamp, armed boolean, epoch bigint")


def high_risk_apps(apps_clean: DataFrame) -> DataFrame:
    """Applications one of whose inventory rows makes every link a HIGH risk."""
    risk = risk_range(F.col("data_sensitivity"), F.col("business_critical"), F.col("environment"), F.lit(False), F.lit(""))
    return apps_clean.filter(risk == "HIGH").select("app_id").distinct()


def undocumented_spells(entries: DataFrame) -> DataFrame:
    """The first entry of every spell, and when an entry ended the spell, if one has."""
    link = Window.partitionBy("connection_id").orderBy("recorded_at", "log_seq")
    documented = F.when(~F.col("undocumented"), F.col("recorded_at"))
    marked = entries.withColumn("undocumented", is_undocumented()).withColumn(
        "_before", F.lag("undocumented").over(link)).withColumn(
        "ended_at", F.first(documented, ignorenulls=True).over(link.rowsBetween(1, Window.unboundedFollowing)))
    begins = F.col("undocumented") & ~F.coalesce("_before", F.lit(False))
    return marked.filter(begins).select(
        "log_seq", "connection_id", "app_id", F.col("recorded_at").alias("undocumented_since"), "ended_at")


def outliving_spells(entries: DataFrame, high_apps: DataFrame, rules: DataFrame, policy: Policy) -> DataFrame:
    """The alerts of all spells that no entry ends by the time they fall due."""
    spells = materialize(undocumented_spells(entries), "undocumented-spells")
    flagged = salted_join(spells, high_apps.withColumn("_high", F.lit(True)), "app_id", "connection_id",
                          hot=find_hot_keys(spells, "app_id"))
    found = flagged.withColumn("gap_type", F.lit("UNDOCUMENTED_CONNECTION")).withColumn(
        "risk_range", F.when(F.col("_high"), "HIGH").otherwise("MEDIUM"))
    allowed = F.col("deadline_days").cast("bigint") * MICROS_PER_DAY
    due = remediation.with_rule(found, rules, policy).withColumn(
        "due_at", F.timestamp_micros(F.unix_micros("undocumented_since") + allowed))
    return due.filter(F.col("ended_at").isNull() | (F.col("ended_at") > F.col("due_at"))).select(*ALERT)


def watch_undocumented_links(spark: SparkSession, landing_dir: str, apps_clean: DataFrame, rules: DataFrame, root: str,
                             policy: Policy | None = None, files_per_trigger: int = 64) -> None:
    """Run the stream to the end of the available input and keep the armed alerts up to date.

    Each micro-batch looks only at the links that its new entries belong to, and
    writes what it arms or disarms as its own part. A batch that is run again
    after a stop replaces its part, so nothing is lost or doubled.
    """
    entries_dir, alerts_dir = os.path.join(root, "entries"), os.path.join(root, "alerts")
    high_apps = materialize(high_risk_apps(apps_clean), "high-risk-apps")

    def update(new_entries: DataFrame, epoch: int) -> None:
        touched = new_entries.select("connection_id").distinct()
        known = read_entries(spark, entries_dir).filter(F.col("epoch") <= epoch)
        armed = outliving_spells(known.join(touched, "connection_id", "left_semi"), high_apps, rules, policy or Policy())
        armed = armed.withColumn("armed", F.lit(True))
        if epoch > 0:
            before = _armed_alerts(spark, alerts_dir, epoch).join(touched, "connection_id", "left_semi").withColumn("armed", F.lit(False))
            both = materialize(armed.withColumn("_now", F.lit(1)).unionByName(before.withColumn("_now", F.lit(-1))), "alert-changes")
            changed = both.groupBy("log_seq").agg(F.sum("_now").alias("_change")).filter("_change <> 0")
            armed = both.drop("_now").join(changed.select("log_seq"), "log_seq", "left_semi")
        armed.select(*ALERT, "armed").write.mode("overwrite").parquet(os.path.join(alerts_dir, f"epoch={epoch}"))

    for_new_entries(spark, landing_dir, entries_dir, os.path.join(root, "checkpoint"), update, files_per_trigger)


def _armed_alerts(spark: SparkSession, alerts_dir: str, before_epoch: int | None = None) -> DataFrame:
    parts = spark.read.schema(PART_SCHEMA).parquet(alerts_dir)
    if before_epoch is not None:
        parts = parts.filter(F.col("epoch") < before_epoch)
    values = F.struct("armed", *ALERT[1:])
    latest = parts.groupBy("log_seq").agg(F.max_by(values, "epoch").alias("_a"))
    return latest.filter("_a.armed").select("log_seq", *[f"_a.{c}" for c in ALERT[1:]])


def overdue_alerts(spark: SparkSession, root: str, as_of: datetime.date, after: datetime.date | None = None) -> DataFrame:
    """The alerts that fell due on or before `as_of`; with `after`, only those that a reader of that day did not have."""
    day = utc_date(F.col("due_at"))
    due = _armed_alerts(spark, os.path.join(root, "alerts")).filter(day <= F.lit(as_of))
    return due.filter(day > F.lit(after)) if after else due

"""How reviews go over time: waits for the next one, bursts of approvals, access that comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from warden.functions.dates import parse_iso_date, utc_date
from warden.functions.text import null_if_token, strip
from warden.operators.quality import normalized_status
from warden.operators.skew import spread_rows
from warden.policy import Policy

WITHDRAWN = ("INACTIVE", "REVOKED")


def review_survival(log: DataFrame, policy: Policy) -> DataFrame:
    """Per product, the share of reviews not followed by another one after so many days (Kaplan-Meier).

    Each distinct review date of a link up to the run date starts a wait, which
    its next review ends; the last one is still open. Open waits count as waiting
    for as long as they have lasted. A link's dates fit in a small array, since
    equal ones collapse; the curves are drawn from counts per product and day.
    """
    reviewed = parse_iso_date(null_if_token(F.col("last_reviewed")))
    links = log.groupBy("connection_id").agg(
        F.max_by("iam_product_id", F.struct("recorded_at", "log_seq")).alias("iam_product_id"),
        F.sort_array(F.collect_set(F.when(reviewed <= F.lit(policy.as_of), reviewed))).alias("dates"))
    until = F.concat(F.slice("dates", F.lit(2), F.size("dates")), F.array(F.lit(policy.as_of)))
    waits = links.filter(F.size("dates") > 0).select(
        "iam_product_id", F.size("dates").alias("reviews"), F.posexplode(F.arrays_zip("dates", until.alias("until"))))
    counts = waits.groupBy("iam_product_id", F.datediff("col.until", "col.dates").alias("days")).agg(
        F.count(F.lit(1)).alias("waits"), F.count_if(F.col("pos") < F.col("reviews") - 1).alias("reviewed"))
    product = Window.partitionBy("iam_product_id")
    longer = product.orderBy(F.desc("days"))
    counts = counts.withColumn("waiting", F.sum("waits").over(longer))
    left = F.product(1 - F.col("reviewed") / F.col("waiting")).over(product.orderBy("days"))
    return counts.withColumn("unreviewed_share", left).filter(F.col("reviewed") > 0).select(
        "iam_product_id", "days", "waiting", "reviewed", "unreviewed_share")


def reviewer_bursts(log: DataFrame, gap_minutes: int = 60, min_links: int = 5) -> DataFrame:
    """Series of approvals by one reviewer that follow each other within `gap_minutes`.

    Copies of an entry change nothing. A few reviewers do most reviews, so each
    reviewer's approvals are split into series day by day; only one row per
    reviewer and day decides whether its first series goes on from the day before.
    """
    who = F.lower(strip(null_if_token(F.col("reviewed_by"))))
    approvals = log.filter(F.upper(strip(F.col("connection_status"))) == "ACTIVE").select(
        who.alias("reviewer"), "recorded_at", "connection_id", "app_id", utc_date(F.col("recorded_at")).alias("day"))
    named = spread_rows(approvals.filter(~null_or_nobody(F.col("reviewer"))), log, "reviewer", "day")
    in_day = Window.partitionBy("reviewer", "day").orderBy("recorded_at")

    def apart(earlier):
        return F.unix_micros("recorded_at") - F.unix_micros(earlier) > gap_minutes * 60_000_000

    before = F.lag("recorded_at").over(in_day)
    opens = named.withColumn("opens", F.when(before.isNull() | apart(before), F.col("recorded_at")))
    series = opens.withColumn("series", F.last("opens", ignorenulls=True).over(in_day)).drop("opens")

    days = Window.partitionBy("reviewer").orderBy("day")
    ends = opens.groupBy("reviewer", "day").agg(
        F.min("recorded_at").alias("recorded_at"), F.max("recorded_at").alias("end"), F.max("opens").alias("last_opened"))
    ends = ends.withColumn("day_before", F.lag("end").over(days))
    goes_on = F.coalesce(~apart(F.col("day_before")), F.lit(False))
    ends = ends.withColumn("goes_on", goes_on).withColumn(
        "opened", F.when(~F.col("goes_on") | (F.col("last_opened") > F.col("recorded_at")), F.col("last_opened")))
    carried = F.last("opened", ignorenulls=True).over(days.rowsBetween(Window.unboundedPreceding, -1))
    first = ends.select("reviewer", "day", F.col("recorded_at").alias("first"),
                        F.when(F.col("goes_on"), carried).otherwise(F.col("recorded_at")).alias("first_started"))

    started = F.when(F.col("series") == F.col("first"), F.col("first_started")).otherwise(F.col("series"))
    return series.join(first, ["reviewer", "day"]).withColumn("started", started).groupBy("reviewer", "started").agg(
        F.max("recorded_at").alias("ended"), F.count_distinct("connection_id").alias("links"),
        F.count_distinct("app_id").alias("apps")).filter(F.col("links") >= min_links)


def null_or_nobody(name):
    """Whether a lower-cased, stripped name stands for no person."""
    return F.coalesce(null_if_token(name).isNull() | (name == "unknown"), F.lit(True))


def restored_access(log: DataFrame) -> DataFrame:
    """Every log entry that makes a withdrawn link active again, and whether a new review backs it.

    Only entries that withdraw or grant access matter; a withdrawal counts when
    the link was active before. Copies of an entry follow each other and so change
    nothing, which saves a shuffle to remove them.
    """
    status = normalized_status(F.col("connection_status"))
    entries = log.select("log_seq", "connection_id", "app_id", "recorded_at", "last_reviewed", status.alias("status"))
    entries = entries.filter(F.col("status").isin("ACTIVE", *WITHDRAWN)).withColumn("active", F.col("status") == "ACTIVE")
    in_order = Window.partitionBy("connection_id").orderBy("recorded_at", "log_seq")
    entries = entries.withColumn("was_active", F.lag("active").over(in_order))
    lost = F.when(~F.col("active") & F.col("was_active"), F.col("recorded_at"))
    entries = entries.withColumn("lost_at", F.last(lost, ignorenulls=True).over(in_order))
    reviewed = parse_iso_date(null_if_token(F.col("last_reviewed")))
    return entries.filter(F.col("active") & ~F.col("was_active") & F.col("lost_at").isNotNull()).select(
        "log_seq", "connection_id", "app_id", "lost_at", F.col("recorded_at").alias("restored_at"),
        F.coalesce(reviewed >= utc_date(F.col("lost_at")), F.lit(False)).alias("reviewed_again"))

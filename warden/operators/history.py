"""Views of the audit over time: month-end scorecards and findings between two run dates."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from warden.functions.dates import utc_date
from warden.functions.rules import coverage_pct, department_rating
from warden.operators import cleaning, mapping, scorecard
from warden.policy import Policy


def end_of_day(d: datetime.date) -> datetime.datetime:
    """The last microsecond of day d in UTC."""
    return datetime.datetime.combine(d + datetime.timedelta(days=1), datetime.time(),
                                     tzinfo=datetime.timezone.utc) - datetime.timedelta(microseconds=1)


def _month_index(d) -> F.Column:
    return F.year(d) * 12 + F.month(d)


def month_end_spans(log: DataFrame, from_month: datetime.date, months: int) -> DataFrame:
    """Log entries that held at some month end, with the first and last one (`_first`, `_last`, from 0).

    An entry holds until the next one of its connection (by recorded_at,
    log_seq). Copies of an entry follow each other and end at once, all but the
    last, so they need no removal of their own and the log shuffles once.
    """
    w = Window.partitionBy("connection_id").orderBy("recorded_at", "log_seq")
    base = _month_index(F.lit(from_month))
    start = _month_index(utc_date(F.col("recorded_at"))) - base
    # The entry covers month i while recorded_at < start of month i+1 <= next recorded_at.
    end = _month_index(utc_date(F.lead("recorded_at").over(w))) - base - 1
    return log.withColumn("_first", F.greatest(start, F.lit(0))) \
        .withColumn("_last", F.least(F.coalesce(end, F.lit(months - 1)), F.lit(months - 1))) \
        .filter(F.col("_first") <= F.col("_last"))


def months_between(from_month: datetime.date, to_month: datetime.date) -> int:
    return (to_month.year * 12 + to_month.month) - (from_month.year * 12 + from_month.month) + 1


def scorecard_history(log: DataFrame, apps_clean: DataFrame, products: DataFrame, policy: Policy,
                      from_month: datetime.date, to_month: datetime.date, hot=None) -> DataFrame:
    """Department scorecards at every month end from from_month to to_month.

    Each log entry is joined to the inventory once, whatever number of months it
    covers. Entries of a department that cover the same months and turn stale in
    the same one are counted together, and only these counts are repeated for each
    month. Every inventory department appears at every month end, with zeros when
    it had no connections.
    """
    n = months_between(from_month, to_month)
    span = ("_first", "_last")
    conns = cleaning.clean_connections(month_end_spans(log, from_month, n), policy, keep=span)
    cmap = mapping.connection_map(conns, apps_clean, products, keep=span, hot=hot)
    stale_from = _month_index(F.date_add("last_reviewed", policy.stale_after_days + 1)) - _month_index(F.lit(from_month))
    fresh_until = F.least(F.coalesce(stale_from, F.lit(n)), F.col("_last") + 1)
    alike = cmap.filter(F.col("department").isNotNull()).groupBy(
        "department", *span, F.greatest(fresh_until, F.col("_first")).alias("_stale_from")).agg(
        F.count("connection_id").alias("total"),
        F.count_if(F.upper("connection_status") == "ACTIVE").alias("active"))
    conn_stats = alike.withColumn("_month", F.explode(F.sequence(*span))).groupBy("_month", "department").agg(
        F.sum("total").alias("total_connections"), F.sum("active").alias("active_connections"),
        F.sum(F.when(F.col("_month") >= F.col("_stale_from"), F.col("total")).otherwise(0)).alias("stale_connections"))
    conn_stats = conn_stats.withColumn("as_of", F.last_day(F.add_months(F.lit(from_month), F.col("_month")))).drop("_month")
    app_stats = scorecard.department_app_stats(apps_clean).withColumn(
        "as_of", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))).withColumn(
        "as_of", F.last_day(F.add_months(F.lit(from_month), F.col("as_of"))))
    joined = app_stats.join(conn_stats, ["as_of", "department"], "left") \
        .fillna(0, subset=["total_connections", "active_connections", "stale_connections"])
    cov = coverage_pct(F.col("active_connections"), F.col("total_connections"))
    joined = joined.withColumn("coverage_pct", cov)
    rating = department_rating(F.col("high_sensitivity_apps"), F.col("coverage_pct"),
                               F.col("stale_connections"), policy)
    return joined.select("as_of", "department", "total_connections", "active_connections", "stale_connections",
                         "coverage_pct", rating.alias("risk_rating"))


def finding_keys(gaps_df: DataFrame) -> DataFrame:
    """Identity of each finding, repeats included; a stale review is identified without its age text."""
    detail = F.when(F.col("gap_type") == "STALE_REVIEW", F.lit(None).cast("string")).otherwise(F.col("detail"))
    return gaps_df.select("gap_type", "app_id", detail.alias("detail"))


def gap_delta(old_gaps: DataFrame, new_gaps: DataFrame) -> DataFrame:
    """Findings present at only one of two run dates: NEW at the later one, CLOSED at the earlier.

    A finding may repeat in either; repeats collapse in the one aggregation that
    compares the dates.
    """
    both = finding_keys(old_gaps).withColumn("_new", F.lit(False)).unionByName(
        finding_keys(new_gaps).withColumn("_new", F.lit(True)))
    runs = both.groupBy("gap_type", "app_id", "detail").agg(F.min("_new").alias("_all_new"), F.max("_new").alias("_any_new"))
    return runs.filter(F.col("_all_new") == F.col("_any_new")).select(
        "gap_type", "app_id", "detail", F.when(F.col("_any_new"), "NEW").otherwise("CLOSED").alias("change"))


def department_trend(history: DataFrame) -> DataFrame:
    """Each scorecard beside the same department's one at the month end before.

    A department has one row per month, so its window is short whatever the
    size of the log.
    """
    month = Window.partitionBy("department").orderBy("as_of")
    before = F.lag("coverage_pct").over(month)
    return history.select(
        "as_of", "department", "coverage_pct", before.alias("previous_coverage_pct"),
        (F.col("coverage_pct") - before).alias("coverage_change"), "risk_rating",
        F.lag("risk_rating").over(month).alias("previous_rating"))


VERSIONED_COLUMNS = ("app_id", "iam_product_id", "connection_status", "last_reviewed", "reviewed_by", "notes")


def connection_history(log: DataFrame) -> DataFrame:
    """The log as versions of each link with the time from which and until which they held.

    Entries that repeat the values before them do not start a version, and of
    entries recorded at the same instant only the last one counts, so copies need
    no removal of their own. All steps share one shuffle by connection_id.
    """
    link = Window.partitionBy("connection_id").orderBy("recorded_at", "log_seq")
    following = F.lead("recorded_at").over(link)
    entries = log.select("connection_id", "recorded_at", "log_seq", F.struct(*VERSIONED_COLUMNS).alias("values"))
    entries = entries.withColumn("_next", following).filter(F.col("_next").isNull() | (F.col("_next") > F.col("recorded_at")))
    changed = F.lag("log_seq").over(link).isNull() | ~F.col("values").eqNullSafe(F.lag("values").over(link))
    versions = entries.withColumn("_changed", changed).filter("_changed")
    return versions.select(
        "connection_id", F.row_number().over(link).alias("version"), F.col("recorded_at").alias("valid_from"),
        F.lead("recorded_at").over(link).alias("valid_to"), "values.*")


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What to remove from `old` and add to it to get `new`, repeated rows and nulls included.

    Returns `change` (ADD or REMOVE), the number of `copies` and the row. Equal
    rows cancel out in the partial sums, before the shuffle where they meet.
    """
    both = new.withColumn("_copies", F.lit(1)).unionByName(old.withColumn("_copies", F.lit(-1)))
    sums = both.groupBy(*new.columns).agg(F.sum("_copies").alias("_copies")).filter("_copies <> 0")
    change = F.when(F.col("_copies") > 0, "ADD").otherwise("REMOVE")
    return sums.select(change.alias("change"), F.abs("_copies").alias("copies"), *new.columns)

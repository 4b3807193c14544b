"""Findings over a series of weekly audits: when each opened and closed, and whether it outlived its deadline.

Audits run on the run date and every seventh day before it, back to a first run.
Instead of repeating them, each log entry gives the range of runs, numbered from
0, at which it raises a finding. Adjoining ranges are joined into episodes. Equal
ranges collapse before any window, so a finding has at most as many as there are
pairs of runs, however many links its application has.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warden.functions.dates import utc_date
from warden.functions.rules import risk_range
from warden.operators import cleaning, gaps, remediation
from warden.operators.skew import HotKeys, salted_join
from warden.policy import Policy
from warden.session import materialize

FINDING_KEY = ("gap_type", "app_id", "detail")


class WeeklyRuns:
    """The run dates, every seventh day up to the policy's run date."""

    def __init__(self, policy: Policy, first_run: datetime.date) -> None:
        self.last = (policy.as_of - first_run).days // 7
        if self.last < 0:
            raise ValueError("the run date lies before the first run")
        self.start = policy.as_of - datetime.timedelta(weeks=self.last)

    def number_from(self, day: Column) -> Column:
        """Number of the first run on or after `day`."""
        return F.greatest(F.ceil(F.datediff(day, F.lit(self.start)) / 7).cast("int"), F.lit(0))

    def date(self, number: Column) -> Column:
        return F.date_add(F.lit(self.start), number * 7)


def _link_ranges(log: DataFrame, policy: Policy, runs: WeeklyRuns) -> DataFrame:
    """The cleaned log entries, each with the first and last run at which it is its link's current state."""
    # A re-sent copy of an entry ends at the run where it begins, so only one copy has a range.
    entry = Window.partitionBy("connection_id").orderBy("recorded_at", "log_seq")
    spans = log.withColumn("first", runs.number_from(utc_date(F.col("recorded_at"))))
    until = F.least(F.coalesce(F.lead("first").over(entry) - 1, F.lit(runs.last)), F.lit(runs.last))
    spans = spans.withColumn("last", until).filter(F.col("first") <= F.col("last"))
    return cleaning.clean_connections(spans, policy, keep=("first", "last")).select(
        "connection_id", "app_id", F.col("iam_product_id").alias("product_id"), F.upper("connection_status").alias("status"),
        "last_reviewed", "first", "last")


def _joined_ranges(ranges: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """The longest unbroken ranges of runs for each key, from distinct ranges that may overlap or adjoin."""
    in_order = Window.partitionBy(*key).orderBy("first", "last")
    reach = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("first") <= reach + 1, 0).otherwise(1)
    numbered = ranges.withColumn("_begins", begins).withColumn("_episode", F.sum("_begins").over(in_order))
    return numbered.groupBy(*key, "_episode").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_episode")


def finding_episodes(log: DataFrame, apps_clean: DataFrame, policy: Policy, runs: WeeklyRuns) -> DataFrame:
    """gap_type, app_id, detail, and the first and last run of each unbroken presence of that finding.

    The inventory is taken as it is. A stale review is identified without its
    detail, which holds the changing age.
    """
    links = materialize(_link_ranges(log, policy, runs), "link-ranges")

    def finding(condition: Column, gap_type: str, detail: Column, first: Column) -> Column:
        return F.when(condition, F.struct(F.lit(gap_type).alias("gap_type"), detail.alias("detail"), first.alias("first")))

    reviewed = F.col("last_reviewed").isNotNull()
    stale_from = F.greatest("first", runs.number_from(F.date_add("last_reviewed", policy.stale_after_days + 1)))
    found = F.array(
        finding(reviewed, "STALE_REVIEW", F.lit(None).cast("string"), stale_from),
        finding(F.col("status") == "UNDOCUMENTED", "UNDOCUMENTED_CONNECTION",
                F.format_string(gaps.NO_STATUS, "connection_id"), F.col("first")),
        finding((F.col("status") == "ACTIVE") & ~reviewed, "MISSING_REVIEW_DATE",
                F.format_string(gaps.NO_REVIEW_DATE, "connection_id"), F.col("first")))
    by_link = links.select("app_id", "last", F.explode(F.filter(found, lambda f: f.isNotNull())).alias("f")).select(
        "f.gap_type", "app_id", "f.detail", "f.first", "last")
    ownerless = apps_clean.filter(F.col("owner") == "UNKNOWN").select("app_id").distinct()
    by_app = links.select("app_id", "first", "last").distinct().join(ownerless, "app_id", "left_semi").select(
        F.lit("UNKNOWN_OWNER").alias("gap_type"), "app_id", F.lit(gaps.NO_OWNER).alias("detail"), "first", "last")
    ranges = by_link.unionByName(by_app).filter(F.col("first") <= F.col("last")).distinct()
    return _joined_ranges(ranges, FINDING_KEY).unionByName(_missing_episodes(links, apps_clean, policy, runs))


def _missing_episodes(links: DataFrame, apps_clean: DataFrame, policy: Policy, runs: WeeklyRuns) -> DataFrame:
    """The runs at which an application had no link to a product it needs: those between its linked ones."""
    pair = ("app_id", "product_id")
    connected = _joined_ranges(links.select(*pair, "first", "last").distinct(), pair)
    gap = F.struct((F.col("last") + 1).alias("first"), (F.coalesce(
        F.lead("first").over(Window.partitionBy(*pair).orderBy("first")), F.lit(runs.last + 1)) - 1).alias("last"))
    leading = F.struct(F.lit(0).alias("first"), (F.col("first") - 1).alias("last"))
    is_first = F.row_number().over(Window.partitionBy(*pair).orderBy("first")) == 1
    apart = connected.select(*pair, F.when(is_first, F.array(leading, gap)).otherwise(F.array(gap)).alias("gaps"))
    required = gaps.required_pairs(cleaning.app_profile(apps_clean), policy).select(*pair).distinct()
    always = F.array(F.struct(F.lit(0).alias("first"), F.lit(runs.last).alias("last")))
    missing = required.join(apart, list(pair), "left").select(*pair, F.explode(F.coalesce("gaps", always)).alias("gap"))
    return missing.filter("gap.first <= gap.last").select(
        F.lit("MISSING_CONNECTION").alias("gap_type"), "app_id",
        F.format_string(gaps.MISSING_PRODUCT, "product_id").alias("detail"), "gap.first", "gap.last")


def open_findings_age(log: DataFrame, apps_clean: DataFrame, policy: Policy, first_run: datetime.date) -> DataFrame:
    """How long each finding of the run date has been open; one that came back counts from its return."""
    runs = WeeklyRuns(policy, first_run)
    still_open = finding_episodes(log, apps_clean, policy, runs).filter(F.col("last") == runs.last)
    return still_open.select(*FINDING_KEY, runs.date(F.col("first")).alias("open_since"),
                             ((F.lit(runs.last) - F.col("first")) * 7).cast("int").alias("days_open"))


def finding_risk(apps_clean: DataFrame, policy: Policy) -> DataFrame:
    """One row per application with what its inventory rows say about the risk of its findings.

    `link_risk` is the most severe risk of a documented link reviewed in time;
    `high_products` are the products that a row in the HIGH tier requires.
    """
    row = risk_range(F.col("data_sensitivity"), F.col("business_critical"), F.col("environment"), F.lit(False), F.lit("ACTIVE"))
    return cleaning.app_profile(apps_clean).select("app_id", "high_tier").join(
        apps_clean.groupBy("app_id").agg(F.max(row == "HIGH").alias("_high"), F.max(row == "MEDIUM").alias("_medium")), "app_id"
    ).select("app_id", F.when(F.col("_high"), "HIGH").when(F.col("_medium"), "MEDIUM").otherwise("LOW").alias("link_risk"),
             F.when(F.col("high_tier"), F.array(*[F.format_string(gaps.MISSING_PRODUCT, F.lit(p)) for p in policy.high_tier_products]))
             .alias("high_products"))


def findings_register(log: DataFrame, apps_clean: DataFrame, rules: DataFrame, policy: Policy, first_run: datetime.date,
                      hot: HotKeys | None = None) -> DataFrame:
    """Every episode of every finding, with the deadline set when it opened.

    `closed` is the first run at which the finding is gone, null while it is open.
    The risk is the most severe among the finding's rows at its opening, and the
    remediation rule for it fixes priority, responsible role and deadline; later
    runs do not move them. `breached` tells whether a run after the deadline still
    had the finding.
    """
    runs = WeeklyRuns(policy, first_run)
    episodes = finding_episodes(log, apps_clean, policy, runs)
    known = salted_join(episodes, finding_risk(apps_clean, policy), "app_id", "detail", hot=hot)
    needs_review = F.when(F.col("link_risk") == "HIGH", "HIGH").otherwise("MEDIUM")
    risk = (
        F.when(F.col("gap_type") == "UNKNOWN_OWNER", "MEDIUM")
        .when(F.col("gap_type") == "MISSING_REVIEW_DATE", F.coalesce("link_risk", F.lit("LOW")))
        .when(F.col("gap_type") != "MISSING_CONNECTION", needs_review)
        .when(F.array_contains("high_products", F.col("detail")), "HIGH").otherwise("MEDIUM"))
    ruled = remediation.with_rule(known.withColumn("risk_range", risk), rules, policy)
    opened, due = runs.date(F.col("first")), F.date_add("opened", F.col("deadline_days"))
    return ruled.withColumn("opened", opened).select(
        *FINDING_KEY, "opened", F.when(F.col("last") < runs.last, runs.date(F.col("last") + 1)).alias("closed"),
        "risk_range", "priority", "responsible_owner", due.alias("due"), (runs.date(F.col("last")) > due).alias("breached"))

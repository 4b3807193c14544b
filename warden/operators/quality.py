"""Data-quality checks of the sources and of the policy tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from warden.functions.dates import parse_iso_date, whole_seconds_between
from warden.functions.text import norm_upper, null_if_token, strip
from warden.operators.cleaning import latest_entries
from warden.operators.skew import HotKeys, salted_join
from warden.policy import Policy

ISSUE_COLUMNS = ("source", "record_id", "log_seq", "issue", "rows")
EXPECTED_GAP_TYPES = ("MISSING_CONNECTION", "STALE_REVIEW", "UNDOCUMENTED_CONNECTION", "UNKNOWN_OWNER",
                      "MISSING_REVIEW_DATE")
EXPECTED_RISK_RANGES = ("HIGH", "MEDIUM", "LOW")


def inventory_issues(apps_raw: DataFrame) -> DataFrame:
    """DUPLICATE_ROW, CONFLICTING_KEY, BAD_DATE and BAD_SENSITIVITY rows of the inventory, per app_id."""
    copies = apps_raw.groupBy(*apps_raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    sens = F.upper(strip(null_if_token(F.col("data_sensitivity"))))
    updated = null_if_token(F.col("last_updated"))
    per_app = copies.groupBy("app_id").agg(
        F.sum(F.col("_n") - 1).alias("dup"),
        F.count(F.lit(1)).alias("versions"),
        F.count_if(updated.isNotNull() & parse_iso_date(updated).isNull()).alias("bad_date"),
        F.count_if(sens.isNotNull() & ~sens.isin("HIGH", "MEDIUM", "LOW")).alias("bad_sens"),
    )
    checks = [("dup", "DUPLICATE_ROW"), ("versions", "CONFLICTING_KEY"), ("bad_date", "BAD_DATE"),
              ("bad_sens", "BAD_SENSITIVITY")]
    arr = F.array(*[F.when(F.col(c) > (1 if c == "versions" else 0),
                           F.struct(F.lit(i).alias("issue"), F.col(c).cast("bigint").alias("rows")))
                    for c, i in checks])
    flagged = per_app.select("app_id", F.explode(F.filter(arr, lambda x: x.isNotNull())).alias("f"))
    return flagged.select(F.lit("app_inventory").alias("source"), F.col("app_id").alias("record_id"),
                          F.lit(None).cast("bigint").alias("log_seq"), "f.issue", "f.rows")


def log_issues(log: DataFrame, apps_raw: DataFrame, products: DataFrame, policy: Policy,
               hot: HotKeys | None = None) -> DataFrame:
    """DUPLICATE_ROW, BAD_DATE, FUTURE_DATE, UNKNOWN_APP and UNKNOWN_PRODUCT entries of the log."""
    entries = log.groupBy("log_seq").agg(
        F.count(F.lit(1)).alias("_n"), F.first("connection_id").alias("connection_id"),
        F.first("app_id").alias("app_id"), F.first("iam_product_id").alias("iam_product_id"),
        F.first("last_reviewed").alias("last_reviewed"))
    known_apps = apps_raw.select("app_id").distinct().withColumn("_app_known", F.lit(True))
    known_products = products.select(F.col("product_id").alias("iam_product_id")).distinct() \
        .withColumn("_product_known", F.lit(True))
    checked = salted_join(entries, known_apps, "app_id", spread_col="log_seq", how="left", hot=hot) \
        .join(known_products, "iam_product_id", "left")
    reviewed_text = null_if_token(F.col("last_reviewed"))
    reviewed = parse_iso_date(reviewed_text)
    conds = [
        (F.col("_n") > 1, "DUPLICATE_ROW", F.col("_n") - 1),
        (reviewed_text.isNotNull() & reviewed.isNull(), "BAD_DATE", F.lit(1)),
        (reviewed > F.lit(policy.as_of), "FUTURE_DATE", F.lit(1)),
        (F.col("_app_known").isNull(), "UNKNOWN_APP", F.lit(1)),
        (F.col("_product_known").isNull(), "UNKNOWN_PRODUCT", F.lit(1)),
    ]
    arr = F.array(*[F.when(F.coalesce(c, F.lit(False)),
                           F.struct(F.lit(i).alias("issue"), n.cast("bigint").alias("rows"))) for c, i, n in conds])
    flagged = checked.select("connection_id", "log_seq", F.explode(F.filter(arr, lambda x: x.isNotNull())).alias("f"))
    return flagged.select(F.lit("connection_log").alias("source"), F.col("connection_id").alias("record_id"),
                          "log_seq", "f.issue", "f.rows")


def validate_sources(apps_raw: DataFrame, log: DataFrame, products: DataFrame, policy: Policy,
                     hot: HotKeys | None = None) -> DataFrame:
    """Quarantine report: one row per (source, record, log_seq, issue) with the rows affected."""
    return inventory_issues(apps_raw).unionByName(log_issues(log, apps_raw, products, policy, hot))


def orphan_connections(current: DataFrame, apps_raw: DataFrame, products: DataFrame,
                       hot: HotKeys | None = None) -> DataFrame:
    """Current links to an application or product id unknown to the inventory or registry."""
    known_apps = apps_raw.select("app_id").distinct().withColumn("_app", F.lit(True))
    known_products = products.select(F.col("product_id").alias("iam_product_id")).distinct() \
        .withColumn("_product", F.lit(True))
    flagged = salted_join(current.select("connection_id", "app_id", "iam_product_id"), known_apps, "app_id",
                          spread_col="connection_id", how="left", hot=hot) \
        .join(known_products, "iam_product_id", "left")
    return flagged.select(
        "connection_id", "app_id", "iam_product_id", F.col("_app").isNull().alias("unknown_app"),
        F.col("_product").isNull().alias("unknown_product")
    ).filter(F.col("unknown_app") | F.col("unknown_product"))


def duplicate_connection_pairs(current: DataFrame) -> DataFrame:
    """(app_id, product id) pairs held by two or more current connection ids."""
    return current.groupBy("app_id", "iam_product_id").agg(
        F.count(F.lit(1)).alias("links"),
        F.min("connection_id").alias("first_connection_id"),
        F.count_if(norm_upper(F.col("connection_status")) == "ACTIVE").alias("active_links"),
    ).filter(F.col("links") >= 2)


def late_log_entries(log: DataFrame, lateness_hours: int = 24) -> DataFrame:
    """Entries loaded more than lateness_hours after they were recorded.

    superseded: by record order, a later entry of the same connection had
    already arrived before this one.  The window is partitioned by
    connection, whose history holds a handful of entries.  Copies of an entry
    follow each other there, and the last one stands for all.
    """
    entries = log.select("log_seq", "connection_id", "recorded_at", "loaded_at")
    in_order = Window.partitionBy("connection_id").orderBy("recorded_at", "log_seq")
    earliest_later_arrival = F.min("loaded_at").over(in_order.rowsBetween(1, Window.unboundedFollowing))
    copied = F.coalesce(F.lead("log_seq").over(in_order) == F.col("log_seq"), F.lit(False))
    limit = F.col("recorded_at") + F.make_dt_interval(hours=F.lit(lateness_hours))
    entries = entries.withColumn("_later", earliest_later_arrival).withColumn("_copied", copied)
    return entries.filter(~F.col("_copied") & (F.col("loaded_at") > limit)).select(
        "log_seq", "connection_id", "recorded_at", "loaded_at",
        whole_seconds_between(F.col("recorded_at"), F.col("loaded_at")).alias("delay_seconds"),
        F.coalesce(F.col("_later") < F.col("loaded_at"), F.lit(False)).alias("superseded"))


def normalized_status(status):
    """Status after null-token mapping, stripped and upper-cased; null becomes UNDOCUMENTED."""
    return F.coalesce(F.upper(strip(null_if_token(status))), F.lit("UNDOCUMENTED"))


def status_transitions(log: DataFrame) -> DataFrame:
    """Per connection, every first entry and every entry whose status differs from the previous one.

    Copies of an entry follow it with the same status, so none of them counts.
    """
    entries = log.select(
        "log_seq", "connection_id", "recorded_at", normalized_status(F.col("connection_status")).alias("status"))
    w = Window.partitionBy("connection_id").orderBy("recorded_at", "log_seq")
    with_prev = entries.withColumn("from_status", F.lag("status").over(w)) \
        .withColumn("_first", F.row_number().over(w) == 1)
    return with_prev.filter(F.col("_first") | (F.col("from_status") != F.col("status"))).select(
        "log_seq", "connection_id", "recorded_at", "from_status", F.col("status").alias("to_status"))


def remediation_rule_check(rules: DataFrame) -> DataFrame:
    """Every expected (gap_type, risk_range) cell and every unexpected one, with its row count and status."""
    spark = rules.sparkSession
    expected = spark.createDataFrame(
        [(g, r) for g in EXPECTED_GAP_TYPES for r in EXPECTED_RISK_RANGES], "gap_type string, risk_range string"
    ).withColumn("_expected", F.lit(True))
    counts = rules.groupBy("gap_type", "risk_range").agg(F.count(F.lit(1)).alias("rule_rows"))
    cells = expected.join(counts, ["gap_type", "risk_range"], "full")
    n = F.coalesce(F.col("rule_rows"), F.lit(0)).cast("bigint")
    status = (F.when(F.col("_expected").isNull(), F.lit("UNEXPECTED")).when(n == 0, F.lit("MISSING"))
              .when(n > 1, F.lit("DUPLICATE")).otherwise(F.lit("OK")))
    return cells.select("gap_type", "risk_range", n.alias("rule_rows"), status.alias("status"))


class RuleCheckFailed(RuntimeError):
    """The remediation rules table has missing, duplicate or unexpected cells."""


def assert_rules_ok(check: DataFrame) -> None:
    """Stop a run when any rule cell is not OK (collects only the failing cells)."""
    bad = check.filter(F.col("status") != "OK").collect()
    if bad:
        cells = ", ".join(f"{r.gap_type}/{r.risk_range}={r.status}" for r in bad)
        raise RuleCheckFailed(f"remediation rules not usable: {cells}")

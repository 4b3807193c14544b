"""Report tables derived from the connection map, the findings and the queue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warden.functions.dates import iso_week_start
from warden.functions.rules import sensitivity_band
from warden.functions.text import norm_upper, null_if_token, strip
from warden.operators.skew import HotKeys, salted_join
from warden.policy import Policy

SUMMARY_KEYS = ("app_id", "app_name", "department", "data_sensitivity", "business_critical", "owner")
RISK_LEVELS = ("HIGH", "MEDIUM", "LOW")


def _active(status: Column) -> Column:
    return F.upper(status) == "ACTIVE"


def app_summary(conn_map: DataFrame) -> DataFrame:
    """Per application profile of the map: total, active, HIGH-risk and stale connections.

    Rows with a null in any of the six keys are left out.
    """
    return conn_map.dropna(subset=list(SUMMARY_KEYS)).groupBy(*SUMMARY_KEYS).agg(
        F.count(F.lit(1)).alias("total_connections"),
        F.count_if(_active(F.col("connection_status"))).alias("active_connections"),
        F.count_if(F.col("risk_range") == "HIGH").alias("high_risk"),
        F.count_if(F.col("is_stale")).alias("stale"),
    )


def app_status_labels(summary: DataFrame) -> DataFrame:
    """Report labels of each summary row: sensitivity band, has-stale flag and `active/total`."""
    return summary.select(
        *SUMMARY_KEYS,
        sensitivity_band(F.col("data_sensitivity")).alias("sensitivity_band"),
        (F.col("stale") > 0).alias("has_stale"),
        F.concat_ws("/", F.col("active_connections").cast("string"),
                    F.col("total_connections").cast("string")).alias("connection_label"),
    )


def map_totals(conn_map: DataFrame) -> Column:
    """One struct of map-wide counts, as a scalar subquery."""
    risk = F.col("risk_range")
    return conn_map.agg(F.struct(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(risk == "HIGH").alias("high"),
        F.count_if(risk == "MEDIUM").alias("medium"),
        F.count_if(risk == "LOW").alias("low"),
        F.count_if(F.col("is_stale")).alias("stale"),
    )).scalar()


def governance_kpis(apps_clean: DataFrame, conn_map: DataFrame, gaps: DataFrame, queue: DataFrame,
                    scorecard: DataFrame) -> DataFrame:
    """One row of dashboard totals.

    Each input is reduced to one row by its own aggregate (a scalar
    subquery); no join is needed to put them side by side.
    """
    m = map_totals(conn_map)
    return apps_clean.agg(F.count_distinct("app_id").alias("total_apps")).select(
        "total_apps",
        m["rows"].alias("total_connections"),
        m["high"].alias("high_connections"),
        m["medium"].alias("medium_connections"),
        m["low"].alias("low_connections"),
        m["stale"].alias("stale_connections"),
        queue.select(F.count(F.lit(1))).scalar().alias("total_gaps"),
        queue.select(F.count_if(F.col("priority") == "CRITICAL")).scalar().alias("critical_items"),
        scorecard.select(F.count_if(F.col("risk_rating") == "COMPLIANT")).scalar().alias("compliant_departments"),
    )


def risk_distribution(conn_map: DataFrame) -> DataFrame:
    """Map rows per risk level; all three levels are reported, 0 when absent."""
    counts = conn_map.agg(*[F.count_if(F.col("risk_range") == level).alias(level) for level in RISK_LEVELS])
    rows = F.array(*[F.struct(F.lit(level).alias("risk_range"), F.col(level).alias("connections"))
                     for level in RISK_LEVELS])
    return counts.select(F.inline(rows))


def data_quality_counts(apps_clean: DataFrame, conns_clean: DataFrame) -> DataFrame:
    """Ownerless inventory rows, undocumented links (exact text) and stale links."""
    c = conns_clean.agg(F.struct(
        F.count_if(F.col("connection_status") == "UNDOCUMENTED").alias("undocumented"),
        F.count_if(F.col("is_stale")).alias("stale"))).scalar()
    return apps_clean.agg(F.count_if(F.col("owner") == "UNKNOWN").alias("unknown_owner_apps")).select(
        "unknown_owner_apps", c["undocumented"].alias("undocumented_connections"),
        c["stale"].alias("stale_connections"))


def distinct_applications(apps_raw: DataFrame, current: DataFrame) -> DataFrame:
    """Exact distinct application ids in the inventory and among current links."""
    inventory = apps_raw.agg(F.count_distinct("app_id").alias("distinct_apps")).select(
        F.lit("inventory").alias("source"), "distinct_apps")
    linked = current.agg(F.count_distinct("app_id").alias("distinct_apps")).select(
        F.lit("map").alias("source"), "distinct_apps")
    return inventory.unionByName(linked)


def product_coverage_matrix(conn_map: DataFrame, product_ids: tuple[str, ...]) -> DataFrame:
    """Per department: connected applications, and how many use each listed product.

    (department, app, product) triples are made distinct first, so a
    shared application counts once per product and adds no skew.
    """
    triples = conn_map.filter(F.col("department").isNotNull()).select(
        "department", "app_id", "iam_product_id").distinct()
    return triples.groupBy("department").agg(
        F.count_distinct("app_id").alias("apps"),
        *[F.count_if(F.col("iam_product_id") == p).alias(p.lower()) for p in product_ids],
    )


def reviewer_workload(conns_clean: DataFrame) -> DataFrame:
    """Per reviewer (case and surrounding spaces ignored): links, stale links, latest review."""
    reviewer = F.lower(strip(F.col("reviewed_by")))
    return conns_clean.withColumn("reviewer", reviewer).filter(F.col("reviewer") != "unknown") \
        .groupBy("reviewer").agg(
            F.count(F.lit(1)).alias("connections"),
            F.count_if(F.col("is_stale")).alias("stale"),
            F.max("last_reviewed").alias("last_review"))


def stale_share_by_product(conns_clean: DataFrame) -> DataFrame:
    """Per stored product id: links, stale links and the stale share in percent."""
    return conns_clean.groupBy("iam_product_id").agg(
        F.count(F.lit(1)).alias("connections"), F.count_if(F.col("is_stale")).alias("stale")
    ).withColumn("stale_pct", F.col("stale").cast("double") / F.col("connections").cast("double") * 100.0)


_SEVERITY = F.when(F.col("risk_range") == "HIGH", 3).when(F.col("risk_range") == "MEDIUM", 2) \
    .when(F.col("risk_range") == "LOW", 1).otherwise(0)


def stale_since(conn_map: DataFrame, policy: Policy) -> DataFrame:
    """For each stale connection: the first day it counted as stale and the days since.

    Where conflicting inventory rows give one connection several risk
    labels, the most severe is reported.
    """
    per_conn = conn_map.filter(F.col("is_stale")).groupBy("connection_id").agg(
        F.max(F.struct(_SEVERITY.alias("s"), F.col("risk_range").alias("r"))).alias("_risk"),
        F.min("app_id").alias("app_id"), F.min("last_reviewed").alias("last_reviewed"))
    since = F.date_add(F.col("last_reviewed"), policy.stale_after_days + 1)
    return per_conn.select(
        "connection_id", "app_id", "last_reviewed", since.alias("stale_since"),
        F.datediff(F.lit(policy.as_of), since).alias("days_stale"), F.col("_risk.r").alias("risk_range"))


def review_due_calendar(conn_map: DataFrame, policy: Policy, horizon_days: int = 91) -> DataFrame:
    """Reviews falling due per ISO week within the horizon, and how many are HIGH-risk links."""
    due = F.date_add(F.col("last_reviewed"), policy.stale_after_days + 1)
    window = (due >= F.lit(policy.as_of)) & (due < F.date_add(F.lit(policy.as_of), horizon_days))
    per_conn = conn_map.filter(F.col("last_reviewed").isNotNull() & window).groupBy("connection_id").agg(
        F.min(due).alias("due"), F.max(F.col("risk_range") == "HIGH").alias("high"))
    return per_conn.groupBy(iso_week_start(F.col("due")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("due_reviews"), F.count_if(F.col("high")).alias("high_risk_due"))


def review_activity_by_month(log_entries: DataFrame) -> DataFrame:
    """Reviews logged per stored product id and review month, over all distinct log entries."""
    from warden.functions.dates import parse_iso_date

    reviewed = parse_iso_date(null_if_token(F.col("last_reviewed")))
    reviewer = F.lower(strip(null_if_token(F.col("reviewed_by"))))
    return log_entries.select("iam_product_id", "connection_id", reviewed.alias("d"), reviewer.alias("who")) \
        .filter(F.col("d").isNotNull()) \
        .groupBy("iam_product_id", F.trunc("d", "month").alias("month")).agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_distinct("connection_id").alias("connections"),
            F.count_distinct("who").alias("reviewers"))


def findings_per_app(queue: DataFrame) -> DataFrame:
    """(app_id, gaps, critical_items) from the queue, which has one row per finding."""
    return queue.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("gaps"), F.count_if(F.col("priority") == "CRITICAL").alias("critical_items"))


def high_tier_exposure_top(profile: DataFrame, queue: DataFrame, k: int = 50) -> DataFrame:
    """The k HIGH-tier applications with the most findings, then most critical items, then id."""
    candidates = profile.filter(F.col("high_tier")).select("app_id", "app_name")
    ranked = candidates.join(findings_per_app(queue), "app_id", "left").fillna(0, subset=["gaps", "critical_items"])
    order = [F.col("gaps").desc(), F.col("critical_items").desc(), F.col("app_id")]
    top = ranked.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "app_id", "app_name", "gaps", "critical_items")


def owner_portfolio(apps_clean: DataFrame, profile: DataFrame, queue: DataFrame) -> DataFrame:
    """Per owner (case-insensitive): applications, HIGH-tier applications, findings, critical items."""
    owned = apps_clean.select(F.lower(strip(F.col("owner"))).alias("owner"), "app_id").distinct()
    per_app = profile.select("app_id", "high_tier").join(findings_per_app(queue), "app_id", "left")
    return owned.join(per_app, "app_id", "left").groupBy("owner").agg(
        F.count("app_id").alias("apps"),
        F.count_if(F.col("high_tier")).alias("high_tier_apps"),
        F.coalesce(F.sum("gaps"), F.lit(0)).cast("bigint").alias("gaps"),
        F.coalesce(F.sum("critical_items"), F.lit(0)).cast("bigint").alias("critical_items"))


def gaps_by_department(gaps: DataFrame, profile: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Findings with the department of their application (UNKNOWN for unknown apps)."""
    depts = profile.select("app_id", F.col("department").alias("_dept"))
    joined = salted_join(gaps, depts, "app_id", spread_col="detail", how="left", hot=hot)
    return joined.select(F.coalesce(F.col("_dept"), F.lit("UNKNOWN")).alias("department"),
                         "gap_type", "risk_range", "app_id", "app_name", "detail", "recommended_action")


def addressed_queue(queue: DataFrame, profile: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """The queue with the app_owner and department of each item's application."""
    people = profile.select("app_id", F.col("owner").alias("_owner"), F.col("department").alias("_dept"))
    joined = salted_join(queue, people, "app_id", spread_col="detail", how="left", hot=hot)
    return joined.select(*queue.columns, F.coalesce(F.col("_owner"), F.lit("UNKNOWN")).alias("app_owner"),
                         F.coalesce(F.col("_dept"), F.lit("UNKNOWN")).alias("department"))


def queue_by_owner(queue: DataFrame, profile: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Queue items with the owner and department of their application."""
    return addressed_queue(queue, profile, hot).select(
        "responsible_owner", "app_owner", "department", "priority", "gap_type", "app_id", "detail", "deadline")


def department_full_coverage(apps_clean: DataFrame, gaps: DataFrame) -> DataFrame:
    """Per department: applications, applications with no missing product, and findings."""
    members = apps_clean.select("department", "app_id").distinct()
    per_app = gaps.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.count_if(F.col("gap_type") == "MISSING_CONNECTION").alias("missing"))
    return members.join(per_app, "app_id", "left").groupBy("department").agg(
        F.count("app_id").alias("apps"),
        F.count_if(F.coalesce(F.col("missing"), F.lit(0)) == 0).alias("fully_covered_apps"),
        F.coalesce(F.sum("gaps"), F.lit(0)).cast("bigint").alias("gaps"))


def unsupported_environment_connections(conn_map: DataFrame, products: DataFrame) -> DataFrame:
    """Map rows whose stripped environment is not among the product's supported environments."""
    envs = products.select(F.col("product_id").alias("iam_product_id"), "supported_environments")
    env = strip(F.col("environment"))
    return conn_map.filter(F.col("environment").isNotNull()).join(envs, "iam_product_id", "inner") \
        .filter(~F.array_contains(F.col("supported_environments"), env)) \
        .select("connection_id", "app_id", "environment", "iam_product_id").distinct()


def stale_by_product_cycle(conns_clean: DataFrame, products: DataFrame, policy: Policy) -> DataFrame:
    """Stale flag against each product's own review cycle (the policy threshold when unknown)."""
    cycles = products.select(F.col("product_id").alias("iam_product_id"), "review_cycle_days")
    cycle = F.coalesce(F.col("review_cycle_days"), F.lit(policy.stale_after_days))
    return conns_clean.join(cycles, "iam_product_id", "left").select(
        "connection_id", "iam_product_id", "days_since_review", cycle.alias("cycle_days"),
        F.coalesce(F.col("days_since_review") > cycle, F.lit(False)).alias("is_stale"))


def product_requirements(products: DataFrame) -> DataFrame:
    """One row per product and sensitivity level listed in its requirements."""
    return products.select(
        "product_id", F.explode(F.array_distinct("required_for_sensitivity")).alias("sensitivity"),
        "product_name", "type", "review_cycle_days")


def registry_required_products(apps_clean: DataFrame, products: DataFrame, connected: DataFrame) -> DataFrame:
    """Products required by the registry's sensitivity lists, with whether the app has them.

    `connected` holds distinct (app_id, product_id) pairs of current links.
    """
    sens = apps_clean.filter(F.col("data_sensitivity").isNotNull()).select(
        "app_id", F.col("data_sensitivity").alias("sensitivity")).distinct()
    required = sens.join(product_requirements(products).select("product_id", "sensitivity"), "sensitivity") \
        .select("app_id", "product_id").distinct()
    flags = connected.withColumn("connected", F.lit(True))
    return required.join(flags, ["app_id", "product_id"], "left").select(
        "app_id", "product_id", F.coalesce(F.col("connected"), F.lit(False)).alias("connected"))

"""Department scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warden.functions.rules import coverage_band, coverage_pct, department_rating
from warden.policy import Policy

CONNECTION_COUNTS = (
    "total_connections", "active_connections", "high_risk_connections", "medium_risk_connections",
    "low_risk_connections", "stale_connections", "undocumented",
)
SCORECARD_COLUMNS = (
    "department", "total_apps", "high_sensitivity_apps", "critical_apps", *CONNECTION_COUNTS,
    "coverage_pct", "risk_rating",
)


def department_app_stats(apps_clean: DataFrame) -> DataFrame:
    """Per department value: inventory rows, HIGH-sensitivity rows and business-critical rows."""
    return apps_clean.groupBy("department").agg(
        F.count("app_id").alias("total_apps"),
        F.count_if(F.col("data_sensitivity") == "HIGH").alias("high_sensitivity_apps"),
        F.count_if(F.col("business_critical") == "Yes").alias("critical_apps"),
    )


def department_connection_stats(conn_map: DataFrame) -> DataFrame:
    """Per non-null department of the map: connection counts by status, risk and staleness."""
    status = F.upper(F.col("connection_status"))
    risk = F.col("risk_range")
    return conn_map.filter(F.col("department").isNotNull()).groupBy("department").agg(
        F.count("connection_id").alias("total_connections"),
        F.count_if(status == "ACTIVE").alias("active_connections"),
        F.count_if(risk == "HIGH").alias("high_risk_connections"),
        F.count_if(risk == "MEDIUM").alias("medium_risk_connections"),
        F.count_if(risk == "LOW").alias("low_risk_connections"),
        F.count_if(F.col("is_stale")).alias("stale_connections"),
        F.count_if(status == "UNDOCUMENTED").alias("undocumented"),
    )


def department_scorecard(apps_clean: DataFrame, conn_map: DataFrame, policy: Policy) -> DataFrame:
    """Per department: counts, coverage percentage and risk rating (unordered).

    Both sides are aggregated before the join, so the join sees one row per
    department on each side.
    """
    stats = department_app_stats(apps_clean).join(department_connection_stats(conn_map), "department", "left")
    stats = stats.fillna(0, subset=list(CONNECTION_COUNTS))
    cov = coverage_pct(F.col("active_connections"), F.col("total_connections"))
    stats = stats.withColumn("coverage_pct", cov)
    rating = department_rating(F.col("high_sensitivity_apps"), F.col("coverage_pct"),
                               F.col("stale_connections"), policy)
    return stats.withColumn("risk_rating", rating).select(*SCORECARD_COLUMNS)


def ordered_scorecard(scorecard: DataFrame) -> DataFrame:
    """Published order: rating as text, then HIGH-sensitivity apps descending, then department."""
    return scorecard.orderBy(F.col("risk_rating"), F.col("high_sensitivity_apps").desc(), F.col("department"))


def coverage_bands(scorecard: DataFrame) -> DataFrame:
    """Display band of each department's coverage, and the bar length capped at 100."""
    return scorecard.select(
        "department", "coverage_pct", coverage_band(F.col("coverage_pct")).alias("band"),
        F.least(F.col("coverage_pct"), F.lit(100.0)).alias("bar_pct"))

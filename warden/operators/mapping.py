"""The connection map: current connections joined to application and product details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warden.functions.rules import risk_range
from warden.operators.skew import HotKeys, salted_join

MAP_COLUMNS = (
    "connection_id", "app_id", "iam_product_id", "connection_status", "last_reviewed", "reviewed_by",
    "notes", "days_since_review", "is_stale", "app_name", "owner", "department", "environment",
    "data_sensitivity", "business_critical", "product_name", "type", "review_cycle_days", "risk_range",
)

# Column order of the published master map.
MASTER_MAP_COLUMNS = (
    "connection_id", "app_id", "app_name", "owner", "department", "environment", "data_sensitivity",
    "business_critical", "iam_product_id", "product_name", "type", "connection_status", "last_reviewed",
    "reviewed_by", "days_since_review", "is_stale", "risk_range",
)

APP_DETAIL_COLUMNS = ("app_id", "app_name", "owner", "department", "environment", "data_sensitivity",
                      "business_critical")


def connection_map(conns_clean: DataFrame, apps_clean: DataFrame, products: DataFrame,
                   keep: tuple[str, ...] = (), hot: HotKeys | None = None) -> DataFrame:
    """Left join of clean connections to every inventory row of their app and to their product.

    Keys match exactly.  An app with k inventory rows gives k map rows per
    connection; a connection without a known app or product keeps one row
    with nulls.  The app join is salted against hot applications.  The
    product registry is small and fixed, so the planner broadcasts it by its
    measured size.
    """
    apps = apps_clean.select(*APP_DETAIL_COLUMNS)
    joined = salted_join(conns_clean, apps, "app_id", spread_col="connection_id", how="left", hot=hot)
    prods = products.select(
        F.col("product_id").alias("iam_product_id"), "product_name", "type", "review_cycle_days")
    joined = joined.join(prods, "iam_product_id", "left")
    risk = risk_range(F.col("data_sensitivity"), F.col("business_critical"), F.col("environment"),
                      F.col("is_stale"), F.col("connection_status"))
    return joined.withColumn("risk_range", risk).select(*keep, *MAP_COLUMNS)


def classify_risk(conn_map: DataFrame) -> DataFrame:
    """Risk label of every connection-map row."""
    return conn_map.select("connection_id", "app_id", "risk_range")


def master_map(conn_map: DataFrame) -> DataFrame:
    """The 17 published columns of the connection map, in their fixed order."""
    return conn_map.select(*MASTER_MAP_COLUMNS)

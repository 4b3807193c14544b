"""Approximate aggregates for very large logs: mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 14
PERCENTILE_ACCURACY = 10_000


def approx_distinct_apps_by_product(current: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct applications per stored product id.

    An HLL sketch per product (mergeable, so partial aggregation runs
    map-side).  Small sets are held exactly by the sketch, and the estimate is
    rounded to an integer.
    """
    return current.groupBy("iam_product_id").agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg("app_id", lg_k))).cast("double").alias("apps_estimate"))


def approx_review_age_percentiles(conn_map: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90 and p99 of review age per department, with the exact sample size."""
    rows = conn_map.filter(F.col("department").isNotNull() & F.col("days_since_review").isNotNull())
    agg = rows.groupBy("department").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("days_since_review", [0.5, 0.9, 0.99], accuracy).alias("_p"))
    return agg.select("department", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"),
                      F.col("_p")[2].alias("p99"))


def approx_heavy_apps(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Applications holding at least min_share of all log rows, from one count per application."""
    counts = log.groupBy("app_id").agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.select(F.sum("_rows")).scalar()
    return counts.filter(F.col("app_id").isNotNull() & (F.col("_rows") >= total * F.lit(min_share))).select(
        "app_id", F.col("_rows").cast("double").alias("rows_estimate"))

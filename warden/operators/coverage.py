"""How well required products are covered, from the whole inventory down to sub-departments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUPS = ("region", "department", "sub_department")


def coverage_rollup(apps_clean: DataFrame, required: DataFrame, missing: DataFrame) -> DataFrame:
    """Applications and required products per region, department and sub-department, with totals above them.

    `level` tells how many of these columns a row is grouped by. An application
    counts once in every group that one of its inventory rows names. Its products
    are counted before it enters any group, so the groups only add numbers up.
    """
    lacks = missing.select("app_id", "product_id").distinct().withColumn("_missing", F.lit(1))
    per_app = required.select("app_id", "product_id").distinct().join(lacks, ["app_id", "product_id"], "left").groupBy(
        "app_id").agg(F.count(F.lit(1)).alias("required"), F.count("_missing").alias("missing"))
    places = apps_clean.filter(F.col("app_id").isNotNull()).select("app_id", *GROUPS).distinct()
    counted = places.join(per_app, "app_id", "left").fillna(0, subset=["required", "missing"])
    levels = F.array(*[
        F.struct(F.lit(level).alias("level"), *[
            (F.col(c) if i < level else F.lit(None).cast("string")).alias(c) for i, c in enumerate(GROUPS)])
        for level in range(len(GROUPS) + 1)])
    members = counted.select("app_id", "required", "missing", F.explode(levels).alias("g")).select(
        "g.*", "app_id", "required", "missing").distinct()
    totals = members.groupBy("level", *GROUPS).agg(
        F.count(F.lit(1)).alias("apps"), F.count_if((F.col("required") > 0) & (F.col("missing") == 0)).alias("covered_apps"),
        F.sum("required").alias("required"), F.sum("missing").alias("missing"))
    share = 100 * (F.col("required") - F.col("missing")) / F.col("required")
    return totals.withColumn("coverage_pct", F.when(F.col("required") > 0, share))

"""Inventory entries that links with unknown application ids may belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warden.functions.text import norm_upper


def _keys(ids: DataFrame, side: str) -> DataFrame:
    """Each id under its normal form (place 0) and under every text that lacks one of its characters.

    Two ids one typing error apart share such a key, so no other pairs need comparing.
    """
    name = norm_upper(F.col("app_id"))
    key = F.concat(F.col("name").substr(F.lit(1), F.col("place") - 1), F.col("name").substr(F.col("place") + 1, F.length("name")))
    places = ids.select("app_id", name.alias("name"), F.explode(F.sequence(F.lit(0), F.length(name))).alias("place"))
    return places.select(
        F.when(F.col("place") == 0, F.col("name")).otherwise(key).alias("key"), F.col("app_id").alias(f"{side}_app_id"),
        F.col("place").alias(f"{side}_place"),
        F.when(F.col("place") > 0, F.col("name").substr(F.col("place"), F.lit(1))).alias(f"{side}_char"))


def unknown_app_matches(current: DataFrame, inventory: DataFrame, missing: DataFrame) -> DataFrame:
    """Inventory ids that equal an unknown id or lie one typing error from it.

    A typing error is one character replaced, added or left out, or two neighbours
    swapped. `explained` counts the products linked to the unknown id that the
    inventory entry is missing (`missing`: app_id, product_id); a match by typing
    error must explain at least one. Case and surrounding white space do not count.
    """
    known = inventory.select("app_id").distinct()
    links = current.join(known, "app_id", "left_anti").groupBy("app_id", "iam_product_id").agg(F.count(F.lit(1)).alias("links"))
    unknown = links.groupBy("app_id").agg(F.sum("links").alias("links"))
    # An id has many keys and misses many products. The planner sizes both as if it
    # had one, so these joins are told not to broadcast them.
    met = _keys(unknown, "unknown").join(_keys(known, "known").hint("merge"), "key")
    replaced = F.col("unknown_place") == F.col("known_place")  # or equal, where nothing was left out
    one_longer = F.least("unknown_place", "known_place") == 0
    swapped = (F.abs(F.col("unknown_place") - F.col("known_place")) == 1) & (F.col("unknown_char") == F.col("known_char"))
    close = met.filter(replaced | one_longer | swapped).groupBy("unknown_app_id", "known_app_id").agg(
        F.max(F.greatest("unknown_place", "known_place") == 0).alias("equal"))
    closes = (
        close.join(links.select(F.col("app_id").alias("unknown_app_id"), F.col("iam_product_id").alias("product_id")), "unknown_app_id")
        .join(missing.select(F.col("app_id").alias("known_app_id"), "product_id").distinct().hint("merge"), ["known_app_id", "product_id"])
        .groupBy("unknown_app_id", "known_app_id").agg(F.count(F.lit(1)).alias("explained")))
    scored = close.join(closes, ["unknown_app_id", "known_app_id"], "left").fillna(0, subset=["explained"])
    return scored.filter(F.col("equal") | (F.col("explained") > 0)).join(
        unknown.withColumnRenamed("app_id", "unknown_app_id"), "unknown_app_id"
    ).select("unknown_app_id", F.col("known_app_id").alias("app_id"), "links", "explained")

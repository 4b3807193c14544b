"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warden.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b: long), component being its smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones, on
    the smallest node it knows; the links stay linear in number and the rounds
    logarithmic in a component's width. Self-links and nulls are ignored.
    """
    pairs = (
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .where("a is not null and b is not null and u > v")
        .distinct()
    )
    pairs = materialize(pairs, "links")
    state = _state(pairs)
    while state[0]:
        both = pairs.unionAll(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
        pairs = materialize(small.where("u > v").distinct(), "links")
        before, state = state, _state(pairs)
        if state == before:
            break
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
        pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def _state(pairs: DataFrame) -> tuple:
    """Number of links and an order-free digest of them."""
    mixed = F.xxhash64("u", "v")
    return tuple(pairs.agg(F.count("*"), F.sum(F.shiftright(mixed, 20)), F.bit_xor(mixed)).first())

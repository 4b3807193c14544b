"""Mixing of document sources to target weights by Poisson replication.

Each source has a mean repetition rate that would bring it to its target share.
A document's number of copies is the Poisson quantile of a number that is hashed
from the document and a seed, so a rerun gives the same copies wherever the rows
lie. Documents are repeated by their count and shuffled globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warden.session import materialize


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, flattening: float = 0.5, volume: float = 1.0, seed: int = 0
) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of the text.

    `docs` needs source and text. A source's share is its entry in `weights`
    (others get none) or, without these, its own share to the power `flattening`;
    shares are scaled to sum to 1 and count characters. The result has about
    `volume` times the characters of `docs`, in random order, with the columns of
    `docs` and copy (from 1).

    A null source is a source of its own (None in `weights`). Null and empty
    texts follow their source's rate. Equal rows are repeated alike. A source of
    no characters keeps rate 1 without `weights`. An empty table stays empty.
    """
    size = F.sum(F.length(F.coalesce("text", F.lit("")))).alias("chars")
    sources = materialize(docs.groupBy(F.col("source").cast("string").alias("source")).agg(size), "source-sizes")
    share = F.pow(F.col("chars").cast("double"), F.lit(flattening))
    if weights is not None:
        share = F.lit(0.0)
        for name, weight in weights.items():
            share = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(weight))).otherwise(share)
    share = F.when((F.col("chars") > 0) | F.lit(weights is not None), share).otherwise(0.0)
    chars, shares = sources.agg(F.sum("chars"), F.sum(F.when(F.col("chars") > 0, share))).first()
    rate = F.when(F.col("chars") > 0, share / (shares or 1.0) * (chars or 0) * volume / F.col("chars"))
    rates = sources.select("source", rate.otherwise(1.0 if weights is None else 0.0).alias("rate"))
    steps = materialize(rates.select("source", poisson_steps(F.col("rate")).alias("steps")), "source-rates")

    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("hash"))
    chance = F.shiftrightunsigned("hash", 11) / float(1 << 53)
    counted = rows.join(steps, F.col("row.source").cast("string").eqNullSafe(F.col("source"))).select(
        "row", "hash", F.size(F.filter("steps", lambda s: s <= chance)).alias("copies")
    )
    copies = counted.where("copies > 0").select("row", "hash", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    place = F.xxhash64(F.lit(seed), "hash", "copy")
    mixed = copies.withColumn("place", place).repartition("place").sortWithinPartitions("place")
    return mixed.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "copy"], "copy")


def poisson_steps(rate: Column) -> Column:
    """The Poisson distribution function at 0, 1, 2 ... up to where it is 1 within double precision.

    The number of steps at or below a uniform number is its Poisson quantile.
    """
    last = F.ceil(rate + 10 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("steps"))

    def step(state: Column, k: Column) -> Column:
        log = state["log"] + F.log(rate) - F.log(k.cast("double"))
        total = state["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.concat(state["steps"], F.array(total)).alias("steps"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, step)["steps"]).otherwise(F.array(F.lit(1.0)))

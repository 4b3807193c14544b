"""Vectors in blocks: shards of candidates that blocks of queries meet."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INFINITY = float("inf")


def usable_vectors(vectors: DataFrame, zeros: bool, keep: Sequence[str] = ()) -> DataFrame:
    """vec_id, dims, vector (doubles) and the columns to keep of the rows that can be compared.

    Rows with a null vec_id, a null or empty vector or a null or non-finite
    component are left out; so are zero vectors unless `zeros`.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.size("embedding").alias("dims"),
        F.col("embedding").cast("array<double>").alias("vector"),
        *keep,
    ).where("vec_id is not null and dims > 0")
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == INFINITY))
    rows = rows.where(~odd)
    return rows if zeros else rows.where(F.exists("vector", lambda x: x != 0))


def block_count(rows: int, size: int) -> int:
    return max(1, -(-rows // size))


def pack_blocks(vectors: DataFrame, blocks: int, salt: int = 0) -> DataFrame:
    """One row (dims, block, ids, vectors) for each block, with its numbers as binary.

    A vec_id that repeats counts once, with the smallest of its vectors.
    """
    placed = vectors.withColumn("block", F.pmod(F.xxhash64(F.lit(salt), "vec_id"), F.lit(blocks)))
    packed = placed.groupBy("dims", "block").applyInArrow(_pack, "dims int, block long, ids binary, vectors binary")
    return packed.repartition(blocks)  # heavy work follows: one block a task


def _pack(table: pa.Table) -> pa.Table:
    ids = table.column("vec_id").to_numpy()
    dims = table.column("dims")[0].as_py()
    rows = table.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, dims)
    order = np.lexsort((*rows.T[::-1], ids)) if len(np.unique(ids)) < len(ids) else np.argsort(ids)
    ids, rows = ids[order], rows[order]
    keep = np.concatenate(([True], ids[1:] != ids[:-1]))
    return pa.table({
        "dims": pa.array([dims], pa.int32()),
        "block": table.column("block").slice(0, 1),
        "ids": pa.array([ids[keep].tobytes()], pa.binary()),
        "vectors": pa.array([rows[keep].tobytes()], pa.binary()),
    })


def meet(shards: DataFrame, shard_count: int, queries: DataFrame, query_blocks: int) -> DataFrame:
    """Each block of queries beside each shard of vectors as long as they are.

    The planner sizes the queries as if they were not repeated for each shard, so
    the join is told not to broadcast them.
    """
    asked = queries.select(
        "dims",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shard_count - 1).cast("long"))).alias("block"),
        F.col("ids").alias("query_ids"),
        F.col("vectors").alias("queries"),
    )
    return asked.join(shards.hint("merge"), ["dims", "block"]).repartition(shard_count * query_blocks)


def best_found(found: DataFrame, k: int) -> DataFrame:
    """The k best of each query over all shards: query_id, rank, vec_id, score."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def matrix(data: bytes, dims: int) -> np.ndarray:
    return np.frombuffer(data, dtype=np.float64).reshape(-1, dims)

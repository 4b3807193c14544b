"""Exact top-k search by integer inner product, without random access.

Each component of a shard's vectors is a list sorted by value. All lists are
read to the same depth, from the end that serves the query's sign. What has
been read gives every candidate a lower and an upper bound: unread components
lie between the list's far end and the point reached. A candidate is an outsider
once k others have lower bounds above its upper bound. A query stops reading
when few candidates remain, whose final scores are then resolved; on vectors
whose components all weigh about the same this happens late.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warden.llm import vector_blocks as blocks
from warden.session import materialize

SHARD_VECTORS = 8192
QUERY_BLOCK = 512
DEPTHS = (0.25, 0.5, 0.75, 1.0)
FOUND = "query_id long, vec_id long, score long"


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """Each query's k best other vectors by the inner product of floor(scale * component).

    `vectors` needs vec_id (long) and embedding (array of numbers); `is_query`
    marks the rows to search for. Returns query_id, rank (from 1), vec_id and
    score (long); ties go to the smaller vec_id, and with k candidates or fewer a
    query gets them all. Vectors that are null or hold null or non-finite
    components take no part, vectors only meet those of their own length, and a
    repeated vec_id counts once. Scores must stay below 2**49.
    """
    rows = blocks.usable_vectors(vectors, zeros=True)
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    shard_count = blocks.block_count(rows.count(), SHARD_VECTORS)
    shards = materialize(blocks.pack_blocks(rows, shard_count), "vector-shards")
    asked = rows.where(is_query)
    query_blocks = blocks.block_count(asked.count(), QUERY_BLOCK)
    pairs = blocks.meet(shards, shard_count, blocks.pack_blocks(asked, query_blocks, salt=1), query_blocks)
    return blocks.best_found(pairs.mapInArrow(_search(k), FOUND), k)


def _search(k: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                own = np.searchsorted(ids, query_ids)
                own = np.where(ids[np.minimum(own, len(ids) - 1)] == query_ids, own, -1)
                query, node, score = best_by_bounds(
                    blocks.matrix(row["vectors"], row["dims"]), blocks.matrix(row["queries"], row["dims"]), own, k
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[query]), pa.array(ids[node]), pa.array(score)], ["query_id", "vec_id", "score"]
                )

    return run


def best_by_bounds(
    vectors: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector, score) of the k best vectors of each query; own[q] is barred for q unless -1."""
    n = len(vectors)
    lists = np.sort(vectors, axis=0)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    waiting = np.arange(len(queries))
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for depth in DEPTHS:
        if not len(waiting):
            break
        read = max(1, int(np.ceil(depth * n)))
        if read == n:
            alive = np.ones((len(waiting), n), dtype=bool)
        else:
            high, low = lists[n - read], lists[read - 1]
            a, b = up[waiting], down[waiting]
            upper = a @ np.maximum(vectors, high).T + b @ np.minimum(vectors, low).T
            lower = a @ np.where(vectors >= high, vectors, lists[0]).T + b @ np.where(vectors <= low, vectors, lists[-1]).T
            barred = np.flatnonzero(own[waiting] >= 0)
            lower[barred, own[waiting][barred]] = -np.inf
            bar = np.partition(lower, max(n - k, 0), axis=1)[:, max(n - k, 0)]
            alive = upper >= bar[:, None]
        rest = alive.sum(axis=1)
        ready = (rest <= max(8 * k, n // 100)) | (read == n)
        found.append(_resolved(vectors, queries, own, waiting[ready], alive[ready], k))
        waiting = waiting[~ready]
    query, node, score = (np.concatenate(x) for x in zip(*found))
    return query, node, score


def _resolved(vectors, queries, own, chosen, alive, k):
    """Final scores of the remaining candidates, and the k best of them."""
    if alive.all():
        score = (queries[chosen] @ vectors.T).astype(np.int64)
    else:
        score = np.zeros(alive.shape, dtype=np.int64)
        row, node = np.nonzero(alive)
        score[row, node] = np.einsum("ij,ij->i", queries[chosen[row]], vectors[node]).astype(np.int64)
    n = len(vectors)
    rank = score * n + (n - 1 - np.arange(n))  # ties go to the first, whose id is smaller
    lowest = np.iinfo(np.int64).min
    rank[~alive] = lowest
    barred = np.flatnonzero(own[chosen] >= 0)
    rank[barred, own[chosen][barred]] = lowest
    top = np.argpartition(rank, n - min(k, n), axis=1)[:, n - min(k, n) :]
    row = np.repeat(np.arange(len(chosen)), top.shape[1])
    node = top.ravel()
    real = rank[row, node] > lowest
    row, node = row[real], node[real]
    return chosen[row], node, score[row, node]

"""Approximate nearest neighbours by beam search on robust-pruned graphs.

The vectors are dealt over shards of bounded size. One task builds each shard's
directed graph; every block of queries then searches every shard, and the best
of what they find is each query's answer. Scores are recomputed on the original
vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from warden.llm import vector_blocks as blocks
from warden.llm.graph_index import beam_search, build_graph, entry_points, lifted
from warden.session import materialize

SHARD_VECTORS = 8192
QUERY_BLOCK = 1024
FOUND = "query_id long, vec_id long, score double"


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 20, degree: int = 32, build_beam: int = 64, beam: int = 128
) -> DataFrame:
    """Each query's k nearest other vectors by inner product, as far as the search finds them.

    `vectors` needs vec_id (long) and embedding (array of numbers); `is_query`
    marks the rows to search for. Returns query_id, rank (from 1), vec_id and
    score; ties go to the smaller vec_id. With k candidates or fewer a query gets
    them all. Null, zero and non-finite vectors take no part, vectors only meet
    those of their own length, and a repeated vec_id counts once. A larger `beam`
    finds more of the true neighbours and costs time in proportion.
    """
    rows = blocks.usable_vectors(vectors, zeros=False)
    shard_count = blocks.block_count(rows.count(), SHARD_VECTORS)
    index = blocks.pack_blocks(rows, shard_count).mapInArrow(
        _index(degree, build_beam), "dims int, block long, ids binary, vectors binary, edges binary"
    )
    index = materialize(index, "graph-index")
    asked = rows.where(is_query)
    query_blocks = blocks.block_count(asked.count(), QUERY_BLOCK)
    pairs = blocks.meet(index, shard_count, blocks.pack_blocks(asked, query_blocks, salt=1), query_blocks)
    return blocks.best_found(pairs.mapInArrow(_search(k, degree, max(beam, k + 1)), FOUND), k)


def _index(degree: int, beam: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                points = lifted(blocks.matrix(row["vectors"], row["dims"]))
                order = np.random.default_rng(0).permutation(len(points))  # equal ids must not mean near neighbours
                edges = np.full((len(points), degree), -1, dtype=np.int32)
                built = build_graph(points[order], degree, beam)
                edges[order] = np.where(built < 0, -1, order[built])
                yield pa.RecordBatch.from_pylist(
                    [row | {"edges": edges.tobytes()}], pa.schema([*batch.schema, pa.field("edges", pa.binary())])
                )

    return run


def _search(k: int, degree: int, beam: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                vectors, queries = blocks.matrix(row["vectors"], row["dims"]), blocks.matrix(row["queries"], row["dims"])
                ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                points = lifted(vectors)
                edges = np.frombuffer(row["edges"], np.int32).reshape(-1, degree)
                asked = np.concatenate([queries, np.zeros((len(queries), 1))], axis=1).astype(np.float32)
                starts = np.arange(len(points)) if len(points) <= beam else entry_points(points)
                nodes, _ = beam_search(points, edges, asked, starts, beam)
                query, column = np.nonzero(nodes[:, : k + 1] >= 0)  # one more, for the query itself
                node = nodes[query, column]
                other = ids[node] != query_ids[query]
                query, node = query[other], node[other]
                score = np.einsum("ij,ij->i", queries[query], vectors[node])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[query]), pa.array(ids[node]), pa.array(score)], ["query_id", "vec_id", "score"]
                )

    return run

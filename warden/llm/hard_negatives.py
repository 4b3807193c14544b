"""Hard negatives for contrastive training, from exact packed integer products.

An anchor's positives are the best-scoring vectors with its label. A hard
negative of a positive scores nearly as high but carries another label.

Scores are inner products of whole numbers. Several candidates share one wide
number for each component: their components are made non-negative by a bias and
placed in separate bit fields. One multiplication by the anchor's component then
serves all of them, and the fields of the sum hold the exact scores, once the
known share of the biases is taken off.

Each shard of candidates stays in one task while the blocks of anchors stream
past it. A first pass finds the positives, a second the negatives below them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warden.llm.vector_blocks import block_count, usable_vectors
from warden.session import materialize

SHARD_VECTORS = 8192
ANCHOR_BLOCK = 256
EXACT_BITS = 53  # whole numbers below 2**53 are exact in a double
NO_BOUND = np.iinfo(np.int64).min
BLOCK = "dims int, block long, ids binary, labels binary, vectors binary, bounds binary"
FOUND = "anchor_id long, bound long, vec_id long, score long"


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
    least_percent: int = 80, most_percent: int = 100, scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its positives, the best vectors with another label.

    `vectors` needs vec_id (long), embedding (array of numbers) and label (long);
    `is_anchor` marks the rows to search for. A score is the inner product of
    floor(scale * component). An anchor's positives are its `positives` best other
    rows of the same label. Negatives score from `least_percent` to `most_percent`
    of their positive. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score; ties go to the smaller vec_id. With fewer
    candidates all are returned, and an anchor without positives or a positive
    without negatives has no row.

    Rows with a null vec_id or label, or a vector that is null, empty or holds null
    or non-finite components take no part. Vectors only meet those of their own
    length. A repeated vec_id counts once, with its smallest label and vector.
    Scores times 100 must fit a long.
    """
    rows = usable_vectors(vectors.where("label is not null"), zeros=True, keep=["label"])
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("long")))
    rows = rows.withColumn("label", F.col("label").cast("long")).withColumn("bounds", F.array().cast("array<long>"))
    shard_count = block_count(rows.count(), SHARD_VECTORS)
    shards = materialize(_blocks(rows, shard_count), "labelled-shards")
    anchors = materialize(rows.where(is_anchor), "anchors")
    anchor_blocks = block_count(anchors.count(), ANCHOR_BLOCK)

    found = _stream_past(shards, shard_count, _blocks(anchors, anchor_blocks), _best_positives(positives))
    best = materialize(_ranked(found, positives).select("anchor_id", "vec_id", "score"), "positives")
    bounds = best.groupBy("anchor_id").agg(F.collect_set("score").alias("bounds"))
    asked = anchors.drop("bounds").join(bounds, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    below = _best_negatives(negatives, least_percent, most_percent)
    found = _ranked(_stream_past(shards, shard_count, _blocks(asked, anchor_blocks), below), negatives)
    pairs = best.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("bound"))
    return pairs.join(found, ["anchor_id", "bound"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
        F.col("bound").alias("positive_score"), F.col("score").alias("negative_score"),
    )


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "bound").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _blocks(rows: DataFrame, count: int) -> DataFrame:
    """The rows as blocks of vectors of equal length, their numbers as binary."""
    placed = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(count)))
    return placed.groupBy("dims", "block").applyInArrow(_pack, BLOCK)


def _pack(table: pa.Table) -> pa.Table:
    ids, labels = table.column("vec_id").to_numpy(), table.column("label").to_numpy()
    vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    order = np.lexsort((*vectors.T[::-1], labels, ids)) if len(np.unique(ids)) < len(ids) else np.argsort(ids)
    order = order[np.concatenate(([True], np.diff(ids[order]) != 0))]
    bounds = table.column("bounds").to_pylist()
    width = max(map(len, bounds))
    bounds = np.array([b + [NO_BOUND] * (width - len(b)) for b in bounds], dtype=np.int64).reshape(len(ids), width)
    columns = [ids[order], labels[order], vectors[order], bounds[order]]
    return pa.table({
        "dims": table.column("dims").slice(0, 1),
        "block": table.column("block").slice(0, 1),
        **{name: pa.array([c.tobytes()], pa.binary()) for name, c in zip(("ids", "labels", "vectors", "bounds"), columns)},
    })


def _stream_past(shards: DataFrame, shard_count: int, anchors: DataFrame, search: Callable) -> DataFrame:
    """Run `search` on every pair of a shard and a block of anchors.

    A shard's row comes first in its task, then all blocks of anchors one by one.
    """
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shard_count - 1).cast("long")))
    arriving = anchors.drop("block").withColumn("block", every).withColumn("arriving", F.lit(True))
    both = shards.withColumn("arriving", F.lit(False)).unionByName(arriving)
    placed = both.repartition(shard_count, "dims", "block").sortWithinPartitions("dims", "block", "arriving")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = place = None
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                if not row["arriving"]:
                    shard, place = Candidates(*_unpacked(row)[:3]), (row["dims"], row["block"])
                elif place == (row["dims"], row["block"]):
                    yield from search(shard, *_unpacked(row))

    return placed.mapInArrow(run, FOUND)


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    ids, labels, vectors, bounds = (np.frombuffer(row[name], np.int64) for name in ("ids", "labels", "vectors", "bounds"))
    return ids, labels, vectors.reshape(len(ids), -1), bounds.reshape(len(ids), -1)


class Candidates:
    """One shard of vectors, ordered by id, whose scores come from packed products."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.low, self.high = min(int(vectors.min()), 0), int(vectors.max())
        self.biased = vectors - self.low
        self.packed: dict[int, np.ndarray] = {}

    def _wide(self, width: int) -> np.ndarray:
        """Each component's wide numbers: field j holds every (fields)-th candidate from the j-th on."""
        if width not in self.packed:
            fields = EXACT_BITS // width
            wide = np.zeros((-(-len(self.ids) // fields), self.vectors.shape[1]))
            for j in range(fields):
                part = self.biased[j::fields]
                wide[: len(part)] += part * float(1 << (width * j))
            self.packed = {width: wide}
        return self.packed[width]

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """The exact inner product of every anchor with every candidate."""
        low = min(int(anchors.min()), 0)
        biased = anchors - low
        dims = anchors.shape[1]
        width = max((dims * int(biased.max()) * (self.high - self.low)).bit_length(), 1)
        if width > EXACT_BITS:  # not even one field fits a double
            return anchors @ self.vectors.T
        sums = (biased.astype(np.float64) @ self._wide(width).T).astype(np.int64)
        fields = EXACT_BITS // width
        scores = np.empty((len(anchors), len(self.ids)), dtype=np.int64)
        for j in range(fields):
            part = scores[:, j::fields]
            part[:] = ((sums >> (width * j)) & ((1 << width) - 1))[:, : part.shape[1]]
        return scores + low * self.biased.sum(axis=1) + self.low * biased.sum(axis=1)[:, None] + dims * low * self.low


def _best_positives(k: int) -> Callable:
    def search(shard: Candidates, ids, labels, vectors, bounds) -> Iterator[pa.RecordBatch]:
        fit = (labels[:, None] == shard.labels) & (ids[:, None] != shard.ids)
        yield _found(shard, ids, np.zeros(len(ids), np.int64), shard.scores(vectors), fit, k)

    return search


def _best_negatives(k: int, least: int, most: int) -> Callable:
    def search(shard: Candidates, ids, labels, vectors, bounds) -> Iterator[pa.RecordBatch]:
        scores = shard.scores(vectors)
        other = labels[:, None] != shard.labels
        for bound in bounds.T:
            real = bound != NO_BOUND
            limit, score = bound[real][:, None], scores[real]
            fit = other[real] & (least * limit <= 100 * score) & (100 * score <= most * limit)
            yield _found(shard, ids[real], bound[real], score, fit, k)

    return search


def _found(shard: Candidates, ids, bounds, scores, fit, k: int) -> pa.RecordBatch:
    """The k best fitting candidates of each anchor; equal scores go to the smaller id."""
    n = scores.shape[1]
    scores = np.where(fit, scores, NO_BOUND)
    if n > k:  # whatever reaches the k-th best score, ties included, is looked at in order
        fit = fit & (scores >= np.partition(scores, n - k, axis=1)[:, n - k, None])
    row, node = np.nonzero(fit)
    order = np.lexsort((node, -scores[row, node], row))
    row, node = row[order], node[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    row, node = row[place < k], node[place < k]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[row]), pa.array(bounds[row]), pa.array(shard.ids[node]), pa.array(scores[row, node])],
        ["anchor_id", "bound", "vec_id", "score"],
    )

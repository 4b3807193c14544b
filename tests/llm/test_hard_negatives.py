"""Hard negatives and packed products against plain integer products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from warden.llm import hard_negatives as module


@pytest.mark.parametrize("size", [1, 30, 256, 20_000, 3_000_000, 400_000_000])
def test_packed_products_are_exact(size):
    rng = np.random.default_rng(size)
    vectors, anchors = rng.integers(-size, size + 1, (101, 24)), rng.integers(-size, size + 1, (7, 24))
    shard = module.Candidates(np.arange(101), np.zeros(101), vectors)
    assert (shard.scores(anchors) == anchors @ vectors.T).all()
    assert (shard.scores(np.abs(anchors)) == np.abs(anchors) @ vectors.T).all()


def _expected(ids, labels, rows, k, anchors) -> set[tuple]:
    whole = np.floor(256 * rows).astype(np.int64)
    found = set()
    for a in anchors:
        scores = whole @ whole[a]
        order = np.lexsort((ids, -scores))
        positives = [i for i in order if labels[i] == labels[a] and i != a][:k]
        for p in positives:
            fit = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            found |= {(ids[a], ids[p], r, ids[n], scores[p], scores[n]) for r, n in enumerate(fit[:k], 1)}
    return found


@pytest.mark.parametrize("shard, block", [(8192, 256), (60, 3)])
def test_equals_brute_force(spark, monkeypatch, shard, block):
    monkeypatch.setattr(module, "SHARD_VECTORS", shard)
    monkeypatch.setattr(module, "ANCHOR_BLOCK", block)
    rng = np.random.default_rng(11)
    rows = rng.normal(size=(500, 6)).astype(np.float32)
    rows[200:230] = rows[0]  # ties, some of them with other labels
    labels = rng.integers(0, 3, 500)
    table = [(i, r.tolist(), int(label), "x") for i, (r, label) in enumerate(zip(rows, labels))]
    odd = [
        (1000, None, 1, "x"), (1020, [float("nan")] * 6, 1, "x"), (1040, [None] * 6, 1, "x"), (1060, [], 1, "x"),
        (1080, [1.0] * 6, None, "x"), (1100, [1.0, 2.0], 1, "x"), (None, [1.0] * 6, 1, "x"), table[0], table[20],
    ]
    vectors = spark.createDataFrame(table + odd, "vec_id long, embedding array<float>, label int, score string")
    found = module.hard_negatives(vectors, F.col("vec_id") % 20 == 0)
    rows_found = [tuple(r) for r in found.collect()]
    assert len(rows_found) == len(set(rows_found))
    assert set(rows_found) == _expected(np.arange(500), labels, rows.astype(float), 5, range(0, 500, 20))


def test_no_vectors_and_no_partners(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert module.hard_negatives(spark.createDataFrame([], schema), F.lit(True)).collect() == []
    lonely = spark.createDataFrame([(1, [1.0, 0.0], 1), (2, [1.0, 0.0], 2)], schema)
    assert module.hard_negatives(lonely, F.lit(True)).collect() == []

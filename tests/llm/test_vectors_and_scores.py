"""Vector searches against brute force, and classifiers on held-out made-up texts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from row_compare import joins

from warden.llm import exact_topk, graph_search, quality, toxicity, vector_blocks
from warden.llm.labelled import held_out


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors, with ties and with rows that cannot be compared."""
    rows = np.random.default_rng(5).normal(size=(900, 12)).astype(np.float32)
    rows[700:710] = rows[100]
    table = [(i, r.tolist()) for i, r in enumerate(rows)]
    odd = [(1000, None), (1050, [float("nan")] * 12), (1100, [None] * 12), (1150, [0.0] * 12), (1200, [])]
    return spark.createDataFrame(table + odd, "vec_id long, embedding array<float>"), rows.astype(float)


def _best(scores: np.ndarray, own: int, k: int) -> list[int]:
    order = np.lexsort((np.arange(len(scores)), -scores))
    return [int(i) for i in order if i != own][:k]


def test_repeated_queries_are_not_broadcast(spark):
    blocks = spark.range(3).select(F.lit(12).alias("dims"), F.col("id").alias("block"), F.lit(b"").alias("ids"), F.lit(b"").alias("vectors"))
    assert joins(vector_blocks.meet(blocks, 3, blocks, 3)) == {("SortMergeJoin", "block")}


@pytest.mark.parametrize("shard", [8192, 100])
def test_exact_search_equals_brute_force(vectors, monkeypatch, shard):
    monkeypatch.setattr(exact_topk, "SHARD_VECTORS", shard)
    table, rows = vectors
    got: dict[int, list] = {}
    for r in exact_topk.exact_top_k(table, F.col("vec_id") % 50 == 0, k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.append(np.floor(256 * rows), np.zeros((1, 12)), axis=0)  # the zero vector takes part
    ids = np.append(np.arange(900), 1150)
    assert set(got) == {*range(0, 900, 50), 1150}
    for query in range(0, 900, 50):
        scores = whole @ whole[query]
        assert got[query] == [(ids[i], scores[i]) for i in _best(scores, query, 5)]


def test_graph_search_recall(vectors):
    table, rows = vectors
    found = graph_search.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=20).collect()
    hits = 0
    for query in range(0, 900, 20):
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r for r, _, _ in mine] == list(range(1, 21))
        assert all(abs(score - rows[query] @ rows[i]) < 1e-9 for _, i, score in mine)
        hits += len({i for _, i, _ in mine} & set(_best(rows @ rows[query], query, 20)))
    assert hits / (45 * 20) >= 0.9
    assert {r.query_id for r in found} == set(range(0, 900, 20))


def test_few_vectors_and_none(spark, vectors):
    few = vectors[0].where("vec_id < 4")
    assert graph_search.nearest_neighbours(few, F.lit(True), k=20).count() == 12
    assert exact_topk.exact_top_k(few, F.lit(True), k=20).count() == 12
    assert graph_search.nearest_neighbours(few.limit(0), F.lit(True)).count() == 0
    assert exact_topk.exact_top_k(few.limit(0), F.lit(True)).count() == 0


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: every third is toxic, every fourth is junk."""
    random = np.random.default_rng(3)
    words = [f"{a}{b}" for a in ("ta", "re", "mon", "lis") for b in ("ver", "den", "so", "mi", "kal")]
    docs, labels = [], []
    for i in range(600):
        text = random.choice(words, 60).tolist()
        if i % 3 == 0:
            text[5:50:9] = ["you", "zorgle", "Z0RGLE!", "grubnix", "zorgle"]
        if i % 4 == 0:
            text = [f"{w} | ###" for w in text]
        docs.append((i, " ".join(text)))
        labels.append((i, int(i % 4 != 0), int(i % 3 == 0)))
    docs += [(700, None), (701, "")]
    return (spark.createDataFrame(docs, "doc_id long, text string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


@pytest.mark.parametrize(("score", "column"), [(quality.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")])
def test_scores_of_held_out_texts(labelled, score, column):
    docs, labels = labelled
    out = held_out(F.col("doc_id"), 5, 0)
    rows = score(docs, labels, ~out)
    assert rows.count() == docs.count() and rows.where("score is null or score < 0 or score > 1").count() == 0
    known = rows.join(labels, "doc_id").where(out).collect()
    assert len(known) > 80 and sum(r.predicted == r[column] for r in known) / len(known) > 0.95


@pytest.mark.parametrize("characters", [24_000, 145_000])
def test_long_texts_are_judged_like_short_ones(spark, labelled, characters):
    docs, labels = labelled
    out = held_out(F.col("doc_id"), 5, 0)
    texts = {q: [r.text for r in docs.join(labels, "doc_id").where(out & (F.col("quality") == q)).orderBy("doc_id").collect()] for q in (0, 1)}
    joined = [(10_000 + 2 * i + q, "\n".join(np.random.default_rng(i).choice(texts[q], 2 * characters // len(texts[q][0])))[:characters])
              for q in (0, 1) for i in range(6)]
    long = spark.createDataFrame(joined, "doc_id long, text string")
    scores = quality.quality_scores(docs.select("doc_id", "text").unionAll(long), labels, ~out, training_characters=20_000)
    assert all(r.predicted == r.doc_id % 2 for r in scores.where("doc_id >= 10000").collect())


@pytest.mark.parametrize(("score", "column"), [(quality.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")])
def test_a_capped_class_keeps_its_share(spark, score, column):
    # Made-up texts that tell nothing about their labels, a tenth of which are 1.
    random = np.random.default_rng(4)
    words = [f"{a}{b}" for a in ("ta", "re", "mon", "lis") for b in ("ver", "den", "so", "mi", "kal")]
    docs = spark.createDataFrame([(i, " ".join(random.choice(words, 40))) for i in range(1200)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 10 == 0).cast("int").alias(column))
    for known in (labels, labels.where(f"{column} = 0 or doc_id = 0")):  # one label 1 is too few to learn from
        share = known.agg(F.avg(column)).first()[0]
        scores = score(docs, known, F.lit(True), per_class=120)
        assert abs(scores.agg(F.avg("score")).first()[0] - share) < (0.07 if share > 0.01 else 0.0001)


@pytest.mark.parametrize("score", [quality.quality_scores, toxicity.toxicity_scores])
def test_scores_without_labels_of_both_kinds(labelled, score):
    docs, labels = labelled
    bad = labels.where("quality = 0 and toxic = 0")
    for known, expected in ((labels.limit(0), 0.5), (bad, 0.0)):
        rows = score(docs, known, F.lit(True)).collect()
        assert len(rows) == docs.count() and {r.score for r in rows} == {expected}
    assert score(docs.limit(0), labels, F.lit(True)).count() == 0

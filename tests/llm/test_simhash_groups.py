"""SimHash groups against fingerprints and links computed pair by pair."""

from __future__ import annotations

import itertools
import re

import numpy as np
from pyspark.sql import functions as F
from row_compare import joins
from xxhash import xxh64_intdigest

from warden.llm import simhash


def _fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _smallest_linked(prints: list[int]) -> list[int]:
    """For each fingerprint the smallest index that links of 2 bits or fewer reach."""
    values, group = np.array(prints, dtype=np.uint64), np.arange(len(prints))
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 2
    while True:
        lower = np.where(near, group[None, :], len(group)).min(axis=1)
        if (lower == group).all():
            return group.tolist()
        group = lower


def test_groups_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    words = np.array([f"word{i}" for i in range(60)] + ["Straße", "ÉTÉ", "x y", " "])
    texts = []
    for _ in range(60):  # each text with copies that differ in a word or two
        text = rng.choice(words, rng.integers(2, 400))
        texts += [" ".join(text), "\t".join(text).upper()]
        for _ in range(3):
            text = text.copy()
            text[rng.integers(len(text))] = "changed"
            texts.append(" ".join(text))
    texts += [None, "", " \n\v", "one", "ONE ", "one two", "one two three", "one two one two one two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("fingerprint", F.lit("other"))
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.simhash_groups(docs).collect()}
    prints = [_fingerprint(t) for t in texts]
    groups = _smallest_linked(prints)
    assert got == {i: (p, g) for i, (p, g) in enumerate(zip(prints, groups))}
    assert len(set(groups)) < len(set(prints))  # some different fingerprints link


def test_every_pair_of_two_bits_meets(spark):
    base = 0xF00F_1234_8000_7FFF
    flips = [0, *(1 << i for i in range(64)), *((1 << i) | (1 << j) for i, j in itertools.combinations(range(64), 2))]
    values = np.array([base ^ f for f in flips], dtype=np.uint64).view(np.int64).tolist()
    points = spark.createDataFrame(list(zip(values, range(len(values)))), "fingerprint long, first long")
    links = {frozenset((r.a, r.b)) for r in simhash.near_links(points).collect()}
    bits = np.bitwise_count(np.array(flips, dtype=np.uint64)[:, None] ^ np.array(flips, dtype=np.uint64)) <= 2
    assert links == {frozenset((int(a), int(b))) for a, b in zip(*np.nonzero(bits)) if a < b}


def test_cell_entries_are_not_broadcast(spark):
    points = spark.range(100).select(F.xxhash64("id").alias("fingerprint"), F.col("id").alias("first"))
    assert ("SortMergeJoin", "cell") in joins(simhash.near_links(points))


def test_long_text_is_hashed_whole(monkeypatch):
    text = " ".join(f"w{i % 97}" for i in range(3000)) + " end"
    whole = simhash.simhash(text.encode())
    assert whole == _fingerprint(text)
    for size in (1, 7, 1000):
        monkeypatch.setattr(simhash, "TEXT_SLICE", size)
        assert simhash.simhash(text.encode()) == whole
        assert simhash.simhash(b"one two") == _fingerprint("one two")


def test_repeated_rows_missing_ids_and_no_rows(spark):
    rows = [(5, "a b c d"), (5, "a b c d"), (5, "quite another text here"), (None, "a b c d"), (None, "nobody else"), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.component_id or 0) for r in simhash.simhash_groups(docs).collect()))
    assert got == [(0, 0), (0, 5), (5, 5), (5, 5), (5, 5), (9, 9)]
    assert simhash.simhash_groups(docs.limit(0)).collect() == []

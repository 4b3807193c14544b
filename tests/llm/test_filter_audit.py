"""The filter audit against its SQL, and against filters applied one after another."""

from __future__ import annotations

import itertools
import re

import pytest
from row_compare import duck_rows, same_rows, spark_rows

from warden.llm import filter_audit, jobs
from warden.llm.filter_audit_sql import FILTER_INTERACTIONS_SQL

COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def _fails(letter: str, doc: tuple, docs: list[tuple]) -> bool:
    doc_id, text = doc[0], doc[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": doc_id is not None and any(o[0] is not None and o[0] < doc_id and (o[1] or "") == text for o in docs),
    }[letter]


def _one_after_another(docs: list[tuple], labels: dict) -> dict:
    fails = {(i, x): _fails(x, d, docs) for i, d in enumerate(docs) for x in "ABCDE"}
    rows, shares = {}, {}
    for part in {d[2] or "" for d in docs}:
        for order in map("".join, itertools.permutations("ABCDE")):
            left = [i for i, d in enumerate(docs) if (d[2] or "") == part]
            everyone = list(left)
            for step, x in enumerate(order, 1):
                removed = [i for i in left if fails[i, x]]
                marks = [labels.get(docs[i][0], (0, 0)) for i in removed]
                redundant = sum(fails[i, x] for i in everyone) - len(removed)
                alone = sum(fails[i, x] and sum(fails[i, y] for y in "ABCDE") == 1 for i in everyone)
                left = [i for i in left if not fails[i, x]]
                rows[part, order, step] = (
                    len(left), len(removed), redundant, alone, sum(m[0] == 1 for m in marks), sum(m[1] == 1 for m in marks)
                )
                shares[part, x] = shares.get((part, x), 0) + len(removed)
    return {key: (*row, shares[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def _audited(docs, labels) -> dict:
    result = filter_audit.removals_by_order(filter_audit.failure_combinations(docs, labels))
    return {tuple(r[:3]): tuple(r[3:]) for r in result.select(*COLUMNS).collect()}


@pytest.mark.parametrize("partitions", ["8", "200"])  # with more partitions, the shared text counts as hot
def test_equals_filters_applied_in_turn(spark, partitions):
    long = " ".join(f"word{i}" for i in range(220))
    docs = [
        (1, long, "en"), (2, long, "en"), (3, long, "de"), (4, long + " #", "en"), (5, "A B C", "en"), (6, "a a a a a", None),
        (7, None, ""), (8, "", "en"), (9, "\n \v", "en"), (10, "é|É", "de"), (10, "é|É", "de"), (11, "word " * 500, "en"),
        (None, long, "en"), (None, "A*", "en"), (12, long.upper(), "de"), *((i, "same text", "en") for i in range(20, 60)),
    ]
    labels = [(1, 1, 0), (2, 1, 1), (5, 0, 1), (6, None, None), (8, 1, 1), (21, 1, 0), (99, 1, 1), (None, 1, 1)]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, lang string, hash string")
    marks = spark.createDataFrame([*labels, labels[0]], "doc_id long, quality int, toxic int")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = _audited(table, marks)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    known = {i: (q, t) for i, q, t in labels if i is not None}
    assert got == _one_after_another(docs, known)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert _audited(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")) == {}


def test_whole_tables_equal_sql(spark, sf0001):
    got = jobs.filter_interactions(spark, sf0001).select(*COLUMNS)
    want = duck_rows(f"SELECT {', '.join(COLUMNS)} FROM ({FILTER_INTERACTIONS_SQL})", sf0001)
    assert same_rows(spark_rows(got), want)

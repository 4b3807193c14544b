"""Circles of people who review each other's applications."""

from __future__ import annotations

import random

import pytest
from row_compare import duck_rows, same_rows, spark_rows

from warden import jobs
from warden.operators import circles, planning_sql


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_job_equals_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    result = jobs.review_circles(spark, folder)
    want = duck_rows(f"SELECT {', '.join(result.columns)} FROM ({planning_sql.REVIEW_CIRCLES_SQL})", folder)
    assert want
    assert same_rows(spark_rows(result), want)


def _mutual(links):
    """Circles by plain reachability from every person."""
    after = {}
    for a, b in links:
        if a and b:
            after.setdefault(a, set()).add(b)
    reach = {}
    for start in after:
        reach[start], waiting = set(), [start]
        while waiting:
            new = after.get(waiting.pop(), set()) - reach[start]
            reach[start] |= new
            waiting += new
    both = {p: {q for q in reach[p] if p in reach.get(q, ())} | {p} for p in reach}
    return {p: min(group) for p, group in both.items() if len(group) > 1}


@pytest.mark.parametrize("seed,people,count", [(1, 30, 30), (2, 40, 60), (3, 12, 40)])
def test_circles_equal_plain_reachability(spark, seed, people, count):
    random.seed(seed)
    links = [(f"p{random.randrange(people)}", f"p{random.randrange(people)}") for _ in range(count)]
    links += links[:3] + [(None, "p1"), ("p1", None), ("p2", "p2")]
    got = circles.closed_circles(spark.createDataFrame(links, "reviewer string, owner string"))
    assert {r.person: r.circle for r in got.collect()} == _mutual(links)


def test_chained_circles_stay_apart(spark):
    names = ["d", "a", "c", "b"]
    links = [(n + "1", n + "2") for n in names] + [(n + "2", n + "1") for n in names]
    links += [(x + "2", y + "1") for x, y in zip(names, names[1:])]
    got = circles.closed_circles(spark.createDataFrame(links, "a string, b string"))
    assert sorted(map(tuple, got.collect())) == sorted((n + i, n + "1") for n in names for i in "12")


def test_outside_review_and_nobody(spark):
    owners = [("A", " Ann "), ("B", "bob"), ("C", "ann"), ("D", "bob"), ("E", "UNKNOWN"), ("F", "ann")]
    log = [("A", "BOB"), ("A", "N/A"), ("A", None), ("B", "ann\t"), ("B", "bob"), ("C", "bob"), ("C", "eve"), ("D", "bob"),
           ("E", "ann"), ("F", "unknown"), ("B", "ann")]
    got = circles.review_circles(spark.createDataFrame(log, "app_id string, reviewed_by string"),
                                 spark.createDataFrame(owners, "app_id string, owner string"))
    assert sorted(map(tuple, got.collect())) == [("A", "ann", "ann", 2, 1), ("B", "bob", "ann", 2, 2)]
    assert circles.closed_circles(spark.createDataFrame([], "a string, b string")).count() == 0

"""Approximate jobs stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from warden import jobs
from warden.plans.audit import Audit
from warden.sources.tables import Sources


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_distinct_apps_estimate(spark, request, folder):
    base = request.getfixturevalue(folder)
    est = {r.iam_product_id: r.apps_estimate for r in jobs.approx_distinct_apps_by_product(spark, base).collect()}
    exact = {r.iam_product_id: r.n for r in Audit(Sources(spark, base)).current.groupBy("iam_product_id")
             .agg(F.count_distinct("app_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert est[k] == n if n <= 100 else abs(est[k] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_review_age_percentiles(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = {r.department: r for r in jobs.approx_review_age_percentiles(spark, base).collect()}
    m = Audit(Sources(spark, base)).map.filter(F.col("department").isNotNull() & F.col("days_since_review").isNotNull())
    values = {}
    for r in m.select("department", "days_since_review").collect():
        values.setdefault(r.department, []).append(r.days_since_review)
    assert set(got) == set(values)
    for dept, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[dept].n == n
        for q, v in ((0.5, got[dept].p50), (0.9, got[dept].p90), (0.99, got[dept].p99)):
            assert v in vals
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_heavy_apps(spark, request, folder):
    base = request.getfixturevalue(folder)
    log = Sources(spark, base).connection_log
    total = log.count()
    exact = {r.app_id: r.n for r in log.groupBy("app_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.app_id: r.rows_estimate for r in jobs.approx_heavy_apps(spark, base).collect()}
    for app, n in exact.items():
        if n >= 0.01 * total:
            assert app in got
        if n < 0.005 * total:
            assert app not in got
    for app, est in got.items():
        assert abs(est - exact[app]) <= 0.001 * total


def test_ticket_ids_are_stable_and_distinct(spark, sf0001):
    tickets = jobs.critical_ticket_feed(spark, sf0001).collect()
    ids = [t.ticket_id for t in tickets]
    assert len(ids) == len(set(ids))
    again = {(t.gap_type, t.app_id, t.detail): t.ticket_id for t in jobs.critical_ticket_feed(spark, sf0001).collect()}
    assert all(again[(t.gap_type, t.app_id, t.detail)] == t.ticket_id for t in tickets)
    critical = jobs.remediation_queue(spark, sf0001).filter(F.col("priority") == "CRITICAL").count()
    assert critical == len(tickets)

"""Publishing runs and checks at a run date of their own."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from warden import jobs

DAY = datetime.date(2025, 6, 30)


def test_runs_take_a_run_date(spark, sf0001):
    record = jobs.governance_full_run(spark, sf0001, as_of=DAY).first()
    assert record.as_of == DAY
    assert record.gaps == jobs.governance_gaps(spark, sf0001, as_of=DAY).count()
    assert record.gaps != jobs.governance_gaps(spark, sf0001).count()
    assert DAY in {r.as_of for r in jobs.run_audit_log(spark, sf0001, as_of=DAY).collect()}


def test_future_dates_follow_the_run_date(spark, sf0001):
    future = [jobs.validate_sources(spark, sf0001, as_of=day).filter(F.col("issue") == "FUTURE_DATE").count() for day in (DAY, None)]
    assert future[0] > future[1]


def test_history_ends_with_the_month_of_the_run(spark, sf0001):
    months = {r.as_of for r in jobs.scorecard_history(spark, sf0001, as_of=DAY).select("as_of").distinct().collect()}
    assert (min(months), max(months), len(months)) == (datetime.date(2024, 7, 31), DAY, 12)

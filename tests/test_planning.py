"""Schedules, coverage groups, review habits and link histories against SQL and small made-up logs."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F
from row_compare import duck_rows, joins, same_rows, spark_rows

from warden import jobs
from warden.operators import history, matching, planning_sql, reviews, schedule, skew
from warden.operators.cleaning import connection_state_as_of
from warden.policy import Policy
from warden.sources.tables import Sources

JOBS = ["remediation_schedule", "coverage_rollup", "unknown_app_matches", "review_survival", "reviewer_bursts",
        "status_patterns", "connection_history", "map_change_feed"]
LOG = ("connection_id string, app_id string, iam_product_id string, connection_status string, last_reviewed string, "
       "reviewed_by string, notes string, log_seq long, recorded_at timestamp")
START = datetime.datetime(2025, 5, 1, 22, tzinfo=datetime.timezone.utc)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_job_equals_sql(spark, request, name, folder):
    folder = request.getfixturevalue(folder)
    result = getattr(jobs, name)(spark, folder)
    want = duck_rows(f"SELECT {', '.join(result.columns)} FROM ({getattr(planning_sql, name.upper() + '_SQL')})", folder)
    assert want or name == "reviewer_bursts"  # the smallest table has no burst
    assert same_rows(spark_rows(result), want)


def _entries(spark, rows):
    """A made-up log from (connection, status, reviewer, minutes after the start)."""
    table = [(c, f"app of {c}", "IAM001", s, None, who, None, i, START + datetime.timedelta(minutes=m))
             for i, (c, s, who, m) in enumerate(rows)]
    return spark.createDataFrame(table, LOG)


def test_bursts_cross_midnight_and_keep_exact_gaps(spark):
    steps = [0, 60, 120, 180, 240, 300, 361, 5000, 5001, 5002, 5003, 5003]
    rows = [(f"c{i}", " active ", "Ann@x ", m) for i, m in enumerate(steps)]
    rows += [(f"c{i}", "ACTIVE", None if i % 2 else "N/A", i) for i in range(9)] + [("c1", "PENDING", "ann@x", 330)]
    got = reviews.reviewer_bursts(_entries(spark, rows + rows[:3]), 60, 5)
    minute = [((r.started.timestamp() - START.timestamp()) / 60, (r.ended.timestamp() - START.timestamp()) / 60, r.links)
              for r in got.collect()]
    assert sorted(minute) == [(0, 300, 6), (5000, 5003, 5)]


def test_bursts_over_several_days_equal_one_pass(spark):
    random.seed(4)
    at = 0
    rows = []
    for i in range(600):
        at += random.choice([1, 30, 60, 59, 61, 900]) if i % 40 else 3000
        rows.append((f"c{i}", "ACTIVE", "ann", at))
    bursts, opened = [], [rows[0][3]]
    for row in rows[1:]:
        if row[3] - opened[-1] > 60:
            bursts, opened = bursts + [opened], []
        opened.append(row[3])
    want = sorted((b[0], len(b)) for b in [*bursts, opened] if len(b) >= 2)
    got = reviews.reviewer_bursts(_entries(spark, rows), 60, 2).collect()
    assert sorted(((r.started.timestamp() - START.timestamp()) / 60, r.links) for r in got) == want


def test_history_gives_back_every_past_state(spark, odd_dir):
    log = Sources(spark, odd_dir).connection_log
    versions = history.connection_history(log)
    columns = ["connection_id", *history.VERSIONED_COLUMNS]
    for day in (datetime.date(2023, 6, 1), datetime.date(2024, 11, 17), Policy().as_of):
        at = F.lit(history.end_of_day(day))
        held = versions.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        state = connection_state_as_of(log, history.end_of_day(day))
        assert same_rows(spark_rows(held.select(*columns)), spark_rows(state.select(*columns)))


def test_row_changes_turn_the_old_table_into_the_new(spark):
    old = [("a", 1), ("a", 1), ("b", None), ("c", 3)]
    new = [("a", 1), ("b", None), ("b", None), ("d", 4)]
    changes = history.row_changes(*(spark.createDataFrame(t, "k string, v int") for t in (old, new)))
    assert same_rows(spark_rows(changes), [("REMOVE", 1, "a", 1), ("ADD", 1, "b", None), ("REMOVE", 1, "c", 3), ("ADD", 1, "d", 4)])


def test_numbers_follow_the_order_whatever_the_partitions(spark):
    rows = spark.range(5000).select(
        F.when(F.col("id") % 3 > 0, "large").otherwise(F.concat(F.lit("small"), F.col("id") % 50)).alias("g"),
        F.xxhash64("id").alias("k"))
    numbered = schedule.number_within(rows, ["g"], ["k"], "n").toPandas()
    assert len(numbered) == 5000
    assert (numbered.groupby("g")["k"].rank() == numbered["n"]).all()


@pytest.mark.parametrize("typed, near", [
    ("APP12", True), ("aPP12 ", True), ("AP12", True), ("APPP12", True), ("APX12", True), ("PAP12", True), ("APP21", True),
    ("APP1", True), ("APP123", True), ("XAPP12", True), ("AP21", False), ("PPA12", False), ("APP", False), ("BPP13", False), ("", False)])
def test_typing_errors(spark, typed, near):
    links = spark.createDataFrame([(typed, "IAM001")], "app_id string, iam_product_id string")
    inventory = spark.createDataFrame([("APP12",), ("APP12",)], "app_id string").filter(F.lit(typed != "APP12"))
    inventory = inventory.unionByName(spark.createDataFrame([("app12",)], "app_id string"))
    missing = spark.createDataFrame([("app12", "IAM001")], "app_id string, product_id string")
    found = matching.unknown_app_matches(links, inventory, missing).filter("app_id = 'app12'").collect()
    assert [(r.links, r.explained) for r in found] == ([(1, 1)] if near else [])


def test_keys_and_missing_products_are_not_broadcast(spark):
    ids = spark.range(50).select(F.col("id").cast("string").alias("app_id"), F.lit("IAM001").alias("iam_product_id"))
    missing = ids.withColumnRenamed("iam_product_id", "product_id")
    found = matching.unknown_app_matches(ids, ids.filter("app_id > '3'"), missing)
    assert {("SortMergeJoin", "key"), ("SortMergeJoin", "known_app_id")} <= joins(found)


def test_bursts_take_more_tasks_the_longer_the_log(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    rows = [(f"c{i}", "ACTIVE", "ann", 30 * i) for i in range(200)]  # one series over five days
    log = _entries(spark, rows)
    got = reviews.reviewer_bursts(log, 60, 5)
    assert skew.spread_rows(log, log, "app_id").rdd.getNumPartitions() == 20
    assert "RepartitionByExpression [reviewer" in got._jdf.queryExecution().toString()
    assert [(r.links, r.apps, r.ended - r.started) for r in got.collect()] == [(200, 200, datetime.timedelta(minutes=199 * 30))]

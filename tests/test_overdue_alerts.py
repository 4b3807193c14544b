"""Alerts for links still undocumented at their deadline, over a made-up log that arrives in parts."""

from __future__ import annotations

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from warden.policy import Policy
from warden.sources.schemas import CONNECTION_LOG
from warden.streaming import overdue

START = datetime.datetime(2025, 1, 1, tzinfo=datetime.timezone.utc)
DAY = datetime.timedelta(days=1)


def _entry(seq: int, link: str, status: str | None, day: float, app: str = "A") -> tuple:
    values = {"connection_id": link, "app_id": app, "iam_product_id": "IAM001", "connection_status": status, "log_seq": seq,
              "recorded_at": START + day * DAY, "loaded_at": START + (day + 1) * DAY}
    return tuple(values.get(f.name) for f in CONNECTION_LOG.fields)


class Feed:
    def __init__(self, spark):
        self.spark, self.root = spark, tempfile.mkdtemp(prefix="overdue-")
        self.apps = spark.createDataFrame(
            [("A", "LOW", "Yes", "Production"), ("H", "HIGH", " Yes", "Production "), ("H", "LOW", "No", "UAT")],
            "app_id string, data_sensitivity string, business_critical string, environment string")
        self.rules = spark.createDataFrame(
            [("UNDOCUMENTED_CONNECTION", "HIGH", 5, "CRITICAL", "head", "x"), ("UNDOCUMENTED_CONNECTION", "MEDIUM", 14, "HIGH", "team", "x")] * 2,
            "gap_type string, risk_range string, deadline_days int, priority string, owner string, action string")

    def arrive(self, *entries: tuple) -> None:
        landing = os.path.join(self.root, "landing")
        self.spark.createDataFrame(list(entries), CONNECTION_LOG).coalesce(1).write.mode("append").parquet(landing)
        overdue.watch_undocumented_links(self.spark, landing, self.apps, self.rules, self.root, Policy())

    def due(self, day: int, after: int | None = None) -> set:
        since = None if after is None else (START + after * DAY).date()
        found = overdue.overdue_alerts(self.spark, self.root, (START + day * DAY).date(), since)
        return {(r.log_seq, r.responsible_owner) for r in found.collect()}


def test_alerts_follow_time_and_late_entries(spark):
    feed = Feed(spark)
    feed.arrive(_entry(1, "c1", None, 0), _entry(2, "c2", "undocumented ", 0, "H"), _entry(3, "c3", None, 0), _entry(3, "c3", None, 0),
                _entry(4, "c3", "Active", 14), _entry(5, "c4", None, 0, "unknown"), _entry(6, "c4", "", 3))
    assert feed.due(4) == set()
    assert feed.due(5) == {(2, "head")}
    assert feed.due(14) == feed.due(400) == {(1, "team"), (2, "head"), (5, "team")}  # no further entry was needed
    assert feed.due(14, after=5) == {(1, "team"), (5, "team")}
    # Late entries end the first spell in time, and show that the third began again.
    feed.arrive(_entry(7, "c1", "Active", 13), _entry(8, "c3", None, 20), _entry(2, "c2", "undocumented ", 0, "H"))
    assert feed.due(33) == {(2, "head"), (5, "team")}
    assert feed.due(34) == {(2, "head"), (5, "team"), (8, "team")}
    # An earlier entry moves the beginning of a spell.
    feed.arrive(_entry(9, "c2", None, -1, "H"))
    assert feed.due(4) == {(9, "head")}
    assert feed.due(400) == {(9, "head"), (5, "team"), (8, "team")}


def test_a_repeated_batch_changes_nothing(spark):
    feed = Feed(spark)
    feed.arrive(_entry(1, "c1", None, 0))
    feed.arrive(_entry(2, "c1", "Active", 3), _entry(3, "c2", None, 0))
    before = feed.due(400)
    commits = os.path.join(feed.root, "checkpoint", "commits")
    for name in os.listdir(commits):  # as if the job had stopped before it committed its last batch
        if name.strip(".").startswith("1"):
            os.remove(os.path.join(commits, name))
    feed.arrive(_entry(4, "c3", "Active", 0))
    assert feed.due(400) == before == {(3, "team")}
    parts = spark.read.parquet(os.path.join(feed.root, "alerts"))
    assert parts.groupBy("log_seq", "armed").count().filter(F.col("count") > 1).count() == 0

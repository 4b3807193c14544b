"""Proposed changes, application masters and ages of findings against plain restatements."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F
from row_compare import plan, same_rows, spark_rows
from warden import jobs
from warden.operators import cleaning, fields, history
from warden.policy import Policy
from warden.sources.tables import Sources

AT = datetime.datetime(2026, 1, 10, 12, tzinfo=datetime.timezone.utc)


def test_open_findings_age_equals_repeated_audits(spark, odd_dir):
    as_of = Policy().as_of
    runs = [as_of - datetime.timedelta(weeks=w) for w in range(4)]
    since: dict[tuple, datetime.date] = {}
    for run in runs:
        found = set(spark_rows(history.finding_keys(jobs._gaps_at(spark, odd_dir, run))))
        since.update({k: run for k in found if run == as_of or since.get(k) == run + datetime.timedelta(weeks=1)})
    want = [(*k, d, (as_of - d).days) for k, d in since.items()]
    assert len({row[3] for row in want}) > 1
    assert same_rows(spark_rows(jobs.open_findings_age(spark, odd_dir, first_run=runs[-1])), want)


def test_application_master_takes_the_latest_value(spark, odd_dir):
    stored = Sources(spark, odd_dir).app_inventory.distinct()
    apps: dict[str, list] = {}
    for row in cleaning.standardise_applications(stored).collect():
        apps.setdefault(row["app_id"], []).append(row)
    got = {row["app_id"]: row for row in jobs.application_master(spark, odd_dir).collect()}
    assert set(got) == set(apps)
    defaults = {"department": "UNKNOWN", "business_critical": "No"}
    for app, rows in apps.items():
        assert got[app]["versions"] == len(rows)
        for field in set(fields.APPLICATION_FIELDS) - {"owner"}:
            some = [r for r in rows if r[field] is not None]
            newest = max((r["last_updated"] or datetime.date.min for r in some), default=None)
            best = min((r[field].encode() for r in some if (r["last_updated"] or datetime.date.min) == newest), default=None)
            assert got[app][field] == (best.decode() if best is not None else defaults.get(field))


def test_connection_updates_follow_rule_and_time(spark, odd_dir):
    s = Sources(spark, odd_dir)
    rules = {r["field_name"]: r["conflict_resolution"] for r in s.field_rules.collect()}
    current = {r["connection_id"]: r.asDict() for r in cleaning.current_connections(s.connection_log).collect()}
    for p in fields.latest_values(s.field_updates).collect():
        row = current.get(p["entity_id"]) if p["entity_type"] == "connection" else None
        if row and rules.get(p["field_name"]) == "use_most_recent" and p["proposed_at"] > row["recorded_at"]:
            row[p["field_name"]] = p["new_value"]
    schema = s.connection_log.select(*cleaning.LOG_COLUMNS).schema
    changed = spark.createDataFrame([tuple(r[c] for c in schema.names) for r in current.values()], schema)
    want = spark_rows(cleaning.clean_connections(changed, Policy()))
    assert same_rows(spark_rows(jobs.apply_connection_updates(spark, odd_dir)), want)


def test_approved_application_changes_spare_newer_rows(spark):
    """The rows are made up for the test."""
    columns = ["app_id", *fields.APPLICATION_FIELDS, "last_updated"]
    apps = spark.createDataFrame(
        [("A", *"abcdefgh", "2026-01-10"), ("A", *"abcdefgh", "2026-01-11"), ("A", *"abcdefgh", "never"), ("B", *"abcdefgh", None)],
        columns)
    proposals = spark.createDataFrame([("A", "owner", "new", AT)], "app_id string, field_name string, new_value string, proposed_at timestamp")
    got = fields.overwrite_applications(apps, proposals).select("app_id", "last_updated", "owner")
    assert same_rows(spark_rows(got), [("A", "2026-01-10", "new"), ("A", "2026-01-11", "b"), ("A", "never", "new"), ("B", None, "b")])


def test_approval_impact_names_each_finding_once(spark, odd_dir):
    rows = spark_rows(jobs.approval_impact(spark, odd_dir))
    assert {row[3] for row in rows} == {"NEW", "CLOSED"}
    assert len({row[:3] for row in rows}) == len(rows)


def test_run_dates_are_compared_in_one_shuffle(spark):
    found = spark.range(20).select(
        F.lit("STALE_REVIEW").alias("gap_type"), (F.col("id") % 3).cast("string").alias("app_id"), F.col("id").cast("string").alias("detail"))
    delta = history.gap_delta(found.filter("app_id < '2'"), found.filter("app_id > '0'"))
    assert plan(delta).count("Exchange hashpartitioning") == 1
    assert sorted((r.app_id, r.change) for r in delta.collect()) == [("0", "CLOSED"), ("2", "NEW")]

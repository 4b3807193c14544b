"""Salted joins, hand-built edge cases of the audit rules, and exact CSV round trips."""

from __future__ import annotations

import datetime
import os
import tempfile

from row_compare import plan, same_rows, spark_rows
from pyspark.sql import functions as F

from warden.operators import cleaning, gaps, mapping, remediation, scorecard
from warden.operators.skew import find_hot_keys, salted_join
from warden.plans.audit import Audit
from warden.policy import Policy
from warden.sources.delimited import MASTER_MAP_SCHEMA, read_csv, write_csv
from warden.sources.tables import Sources

AS_OF = datetime.date(2026, 3, 9)
TS = datetime.datetime(2026, 1, 1, 12, 0, tzinfo=datetime.timezone.utc)
APP_SCHEMA = ("app_id string, app_name string, owner string, department string, sub_department string, "
              "environment string, data_sensitivity string, business_critical string, region string, "
              "last_updated string")
LOG_SCHEMA = ("connection_id string, app_id string, iam_product_id string, connection_status string, "
              "last_reviewed string, reviewed_by string, notes string, log_seq bigint, recorded_at timestamp, "
              "loaded_at timestamp")


def test_salted_join_equals_plain_join(spark, sf0001):
    a = Audit(Sources(spark, sf0001), hot_options={"min_share": 0.01})
    assert a.hot_apps, "the shared platform application should be hot at these thresholds"
    salted = mapping.connection_map(a.connections, a.apps, a.sources.iam_products, hot=a.hot_apps)
    plain = mapping.connection_map(a.connections, a.apps, a.sources.iam_products, hot=None)
    assert same_rows(spark_rows(salted), spark_rows(plain))


def test_hot_keys_are_bounded_by_share(spark):
    df = spark.createDataFrame([("hot",)] * 50 + [(f"k{i}",) for i in range(50)], "app_id string")
    hot = find_hot_keys(df, "app_id", min_share=0.2)
    assert hot == [("hot", 3)]


def test_inner_salted_join_drops_unmatched(spark):
    big = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("z", 4)], "k string, v int")
    other = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "w")], "k string, o string")
    got = salted_join(big, other, "k", "v", "inner", hot=[("a", 3)])
    assert sorted(spark_rows(got.select("k", "v", "o"))) == sorted(
        spark_rows(big.join(other, "k", "inner").select("k", "v", "o")))


def _log(spark, rows):
    full = [(c, a, p, s, r, b, None, i, TS, TS) for i, (c, a, p, s, r, b) in enumerate(rows, start=1)]
    return spark.createDataFrame(full, LOG_SCHEMA)


def _apps(spark, rows):
    return spark.createDataFrame(rows, APP_SCHEMA)


def test_cleaning_edge_cases(spark):
    # Made-up inventory rows exercising null tokens, whitespace and impossible dates.
    apps = _apps(spark, [
        ("A1", "N/A", "N/A", None, None, "Production", "\thigh", None, None, "2025-02-30"),
        ("A2", "x", "unknown", "Finance ", None, " Production", " Medium ", " Yes", None, "2024-03-15T10:00:00"),
    ])
    got = {r.app_id: r for r in cleaning.clean_applications(apps).collect()}
    assert got["A1"].app_name is None and got["A1"].owner == "UNKNOWN" and got["A1"].department == "UNKNOWN"
    assert got["A1"].data_sensitivity == "HIGH" and got["A1"].business_critical == "No"
    assert got["A1"].last_updated is None
    assert got["A2"].owner == "unknown" and got["A2"].department == "Finance "
    assert got["A2"].data_sensitivity == "MEDIUM" and got["A2"].last_updated == datetime.date(2024, 3, 15)


def test_status_age_and_staleness(spark):
    policy = Policy()
    def d(n):
        return (AS_OF - datetime.timedelta(days=n)).isoformat()
    log = _log(spark, [
        ("C1", "A1", "IAM001", "   ", d(10), "r@x"),
        ("C2", "A1", "IAM001", None, d(180), "r@x"),
        ("C3", "A1", "IAM001", " active ", d(181), None),
        ("C4", "A1", "IAM001", "Active", "2025-02-30", "N/A"),
        ("C5", "A1", "IAM001", "Active", d(-1), "r@x"),
    ])
    got = {r.connection_id: r for r in cleaning.clean_connections(cleaning.current_connections(log), policy).collect()}
    assert got["C1"].connection_status == "" and got["C2"].connection_status == "UNDOCUMENTED"
    assert [got[c].is_stale for c in ("C2", "C3", "C4", "C5")] == [False, True, False, False]
    assert got["C5"].days_since_review == -1 and got["C4"].last_reviewed is None
    assert got["C3"].reviewed_by == "UNKNOWN" and got["C4"].reviewed_by == "UNKNOWN"


def test_risk_tiers_and_gaps(spark, tmp_path):
    policy = Policy()
    fresh = (AS_OF - datetime.timedelta(days=5)).isoformat()
    old = (AS_OF - datetime.timedelta(days=400)).isoformat()
    # Made-up applications: a HIGH app in Staging, a HIGH app with ' Yes', an ownerless HIGH-tier app
    # without connections, and an app with two equally old stale links.
    apps = _apps(spark, [
        ("S1", "Staged", "o@x", "D", None, "Staging", "HIGH", "Yes", None, None),
        ("Y1", "Spaced", "o@x", "D", None, "Production", "HIGH", " Yes", None, None),
        ("N1", "Lonely", None, "D", None, "Production", "HIGH", "Yes", None, None),
        ("T1", "Twin", "o@x", "D", None, "Production", "LOW", "No", None, None),
    ])
    log = _log(spark, [
        ("C1", "S1", "IAM001", "Active", fresh, "r@x"),
        ("C2", "Y1", "IAM001", "Active", fresh, "r@x"),
        ("C3", "T1", "IAM001", "Active", old, "r@x"),
        ("C4", "T1", "IAM003", "Active", old, "r@x"),
        ("C5", "ZZ", "IAM001", "Active", old, "r@x"),
    ])
    conns = cleaning.clean_connections(cleaning.current_connections(log), policy)
    products = spark.createDataFrame(
        [("IAM001", "P1", "T", ["x"], ["Production"], ["HIGH"], 90)],
        "product_id string, product_name string, type string, coverage array<string>, "
        "supported_environments array<string>, required_for_sensitivity array<string>, review_cycle_days int")
    clean_apps = cleaning.clean_applications(apps)
    cmap = mapping.connection_map(conns, clean_apps, products)
    risk = {r.connection_id: r.risk_range for r in cmap.collect()}
    assert risk["C1"] == "LOW" and risk["C2"] == "HIGH" and risk["C5"] == "MEDIUM"
    profile = cleaning.app_profile(clean_apps)
    found = gaps.gaps_with_order(cmap, profile, cleaning.current_connections(log), policy).collect()
    by_app = {}
    for g in found:
        by_app.setdefault(g.app_id, []).append(g)
    assert "S1" not in by_app and "Y1" not in by_app
    assert sorted(g.detail for g in by_app["N1"]) == [f"Required IAM product IAM00{i} not connected" for i in range(1, 6)]
    assert [g.gap_type for g in by_app["T1"]] == ["STALE_REVIEW"]
    assert [g.app_name for g in by_app["ZZ"]] == [None]
    stats = {r.department: r for r in scorecard.department_connection_stats(cmap).collect()}
    assert stats["D"].stale_connections == 2


def test_queue_default_rule_and_order(spark):
    policy = Policy()
    rules = spark.createDataFrame([("STALE_REVIEW", "HIGH", 3, "URGENT", "x", "act")],
                                  "gap_type string, risk_range string, deadline_days int, priority string, "
                                  "owner string, action string")
    found = spark.createDataFrame(
        [("STALE_REVIEW", "high", "A", "n", "d1", "a", 3, "C1", None),
         ("NEW_KIND", "LOW", "B", "n", "d2", "a", 1, "B", "P")],
        "gap_type string, risk_range string, app_id string, app_name string, detail string, "
        "recommended_action string, _block int, _k1 string, _k2 string")
    q = remediation.ordered_queue(remediation.queue_with_order(found, rules, policy)).collect()
    assert [r.priority for r in q] == ["MEDIUM", "URGENT"]
    assert q[0].responsible_owner == "application_owner" and q[0].deadline_days == 30
    assert q[0].recommended_action == "Review and remediate within 30 days."
    assert q[1].risk_range == "HIGH" and q[1].deadline == AS_OF + datetime.timedelta(days=3)


def test_coverage_rounds_half_to_even(spark):
    from warden.functions.rules import coverage_pct

    df = spark.createDataFrame([(1, 16), (0, 0), (1, 8)], "a long, t long")
    assert [r[0] for r in df.select(coverage_pct(F.col("a"), F.col("t"))).collect()] == [6.2, 0.0, 12.5]


def test_csv_round_trip_is_exact(spark):
    # Made-up values with separators, quotes, line breaks, surrounding blanks and non-Latin text.
    texts = ["", None, ' x ', 'a,"b"\nc', "\tt\t", '""', "ü 日本", "\\"]
    rows = [(f"C{i}", t, t, None, "", None, None, None, None, None, None, t, datetime.date(2024, 1, 2), None, 3,
             True, "LOW") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, MASTER_MAP_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "map")
    write_csv(df, path, order_by="connection_id")
    assert sorted(spark_rows(read_csv(spark, path, MASTER_MAP_SCHEMA)), key=str) == sorted(spark_rows(df), key=str)


def test_shared_audit_reduces_the_log_without_notes(spark):
    at = datetime.datetime(2026, 1, 10, tzinfo=datetime.timezone.utc)
    log = spark.createDataFrame(
        [("C1", "A1", "IAM001", "ACTIVE", None, None, "made up", i, at, at) for i in range(2)],
        "connection_id string, app_id string, iam_product_id string, connection_status string, last_reviewed string, "
        "reviewed_by string, notes string, log_seq long, recorded_at timestamp, loaded_at timestamp")
    sources = Sources(spark, "").with_tables(connection_log=log)
    shared, whole = (Audit(sources, materialize_map=m).current.first() for m in (True, False))
    assert (shared.log_seq, shared.notes, whole.notes) == (1, None, "made up")


def test_missing_products_need_one_row_per_application(spark):
    policy = Policy(high_tier_products=("P.1", "P2", "P3"), medium_tier_products=("P2", "P.1"))
    profile = spark.createDataFrame(
        [("H", "High", True, False), ("M", "Medium", False, True), ("B", "Both", True, True), (None, "No id", False, True)],
        "app_id string, app_name string, high_tier boolean, medium_tier boolean")
    links = spark.createDataFrame(
        [("H", "P.1"), ("H", "P.1"), ("H", "p2"), ("H", None), ("M", "P2"), ("M", "other"), ("X", "P3"), (None, "P2")],
        "app_id string, iam_product_id string")
    got = gaps.missing_pairs(profile, links, policy)
    assert sorted(tuple(map(str, r)) for r in got.select("app_id", "tier", "product_id").collect()) == sorted([
        ("H", "HIGH", "P2"), ("H", "HIGH", "P3"), ("M", "MEDIUM", "P.1"), ("B", "HIGH", "P.1"), ("B", "HIGH", "P2"),
        ("B", "HIGH", "P3"), ("B", "MEDIUM", "P.1"), ("B", "MEDIUM", "P2"), ("None", "MEDIUM", "P.1"), ("None", "MEDIUM", "P2")])
    assert "hashpartitioning(app_id#" in (plan := got._jdf.queryExecution().toString()) and "LeftAnti" not in plan


def test_findings_are_shuffled_without_their_texts(spark):
    # A made-up application with one undocumented link.
    tables = {
        "app_inventory": _apps(spark, [("A1", "App", "o@x", "D", None, "Production", "HIGH", "Yes", None, None)]),
        "connection_log": _log(spark, [("C1", "A1", "IAM001", None, None, "r@x")]),
        "iam_products": spark.createDataFrame([("IAM001", "P1", "T", 90)], "product_id string, product_name string, type string, review_cycle_days int"),
    }
    audit = Audit(Sources(spark, "unused").with_tables(**tables))
    lines = plan(audit.gaps_ordered).splitlines()
    texts = [i for i, line in enumerate(lines) if "format_string" in line]
    assert texts and max(texts) < next(i for i, line in enumerate(lines) if "Exchange" in line)
    assert "Connection C1 has no documented status" in {g.detail for g in audit.gaps.collect()}

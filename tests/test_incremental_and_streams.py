"""Incremental state refresh and streaming jobs end where the batch computation ends."""

from __future__ import annotations

import datetime
import os
import tempfile

from row_compare import same_rows, spark_rows
from pyspark.sql import functions as F

from warden.operators import cleaning
from warden.plans import incremental
from warden.streaming import state

LOG_SCHEMA = ("connection_id string, app_id string, iam_product_id string, connection_status string, "
              "last_reviewed string, reviewed_by string, notes string, log_seq bigint, recorded_at timestamp, "
              "loaded_at timestamp")
UTC = datetime.timezone.utc


def _t(day, hour=0):
    return datetime.datetime(2025, 1, day, hour, tzinfo=UTC)


def _made_up_log(spark):
    # Made-up log: a late entry with an older record time, a late entry that wins,
    # exact copies arriving in different files, and equal record times broken by log_seq.
    rows = [
        ("C1", "A", "IAM001", "PENDING", None, None, None, 1, _t(1), _t(1, 1)),
        ("C1", "A", "IAM001", "Active", "2025-01-02", "r", None, 2, _t(3), _t(3, 1)),
        ("C1", "A", "IAM001", "Inactive", "2024-12-30", "r", None, 3, _t(2), _t(9)),
        ("C2", "B", "IAM002", None, None, None, None, 4, _t(4), _t(4, 1)),
        ("C2", "B", "IAM002", "Active", "2025-01-05", "r", None, 5, _t(6), _t(12)),
        ("C3", "B", "IAM003", "Active", None, None, None, 6, _t(5), _t(5, 2)),
        ("C3", "B", "IAM003", "REVOKED", None, None, None, 7, _t(5), _t(5, 3)),
        ("C3", "B", "IAM003", "REVOKED", None, None, None, 7, _t(5), _t(5, 3)),
    ]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_incremental_equals_batch_for_any_split(spark):
    log = _made_up_log(spark)
    expected = spark_rows(cleaning.current_connections(log))
    for period in ("day", "month"):
        state_dir = os.path.join(tempfile.mkdtemp(prefix="state-"), "state")
        got = incremental.refresh_from_log(spark, log, state_dir, period)
        assert same_rows(spark_rows(got), expected)
        again = incremental.refresh_from_log(spark, log, state_dir, period)
        assert same_rows(spark_rows(again), expected)


def test_redelivered_batch_changes_nothing(spark):
    log = _made_up_log(spark)
    state_dir = os.path.join(tempfile.mkdtemp(prefix="state-"), "state")
    assert incremental.merge_batch(spark, state_dir, log, "b1")
    assert not incremental.merge_batch(spark, state_dir, log, "b1")
    assert incremental.merge_batch(spark, state_dir, log.filter(F.col("log_seq") == 1), "b2")
    assert same_rows(spark_rows(incremental.read_state(spark, state_dir)),
                     spark_rows(cleaning.current_connections(log)))


def _land(spark, log, landing):
    for seq_group in ([1, 2, 4], [6, 7], [3, 7], [5]):
        log.filter(F.col("log_seq").isin(seq_group)).write.mode("append").parquet(landing)


def test_rows_added_to_a_merged_month_are_merged(spark):
    log = _made_up_log(spark)
    state_dir = os.path.join(tempfile.mkdtemp(prefix="state-"), "state")
    incremental.refresh_from_log(spark, log.filter("log_seq not in (5, 6)"), state_dir)
    got = incremental.refresh_from_log(spark, log, state_dir)
    assert same_rows(spark_rows(got), spark_rows(cleaning.current_connections(log)))


def test_new_month_reads_only_its_rows(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="state-")
    stored, state_dir = os.path.join(root, "log"), os.path.join(root, "state")
    old = _made_up_log(spark)
    new = old.filter("log_seq = 3").withColumn("log_seq", F.lit(9).cast("long")).withColumn(
        "loaded_at", F.expr("loaded_at + interval 40 days"))
    undated = new.withColumn("log_seq", F.lit(10).cast("long")).withColumn("loaded_at", F.lit(None).cast("timestamp"))
    old.write.parquet(stored)
    incremental.refresh_from_log(spark, spark.read.parquet(stored), state_dir)
    new.unionByName(undated).write.mode("append").parquet(stored)

    merged = []
    merge = incremental.merge_batch

    def watch(spark, state_dir, batch, batch_id, done):
        changed = merge(spark, state_dir, batch, batch_id, done)
        if changed:
            merged.append((sorted(r.log_seq for r in batch.collect()), batch._jdf.queryExecution().executedPlan().toString()))
        return changed

    monkeypatch.setattr(incremental, "merge_batch", watch)
    got = incremental.refresh_from_log(spark, spark.read.parquet(stored), state_dir)
    assert sorted(rows for rows, _ in merged) == [[9], [10]]
    assert all("PushedFilters: [Is" in plan for _, plan in merged)
    assert any("GreaterThanOrEqual(loaded_at" in plan for _, plan in merged)
    assert same_rows(spark_rows(got), spark_rows(cleaning.current_connections(spark.read.parquet(stored))))


def test_state_survives_compaction(spark):
    log = _made_up_log(spark)
    state_dir = os.path.join(tempfile.mkdtemp(prefix="state-"), "state")
    for i in range(incremental.COMPACT_EVERY + 1):
        incremental.merge_batch(spark, state_dir, log.filter(F.col("log_seq") == i % 7 + 1), f"b{i}")
    assert same_rows(spark_rows(incremental.read_state(spark, state_dir)), spark_rows(cleaning.current_connections(log)))


def test_feed_drops_findings_of_a_moved_link(spark, sf0001):
    from warden.plans.audit import Audit
    from warden.sources.tables import Sources
    from warden.streaming import state

    sources = Sources(spark, sf0001)
    ids = [r.app_id for r in sources.app_inventory.select("app_id").distinct().orderBy("app_id").limit(2).collect()]
    # Made-up link that first belongs to one application and then to another.
    rows = [("C1", ids[0], "IAM001", None, None, None, None, 1, _t(1), _t(1, 1)),
            ("C1", ids[1], "IAM001", None, None, None, None, 2, _t(3), _t(3, 1))]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    root = tempfile.mkdtemp(prefix="feed-")
    landing = os.path.join(root, "landing")
    for seq in (1, 2):
        log.filter(F.col("log_seq") == seq).coalesce(1).write.mode("append").parquet(landing)
    final = state.remediation_feed_stream(spark, landing, sources, os.path.join(root, "job"), files_per_trigger=1)
    expected = Audit(sources, current=cleaning.current_connections(log)).queue
    assert same_rows(spark_rows(final), spark_rows(expected.select(*final.columns)))


def test_a_batch_writes_only_what_it_touches(spark, sf0001):
    from warden.plans import versioned
    from warden.policy import Policy
    from warden.plans.audit import Audit
    from warden.sources.tables import Sources
    from warden.streaming import state

    sources = Sources(spark, sf0001)
    app = sources.app_inventory.agg(F.min("app_id")).first()[0]
    # A made-up link that appears after the whole log.
    late = spark.createDataFrame([("C1", app, "IAM001", None, None, None, None, 10**9, _t(3), _t(3, 1))], LOG_SCHEMA)
    root = tempfile.mkdtemp(prefix="touched-")
    landing = os.path.join(root, "landing")
    policy = Policy(as_of=datetime.date(2025, 12, 1))
    log = sources.connection_log.select(*late.columns)
    for part in (log, late):
        part.coalesce(1).write.mode("append").parquet(landing)
        final_map = state.connection_map_stream(spark, landing, sources, os.path.join(root, "map"), policy)
        final_queue = state.remediation_feed_stream(spark, landing, sources, os.path.join(root, "queue"), policy)
    a = Audit(sources, policy, current=cleaning.current_connections(log.unionByName(late)))
    assert same_rows(spark_rows(final_map), spark_rows(a.map.select(*final_map.columns)))
    assert same_rows(spark_rows(final_queue), spark_rows(a.queue.select(*final_queue.columns)))
    second = [versioned.read_parts(spark, os.path.join(root, *p)).filter("_part = 1") for p in (("map", "map"), ("queue", "queue"))]
    assert {r[0] for r in second[0].select("connection_id").collect()} == {"C1"}
    assert {r[0] for r in second[1].select("app_id").collect()} == {app}


def test_streamed_state_is_stored_without_notes(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    _made_up_log(spark).withColumn("notes", F.lit("made up")).write.parquet(landing)
    seen = []
    state.maintain(spark, landing, root, lambda links, *_: seen.extend(links.select("connection_id", "notes").collect()))
    assert sorted((r.connection_id, r.notes) for r in seen) == [("C1", None), ("C2", None), ("C3", None)]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_single_part_is_read_without_a_shuffle(spark):
    from warden.plans import keyed_parts

    root = tempfile.mkdtemp(prefix="state-")
    state_dir, table_dir = os.path.join(root, "state"), os.path.join(root, "table")
    log = _made_up_log(spark)
    incremental.merge_batch(spark, state_dir, log, "b1")
    state_now = incremental.read_state(spark, state_dir)
    assert "Exchange" not in _plan(state_now)
    assert same_rows(spark_rows(state_now), spark_rows(cleaning.current_connections(log)))
    keyed_parts.put(spark.createDataFrame([("A", 1), ("B", 2)], "k string, v int"), spark.createDataFrame([("A",)], "k string"), table_dir, "t0", 0)
    rows = keyed_parts.read(spark, table_dir, "k")
    assert "Exchange" not in _plan(rows)
    assert sorted(map(tuple, rows.collect())) == [("A", 1), ("B", 2)]


def test_later_parts_replace_their_keys(spark, monkeypatch):
    from warden.plans import keyed_parts

    monkeypatch.setattr(keyed_parts, "COMPACT_EVERY", 3)
    table_dir = os.path.join(tempfile.mkdtemp(prefix="parts-"), "table")
    want = {}
    for n in range(5):
        keys = ["abcde"[n % 5], "abcde"[(n + 1) % 5]]  # the second one loses its rows
        keyed_parts.put(spark.createDataFrame([(keys[0], n), (keys[0], n + 100)], "k string, v int"),
                        spark.createDataFrame([(k,) for k in keys], "k string"), table_dir, f"t{n}", n)
        want[keys[0]], want[keys[1]] = [n, n + 100], []
        if n in (1, 2, 4):
            got = sorted(map(tuple, keyed_parts.read(spark, table_dir, "k").collect()))
            assert got == sorted((k, v) for k, vs in want.items() for v in vs)
            assert sorted(r.v for r in keyed_parts.read_part(spark, table_dir, f"t{n}").collect()) == [n, n + 100]


def test_touched_links_name_earlier_applications(spark):
    state_dir = os.path.join(tempfile.mkdtemp(prefix="state-"), "state")
    log = _made_up_log(spark)
    incremental.merge_batch(spark, state_dir, log, "b1")
    moved = log.filter("log_seq = 2").withColumns({"app_id": F.lit("Z"), "log_seq": F.lit(99).cast("long")})
    incremental.merge_batch(spark, state_dir, moved, "b2")
    incremental.merge_batch(spark, state_dir, log.filter("log_seq = 6"), "b3")
    touched = incremental.touched_links(spark, state_dir, "b2")
    assert {tuple(r) for r in touched.collect()} == {("C1", "A"), ("C1", "Z")}

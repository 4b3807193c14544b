"""Shared folders, stored tables and the delimited export."""

from __future__ import annotations

import datetime
import os
import shutil
import tempfile
import types

import pytest
from row_compare import same_rows, spark_rows

from warden import jobs, session
from warden.operators import quality
from warden.sources.delimited import read_csv, write_csv


def _stand_in(master, configured=None):
    """A session of which only the settings and the context are asked."""
    registered = []
    context = types.SimpleNamespace(
        master=master, getConf=lambda: {"spark.checkpoint.dir": configured} if configured else {},
        getCheckpointDir=lambda: registered[0] if registered else None, setCheckpointDir=registered.append)
    return types.SimpleNamespace(conf={}, sparkContext=context)


def test_a_cluster_needs_a_shared_folder():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.checkpoint_root(_stand_in("spark://host:7077"))
    assert session.checkpoint_root(_stand_in("spark://host:7077", "/shared")) == "/shared"
    assert os.path.isdir(session.checkpoint_root(_stand_in("local[2]")))


def test_texts_survive_the_delimited_export(spark):
    rows = [(1, "\\N"), (2, None), (3, ""), (4, "\\\\N"), (5, 'a "b", c\nd'), (6, " x ")]
    df = spark.createDataFrame(rows, "k int, v string")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    write_csv(df, path)
    assert same_rows(spark_rows(read_csv(spark, path, df.schema)), rows)


def test_stored_tables_belong_to_their_sources(spark, sf0001, odd_dir):
    first = spark_rows(jobs.merge_field_updates(spark, sf0001))
    jobs.merge_field_updates(spark, odd_dir)
    assert same_rows(spark_rows(jobs.merge_field_updates(spark, sf0001)), first)
    state = spark_rows(jobs.incremental_map_refresh(spark, sf0001))
    jobs.incremental_map_refresh(spark, odd_dir)
    assert same_rows(spark_rows(jobs.incremental_map_refresh(spark, sf0001)), state)


@pytest.fixture(scope="module")
def no_links(spark, sf0001):
    """The tables of the smallest folder without inventory and log rows."""
    folder = tempfile.mkdtemp(prefix="empty-")
    for name in os.listdir(sf0001):
        table = os.path.join(sf0001, name)
        if name in ("app_inventory.parquet", "connection_log.parquet"):
            spark.read.parquet(table).limit(0).write.parquet(os.path.join(folder, name))
        else:
            shutil.copyfile(table, os.path.join(folder, name))
    return folder


@pytest.mark.parametrize("job", ["validate_sources", "gaps_by_department", "queue_by_owner", "governance_gaps",
                                 "remediation_queue", "department_scorecard"])
def test_empty_outputs_are_empty_tables(spark, no_links, job):
    assert getattr(jobs, job)(spark, no_links).count() == 0


def test_run_log_grows_by_one_record(spark, sf0001):
    before = jobs.run_audit_log(spark, sf0001).count()
    assert jobs.run_audit_log(spark, sf0001).count() == before + 1


def test_bad_rules_stop_a_run(spark):
    cells = spark.createDataFrame([(f"TYPE{i}", "LOW", 0, "MISSING") for i in range(120)],
                                  "gap_type string, risk_range string, rule_rows bigint, status string")
    with pytest.raises(quality.RuleCheckFailed, match="TYPE119/LOW=MISSING"):
        quality.assert_rules_ok(cells)


def test_queue_at_another_date(spark, sf0001):
    later = jobs.remediation_queue(spark, sf0001, as_of=datetime.date(2026, 6, 1))
    ages = {(r.deadline - datetime.date(2026, 6, 1)).days == r.deadline_days for r in later.collect()}
    assert ages == {True}


def test_trend_compares_neighbouring_months(spark):
    from warden.operators.history import department_trend

    months = [datetime.date(2025, 1, 31), datetime.date(2025, 2, 28), datetime.date(2025, 3, 31)]
    rows = [(m, "Sales", c, r) for m, c, r in zip(months, (50.0, 0.0, 80.0), ("AT RISK", "CRITICAL", "COMPLIANT"))]
    trend = department_trend(spark.createDataFrame(rows, "as_of date, department string, coverage_pct double, risk_rating string"))
    got = [(r.previous_coverage_pct, r.coverage_change, r.previous_rating) for r in trend.orderBy("as_of").collect()]
    assert got == [(None, None, None), (50.0, -50.0, "AT RISK"), (0.0, 80.0, "CRITICAL")]

"""Each core audit job equals its SQL statement, on the small tables and on the odd rows."""

from __future__ import annotations

import pytest

from row_compare import duck_rows, same_rows, spark_rows
from warden import jobs
from warden.operators import audit_sql as q

CASES = [
    ("clean_applications", jobs.clean_applications, q.CLEAN_APPLICATIONS_SQL),
    ("dedupe_connection_log", jobs.dedupe_connection_log, q.DEDUPE_CONNECTION_LOG_SQL),
    ("current_connections", jobs.current_connections, q.CURRENT_CONNECTIONS_SQL),
    ("clean_connections", jobs.clean_connections, q.CLEAN_CONNECTIONS_SQL),
    ("connection_map", jobs.connection_map, q.CONNECTION_MAP_SQL),
    ("classify_risk", jobs.classify_risk, q.CLASSIFY_RISK_SQL),
    ("required_products", jobs.required_products, q.REQUIRED_PRODUCTS_SQL),
    ("missing_connections", jobs.missing_connections, q.MISSING_CONNECTIONS_SQL),
    ("gap_missing_high", jobs.gap_missing_high, q.GAP_MISSING_HIGH_SQL),
    ("gap_missing_medium", jobs.gap_missing_medium, q.GAP_MISSING_MEDIUM_SQL),
    ("gap_stale_review", jobs.gap_stale_review, q.GAP_STALE_REVIEW_SQL),
    ("gap_undocumented", jobs.gap_undocumented, q.GAP_UNDOCUMENTED_SQL),
    ("gap_unknown_owner", jobs.gap_unknown_owner, q.GAP_UNKNOWN_OWNER_SQL),
    ("gap_missing_review_date", jobs.gap_missing_review_date, q.GAP_MISSING_REVIEW_DATE_SQL),
    ("governance_gaps", jobs.governance_gaps, q.GOVERNANCE_GAPS_SQL),
    ("remediation_queue", jobs.remediation_queue, q.REMEDIATION_QUEUE_SQL),
    ("department_app_stats", jobs.department_app_stats, q.DEPARTMENT_APP_STATS_SQL),
    ("department_connection_stats", jobs.department_connection_stats, q.DEPARTMENT_CONNECTION_STATS_SQL),
    ("department_scorecard", jobs.department_scorecard, q.DEPARTMENT_SCORECARD_SQL),
    ("coverage_bands", jobs.coverage_bands, q.COVERAGE_BANDS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, request, folder, name, job, sql):
    base = request.getfixturevalue(folder)
    df = job(spark, base)
    got = spark_rows(df)
    want = duck_rows(sql, base)
    assert len(got) == len(want), (name, len(got), len(want))
    assert same_rows(got, want), name


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_ordered_outputs_keep_their_order(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert spark_rows(jobs.remediation_queue(spark, base)) == duck_rows(q.REMEDIATION_QUEUE_SQL, base)
    assert spark_rows(jobs.department_scorecard(spark, base)) == duck_rows(q.DEPARTMENT_SCORECARD_SQL, base)
    assert spark_rows(jobs.top_remediations(spark, base)) == duck_rows(q.TOP_REMEDIATIONS_SQL, base)

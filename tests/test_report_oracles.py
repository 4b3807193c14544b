"""Report, quality, field and history jobs equal their SQL statements."""

from __future__ import annotations

import pytest

from row_compare import duck_rows, same_rows, spark_rows
from warden import jobs
from warden.operators import reports_sql as q

CASES = [
    ("load_sources", jobs.load_sources, q.LOAD_SOURCES_SQL),
    ("parse_mixed_dates", jobs.parse_mixed_dates, q.PARSE_MIXED_DATES_SQL),
    ("orphan_connections", jobs.orphan_connections, q.ORPHAN_CONNECTIONS_SQL),
    ("duplicate_connection_pairs", jobs.duplicate_connection_pairs, q.DUPLICATE_CONNECTION_PAIRS_SQL),
    ("late_log_entries", jobs.late_log_entries, q.LATE_LOG_ENTRIES_SQL),
    ("status_transitions", jobs.status_transitions, q.STATUS_TRANSITIONS_SQL),
    ("remediation_rule_check", jobs.remediation_rule_check, q.REMEDIATION_RULE_CHECK_SQL),
    ("connection_state_as_of", jobs.connection_state_as_of, q.CONNECTION_STATE_AS_OF_SQL),
    ("app_summary", jobs.app_summary, q.APP_SUMMARY_SQL),
    ("app_status_labels", jobs.app_status_labels, q.APP_STATUS_LABELS_SQL),
    ("governance_kpis", jobs.governance_kpis, q.GOVERNANCE_KPIS_SQL),
    ("risk_distribution", jobs.risk_distribution, q.RISK_DISTRIBUTION_SQL),
    ("data_quality_counts", jobs.data_quality_counts, q.DATA_QUALITY_COUNTS_SQL),
    ("distinct_applications", jobs.distinct_applications, q.DISTINCT_APPLICATIONS_SQL),
    ("product_coverage_matrix", jobs.product_coverage_matrix, q.PRODUCT_COVERAGE_MATRIX_SQL),
    ("reviewer_workload", jobs.reviewer_workload, q.REVIEWER_WORKLOAD_SQL),
    ("stale_share_by_product", jobs.stale_share_by_product, q.STALE_SHARE_BY_PRODUCT_SQL),
    ("stale_since", jobs.stale_since, q.STALE_SINCE_SQL),
    ("review_due_calendar", jobs.review_due_calendar, q.REVIEW_DUE_CALENDAR_SQL),
    ("review_activity_by_month", jobs.review_activity_by_month, q.REVIEW_ACTIVITY_BY_MONTH_SQL),
    ("high_tier_exposure_top", jobs.high_tier_exposure_top, q.HIGH_TIER_EXPOSURE_TOP_SQL),
    ("owner_portfolio", jobs.owner_portfolio, q.OWNER_PORTFOLIO_SQL),
    ("gaps_by_department", jobs.gaps_by_department, q.GAPS_BY_DEPARTMENT_SQL),
    ("queue_by_owner", jobs.queue_by_owner, q.QUEUE_BY_OWNER_SQL),
    ("department_full_coverage", jobs.department_full_coverage, q.DEPARTMENT_FULL_COVERAGE_SQL),
    ("unsupported_environment_connections", jobs.unsupported_environment_connections,
     q.UNSUPPORTED_ENVIRONMENT_CONNECTIONS_SQL),
    ("stale_by_product_cycle", jobs.stale_by_product_cycle, q.STALE_BY_PRODUCT_CYCLE_SQL),
    ("product_requirements", jobs.product_requirements, q.PRODUCT_REQUIREMENTS_SQL),
    ("registry_required_products", jobs.registry_required_products, q.REGISTRY_REQUIRED_PRODUCTS_SQL),
    ("merge_field_updates", jobs.merge_field_updates, q.MERGE_FIELD_UPDATES_SQL),
    ("resolve_conflicts", jobs.resolve_conflicts, q.RESOLVE_CONFLICTS_SQL),
    ("apply_resolved_updates", jobs.apply_resolved_updates, q.APPLY_RESOLVED_UPDATES_SQL),
    ("field_survivorship", jobs.field_survivorship, q.FIELD_SURVIVORSHIP_SQL),
    ("fields_due_for_refresh", jobs.fields_due_for_refresh, q.FIELDS_DUE_FOR_REFRESH_SQL),
    ("validate_sources", jobs.validate_sources, q.VALIDATE_SOURCES_SQL),
    ("scorecard_history", jobs.scorecard_history, q.SCORECARD_HISTORY_SQL),
    ("gap_delta_between_runs", jobs.gap_delta_between_runs, q.GAP_DELTA_BETWEEN_RUNS_SQL),
    ("master_map_export", jobs.master_map_export, q.MASTER_MAP_EXPORT_SQL),
    ("governance_full_run", jobs.governance_full_run, q.GOVERNANCE_RUN_RECORD_SQL),
]


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, request, folder, name, job, sql):
    base = request.getfixturevalue(folder)
    got = spark_rows(job(spark, base))
    want = duck_rows(sql, base)
    assert len(got) == len(want), (name, len(got), len(want))
    assert same_rows(got, want), name

"""Runnable audit jobs: each takes a SparkSession and the folder of source tables.

Every job reads the source tables it needs from `<sf_dir>/<table>.parquet`
with declared schemas, runs at the default policy (run date 2026-03-09)
and returns a DataFrame.  Jobs that publish outputs write them under
`output_root(spark)` (see warden.session) and return what they wrote.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warden.operators import cleaning, gaps, mapping, remediation, scorecard
from warden.plans import versioned
from warden.plans.audit import Audit
from warden.policy import Policy
from warden.session import materialize, table_folder
from warden.sources.tables import Sources


def _policy(as_of: datetime.date | None) -> Policy:
    return Policy(as_of=as_of) if as_of else Policy()


def _audit(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> Audit:
    return Audit(Sources(spark, sf_dir), _policy(as_of))


def _shared_audit(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> Audit:
    """An audit whose map is written once, for jobs that read the map more than once."""
    return Audit(Sources(spark, sf_dir), _policy(as_of), materialize_map=True)


# ---------------------------------------------------------------- cleaning and state

def clean_applications(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    return _audit(spark, sf_dir, as_of).apps


def dedupe_connection_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cleaning.dedupe_log(Sources(spark, sf_dir).connection_log)


def current_connections(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    """Current state of every link, written as a table keyed by connection_id and read back."""
    return versioned.replace(_audit(spark, sf_dir, as_of).current, table_folder(spark, sf_dir, "current_connections"))


def clean_connections(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    return _audit(spark, sf_dir, as_of).connections


def connection_map(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    return _audit(spark, sf_dir, as_of).map


def classify_risk(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    return mapping.classify_risk(_audit(spark, sf_dir, as_of).map)


# ---------------------------------------------------------------- findings

def required_products(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    return _audit(spark, sf_dir, as_of).required.drop("app_name")


def missing_connections(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    return _audit(spark, sf_dir, as_of).missing.drop("app_name")


def _missing_tier(spark: SparkSession, sf_dir: str, tier: str, as_of: datetime.date | None = None) -> DataFrame:
    a = _audit(spark, sf_dir, as_of)
    rows = gaps.missing_gap_rows(a.missing.filter(F.col("tier") == tier))
    return gaps.public(rows)


def gap_missing_high(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _missing_tier(spark, sf_dir, "HIGH")


def gap_missing_medium(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _missing_tier(spark, sf_dir, "MEDIUM")


def gap_stale_review(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    a = _audit(spark, sf_dir, as_of)
    return gaps.public(gaps.stale_gap_rows(a.map, a.policy))


def gap_undocumented(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    return gaps.public(gaps.undocumented_gap_rows(_audit(spark, sf_dir, as_of).map))


def gap_unknown_owner(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    a = _audit(spark, sf_dir, as_of)
    return gaps.public(gaps.unknown_owner_gap_rows(a.map, a.profile))


def gap_missing_review_date(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    return gaps.public(gaps.missing_review_date_gap_rows(_audit(spark, sf_dir, as_of).map))


def governance_gaps(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    """All findings, written as the gaps table and read back."""
    return versioned.replace(_shared_audit(spark, sf_dir, as_of).gaps, table_folder(spark, sf_dir, "gaps"))


def remediation_queue(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    """The remediation queue in its order, also written as the queue table."""
    items = materialize(_shared_audit(spark, sf_dir, as_of).queue_ordered, "queue")
    versioned.replace(remediation.ordered_queue(items), table_folder(spark, sf_dir, "queue"))
    return remediation.ordered_queue(items)


def top_remediations(spark: SparkSession, sf_dir: str, k: int = 20, as_of: datetime.date | None = None) -> DataFrame:
    return remediation.top_items(_shared_audit(spark, sf_dir, as_of).queue_ordered, k)


def critical_ticket_feed(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    return remediation.critical_tickets(_shared_audit(spark, sf_dir, as_of).queue_ordered)


# ---------------------------------------------------------------- scorecards

def department_app_stats(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    return scorecard.department_app_stats(_audit(spark, sf_dir, as_of).apps)


def department_connection_stats(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    return scorecard.department_connection_stats(_audit(spark, sf_dir, as_of).map)


def department_scorecard(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    """The scorecard in its published order, also written as the scorecard table."""
    rows = scorecard.ordered_scorecard(_audit(spark, sf_dir, as_of).scorecard)
    return scorecard.ordered_scorecard(versioned.replace(rows, table_folder(spark, sf_dir, "scorecard")))


def coverage_bands(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    return scorecard.coverage_bands(_audit(spark, sf_dir, as_of).scorecard)


# ---------------------------------------------------------------- sources and quality

def load_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row count of each source, read with its declared schema (a schema mismatch fails)."""
    s = Sources(spark, sf_dir)
    counts = [getattr(s, name).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("source"), "row_count") for name in ("app_inventory", "iam_products", "connection_log")]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def parse_mixed_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    from warden.functions.dates import parse_mixed_date

    s = Sources(spark, sf_dir)
    parts = []
    for table, column, day_first in (("app_inventory", "last_updated", False), ("connection_log", "last_reviewed", True)):
        raw = getattr(s, table).select(F.col(column).alias("raw")).filter(F.col("raw").isNotNull()).distinct()
        parsed, fmt = parse_mixed_date(F.col("raw"), day_first)
        parts.append(raw.select(F.lit(column).alias("column"), "raw", parsed.alias("parsed"), fmt.alias("format")))
    return parts[0].unionByName(parts[1])


def validate_sources(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    """Quarantine report; also written to `<output_root>/quarantine`."""

    from warden.operators import quality

    a = _audit(spark, sf_dir, as_of)
    s = a.sources
    report = quality.validate_sources(s.app_inventory, s.connection_log, s.iam_products, a.policy, a.hot_apps)
    return versioned.replace(report, table_folder(spark, sf_dir, "quarantine"), ("issue",)).select(
        "source", "record_id", "log_seq", "issue", "rows")


def orphan_connections(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    from warden.operators import quality

    a = _audit(spark, sf_dir, as_of)
    return quality.orphan_connections(a.current, a.sources.app_inventory, a.sources.iam_products, a.hot_apps)


def duplicate_connection_pairs(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    from warden.operators import quality

    return quality.duplicate_connection_pairs(_audit(spark, sf_dir, as_of).current)


def late_log_entries(spark: SparkSession, sf_dir: str, lateness_hours: int = 24) -> DataFrame:
    from warden.operators import quality

    return quality.late_log_entries(Sources(spark, sf_dir).connection_log, lateness_hours)


def status_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    from warden.operators import quality

    return quality.status_transitions(Sources(spark, sf_dir).connection_log)


def remediation_rule_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    from warden.operators import quality

    return quality.remediation_rule_check(Sources(spark, sf_dir).remediation_rules)


def connection_state_as_of(spark: SparkSession, sf_dir: str, at=None, by_arrival: bool = False) -> DataFrame:
    """State at instant `at` (default: the end of the run date, by record time)."""
    from warden.operators.history import end_of_day

    at = at or end_of_day(Policy().as_of)
    return cleaning.connection_state_as_of(Sources(spark, sf_dir).connection_log, at, by_arrival)


# ---------------------------------------------------------------- report tables

def app_summary(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    from warden.operators import reports

    return reports.app_summary(_audit(spark, sf_dir, as_of).map)


def app_status_labels(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    from warden.operators import reports

    return reports.app_status_labels(reports.app_summary(_audit(spark, sf_dir, as_of).map))


def governance_kpis(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    from warden.operators import reports

    a = _shared_audit(spark, sf_dir, as_of)
    return reports.governance_kpis(a.apps, a.map, a.gaps, a.queue_ordered, a.scorecard)


def risk_distribution(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    from warden.operators import reports

    return reports.risk_distribution(_audit(spark, sf_dir, as_of).map)


def data_quality_counts(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    from warden.operators import reports

    a = _audit(spark, sf_dir, as_of)
    return reports.data_quality_counts(a.apps, a.connections)


def distinct_applications(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    from warden.operators import reports

    a = _audit(spark, sf_dir, as_of)
    return reports.distinct_applications(a.sources.app_inventory, a.current)


# Registry products reported as columns of the coverage matrix.
COVERAGE_MATRIX_PRODUCTS = ("IAM001", "IAM002", "IAM003", "IAM004", "IAM005", "IAM006", "IAM007", "IAM008",
                            "IAM009")


def product_coverage_matrix(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    from warden.operators import reports

    return reports.product_coverage_matrix(_audit(spark, sf_dir, as_of).map, COVERAGE_MATRIX_PRODUCTS)


def reviewer_workload(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    from warden.operators import reports

    return reports.reviewer_workload(_audit(spark, sf_dir, as_of).connections)


def stale_share_by_product(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    from warden.operators import reports

    return reports.stale_share_by_product(_audit(spark, sf_dir, as_of).connections)


def stale_since(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    from warden.operators import reports

    a = _audit(spark, sf_dir, as_of)
    return reports.stale_since(a.map, a.policy)


def review_due_calendar(spark: SparkSession, sf_dir: str, horizon_days: int = 91,
                        as_of: datetime.date | None = None) -> DataFrame:
    from warden.operators import reports

    a = _audit(spark, sf_dir, as_of)
    return reports.review_due_calendar(a.map, a.policy, horizon_days)


def review_activity_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    from warden.operators import reports

    return reports.review_activity_by_month(cleaning.dedupe_log(Sources(spark, sf_dir).connection_log))


def high_tier_exposure_top(spark: SparkSession, sf_dir: str, k: int = 50, as_of: datetime.date | None = None) -> DataFrame:
    from warden.operators import reports

    a = _shared_audit(spark, sf_dir, as_of)
    return reports.high_tier_exposure_top(a.profile, a.queue_ordered, k)


def owner_portfolio(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    from warden.operators import reports

    a = _shared_audit(spark, sf_dir, as_of)
    return reports.owner_portfolio(a.apps, a.profile, a.queue_ordered)


def gaps_by_department(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    """Findings per department; also written as one folder per department."""

    from warden.operators import reports

    a = _shared_audit(spark, sf_dir, as_of)
    split = reports.gaps_by_department(a.gaps, a.profile, a.hot_apps)
    return versioned.replace(split, table_folder(spark, sf_dir, "gaps_by_department"), ("department",))


def queue_by_owner(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    """Queue items addressed to people; also written as one folder per responsible role."""

    from warden.operators import reports

    a = _shared_audit(spark, sf_dir, as_of)
    split = reports.queue_by_owner(a.queue_ordered, a.profile, a.hot_apps)
    return versioned.replace(split, table_folder(spark, sf_dir, "queue_by_owner"), ("responsible_owner",))


def department_full_coverage(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    from warden.operators import reports

    a = _shared_audit(spark, sf_dir, as_of)
    return reports.department_full_coverage(a.apps, a.gaps)


def unsupported_environment_connections(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    from warden.operators import reports

    a = _audit(spark, sf_dir, as_of)
    return reports.unsupported_environment_connections(a.map, a.sources.iam_products)


def stale_by_product_cycle(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    from warden.operators import reports

    a = _audit(spark, sf_dir, as_of)
    return reports.stale_by_product_cycle(a.connections, a.sources.iam_products, a.policy)


def product_requirements(spark: SparkSession, sf_dir: str) -> DataFrame:
    from warden.operators import reports

    return reports.product_requirements(Sources(spark, sf_dir).iam_products)


def registry_required_products(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    from warden.operators import reports

    a = _audit(spark, sf_dir, as_of)
    return reports.registry_required_products(a.apps, a.sources.iam_products, gaps.connected_pairs(a.current))


def remediation_schedule(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None, per_day: int = 10) -> DataFrame:
    """When each queue item can be done if every assignee finishes `per_day` items a day."""
    from warden.operators import reports, schedule

    a = _shared_audit(spark, sf_dir, as_of)
    return schedule.remediation_schedule(reports.addressed_queue(a.queue_ordered, a.profile, a.hot_apps), a.policy, per_day)


def coverage_rollup(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    from warden.operators import coverage

    a = _audit(spark, sf_dir, as_of)
    return coverage.coverage_rollup(a.apps, a.required, a.missing)


def unknown_app_matches(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    """Inventory entries that links with an unknown application id may belong to."""
    from warden.operators import matching

    a = _audit(spark, sf_dir, as_of)
    return matching.unknown_app_matches(materialize(a.current, "current-connections"), a.sources.app_inventory, a.missing)


# ---------------------------------------------------------------- reviews over time

def review_survival(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    from warden.operators import reviews

    return reviews.review_survival(Sources(spark, sf_dir).connection_log, _policy(as_of))


def reviewer_bursts(spark: SparkSession, sf_dir: str, gap_minutes: int = 60, min_links: int = 5) -> DataFrame:
    from warden.operators import reviews

    return reviews.reviewer_bursts(Sources(spark, sf_dir).connection_log, gap_minutes, min_links)


def status_patterns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links whose access was withdrawn and later restored."""
    from warden.operators import reviews

    return reviews.restored_access(Sources(spark, sf_dir).connection_log)


def review_circles(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    """Applications reviewed only by people who review each other's applications."""
    from warden.operators import circles

    return circles.review_circles(Sources(spark, sf_dir).connection_log, field_survivorship(spark, sf_dir, as_of))


# ---------------------------------------------------------------- governed fields

def merge_field_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the proposals into the stored latest-value table and return it."""

    from warden.operators import fields

    table = table_folder(spark, sf_dir, "field_latest_values")
    incoming = fields.latest_values(Sources(spark, sf_dir).field_updates)
    stored = versioned.read_latest(spark, table)
    merged = incoming if stored is None else fields.latest_per_field(
        stored.select(*fields.LATEST_VALUE_COLUMNS).unionByName(incoming.select(*fields.LATEST_VALUE_COLUMNS)))
    versioned.publish(merged.select(*fields.LATEST_VALUE_COLUMNS), table)
    return versioned.read_latest(spark, table)


def _conflicts(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> tuple[Audit, DataFrame]:
    from warden.operators import fields

    a = _audit(spark, sf_dir, as_of)
    s = a.sources
    latest = fields.latest_values(s.field_updates)
    return a, fields.resolve_conflicts(latest, a.apps, s.field_rules, s.conflict_procedures)


def resolve_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conflict log of proposed application changes; also published as a table version."""


    _, conflicts = _conflicts(spark, sf_dir)
    table = table_folder(spark, sf_dir, "conflict_log")
    versioned.publish(conflicts, table)
    return versioned.read_latest(spark, table)


def apply_resolved_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Next inventory version with accepted changes applied, published beside its conflict log."""

    from warden.operators import fields

    a, conflicts = _conflicts(spark, sf_dir)
    conflicts = materialize(conflicts, "conflicts")
    versioned.publish(conflicts, table_folder(spark, sf_dir, "conflict_log"))
    table = table_folder(spark, sf_dir, "inventory_versions")
    versioned.publish(fields.apply_resolutions(a.apps, conflicts), table)
    return versioned.read_latest(spark, table)


def field_survivorship(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    from warden.operators import fields

    a = _audit(spark, sf_dir, as_of)
    return fields.owner_survivorship(a.apps, a.connections, a.sources.field_rules)


def application_master(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    """One master record per application."""
    from warden.operators import fields

    return fields.application_master(Sources(spark, sf_dir).app_inventory, field_survivorship(spark, sf_dir, as_of))


def apply_connection_updates(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    """Current connections with the accepted changes, cleaned.

    Each overwrite is logged in the table connection_overwrites; proposals that a
    person must decide are listed in connection_reviews.
    """
    from warden.operators import fields

    a = _audit(spark, sf_dir, as_of)
    current = materialize(a.current, "current-connections")
    latest = fields.latest_values(a.sources.field_updates)
    decided = materialize(fields.decide_connection_updates(current, latest, a.sources.field_rules), "connection-updates")
    accepted = decided.filter(F.col("decision") == "OVERWRITE").drop("decision")
    versioned.replace(accepted, table_folder(spark, sf_dir, "connection_overwrites"))
    versioned.replace(decided.filter(F.col("decision") == "REVIEW").drop("decision"), table_folder(spark, sf_dir, "connection_reviews"))
    return cleaning.clean_connections(fields.overwrite_connections(current, accepted), a.policy)


def approval_impact(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    """Findings that would close or appear if every proposed change were approved; nothing is changed."""
    from warden.operators import fields, history

    before = _shared_audit(spark, sf_dir, as_of)
    latest = materialize(fields.latest_values(before.sources.field_updates), "field-latest-values")
    of_apps = latest.filter(F.col("entity_type") == "application").withColumnRenamed("entity_id", "app_id")
    of_links = latest.filter(F.col("entity_type") == "connection").withColumnRenamed("entity_id", "connection_id")
    after = Audit(before.sources, before.policy, current=fields.overwrite_connections(before.current, of_links),
                  inventory=fields.overwrite_applications(before.sources.app_inventory, of_apps), materialize_map=True)
    return history.gap_delta(before.gap_rows, after.gap_rows)


def fields_due_for_refresh(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    from warden.operators import fields

    a = _audit(spark, sf_dir, as_of)
    return fields.fields_due_for_refresh(a.profile, a.sources.field_rules, a.policy)


# ---------------------------------------------------------------- over time

def scorecard_history(spark: SparkSession, sf_dir: str, from_month=None, to_month=None,
                      as_of: datetime.date | None = None) -> DataFrame:
    """Month-end scorecards; by default the twelve months ending with the run date's month."""
    from warden.operators import history

    a = _audit(spark, sf_dir, as_of)
    to_month = to_month or a.policy.as_of.replace(day=1)
    from_month = from_month or (to_month.replace(year=to_month.year - 1) + datetime.timedelta(days=31)).replace(day=1)
    return history.scorecard_history(a.sources.connection_log, a.apps, a.sources.iam_products, a.policy,
                                     from_month, to_month, a.hot_apps)


def department_trend(spark: SparkSession, sf_dir: str, from_month: datetime.date = datetime.date(2023, 1, 1),
                     to_month: datetime.date = datetime.date(2026, 2, 1)) -> DataFrame:
    """How coverage and rating of each department changed from one month end to the next."""
    from warden.operators import history

    return history.department_trend(scorecard_history(spark, sf_dir, from_month, to_month))


def _audit_at(spark: SparkSession, sf_dir: str, day: datetime.date, materialize_map: bool = False) -> Audit:
    """An audit of the links as they stood at the end of a past day."""
    from warden.operators import history

    s = Sources(spark, sf_dir)
    log = cleaning.without_notes(s.connection_log) if materialize_map else s.connection_log
    state = cleaning.connection_state_as_of(log, history.end_of_day(day))
    return Audit(s, Policy().with_as_of(day), current=state, materialize_map=materialize_map)


def _gaps_at(spark: SparkSession, sf_dir: str, day: datetime.date) -> DataFrame:
    """The findings at the end of a past day, repeats included."""
    return _audit_at(spark, sf_dir, day, materialize_map=True).gap_rows


def gap_delta_between_runs(spark: SparkSession, sf_dir: str, old_as_of=None, new_as_of=None) -> DataFrame:
    """Findings opened and closed between two run dates (default: one quarter before the run date)."""
    from warden.operators import history

    old_as_of = old_as_of or datetime.date(2025, 12, 9)
    new_as_of = new_as_of or Policy().as_of
    return history.gap_delta(_gaps_at(spark, sf_dir, old_as_of), _gaps_at(spark, sf_dir, new_as_of))


def open_findings_age(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None,
                      first_run: datetime.date = datetime.date(2023, 1, 2)) -> DataFrame:
    """Since which weekly audit each finding of the run date has been open."""
    from warden.operators import episodes

    a = _audit(spark, sf_dir, as_of)
    return episodes.open_findings_age(a.sources.connection_log, a.apps, a.policy, first_run)


def findings_register(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None,
                      first_run: datetime.date = datetime.date(2023, 1, 2)) -> DataFrame:
    """When each finding of the weekly audits opened, was due and closed, written as the register table."""
    from warden.operators import episodes

    a = _audit(spark, sf_dir, as_of)
    register = episodes.findings_register(a.sources.connection_log, a.apps, a.sources.remediation_rules, a.policy,
                                          first_run, a.hot_apps)
    return versioned.replace(register, table_folder(spark, sf_dir, "findings_register"))


def connection_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every past state of every link with its period of validity, written as the history table."""
    from warden.operators import history

    versions = history.connection_history(Sources(spark, sf_dir).connection_log)
    return versioned.replace(versions, table_folder(spark, sf_dir, "connection_history"))


def map_change_feed(spark: SparkSession, sf_dir: str, old_as_of: datetime.date = datetime.date(2026, 3, 2),
                    new_as_of: datetime.date = datetime.date(2026, 3, 9)) -> DataFrame:
    """Map rows that connected systems must add or remove since an earlier run, written as a feed.

    The review age changes daily and is left out.
    """
    from warden.operators import history

    old, new = (mapping.master_map(_audit_at(spark, sf_dir, day).map).drop("days_since_review") for day in (old_as_of, new_as_of))
    return versioned.replace(history.row_changes(old, new), table_folder(spark, sf_dir, "map_changes"))


# ---------------------------------------------------------------- approximate

def approx_distinct_apps_by_product(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    from warden.operators import approx

    return approx.approx_distinct_apps_by_product(_audit(spark, sf_dir, as_of).current)


def approx_review_age_percentiles(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    from warden.operators import approx

    return approx.approx_review_age_percentiles(_audit(spark, sf_dir, as_of).map)


def approx_heavy_apps(spark: SparkSession, sf_dir: str) -> DataFrame:
    from warden.operators import approx

    return approx.approx_heavy_apps(Sources(spark, sf_dir).connection_log)


# ---------------------------------------------------------------- publishing runs

def master_map_export(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:

    from warden.plans import run

    return run.export_master_map(_audit(spark, sf_dir, as_of).map, table_folder(spark, sf_dir, "master_map"))


def governance_full_run(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:

    from warden.plans import run

    return run.full_run(Sources(spark, sf_dir), table_folder(spark, sf_dir, "audit"), _policy(as_of))


def run_audit_log(spark: SparkSession, sf_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    """Complete one run (appending its record) and return the whole run log."""

    from warden.plans import run

    out = table_folder(spark, sf_dir, "audit")
    run.full_run(Sources(spark, sf_dir), out, _policy(as_of))
    return run.read_run_log(spark, os.path.join(out, "run_log"))


def incremental_map_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the whole log into the stored current state, one arrival month per batch."""

    from warden.plans import incremental

    state_dir = table_folder(spark, sf_dir, "connection_state")
    return incremental.refresh_from_log(spark, Sources(spark, sf_dir).connection_log, state_dir)

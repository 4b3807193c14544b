"""The register of findings against repeated audits."""

from __future__ import annotations

import datetime

from row_compare import same_rows, spark_rows
from pyspark.sql import functions as F

from warden import jobs
from warden.operators import cleaning, history, remediation
from warden.plans.audit import Audit
from warden.policy import Policy
from warden.sources.tables import Sources

WEEK = datetime.timedelta(weeks=1)
SEVERITY = ["HIGH", "MEDIUM", "LOW"]


def _findings(spark, folder: str, day: datetime.date) -> dict[tuple, str]:
    """Each finding of an audit at `day`, with the most severe risk among its rows before repeats are dropped."""
    from warden.operators import gaps

    sources = Sources(spark, folder)
    a = Audit(sources, Policy(as_of=day), current=cleaning.connection_state_as_of(sources.connection_log, history.end_of_day(day)))
    rows = gaps.missing_gap_rows(a.missing).unionByName(gaps.row_gap_rows(a.map, a.policy)).unionByName(
        gaps.unknown_owner_gap_rows(a.map, a.profile))
    found: dict[tuple, str] = {}
    for r in rows.select("gap_type", "app_id", "detail", "risk_range").distinct().collect():
        key = (r.gap_type, r.app_id, None if r.gap_type == "STALE_REVIEW" else r.detail)
        found[key] = min(found.get(key, "LOW"), r.risk_range, key=SEVERITY.index)
    return found


def test_register_equals_repeated_audits(spark, odd_dir):
    as_of, weeks = Policy().as_of, 9
    rules = {(r.gap_type, r.risk_range): r for r in remediation.unique_rules(Sources(spark, odd_dir).remediation_rules).collect()}
    running: dict[tuple, list] = {}
    want = []

    def row(key: tuple, episode: list, closed: datetime.date | None) -> tuple:
        opened, last, risk = episode
        rule = rules[key[0], risk]
        due = opened + datetime.timedelta(days=rule.deadline_days)
        return (*key, opened, closed, risk, rule.priority, rule.owner, due, last > due)

    for day in (as_of - WEEK * w for w in range(weeks, -1, -1)):
        found = _findings(spark, odd_dir, day)
        for key in set(running) - set(found):
            want.append(row(key, running.pop(key), day))
        for key, risk in found.items():
            running.setdefault(key, [day, day, risk])[1] = day
    want += [row(key, episode, None) for key, episode in running.items()]

    got = jobs.findings_register(spark, odd_dir, first_run=as_of - WEEK * weeks)
    assert same_rows(spark_rows(got), want)
    assert {r[4] is None for r in want} == {True, False} == {r[9] for r in want}


def test_open_episodes_are_the_open_findings(spark, sf0001):
    as_of = datetime.date(2025, 11, 5)
    register = jobs.findings_register(spark, sf0001, as_of=as_of)
    still_open = register.filter(F.col("closed").isNull()).select("gap_type", "app_id", "detail", "opened")
    ages = jobs.open_findings_age(spark, sf0001, as_of=as_of).select("gap_type", "app_id", "detail", "open_since")
    assert same_rows(spark_rows(still_open), spark_rows(ages))
    key = ["gap_type", "app_id", "detail", "opened"]
    assert register.groupBy(*key).count().filter("count > 1").count() == 0
    assert register.filter("closed <= opened").count() == 0

"""Governance rules as column expressions.

Each rule is a `when` chain evaluated inside whole-stage code generation; no
Python runs per row.  Null inputs never satisfy a condition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from warden.functions.text import norm_upper, strip
from warden.policy import PRIORITY_ORDER, Policy


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def risk_range(
    sensitivity: Column, business_critical: Column, environment: Column, is_stale: Column, status: Column
) -> Column:
    """HIGH, MEDIUM or LOW risk of a connection; the first matching rule wins.

    HIGH: sensitivity HIGH, business_critical stripped is exactly `Yes` and
    environment stripped is exactly `Production`.  MEDIUM: sensitivity
    MEDIUM, or stale, or the stripped upper-cased status is PENDING,
    UNDOCUMENTED or empty.  LOW otherwise.
    """
    high = (sensitivity == "HIGH") & (strip(business_critical) == "Yes") & (strip(environment) == "Production")
    medium = (sensitivity == "MEDIUM") | is_stale | norm_upper(status).isin("PENDING", "UNDOCUMENTED", "")
    return F.when(_true(high), F.lit("HIGH")).when(_true(medium), F.lit("MEDIUM")).otherwise(F.lit("LOW"))


def is_high_tier(sensitivity: Column, business_critical: Column, environment: Column) -> Column:
    """Application that needs every HIGH-tier product; values compared exactly, unstripped."""
    return _true((sensitivity == "HIGH") & (business_critical == "Yes") & (environment == "Production"))


def is_medium_tier(sensitivity: Column) -> Column:
    """Application that needs the MEDIUM-tier products, in any environment."""
    return _true(sensitivity == "MEDIUM")


def coverage_pct(active: Column, total: Column) -> Column:
    """Share of recorded connections that are active, in percent to one decimal.

    Rounds half to even; 0.0 for a department without connections.
    """
    raw = active.cast("double") / total.cast("double") * F.lit(100.0) * F.lit(10.0)
    return F.when(total == 0, F.lit(0.0)).otherwise(F.rint(raw) / F.lit(10.0))


def department_rating(high_apps: Column, coverage: Column, stale: Column, policy: Policy) -> Column:
    """CRITICAL, AT RISK, COMPLIANT or MONITOR; the first matching rule wins."""
    return (
        F.when((high_apps > 0) & (coverage < policy.critical_coverage_below), F.lit("CRITICAL"))
        .when((coverage < policy.at_risk_coverage_below) | (stale > policy.at_risk_stale_above), F.lit("AT RISK"))
        .when((coverage >= policy.compliant_coverage_from) & (stale == 0), F.lit("COMPLIANT"))
        .otherwise(F.lit("MONITOR"))
    )


def priority_rank(priority: Column) -> Column:
    """0 for CRITICAL up to 3 for LOW; any other priority ranks 4."""
    chain = None
    for rank, name in enumerate(PRIORITY_ORDER):
        chain = (F.when if chain is None else chain.when)(priority == name, F.lit(rank))
    return chain.otherwise(F.lit(len(PRIORITY_ORDER)))


def coverage_band(coverage: Column) -> Column:
    """Display band of a coverage percentage."""
    return F.when(coverage >= 95, F.lit("GREEN")).when(coverage >= 80, F.lit("ORANGE")).otherwise(F.lit("RED"))


def sensitivity_band(sensitivity: Column) -> Column:
    """HIGH or MEDIUM by the upper-cased value; anything else is LOW."""
    up = F.upper(sensitivity)
    return F.when(up == "HIGH", F.lit("HIGH")).when(up == "MEDIUM", F.lit("MEDIUM")).otherwise(F.lit("LOW"))

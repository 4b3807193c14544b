"""Policy parameters of an audit run.

One immutable object carries every threshold and fixed list that the audit
applies, so that a run is fully described by its tables plus this object.
The defaults are the governance rules the audit was designed around.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

DEFAULT_AS_OF = datetime.date(2026, 3, 9)

# Products every application of a tier must be connected to.
HIGH_TIER_PRODUCTS = ("IAM001", "IAM002", "IAM003", "IAM004", "IAM005")
MEDIUM_TIER_PRODUCTS = ("IAM001", "IAM003", "IAM004")

# Remediation used when no rule matches a finding.
DEFAULT_RULE_PRIORITY = "MEDIUM"
DEFAULT_RULE_DEADLINE_DAYS = 30
DEFAULT_RULE_OWNER = "application_owner"
DEFAULT_RULE_ACTION = "Review and remediate within 30 days."

# Priority order of remediation items; any other priority ranks after these.
PRIORITY_ORDER = ("CRITICAL", "HIGH", "MEDIUM", "LOW")


@dataclass(frozen=True)
class Policy:
    """Parameters of one audit run.

    as_of is the run date every age and deadline is measured from; the library
    never reads the wall clock for it.
    """

    as_of: datetime.date = DEFAULT_AS_OF
    stale_after_days: int = 180
    high_tier_products: tuple[str, ...] = HIGH_TIER_PRODUCTS
    medium_tier_products: tuple[str, ...] = MEDIUM_TIER_PRODUCTS
    critical_coverage_below: float = 80.0
    at_risk_coverage_below: float = 90.0
    at_risk_stale_above: int = 3
    compliant_coverage_from: float = 95.0
    default_priority: str = DEFAULT_RULE_PRIORITY
    default_deadline_days: int = DEFAULT_RULE_DEADLINE_DAYS
    default_owner: str = DEFAULT_RULE_OWNER
    default_action: str = DEFAULT_RULE_ACTION

    def with_as_of(self, as_of: datetime.date) -> "Policy":
        return Policy(**{**self.__dict__, "as_of": as_of})

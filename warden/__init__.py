"""Access-control governance audit on Spark.

The library cleans an application inventory, a registry of identity and access
(IAM) products and the log of links between them; builds the connection map;
rates the risk of every link; finds missing controls, overdue reviews,
undocumented links and ownerless applications; and publishes scorecards,
report tables, a remediation queue and an audit trail.  Every step is a
DataFrame transformation built from Spark's own expressions.
"""

from warden.policy import Policy

__all__ = ["Policy"]

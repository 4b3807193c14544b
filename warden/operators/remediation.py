"""The remediation queue: each finding with priority, responsible role, action and deadline."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from warden.functions.rules import priority_rank
from warden.policy import Policy

QUEUE_COLUMNS = (
    "priority", "gap_type", "risk_range", "app_id", "app_name", "detail", "recommended_action",
    "responsible_owner", "deadline", "deadline_days",
)
QUEUE_ORDER = ("_rank", "deadline_days", "_block", "_k1", "_k2")


def unique_rules(rules: DataFrame) -> DataFrame:
    """One rule per (gap_type, risk_range); repeated rows of the policy table are copies."""
    return rules.dropDuplicates(["gap_type", "risk_range"])


def with_rule(findings: DataFrame, rules: DataFrame, policy: Policy) -> DataFrame:
    """Findings with priority, responsible_owner, rule_action and deadline_days of their remediation rule.

    The rules table is a small fixed policy table; the planner broadcasts it
    by its measured size.  A finding without a rule gets the policy default.
    """
    r = unique_rules(rules).select(
        "gap_type", "risk_range", F.col("deadline_days").alias("_days"), F.col("priority").alias("_priority"),
        F.col("owner").alias("_owner"), F.col("action").alias("_action"))
    return findings.join(r, ["gap_type", "risk_range"], "left").select(
        *findings.columns,
        F.coalesce(F.col("_priority"), F.lit(policy.default_priority)).alias("priority"),
        F.coalesce(F.col("_owner"), F.lit(policy.default_owner)).alias("responsible_owner"),
        F.coalesce(F.col("_action"), F.lit(policy.default_action)).alias("rule_action"),
        F.coalesce(F.col("_days"), F.lit(policy.default_deadline_days)).alias("deadline_days"))


def queue_with_order(gaps: DataFrame, rules: DataFrame, policy: Policy) -> DataFrame:
    """Findings joined to their remediation rule by gap_type and upper-cased risk_range.

    Keeps the order columns for sorting.
    """
    q = with_rule(gaps.drop("recommended_action").withColumn("risk_range", F.upper("risk_range")), rules, policy)
    return q.select(
        "priority", "gap_type", "risk_range", "app_id", "app_name", "detail", F.col("rule_action").alias("recommended_action"),
        "responsible_owner", F.date_add(F.lit(policy.as_of), F.col("deadline_days")).alias("deadline"), "deadline_days",
        priority_rank(F.col("priority")).alias("_rank"), "_block", "_k1", "_k2",
    )


def ordered_queue(queue: DataFrame) -> DataFrame:
    """The queue in its total order: priority rank, deadline_days, block, source key."""
    return queue.orderBy(*QUEUE_ORDER).select(*QUEUE_COLUMNS)


def top_items(queue: DataFrame, k: int) -> DataFrame:
    """The first k queue items in queue order, numbered from 1.

    Planned as a per-partition top-k followed by a merge of at most k rows
    per partition; the numbering window runs over those k rows only.
    """
    top = queue.orderBy(*QUEUE_ORDER).limit(k)
    position = F.row_number().over(Window.orderBy(*QUEUE_ORDER)).cast("int")
    return top.select(position.alias("position"), *QUEUE_COLUMNS)


def ticket_id(gap_type: str = "gap_type", app_id: str = "app_id", detail: str = "detail"):
    """Stable ticket id of a finding: a hash of its identifying fields only."""
    payload = F.to_json(F.struct(F.col(gap_type).alias("t"), F.col(app_id).alias("a"), F.col(detail).alias("d")))
    return F.concat(F.lit("GOV-"), F.sha2(payload, 256))


def critical_tickets(queue: DataFrame) -> DataFrame:
    """CRITICAL queue items as tickets with ids that stay equal across runs."""
    return queue.filter(F.col("priority") == "CRITICAL").select(
        ticket_id().alias("ticket_id"), F.col("responsible_owner").alias("assignee_role"), "app_id",
        "gap_type", "detail", F.col("recommended_action").alias("action"), F.col("deadline").alias("due"))

"""When each remediation item can be done, at a given daily capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from warden.functions.text import strip
from warden.operators.remediation import QUEUE_ORDER
from warden.policy import Policy
from warden.session import materialize

PARTITION_BITS = 33  # monotonically_increasing_id keeps the partition above these bits


def number_within(rows: DataFrame, groups: list[str], order: list[str], name: str) -> DataFrame:
    """Add `name`, numbering the rows of each group from 1 in the given total order.

    A window would bring a whole group into one task. Here the rows are sorted
    across all tasks, so a large group spans several; each task's share of a group
    is counted, and the counts of the tasks before it are added to the row's place.
    Group columns must not be null.
    """
    placed = rows.repartitionByRange(*groups, *order).sortWithinPartitions(*groups, *order)
    placed = materialize(placed.withColumn("_at", F.monotonically_increasing_id()), "rows-in-order")
    placed = placed.withColumn("_part", F.shiftright("_at", PARTITION_BITS))
    shares = placed.groupBy(*groups, "_part").agg(F.min("_at").alias("_from"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_rows").over(earlier), F.lit(0))
    shares = shares.select(*groups, "_part", (before + 1 - F.col("_from")).alias("_shift"))
    return placed.join(shares, [*groups, "_part"]).select(*rows.columns, (F.col("_at") + F.col("_shift")).alias(name))


def remediation_schedule(addressed: DataFrame, policy: Policy, per_day: int) -> DataFrame:
    """Each queue item with its place in its assignee's worklist and the day on which it can be done.

    `addressed` is the queue with the app_owner and department of every item. Application
    owners and department heads are persons of their own; any other responsible
    role works off one common list. Every assignee finishes `per_day` items a day,
    weekends included, from the day after the run date on.
    """
    role = F.col("responsible_owner")
    assignee = (
        F.when(role == "application_owner", F.lower(strip(F.col("app_owner"))))
        .when(role == "department_head", F.col("department")).otherwise(role))
    shown = ("responsible_owner", "gap_type", "app_id", "detail", "priority", "deadline")
    items = addressed.select(*shown, *QUEUE_ORDER, assignee.alias("assignee"))
    numbered = number_within(materialize(items, "worklists"), ["responsible_owner", "assignee"], list(QUEUE_ORDER), "position")
    planned = F.date_add(F.lit(policy.as_of), F.ceil(F.col("position") / per_day).cast("int"))
    return numbered.select("responsible_owner", "assignee", "position", "gap_type", "app_id", "detail", "priority", "deadline",
                           planned.alias("planned"), (planned > F.col("deadline")).alias("late"))

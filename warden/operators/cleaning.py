"""Standardising the inventory and reducing the connection log to current state."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warden.functions.dates import parse_iso_date
from warden.functions.text import null_if_token, strip
from warden.policy import Policy

APP_TEXT_COLUMNS = (
    "app_id", "app_name", "owner", "department", "sub_department", "environment",
    "data_sensitivity", "business_critical", "region", "last_updated",
)
LOG_COLUMNS = (
    "connection_id", "app_id", "iam_product_id", "connection_status", "last_reviewed",
    "reviewed_by", "notes", "log_seq", "recorded_at", "loaded_at",
)
CLEAN_CONNECTION_COLUMNS = (
    "connection_id", "app_id", "iam_product_id", "connection_status", "last_reviewed",
    "reviewed_by", "notes", "days_since_review", "is_stale",
)


APPLICATION_DEFAULTS = {"owner": "UNKNOWN", "department": "UNKNOWN", "business_critical": "No"}


def standardise_applications(apps: DataFrame) -> DataFrame:
    """Inventory rows with null tokens nulled and types parsed, without defaults.

    data_sensitivity is stripped and upper-cased; last_updated becomes a date.
    Repeated rows are kept; no other value is trimmed or re-cased.
    """
    c = {name: null_if_token(F.col(name)) for name in APP_TEXT_COLUMNS}
    c["data_sensitivity"] = F.upper(strip(c["data_sensitivity"]))
    c["last_updated"] = parse_iso_date(c["last_updated"])
    return apps.select(*[value.alias(name) for name, value in c.items()])


def clean_applications(apps: DataFrame) -> DataFrame:
    """Standardised inventory rows; owner and department default to UNKNOWN, business_critical to No."""
    return standardise_applications(apps).fillna(APPLICATION_DEFAULTS)


def without_notes(log: DataFrame) -> DataFrame:
    """The log with its notes and arrival times blanked.

    No finding, score or published map shows them, and they are a large part of
    what the reduction to current state shuffles.
    """
    return log.withColumns({"notes": F.lit(None).cast("string"), "loaded_at": F.lit(None).cast("timestamp")})


def dedupe_log(log: DataFrame) -> DataFrame:
    """One row per log entry: re-sent copies (equal log_seq) collapse to one."""
    return log.dropDuplicates(["log_seq"])


def latest_entries(log: DataFrame) -> DataFrame:
    """The entry with the greatest (recorded_at, log_seq) of every connection_id.

    One aggregation keyed by connection_id with map-side combining; arrival
    order and exact repeats do not matter.  (recorded_at, log_seq) is unique
    per entry, so the choice is deterministic.
    """
    order = ("recorded_at", "log_seq")
    values = [c for c in LOG_COLUMNS if c not in ("connection_id", *order)]
    latest = log.groupBy("connection_id").agg(F.max(F.struct(*order, *values)).alias("_e"))
    return latest.select("connection_id", *[F.col(f"_e.{c}").alias(c) for c in LOG_COLUMNS[1:]])


def current_connections(log: DataFrame) -> DataFrame:
    """Current state of each link: its latest log entry, all columns as stored."""
    return latest_entries(log)


def connection_state_as_of(log: DataFrame, at: datetime.datetime, by_arrival: bool = False) -> DataFrame:
    """State of every connection as it stood at instant `at`.

    Entries recorded after `at` are ignored; with by_arrival, so are entries
    that had not yet been loaded at `at`.  Connections first recorded later
    are absent.
    """
    eligible = log.filter(F.col("recorded_at") <= F.lit(at))
    if by_arrival:
        eligible = eligible.filter(F.col("loaded_at") <= F.lit(at))
    return latest_entries(eligible)


def clean_connections(current: DataFrame, policy: Policy, as_of: Column | None = None,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Current connections with defaults, parsed review date, review age and stale flag.

    Status is stripped (case kept); a null becomes UNDOCUMENTED while a
    whitespace-only status becomes the empty text.  A review older than the
    policy threshold is stale; a missing review date is not.  `as_of` may be
    a column when rows belong to different run dates; `keep` names extra
    columns to carry along.
    """
    status = strip(null_if_token(F.col("connection_status")))
    reviewed = parse_iso_date(null_if_token(F.col("last_reviewed")))
    age = F.datediff(F.lit(policy.as_of) if as_of is None else as_of, reviewed)
    return current.select(*keep,
        "connection_id", "app_id", "iam_product_id",
        F.coalesce(status, F.lit("UNDOCUMENTED")).alias("connection_status"),
        reviewed.alias("last_reviewed"),
        F.coalesce(null_if_token(F.col("reviewed_by")), F.lit("UNKNOWN")).alias("reviewed_by"),
        "notes",
        age.alias("days_since_review"),
        F.coalesce(age > F.lit(policy.stale_after_days), F.lit(False)).alias("is_stale"),
    )


def app_profile(apps_clean: DataFrame) -> DataFrame:
    """One row per app_id summarising its (possibly conflicting) inventory rows.

    app_name, owner and department are the smallest non-null values; the
    tier flags are true when any row of the app falls in the tier, `unowned` when
    any row has no registered owner.
    """
    from warden.functions.rules import is_high_tier, is_medium_tier

    return apps_clean.groupBy("app_id").agg(
        F.min("app_name").alias("app_name"),
        F.min("owner").alias("owner"),
        F.min("department").alias("department"),
        F.max(is_high_tier(F.col("data_sensitivity"), F.col("business_critical"), F.col("environment")))
        .alias("high_tier"),
        F.max(is_medium_tier(F.col("data_sensitivity"))).alias("medium_tier"),
        F.max("last_updated").alias("last_updated"),
        F.max(F.col("owner") == "UNKNOWN").alias("unowned"),
    )

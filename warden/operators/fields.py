"""Governed fields: proposed changes, conflict resolution, survivorship and refresh schedules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warden.functions.dates import parse_iso_date, utc_date
from warden.functions.text import null_if_token, strip
from warden.operators.cleaning import APPLICATION_DEFAULTS, standardise_applications
from warden.policy import Policy

# Fields a proposal may change, per entity type.
APPLICATION_FIELDS = ("app_name", "owner", "department", "sub_department", "environment", "data_sensitivity",
                      "business_critical", "region")
CONNECTION_FIELDS = ("connection_status", "last_reviewed", "reviewed_by")

LATEST_VALUE_COLUMNS = ("entity_type", "entity_id", "field_name", "new_value", "proposed_at", "update_id",
                        "source_system")


def _field_value(field: Column, fields: tuple[str, ...]) -> Column:
    """The value of the column named by `field` (a CASE over the known fields)."""
    chain = None
    for name in fields:
        chain = (F.when if chain is None else chain.when)(field == name, F.col(name))
    return chain


def latest_values(proposals: DataFrame) -> DataFrame:
    """Latest proposal per (entity_type, entity_id, field_name) among valid, non-null proposals.

    Field names are lower-cased and stripped; a field that does not exist
    for the entity type is ignored.  The greatest (proposed_at, update_id)
    wins, so repeats and arrival order do not matter and merging is
    idempotent.
    """
    name = F.lower(strip(F.col("field_name")))
    valid = ((F.col("entity_type") == "application") & name.isin(*APPLICATION_FIELDS)) | (
        (F.col("entity_type") == "connection") & name.isin(*CONNECTION_FIELDS))
    usable = proposals.withColumn("field_name", name).filter(valid & F.col("new_value").isNotNull())
    return latest_per_field(usable)


def latest_per_field(rows: DataFrame) -> DataFrame:
    best = rows.groupBy("entity_type", "entity_id", "field_name").agg(
        F.max(F.struct("proposed_at", "update_id", "new_value", "source_system")).alias("_b"))
    return best.select("entity_type", "entity_id", "field_name", "_b.new_value", "_b.proposed_at",
                       "_b.update_id", "_b.source_system")


def resolve_conflicts(latest: DataFrame, apps_clean: DataFrame, field_rules: DataFrame,
                      procedures: DataFrame) -> DataFrame:
    """Proposed application changes that differ from the inventory, resolved by each field's rule.

    The current value is the smallest non-null value of the field among the
    app's inventory rows.  `use_most_recent` takes the proposal; every other
    rule keeps the current value.  review_due adds the procedure's SLA to
    the proposal date.
    """
    rules = field_rules.select("field_name", F.col("conflict_resolution").alias("resolution"))
    proposals = latest.filter(F.col("entity_type") == "application").select(
        F.col("entity_id").alias("app_id"), "field_name", F.col("new_value").alias("proposed_value"),
        "proposed_at").join(rules, "field_name", "inner")
    rows = apps_clean.select("app_id", *APPLICATION_FIELDS)
    current = proposals.join(rows, "app_id", "inner").groupBy("app_id", "field_name").agg(
        F.min(_field_value(F.col("field_name"), APPLICATION_FIELDS)).alias("current_value"))
    sla = procedures.select(F.col("procedure").alias("resolution"), "sla_days")
    clashes = proposals.join(current, ["app_id", "field_name"], "inner") \
        .filter(~F.col("proposed_value").eqNullSafe(F.col("current_value"))) \
        .join(sla, "resolution", "left")
    resolved = F.when(F.col("resolution") == "use_most_recent", F.col("proposed_value")) \
        .otherwise(F.col("current_value"))
    return clashes.select(
        "app_id", "field_name", "current_value", "proposed_value", "resolution", resolved.alias("resolved_value"),
        F.date_add(utc_date(F.col("proposed_at")), F.col("sla_days")).alias("review_due"))


def apply_resolutions(apps_clean: DataFrame, conflicts: DataFrame) -> DataFrame:
    """The next inventory version: accepted (`use_most_recent`) values set on every row of their app."""
    accepted = conflicts.filter(F.col("resolution") == "use_most_recent").groupBy("app_id").agg(
        F.map_from_entries(F.collect_list(F.struct("field_name", "resolved_value"))).alias("_changes"))
    joined = apps_clean.join(accepted, "app_id", "left")
    changed = {
        name: F.when(F.col("_changes").isNotNull() & F.map_contains_key(F.col("_changes"), F.lit(name)),
                     F.col("_changes")[name]).otherwise(F.col(name)).alias(name)
        for name in APPLICATION_FIELDS
    }
    return joined.select(*[changed.get(c, F.col(c)) for c in apps_clean.columns])


def decide_connection_updates(current: DataFrame, latest: DataFrame, field_rules: DataFrame) -> DataFrame:
    """Each proposal for a known connection, with the value it meets and what its field's rule decides.

    OVERWRITE: the rule is `use_most_recent` and the proposal is later than the
    connection's entry. REVIEW: the rule leaves it to a person. KEEP: all others.
    """
    rules = field_rules.select("field_name", F.col("conflict_resolution").alias("resolution"))
    proposals = latest.filter(F.col("entity_type") == "connection").select(
        F.col("entity_id").alias("connection_id"), "field_name", "new_value", "proposed_at").join(rules, "field_name", "left")
    overwrite = (F.col("resolution") == "use_most_recent") & (F.col("proposed_at") > F.col("recorded_at"))
    decision = F.when(overwrite, "OVERWRITE").when(F.col("resolution") == "flag_for_review", "REVIEW").otherwise("KEEP")
    return proposals.join(current.select("connection_id", "recorded_at", *CONNECTION_FIELDS), "connection_id").select(
        "connection_id", "field_name", _field_value(F.col("field_name"), CONNECTION_FIELDS).alias("old_value"),
        "new_value", "proposed_at", decision.alias("decision"))


def _proposals_by_entity(proposals: DataFrame, key: str, fields: tuple[str, ...]) -> DataFrame:
    """One row per entity: for each field `_<field>`, the struct (new_value, proposed_at) or null."""
    change = F.struct("new_value", "proposed_at")
    return proposals.groupBy(key).agg(*[F.max(F.when(F.col("field_name") == f, change)).alias(f"_{f}") for f in fields])


def overwrite_connections(current: DataFrame, proposals: DataFrame) -> DataFrame:
    """Current connections with every proposal set that is later than the connection's entry.

    `proposals` has connection_id, field_name, new_value and proposed_at, one row per field.
    """
    changes = _proposals_by_entity(proposals, "connection_id", CONNECTION_FIELDS)
    return current.join(changes, "connection_id", "left").withColumns({
        f: F.when(F.col(f"_{f}.proposed_at") > F.col("recorded_at"), F.col(f"_{f}.new_value")).otherwise(F.col(f))
        for f in CONNECTION_FIELDS
    }).select(*current.columns)


def overwrite_applications(apps: DataFrame, proposals: DataFrame) -> DataFrame:
    """Raw inventory rows with every proposal set, except on rows updated after the proposal's day.

    `proposals` has app_id, field_name, new_value and proposed_at, one row per field.
    """
    changes = _proposals_by_entity(proposals, "app_id", APPLICATION_FIELDS)
    updated = parse_iso_date(null_if_token(F.col("last_updated")))

    def changed(f: str) -> Column:
        applies = F.col(f"_{f}").isNotNull() & (updated.isNull() | (updated <= utc_date(F.col(f"_{f}.proposed_at"))))
        return F.when(applies, F.col(f"_{f}.new_value")).otherwise(F.col(f))

    return apps.join(changes, "app_id", "left").withColumns({f: changed(f) for f in APPLICATION_FIELDS}).select(*apps.columns)


def application_master(apps: DataFrame, owners: DataFrame) -> DataFrame:
    """One record per application from its repeated and conflicting inventory rows.

    The owner comes from `owners` (app_id, owner). Every other text field takes
    the value of the most recently updated row that has one; undated rows come
    last and ties go to the smallest value. `versions` counts the application's
    distinct rows as stored.
    """
    texts = [f for f in APPLICATION_FIELDS if f != "owner"]
    age = F.coalesce(-F.unix_date("last_updated"), F.lit(2**31 - 1))
    rows = standardise_applications(apps.distinct()).withColumn("_age", age)
    best = rows.groupBy("app_id").agg(
        *[F.min(F.when(F.col(f).isNotNull(), F.struct("_age", f)))[f].alias(f) for f in texts],
        F.max("last_updated").alias("last_updated"), F.count("*").alias("versions"))
    return best.join(owners.select("app_id", "owner"), "app_id").fillna(APPLICATION_DEFAULTS).select(
        "app_id", *APPLICATION_FIELDS, "last_updated", "versions")


def owner_survivorship(apps_clean: DataFrame, conns_clean: DataFrame, field_rules: DataFrame) -> DataFrame:
    """Each application's owner: the inventory's, else (by the owner rule) the log's latest reviewer."""
    fallback = field_rules.filter(F.col("field_name") == "owner").select(F.max("fallback_source")).scalar()
    inventory = apps_clean.groupBy("app_id").agg(
        F.min(F.when(F.col("owner") != "UNKNOWN", F.col("owner"))).alias("_inv"))
    reviewers = conns_clean.filter(F.col("last_reviewed").isNotNull() & (F.col("reviewed_by") != "UNKNOWN")) \
        .groupBy("app_id").agg(F.max(F.struct("last_reviewed", "connection_id", "reviewed_by")).alias("_r"))
    joined = inventory.join(reviewers, "app_id", "left")
    from_log = (fallback == "connection_log") & F.col("_r").isNotNull()
    owner = F.when(F.col("_inv").isNotNull(), F.col("_inv")).when(from_log, F.col("_r.reviewed_by")) \
        .otherwise(F.lit("UNKNOWN"))
    source = F.when(F.col("_inv").isNotNull(), F.lit("application_inventory")) \
        .when(from_log, F.lit("connection_log")).otherwise(F.lit("none"))
    return joined.select("app_id", owner.alias("owner"), source.alias("owner_source"))


def fields_due_for_refresh(profile: DataFrame, field_rules: DataFrame, policy: Policy) -> DataFrame:
    """(app, field) pairs whose scheduled refresh cycle has passed since the record's last update.

    The scheduled fields form one small array (taken from the policy table
    by a scalar subquery) that is exploded per application: no join.
    """
    scheduled = field_rules.filter(
        (F.col("update_mode") == "SCHEDULED") & (F.col("authoritative_source") == "application_inventory")
    ).agg(F.collect_list(F.struct("field_name", "schedule_days"))).scalar()
    per_field = profile.select("app_id", "last_updated", F.explode(scheduled).alias("_f"))
    age = F.datediff(F.lit(policy.as_of), F.col("last_updated"))
    return per_field.filter(F.col("last_updated").isNull() | (age > F.col("_f.schedule_days"))).select(
        "app_id", F.col("_f.field_name").alias("field_name"), "last_updated",
        F.col("_f.schedule_days").alias("schedule_days"),
        (age - F.col("_f.schedule_days")).alias("days_overdue"))

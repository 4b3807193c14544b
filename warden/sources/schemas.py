"""Declared schemas of the source tables.

Sources are bound to these schemas by column name; a missing or mistyped
column fails the read instead of silently producing nulls.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


APP_INVENTORY = _schema(
    ("app_id", S), ("app_name", S), ("owner", S), ("department", S), ("sub_department", S),
    ("environment", S), ("data_sensitivity", S), ("business_critical", S), ("region", S),
    ("last_updated", S),
)

CONNECTION_LOG = _schema(
    ("connection_id", S), ("app_id", S), ("iam_product_id", S), ("connection_status", S),
    ("last_reviewed", S), ("reviewed_by", S), ("notes", S), ("log_seq", L), ("recorded_at", TS),
    ("loaded_at", TS),
)

IAM_PRODUCTS = _schema(
    ("product_id", S), ("product_name", S), ("type", S), ("coverage", T.ArrayType(S)),
    ("supported_environments", T.ArrayType(S)), ("required_for_sensitivity", T.ArrayType(S)),
    ("review_cycle_days", I),
)

REMEDIATION_RULES = _schema(
    ("gap_type", S), ("risk_range", S), ("deadline_days", I), ("priority", S), ("owner", S), ("action", S),
)

FIELD_UPDATES = _schema(
    ("update_id", L), ("source_system", S), ("entity_type", S), ("entity_id", S), ("field_name", S),
    ("new_value", S), ("proposed_at", TS), ("submitted_by", S),
)

FIELD_RULES = _schema(
    ("field_name", S), ("authoritative_source", S), ("rule_type", S), ("update_mode", S),
    ("fallback_source", S), ("schedule_days", I), ("conflict_resolution", S), ("formula", S),
)

CONFLICT_PROCEDURES = _schema(("procedure", S), ("action", S), ("escalation", S), ("sla_days", I))

DISTRIBUTION_CHANNELS = _schema(
    ("channel_name", S), ("format", S), ("audience", T.ArrayType(S)), ("channel", S), ("frequency", S),
    ("access_control", S),
)

SCHEMAS: dict[str, T.StructType] = {
    "app_inventory": APP_INVENTORY,
    "connection_log": CONNECTION_LOG,
    "iam_products": IAM_PRODUCTS,
    "remediation_rules": REMEDIATION_RULES,
    "field_updates": FIELD_UPDATES,
    "field_rules": FIELD_RULES,
    "conflict_procedures": CONFLICT_PROCEDURES,
    "distribution_channels": DISTRIBUTION_CHANNELS,
}

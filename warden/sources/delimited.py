"""Delimited (CSV) export of the master map that round-trips text exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Writer and reader options: RFC 4180 quoting with doubled quotes, no
# whitespace trimming, quoted line breaks, UTF-8, and null written as the
# marker \N so that it stays distinct from the empty text (written ""). Texts
# that begin with a backslash get one more, so that none reads as the marker.
NULL_MARKER = "\\N"
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "nullValue": NULL_MARKER,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}

MASTER_MAP_SCHEMA = T.StructType([
    T.StructField(name, dtype, True) for name, dtype in [
        ("connection_id", T.StringType()), ("app_id", T.StringType()), ("app_name", T.StringType()),
        ("owner", T.StringType()), ("department", T.StringType()), ("environment", T.StringType()),
        ("data_sensitivity", T.StringType()), ("business_critical", T.StringType()),
        ("iam_product_id", T.StringType()), ("product_name", T.StringType()), ("type", T.StringType()),
        ("connection_status", T.StringType()), ("last_reviewed", T.DateType()), ("reviewed_by", T.StringType()),
        ("days_since_review", T.IntegerType()), ("is_stale", T.BooleanType()), ("risk_range", T.StringType()),
    ]
])


def write_csv(df: DataFrame, path: str, order_by: str | None = None) -> None:
    """Replace the CSV file set at path with df, rows in order_by order across part files."""
    out = df.orderBy(order_by) if order_by else df
    out = _on_texts(out, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c))
    out.write.mode("overwrite").options(**{k: v for k, v in CSV_OPTIONS.items() if k != "mode"}).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a file set written by write_csv with its declared schema."""
    rows = spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)
    return _on_texts(rows, lambda c: F.when(c.startswith("\\"), F.substr(c, F.lit(2))).otherwise(c))


def _on_texts(df: DataFrame, change) -> DataFrame:
    return df.select(*[
        change(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema
    ])

"""Tables published as immutable versions with an append-only commit log.

A new version is written to its own folder and becomes visible only when
its commit record is appended, so readers never see a partial version, a
stopped write leaves nothing visible, and the next version may be computed
from the current one without reading and overwriting the same files.
Earlier versions are left in place.
"""

from __future__ import annotations

import datetime
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

COMMITS = "_commits"
COMMIT_SCHEMA = "version string, tag string, committed_at timestamp"


def _commits_path(table_dir: str) -> str:
    return os.path.join(table_dir, COMMITS)


def commits(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The commit log of the table, or None before its first commit."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(_commits_path(table_dir))
    except AnalysisException:
        return None


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    c = commits(spark, table_dir)
    if c is None:
        return None
    row = c.agg(F.max("version").alias("v")).first()
    return row.v if row else None


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    version = latest_version(spark, table_dir)
    if version is None:
        return None
    return spark.read.parquet(os.path.join(table_dir, f"version={version}"))


def committed_tags(spark: SparkSession, table_dir: str) -> set[str]:
    """Tags (for example batch ids) recorded with the committed versions; a small set per table."""
    c = commits(spark, table_dir)
    if c is None:
        return set()
    return {r.tag for r in c.select("tag").distinct().collect() if r.tag is not None}


def publish(df: DataFrame, table_dir: str, tag: str | None = None, partition_by: tuple[str, ...] = ()) -> str:
    """Write df as a new version and commit it; returns the version id."""
    spark = df.sparkSession
    now = datetime.datetime.now(datetime.timezone.utc)
    version = now.strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(os.path.join(table_dir, f"version={version}"))
    record = spark.createDataFrame([(version, tag, now)], COMMIT_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(_commits_path(table_dir))
    return version


def replace(df: DataFrame, table_dir: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Publish df as the table's new content and read it back with its own schema, also when it is empty.

    Results read from earlier versions stay valid.
    """
    version = publish(df, table_dir, partition_by=partition_by)
    stored = df.sparkSession.read.schema(df.schema).parquet(os.path.join(table_dir, f"version={version}"))
    return stored.select(*df.columns)


def append_part(df: DataFrame, table_dir: str, tag: str | None = None) -> str:
    """Add df as one more committed part of an append-only table; returns the part id."""
    return publish(df, table_dir, tag)


def part_ids(spark: SparkSession, table_dir: str, since_tag: str | None = None, before: str | None = None) -> list[str]:
    """Ids of the committed parts of an append-only table, oldest first.

    `before` leaves out that part and later ones. With since_tag, only the last
    part with that tag and later ones count.
    """
    c = commits(spark, table_dir)
    if c is None:
        return []
    found = sorted((r.version, r.tag) for r in c.select("version", "tag").distinct().collect() if before is None or r.version < before)
    bases = [i for i, (_, tag) in enumerate(found) if since_tag is not None and tag == since_tag]
    return [version for version, _ in found[bases[-1] if bases else 0:]]


def part_of(spark: SparkSession, table_dir: str, tag: str) -> str:
    """Id of the last part committed with that tag."""
    return commits(spark, table_dir).filter(F.col("tag") == tag).agg(F.max("version")).first()[0]


def read_ids(spark: SparkSession, table_dir: str, ids: list[str]) -> DataFrame | None:
    """Union of the parts with these ids; None without any."""
    return spark.read.parquet(*[os.path.join(table_dir, f"version={v}") for v in ids]) if ids else None


def read_parts(spark: SparkSession, table_dir: str, since_tag: str | None = None) -> DataFrame | None:
    """Union of the committed parts of an append-only table (one folder per committed batch).

    With since_tag, only the last part with that tag and later ones count.
    """
    return read_ids(spark, table_dir, part_ids(spark, table_dir, since_tag))

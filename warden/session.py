"""Spark session settings and the shared folders the audit writes to."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the audit relies on: adaptive execution (partition coalescing,
# skew-join splitting, runtime broadcast of small sides) and UTC as the
# session zone for anything displayed.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

OUTPUT_DIR_CONF = "spark.warden.output.dir"

# Intermediate tables are written once and read a few times by Spark only, so size counts most.
SCRATCH_CODEC = "zstd"


def build_session(master: str | None = None, app_name: str = "warden", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by spark.checkpoint.dir, registered with the session.

    Only a session with a local master may do without one; it gets a fresh
    temporary folder. On a cluster executors could not read such a folder, so
    the missing setting is an error.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or context.getConf().get("spark.checkpoint.dir", None)
    current = context.getCheckpointDir()
    if configured:
        if current is None:
            context.setCheckpointDir(configured)
        return configured
    if current:
        return os.path.dirname(current)
    if not context.master.split("[")[0] == "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="warden-checkpoint-")
    context.setCheckpointDir(local)
    return local


def output_root(spark: SparkSession) -> str:
    """Folder for published outputs: `spark.warden.output.dir`, else a folder beside the checkpoints."""
    root = checkpoint_root(spark)
    return spark.conf.get(OUTPUT_DIR_CONF, None) or os.path.join(root, "warden-output")


def table_folder(spark: SparkSession, source_dir: str, name: str) -> str:
    """Folder of a stored table that belongs to one folder of sources.

    Tables built from different sources never share a folder.
    """
    source = source_dir.rstrip("/")
    digest = hashlib.sha256(source.encode()).hexdigest()[:10]
    return os.path.join(output_root(spark), f"{os.path.basename(source)}-{digest}", name)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as Parquet into a new folder on the shared storage and read it back.

    This cuts the lineage like a checkpoint, and readers still prune columns.
    A lost executor costs nothing: the files do not live on it.
    """
    path = os.path.join(checkpoint_root(df.sparkSession), "warden-scratch", f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", SCRATCH_CODEC).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

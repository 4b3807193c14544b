"""What an unfinished run has completed, so that a restart goes on from there.

Every completed step is noted in an append-only log beside the outputs, under
the attempt that it belongs to. Only the last attempt counts, and only while it is
open and its inputs are the same as now; otherwise a new attempt begins and every
step is due again. A step that was stopped half-way has no note and is done anew.
"""

from __future__ import annotations

import datetime
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warden.session import SCRATCH_CODEC, checkpoint_root

NOTE_SCHEMA = "attempt string, step string, inputs string"
BEGUN, CLOSED = "begun", "closed"


def digest(tables: dict[str, DataFrame]) -> str:
    """Row count and hash sums of each table: equal for equal rows, in whatever order or files they lie."""
    hashed = None
    for name, table in tables.items():
        # Nulls leave a hash as it is, so their places are hashed as well.
        row_hash = F.xxhash64(*table.columns, *[F.col(c).isNull() for c in table.columns])
        rows = table.select(F.lit(name).alias("table"), row_hash.alias("h"))
        hashed = rows if hashed is None else hashed.unionByName(rows)
    sums = hashed.groupBy("table").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.shiftright("h", 32)).alias("high"),
                                       F.sum(F.col("h").bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"))
    return ";".join(f"{r.table}:{r.rows}:{r.high}:{r.low}" for r in sums.orderBy("table").collect())


def readable(spark: SparkSession, path: str) -> bool:
    """Whether anything lies at path; lists files, reads none."""
    try:
        spark.read.text(path)
    except AnalysisException:
        return False
    return True


class Progress:
    """The steps of the current attempt; `inputs` describes everything its results depend on."""

    def __init__(self, spark: SparkSession, log_dir: str, inputs: str):
        self.spark, self.log_dir, self.inputs = spark, log_dir, inputs
        notes = self._notes()
        self.attempt = max((n.attempt for n in notes), default="")
        last = [n for n in notes if n.attempt == self.attempt]
        self.done = {n.step for n in last}
        if not last or CLOSED in self.done or any(n.inputs != inputs for n in last):
            now = datetime.datetime.now(datetime.timezone.utc)
            self.attempt, self.done = now.strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8], set()
            self._note(BEGUN)

    def _notes(self) -> list:
        try:
            return self.spark.read.schema(NOTE_SCHEMA).parquet(self.log_dir).collect()  # a few rows per run
        except AnalysisException:
            return []

    def _note(self, step: str) -> None:
        self.spark.createDataFrame([(self.attempt, step, self.inputs)], NOTE_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_dir)
        self.done.add(step)

    def publish(self, path: str, write) -> None:
        """Let write() replace the output at path, unless this attempt has completed it already."""
        step = os.path.basename(path)
        if step not in self.done or not readable(self.spark, path):
            write()
            self._note(step)

    def _table_path(self, name: str) -> str:
        return os.path.join(checkpoint_root(self.spark), "warden-scratch", self.attempt, name)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate table that a restart can read again."""
        df.write.mode("overwrite").option("compression", SCRATCH_CODEC).parquet(self._table_path(name))
        self._note(name)
        return self.spark.read.schema(df.schema).parquet(self._table_path(name))

    def stored(self, name: str) -> DataFrame | None:
        """The intermediate table, if this attempt has written it and it is still there."""
        if name in self.done and readable(self.spark, self._table_path(name)):
            return self.spark.read.parquet(self._table_path(name))
        return None

    def close(self) -> None:
        self._note(CLOSED)

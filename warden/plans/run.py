"""The full audit run: compute, publish the four outputs, then append the run record.

Outputs are replaced with Spark's overwrite mode. A restart after a stop keeps the
outputs that the stopped attempt completed from the same tables and policy, and
replaces all others: no partial or leftover rows survive.  The run record is
appended only after all four outputs are written, so a stopped attempt leaves no record.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warden.operators import mapping, quality, scorecard
from warden.operators.cleaning import without_notes
from warden.plans.audit import Audit
from warden.plans.progress import Progress, digest
from warden.policy import Policy
from warden.sources.delimited import MASTER_MAP_SCHEMA, read_csv, write_csv
from warden.sources.tables import Sources

OUTPUTS = ("master_map", "gaps", "scorecard", "queue")
RUN_LOG_SCHEMA = "run_ts timestamp, as_of date, apps bigint, connections bigint, gaps bigint, critical bigint"
RECORD_SCHEMA = "as_of date, apps bigint, connections bigint, gaps bigint, critical bigint"


def export_master_map(conn_map: DataFrame, path: str) -> DataFrame:
    """Replace the master-map CSV set at path (rows in connection_id order) and read it back."""
    write_csv(mapping.master_map(conn_map), path, order_by="connection_id")
    return read_csv(conn_map.sparkSession, path, MASTER_MAP_SCHEMA)


def append_run_record(spark: SparkSession, run_log_dir: str, run_ts: datetime.datetime, record: dict) -> None:
    row = [(run_ts, record["as_of"], record["apps"], record["connections"], record["gaps"], record["critical"])]
    spark.createDataFrame(row, RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(run_log_dir)


def read_run_log(spark: SparkSession, run_log_dir: str) -> DataFrame:
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(run_log_dir)


class AuditRun:
    """One run of the audit, publishing an output at a time under out_dir.

    The connection map and the findings are written once to the cluster's checkpoint
    folder: every output then reads them without recomputing the log reduction and
    joins, and neither a lost executor nor a restart computes them again.
    Runs into the same folder must follow one another.
    """

    def __init__(self, sources: Sources, out_dir: str, policy: Policy | None = None, hot_options: dict | None = None):
        self.spark = sources.spark
        self.policy = policy or Policy()
        self.run_ts = datetime.datetime.now(datetime.timezone.utc)
        self.out_dir = out_dir
        self.paths = {name: os.path.join(out_dir, name) for name in OUTPUTS}
        inputs = digest({"app_inventory": sources.app_inventory, "connection_log": without_notes(sources.connection_log),
                         "iam_products": sources.iam_products, "remediation_rules": sources.remediation_rules})
        self.progress = Progress(self.spark, os.path.join(out_dir, "_progress"), f"{self.policy} {inputs}")
        self.audit = Audit(sources, self.policy, hot_options=hot_options, materialize_map=True, store=self.progress.store)
        for name, result in (("connection-map", "map"), ("findings", "findings")):
            if (kept := self.progress.stored(name)) is not None:
                self.audit.__dict__[result] = kept

    def publish_map(self) -> None:
        self.progress.publish(self.paths["master_map"], lambda: write_csv(
            mapping.master_map(self.audit.map), self.paths["master_map"], order_by="connection_id"))

    def publish_gaps(self) -> None:
        if "findings" not in self.audit.__dict__:  # two outputs read them
            self.audit.__dict__["findings"] = self.progress.store(self.audit.findings, "findings")
        self._publish("gaps", lambda: self.audit.gaps)

    def publish_scorecard(self) -> None:
        self._publish("scorecard", lambda: scorecard.ordered_scorecard(self.audit.scorecard))

    def publish_queue(self) -> None:
        self._publish("queue", lambda: self.audit.queue)

    def _publish(self, name: str, rows) -> None:
        self.progress.publish(self.paths[name], lambda: rows().write.mode("overwrite").parquet(self.paths[name]))

    def record(self) -> dict:
        """Append the run record, which ends the run."""
        spark = self.spark
        totals = self.audit.apps.agg(F.count_distinct("app_id").alias("apps")).select(
            F.lit(self.policy.as_of).alias("as_of"), "apps",
            self.audit.map.select(F.count(F.lit(1))).scalar().alias("connections"),
            spark.read.parquet(self.paths["gaps"]).select(F.count(F.lit(1))).scalar().alias("gaps"),
            spark.read.parquet(self.paths["queue"]).select(F.count_if(F.col("priority") == "CRITICAL")).scalar().alias("critical"),
        ).first().asDict()
        self.progress.close()  # before the record, so that no restart appends a second one
        append_run_record(spark, os.path.join(self.out_dir, "run_log"), self.run_ts, totals)
        return totals


def full_run(sources: Sources, out_dir: str, policy: Policy | None = None, check_rules: bool = True,
             hot_options: dict | None = None) -> DataFrame:
    """Run the whole audit and publish map, gaps, scorecard and queue under out_dir.

    After a stopped run over the same tables and policy, only what it did not
    complete is done. Returns the run record (as_of, apps, connections, gaps, critical).
    """
    if check_rules:
        quality.assert_rules_ok(quality.remediation_rule_check(sources.remediation_rules))
    this = AuditRun(sources, out_dir, policy, hot_options)
    this.publish_map()
    this.publish_gaps()
    this.publish_scorecard()
    this.publish_queue()
    totals = this.record()
    return sources.spark.createDataFrame([tuple(totals[k] for k in ("as_of", "apps", "connections", "gaps", "critical"))],
                                         RECORD_SCHEMA)

"""Restarting a full run that stopped part-way."""

from __future__ import annotations

import datetime
import os
import tempfile

from row_compare import same_rows, spark_rows

from warden.plans import run
from warden.sources.delimited import MASTER_MAP_SCHEMA, read_csv
from warden.sources.schemas import SCHEMAS
from warden.sources.tables import Sources

TS = datetime.datetime(2026, 1, 1, 12, 0, tzinfo=datetime.timezone.utc)


def _sources(spark, links: int) -> Sources:
    """Made-up applications and links; every second link has no documented status."""
    rows = {
        "app_inventory": [{"app_id": f"A{i}", "app_name": f"App {i}", "department": "D", "data_sensitivity": "HIGH",
                           "business_critical": "Yes", "environment": "Production"} for i in range(4)],
        "connection_log": [{"connection_id": f"C{i}", "app_id": f"A{i % 4}", "iam_product_id": "IAM001", "log_seq": i,
                            "connection_status": "Active" if i % 2 else None, "recorded_at": TS, "loaded_at": TS} for i in range(links)],
        "iam_products": [{"product_id": "IAM001", "product_name": "P", "type": "T", "review_cycle_days": 90}],
        "remediation_rules": [{"gap_type": "MISSING_CONNECTION", "risk_range": "HIGH", "deadline_days": 7, "priority": "CRITICAL",
                               "owner": "iam_team", "action": "Connect"}],
    }
    return Sources(spark, "unused").with_tables(**{
        name: spark.createDataFrame([tuple(r.get(c) for c in SCHEMAS[name].names) for r in table], SCHEMAS[name])
        for name, table in rows.items()})


def _stop_in_queue(spark, sources: Sources, out: str) -> set[str]:
    """Stop a run while it writes its queue; returns the files of its master map."""
    stopped = run.AuditRun(sources, out)
    stopped.publish_map()
    stopped.publish_gaps()
    assert "detail" not in stopped.audit.findings.columns and stopped.audit.findings.columns == stopped.progress.stored("findings").columns
    stopped.audit.queue.limit(1).write.mode("overwrite").parquet(stopped.paths["queue"])
    return set(os.listdir(stopped.paths["master_map"]))


def _assert_same_outputs(spark, out: str, expected: str) -> None:
    def rows(folder: str, name: str):
        path = os.path.join(folder, name)
        return spark_rows(read_csv(spark, path, MASTER_MAP_SCHEMA) if name == "master_map" else spark.read.parquet(path))

    for name in run.OUTPUTS:
        assert same_rows(rows(out, name), rows(expected, name)), name
    assert run.read_run_log(spark, os.path.join(out, "run_log")).count() == 1


def test_restart_keeps_what_was_completed(spark):
    out, whole = (tempfile.mkdtemp(prefix="warden-restart-") for _ in range(2))
    sources = _sources(spark, 12)
    run.full_run(sources, whole, check_rules=False)
    files = _stop_in_queue(spark, sources, out)
    run.full_run(sources, out, check_rules=False)
    assert set(os.listdir(os.path.join(out, "master_map"))) == files
    _assert_same_outputs(spark, out, whole)
    # The run is complete now, so the next one writes every output again.
    run.full_run(sources, out, check_rules=False)
    assert not files & {f for f in os.listdir(os.path.join(out, "master_map")) if f.startswith("part-")}


def test_restart_over_changed_tables_starts_anew(spark):
    out, whole = (tempfile.mkdtemp(prefix="warden-restart-") for _ in range(2))
    _stop_in_queue(spark, _sources(spark, 12), out)
    run.full_run(_sources(spark, 15), out, check_rules=False)
    run.full_run(_sources(spark, 15), whole, check_rules=False)
    _assert_same_outputs(spark, out, whole)

"""Streams that maintain the current connection state and what is derived from it.

Each micro-batch is merged into the stored state (see
warden.plans.incremental) under a tag naming its epoch: a re-executed epoch
finds its tag committed and changes nothing, and the streaming checkpoint
makes sure no input file is skipped.  Of the derived tables (the map, the
queue) only the rows of the links or applications that the batch touched are
recomputed from the stored state and written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warden.operators import remediation
from warden.operators.cleaning import without_notes
from warden.plans import incremental, keyed_parts, versioned
from warden.plans.audit import Audit
from warden.policy import Policy
from warden.session import materialize
from warden.sources.tables import Sources
from warden.streaming.log_stream import read_log_stream, run_available

STREAM_MAP_COLUMNS = ("connection_id", "app_id", "iam_product_id", "connection_status", "last_reviewed",
                      "reviewed_by", "days_since_review", "is_stale", "app_name", "owner", "department",
                      "risk_range")
FINDING_KEY = ("gap_type", "app_id", "detail")


def _state_dir(root: str) -> str:
    return os.path.join(root, "state")


def maintain(spark: SparkSession, landing_dir: str, root: str, derive, files_per_trigger: int = 64) -> None:
    """Run the stream to the end of the available input, merging and deriving per micro-batch.

    derive(state, touched, tag, epoch) gets the merged state and the links that the
    batch names (connection_id, app_id), with the applications they belong to now
    and those they belonged to before.
    """
    state_dir = _state_dir(root)

    def on_batch(batch: DataFrame, epoch: int) -> None:
        tag = f"epoch-{epoch}"
        incremental.merge_batch(spark, state_dir, without_notes(batch), tag)
        derive(incremental.read_state(spark, state_dir), incremental.touched_links(spark, state_dir, tag), tag, epoch)

    q = (read_log_stream(spark, landing_dir, files_per_trigger).writeStream.foreachBatch(on_batch)
         .option("checkpointLocation", os.path.join(root, "checkpoint")).trigger(availableNow=True).start())
    run_available(q)


def connection_map_stream(spark: SparkSession, landing_dir: str, static: Sources, root: str,
                          policy: Policy | None = None, files_per_trigger: int = 64) -> DataFrame:
    """Maintain the connection map from the log stream; returns the maintained map."""
    map_dir = os.path.join(root, "map")

    def derive(state: DataFrame, touched: DataFrame, tag: str, epoch: int) -> None:
        links = touched.select("connection_id").distinct()
        if epoch > 0:  # the first batch touches every link of the state
            links = materialize(links, "touched-links")
            state = state.join(links, "connection_id", "left_semi")
        changed = Audit(static, policy, current=state).map
        keyed_parts.put(changed.select(*STREAM_MAP_COLUMNS), links, map_dir, tag, epoch)

    maintain(spark, landing_dir, root, derive, files_per_trigger)
    return keyed_parts.read(spark, map_dir, "connection_id").select(*STREAM_MAP_COLUMNS)


def remediation_feed_stream(spark: SparkSession, landing_dir: str, static: Sources, root: str,
                            policy: Policy | None = None, files_per_trigger: int = 64) -> DataFrame:
    """Maintain the remediation queue from the log stream and emit newly detected items.

    Every finding belongs to one application, so after each micro-batch the
    findings of the applications the batch touched are recomputed from the
    stored state (absence-based ones included) and replace those
    applications' rows in the stored queue; the rest is carried over.
    Recomputed finding keys not yet in the feed are appended to it.  Returns
    the final queue.
    """
    queue_dir, feed_dir = os.path.join(root, "queue"), os.path.join(root, "feed")

    hot = Audit(static, policy).hot_apps

    def derive(state: DataFrame, touched: DataFrame, tag: str, epoch: int) -> None:
        apps = touched.select("app_id").distinct()
        if epoch == 0:
            # First batch: every application, including those that have no links yet.
            a = Audit(static, policy, current=state)
        else:
            # Findings partition by application: only those whose links the batch changed can differ.
            apps = materialize(apps, "touched-apps")
            local = static.with_tables(app_inventory=static.app_inventory.join(apps, "app_id", "left_semi"))
            a = Audit(local, policy, current=materialize(state.join(apps, "app_id", "left_semi"), "touched-state"))
        a.__dict__["hot_apps"] = hot
        keyed_parts.put(a.queue_ordered, apps, queue_dir, tag, epoch)
        if tag in versioned.committed_tags(spark, feed_dir):
            return
        changed = keyed_parts.read_part(spark, queue_dir, tag).select(*remediation.QUEUE_COLUMNS)
        emitted = versioned.read_parts(spark, feed_dir)
        fresh = changed if emitted is None else changed.join(emitted.select(*FINDING_KEY), list(FINDING_KEY), "left_anti")
        versioned.append_part(fresh.select(*changed.columns).withColumn("emitted_in", F.lit(tag)), feed_dir, tag=tag)

    maintain(spark, landing_dir, root, derive, files_per_trigger)
    return remediation.ordered_queue(keyed_parts.read(spark, queue_dir, "app_id"))


def emitted_items(spark: SparkSession, root: str) -> DataFrame | None:
    """Every item the feed emitted, with the micro-batch that first detected it."""
    return versioned.read_parts(spark, os.path.join(root, "feed"))

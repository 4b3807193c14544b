"""Keeping the current connection state up to date from log batches.

The state is stored as parts: each merged batch adds the latest entry of the
connections it names, and every COMPACT_EVERY parts one part with the whole
state takes the place of those before it. Reading reduces the parts to the
greatest (recorded_at, log_seq) of each connection, so a re-delivered batch or a
late entry with an older record time changes nothing. Each merged batch id is
recorded with its part; a stopped merge leaves none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warden.functions.dates import utc_date
from warden.operators.cleaning import LOG_COLUMNS, latest_entries
from warden.plans import versioned

COMPACT_EVERY = 16
COMPACTED = "whole-state"


def read_state(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The current state of every connection merged so far; None before the first merge.

    A part holds each of its connections once, so a single part is the state.
    """
    ids = versioned.part_ids(spark, state_dir, since_tag=COMPACTED)
    if not ids:
        return None
    entries = versioned.read_ids(spark, state_dir, ids).select(*LOG_COLUMNS)
    return entries if len(ids) == 1 else latest_entries(entries)


def touched_links(spark: SparkSession, state_dir: str, batch_id: str) -> DataFrame:
    """The connections that a merged batch names, with every application that it or the state before it gives them.

    A connection has a row for each of them, and rows may repeat.
    """
    part, link = versioned.part_of(spark, state_dir, batch_id), ["connection_id", "app_id"]
    named = versioned.read_ids(spark, state_dir, [part]).select(*link)
    before = versioned.read_ids(spark, state_dir, versioned.part_ids(spark, state_dir, since_tag=COMPACTED, before=part))
    if before is None:
        return named
    return named.unionByName(before.select(*link).join(named.select("connection_id"), "connection_id", "left_semi"))


def merge_batch(spark: SparkSession, state_dir: str, batch: DataFrame, batch_id: str,
                merged: set[str] | None = None) -> bool:
    """Merge one batch of log entries into the stored state; False when already merged."""
    merged = versioned.committed_tags(spark, state_dir) if merged is None else merged
    if batch_id in merged:
        return False
    versioned.append_part(latest_entries(batch.select(*LOG_COLUMNS)), state_dir, tag=batch_id)
    if (len(merged - {COMPACTED}) + 1) % COMPACT_EVERY == 0:
        versioned.append_part(read_state(spark, state_dir), state_dir, tag=COMPACTED)
    return True


def arrival_batches(log: DataFrame, period: str = "month") -> DataFrame:
    """The log with a batch id per arrival period of loaded_at (UTC), e.g. `2024-05`."""
    fmt = {"month": "yyyy-MM", "day": "yyyy-MM-dd", "year": "yyyy"}[period]
    return log.withColumn("_batch", F.date_format(utc_date(F.col("loaded_at")), fmt))


def refresh_from_log(spark: SparkSession, log: DataFrame, state_dir: str, period: str = "month") -> DataFrame:
    """Merge what the state does not have yet, one arrival period at a time, oldest first.

    A period is known by its rows: when more of them arrive later, it is merged
    again, which is safe. Finding out reads two narrow columns, summed up before
    any shuffle; beyond that only the rows of new or changed periods are read,
    by a range of loaded_at that reaches the file scan. Only one row per period
    comes to the driver. Returns the current state.
    """
    arrived = F.unix_micros("loaded_at")
    periods = arrival_batches(log, period).groupBy("_batch").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.shiftright(F.xxhash64("log_seq"), 24)).alias("digest"),
        F.min(arrived).alias("first"), F.max(arrived).alias("last")).orderBy("_batch").collect()
    merged = versioned.committed_tags(spark, state_dir)
    for p in periods:
        batch_id = f"{p._batch}:{p.rows}:{p.digest}"
        if merge_batch(spark, state_dir, log.filter(_arrived_between(p["first"], p["last"])), batch_id, merged):
            merged.add(batch_id)
    return read_state(spark, state_dir)


def _arrived_between(first: int | None, last: int | None) -> Column:
    """Whether loaded_at lies between two instants in microseconds; without any, whether it is null."""
    if first is None:
        return F.col("loaded_at").isNull()
    return F.col("loaded_at").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))

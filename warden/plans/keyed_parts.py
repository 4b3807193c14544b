"""Tables whose rows belong to keys, kept up to date by writing only the keys that changed.

Each part replaces all rows of the keys it names; a key that has lost all of its
rows is named by a marker. Reading takes every key's rows from the last part that
names it. After COMPACT_EVERY parts the whole table is written once, so readers
never go through more parts than that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warden.operators.skew import find_hot_keys, salted_join
from warden.plans import versioned
from warden.plans.incremental import COMPACT_EVERY, COMPACTED


def put(rows: DataFrame, keys: DataFrame, table_dir: str, tag: str, number: int) -> None:
    """Let `rows` take the place of everything stored for `keys` (one column of distinct keys) and their own keys.

    `number` rises from part to part. A tag that is committed already changes nothing.
    """
    spark = rows.sparkSession
    tags = versioned.committed_tags(spark, table_dir)
    if tag in tags:
        return
    part = rows.withColumn("_is_row", F.lit(True))
    if tags:  # the first part replaces nothing
        part = part.unionByName(keys.withColumn("_is_row", F.lit(False)), allowMissingColumns=True)
    versioned.append_part(part.withColumn("_part", F.lit(number)), table_dir, tag=tag)
    if (len(tags - {COMPACTED}) + 1) % COMPACT_EVERY == 0:
        whole = read(spark, table_dir, keys.columns[0]).withColumn("_is_row", F.lit(True)).withColumn("_part", F.lit(number))
        versioned.append_part(whole, table_dir, tag=COMPACTED)


def read_part(spark: SparkSession, table_dir: str, tag: str) -> DataFrame:
    """The rows that were put under that tag."""
    return _rows(versioned.read_ids(spark, table_dir, [versioned.part_of(spark, table_dir, tag)]))


def read(spark: SparkSession, table_dir: str, key: str) -> DataFrame | None:
    """The stored rows; None before the first part.

    Nothing replaces rows of the last part, so only those of earlier parts are compared with later ones.
    """
    ids = versioned.part_ids(spark, table_dir, since_tag=COMPACTED)
    if not ids:
        return None
    newest, earlier = versioned.read_ids(spark, table_dir, ids[-1:]), versioned.read_ids(spark, table_dir, ids[:-1])
    if earlier is None:
        return _rows(newest)
    last = earlier.select(key, "_part").unionByName(newest.select(key, "_part")).groupBy(key).agg(F.max("_part").alias("_last"))
    spread = F.monotonically_increasing_id()  # any spread will do: it only picks a hot key's task
    rows = earlier.filter("_is_row")
    kept = salted_join(rows.withColumn("_row", spread), last, key, "_row", "inner", hot=find_hot_keys(rows, key))
    return _rows(newest).unionByName(_rows(kept.filter("_part = _last").drop("_last", "_row")))


def _rows(parts: DataFrame) -> DataFrame:
    return parts.filter("_is_row").drop("_is_row", "_part")

"""Joins that stay balanced when one key holds a large share of the rows.

The connection log is dominated by a few shared applications; a plain
shuffle join would send all of a hot application's rows to one task.  The
hot keys are found once, from a one-column aggregate of the raw log: a key
is hot when it holds at least min_share of the rows (so at most 1 /
min_share keys qualify, whatever the data size).  The join then spreads each hot key's rows over several salt buckets and
replicates only the matching rows of the other side into those buckets.
Cold keys join as usual, and with no hot key the join is a plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more than this share of a fair shuffle partition is hot.
HOT_PARTITION_SHARE = 0.25

# Rows that one task may have to sort.
ROWS_PER_TASK = 250_000

HotKeys = list[tuple[str, int]]


def find_hot_keys(df: DataFrame, key: str, *, min_share: float | None = None) -> HotKeys:
    """(key, salt buckets) of the keys that hold at least min_share of the rows.

    By default that share follows the number of shuffle partitions, and so do the
    buckets: each holds about as much as a key that is just not hot. Reads only
    the key column; the result has at most 1 / min_share rows and is the only
    thing brought to the driver.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = min_share or HOT_PARTITION_SHARE / partitions
    counts = df.select(key).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = df.select(F.count(F.lit(1))).scalar()
    hot = counts.filter(F.col(key).isNotNull() & (F.col("_n") >= total * F.lit(share)))
    salts = F.greatest(F.lit(2), F.ceil(F.col("_n") / (total * F.lit(share)))).cast("int")
    return [(r[0], int(r[1])) for r in hot.select(key, salts.alias("_salts")).collect()]


def salted_join(big: DataFrame, other: DataFrame, key: str, spread_col: str, how: str = "left",
                hot: HotKeys | None = None, hint: str | None = None) -> DataFrame:
    """Equi-join big with other on key ('inner' or 'left' from big's side), salting hot keys.

    Rows of a hot key of big are spread over its salt buckets by a hash of
    spread_col; the rows of other with that key are replicated into each
    bucket.  The result equals big.join(other, key, how).  `hint` names the
    join strategy, for sides whose size the planner cannot tell.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how}")
    if not hot:
        return big.join(other.hint(hint) if hint else other, key, how)
    spark = big.sparkSession
    key_type = big.schema[key].dataType.simpleString()
    hot_df = F.broadcast(spark.createDataFrame(hot, f"{key} {key_type}, _salts int"))
    salted_big = (
        big.join(hot_df, key, "left")
        .withColumn("_salt", F.when(F.col("_salts").isNull(), F.lit(0))
                    .otherwise(F.pmod(F.xxhash64(F.col(spread_col)), F.col("_salts")).cast("int")))
        .drop("_salts")
    )
    buckets = F.when(F.col("_salts").isNull(), F.array(F.lit(0))).otherwise(
        F.sequence(F.lit(0), F.col("_salts") - 1))
    salted_other = other.join(hot_df, key, "left").withColumn("_salt", F.explode(buckets)).drop("_salts")
    return salted_big.join(salted_other.hint(hint) if hint else salted_other, [key, "_salt"], how).drop("_salt")


def spread_rows(df: DataFrame, source: DataFrame, *keys: str) -> DataFrame:
    """df partitioned by keys, into more partitions the more rows its `source` has.

    Adaptive execution sizes partitions by their compressed bytes. Narrow rows
    compress so well that millions of them would meet in one task and fill its
    memory; here a task gets about ROWS_PER_TASK of them, whatever the size of the log.
    """
    rows = source.select(F.count(F.lit(1))).first()[0]
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))
    return df.repartition(tasks, *keys)

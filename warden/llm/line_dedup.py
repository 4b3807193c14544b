"""Removal of lines that many documents repeat, with DataFrame expressions only.

Every sufficiently long line is reduced to a 128-bit hash. The occurrences are
partitioned by ranges of (hash, document) and sorted by document and position
within them, so a line that a third of all documents carry is spread over many
partitions. Each partition streams past once and marks the first occurrence in
each document; from then on a line is counted by these marks, summed up per
partition. The partitions that hold a line follow each other, so the verdict on it
goes to each of them by number, and no task ever gathers a common line. A repeated
line stays in its keeper, the largest doc_id that holds it. What comes back is a
compressed bitmap of kept lines for each document that loses any, not its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warden.session import materialize

SPACE = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lines_of(text: Column) -> Column:
    """The text cut at newlines; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What makes two lines equal: ASCII white space stripped at both ends, A-Z lower-cased."""
    bare = F.btrim(line, F.lit(SPACE))
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(
        F.translate(bare, UPPER, UPPER.lower())
    )


def line_keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """Which lines each document keeps, for the documents that lose any.

    `docs` needs doc_id (long) and text. Lines whose key has at least
    `min_chars` characters and occurs in at least `min_documents` documents stay
    only in the largest doc_id that holds them. Returns doc_id, text_hash,
    n_dropped and keep_words, a map from i to the keep bits of lines 64 i to
    64 i + 63; words without a dropped line are left out.

    Rows without doc_id take no part. Rows that share a doc_id count as one
    document, but each distinct text has a bitmap of its own.
    """
    hashed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        F.posexplode(F.transform(lines_of(F.col("text")), line_key)).alias("position", "line"),
    ).where((F.length("line") >= min_chars) & F.col("doc_id").isNotNull())
    occurrences = hashed.select(
        F.xxhash64("line").alias("hash"), F.xxhash64(F.lit(1), "line").alias("check"), "doc_id", "text_hash", "position"
    )
    occurrences = materialize(occurrences, "line-hashes")
    line_in_document = ["hash", "check", "doc_id"]
    in_document = Window.partitionBy(*line_in_document).orderBy("position")  # needs no shuffle beyond the ranges
    ranges = occurrences.repartitionByRange(*line_in_document).withColumn("first", F.row_number().over(in_document) == 1)
    occurrences = materialize(ranges.withColumn("range", F.spark_partition_id()), "line-occurrences")

    repeated = (
        occurrences.where("first").groupBy("hash", "check")
        .agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"), F.min("range").alias("low"), F.max("range").alias("high"))
        .where(F.col("documents") >= min_documents)
        .select("hash", "check", "keeper", F.explode(F.sequence("low", "high")).alias("range"))
    )
    repeated = materialize(repeated, "repeated-lines")
    dropped = occurrences.join(repeated, ["range", "hash", "check"]).where("doc_id < keeper")
    words = dropped.groupBy("doc_id", "text_hash", F.floor(F.col("position") / 64).cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, position % 64)")).alias("bits")
    )
    return words.groupBy("doc_id", "text_hash").agg(
        F.sum(F.bit_count("bits")).alias("n_dropped"),
        F.map_from_entries(F.collect_list(F.struct("word", F.bitwise_not("bits")))).alias("keep_words"),
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """`docs` with its text reduced to the kept lines, plus n_lines and n_dropped.

    All columns of `docs` stay, and all rows, also those left with an empty
    text. A null text is one empty line and stays null.
    """
    bitmaps = line_keep_bitmaps(docs, min_chars, min_documents)
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("row_hash"))
    both = rows.join(bitmaps, (F.col("row.doc_id") == F.col("doc_id")) & (F.col("row_hash") == F.col("text_hash")), "left")
    text = F.col("row.text")
    kept = F.filter(
        lines_of(text),
        lambda line, i: F.getbit(F.coalesce(F.col("keep_words")[F.floor(i / 64).cast("int")], F.lit(-1)), i % 64) == 1,
    )
    return both.select(
        *[
            F.when(F.col("n_dropped").isNull(), text).otherwise(F.array_join(kept, "\n")).alias("text")
            if c == "text" else F.col("row")[c].alias(c)
            for c in docs.columns if c not in ("n_lines", "n_dropped")
        ],
        F.size(lines_of(text)).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
    )

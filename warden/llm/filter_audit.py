"""How a set of document filters interact, whatever order they run in.

Each filter that a document fails becomes one row of (document, bit). A document
repeats an earlier one when a left-semi join on the text's hash, the exact text
and a smaller doc_id finds a match. The rows of all filters are united, their
bits gathered per document, and the documents counted per combination of
failures. These few counts answer every question about any order of the filters:
what each step removes, what an earlier step had removed already, and each
filter's fair (Shapley) share of the removals.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warden.operators.skew import find_hot_keys
from warden.session import materialize

WORD_GAP = r"[\x20\x09-\x0D]+"


def text_conditions(text: Column) -> dict[str, Column]:
    """Four quality filters on a text that is not null; a condition holds for texts that fail.

    A: fewer than 200 words. B: under half of the words are distinct. C: over 3 %
    of the characters are capitals from A to Z. D: it holds one of `#$%&*|`.
    """
    words = F.filter(F.split(text, WORD_GAP), lambda word: word != "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def repeated_texts(texts: DataFrame, hashes: DataFrame) -> DataFrame:
    """The rows of `texts` (doc_id, hash, text and more) whose text a smaller doc_id has too.

    Each repeated text is first reduced to its smallest doc_id, so a row meets one
    row at most. Texts that a large share of the documents repeat are spread over
    several tasks; `hashes` is any table of all rows' hashes to find them by.
    """
    hot = F.broadcast(texts.sparkSession.createDataFrame(find_hot_keys(hashes, "hash"), "hash long, parts int"))
    part = F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1)))
    later = texts.join(hot, "hash", "left").withColumn("part_of_hash", part).drop("parts")
    first = texts.groupBy("hash", "text").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    parts = F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)).cast("long") - 1)
    first = first.join(hot, "hash", "left").select(
        F.col("hash").alias("_hash"), F.col("text").alias("_text"), "first", F.explode(parts).alias("_part")
    )
    same = F.expr("hash = _hash and part_of_hash = _part and text = _text and first < doc_id")
    return later.join(first, same, "left_semi").drop("part_of_hash")


def failure_combinations(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """part, failed, documents, good and toxic: documents per combination of failed filters.

    `docs` needs doc_id, text and lang, `labels` doc_id, quality and toxic. `part`
    is the language, an empty string where it is null. `failed` has bit 0 for
    filter A of `text_conditions` up to bit 3 for D, and bit 4 (E) for texts that a
    smaller doc_id has too. good and toxic count the documents with quality or
    toxic equal to 1.

    A null text is an empty one. Rows that repeat a doc_id count one by one, and
    so do rows without doc_id, which repeat nothing and have no labels. Where
    `labels` repeats a doc_id, one row with a 1 is enough. An empty table gives an
    empty result.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).withColumn("hash", F.xxhash64("text"))
    bits = [F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(text_conditions(F.col("text")).values())]
    failures = texts.select("doc_id", "part", "hash", sum(bits, F.lit(0)).alias("failed"), F.lit(1).alias("documents"))
    failures = materialize(failures, "filter-failures")
    repeats = repeated_texts(texts, failures).select(
        "doc_id", "part", "hash", F.lit(1 << len(bits)).alias("failed"), F.lit(0).alias("documents")
    )
    each = failures.unionAll(repeats).groupBy("doc_id", "part", "hash").agg(
        F.bit_or("failed").alias("failed"), F.sum("documents").alias("documents")
    )
    marks = [F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(c) for c in ("quality", "toxic")]
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(*marks)
    return each.join(known, "doc_id", "left").groupBy("part", "failed").agg(
        F.sum("documents").alias("documents"),
        F.sum(F.col("documents") * F.coalesce("quality", F.lit(0))).alias("good"),
        F.sum(F.col("documents") * F.coalesce("toxic", F.lit(0))).alias("toxic"),
    )


def removals_by_order(combinations: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """What each filter does at each place of every order of the filters.

    `combinations` is the result of `failure_combinations`, bit i of `failed`
    standing for the i-th letter of `filters`; there are n! orders, so keep to a
    handful. Returns one row per part, filter_order and step (from 1) with the
    documents kept after the step, removed by it, redundant (it fails them but an
    earlier step removed them) and unique_fails (no other filter fails them), the
    removed ones with good and toxic labels, and `shapley`: what the filter
    removes in all orders together.
    """
    steps, everything = [], (1 << len(filters)) - 1
    for order in permutations(range(len(filters))):
        before = 0
        for step, bit in enumerate(order, 1):
            steps.append(("".join(filters[i] for i in order), step, 1 << bit, before))
            before |= 1 << bit
    plan = F.broadcast(combinations.sparkSession.createDataFrame(steps, "filter_order string, step int, bit int, before int"))
    each = combinations.withColumn("bit", F.explode(F.array(*[F.lit(1 << i) for i in range(len(filters))])))
    each = each.withColumn("before", F.explode(F.sequence(F.lit(0), F.lit(everything)))).where("bit & before = 0")
    fails, gone = F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("failed").bitwiseAND(F.col("before")) != 0

    def total(condition: Column, count: str, name: str) -> Column:
        return F.sum(F.when(condition, F.col(count)).otherwise(0)).alias(name)

    counts = each.groupBy("part", "bit", "before").agg(
        total(~fails & ~gone, "documents", "kept"),
        total(fails & ~gone, "documents", "removed"),
        total(fails & gone, "documents", "redundant"),
        total(F.col("failed") == F.col("bit"), "documents", "unique_fails"),
        total(fails & ~gone, "good", "good_lost"),
        total(fails & ~gone, "toxic", "toxic_lost"),
    )
    counts = counts.join(plan, ["bit", "before"]).drop("before")
    shares = counts.groupBy("part", "bit").agg(F.sum("removed").alias("shapley"))
    return counts.join(shares, ["part", "bit"]).drop("bit")

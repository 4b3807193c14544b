"""Training-data pipeline: from raw documents to packed token sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame. `run` writes
every stage's result as Parquet and hands it to the next stage, so a lost
executor or a failed stage never repeats earlier ones. All stages but the last
return the columns of the documents they got.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warden.llm import language_id, line_dedup, ngram_join, sequence_packing, source_mix
from warden.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told; the declared languages teach the model.

    A table without declared languages has nothing to learn from and stays as it
    is. So do rows without doc_id.
    """
    texts = docs.select("text", F.col("lang").alias("declared"))
    model = language_id.learn_languages(texts)
    if not model.languages:
        return docs
    records = docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"))
    found = language_id.identify_languages(records, model)
    unknown = found.where(F.col("language") == language_id.UNDETERMINED).select(F.col("id").alias("_id"), "text_hash")
    unknown = materialize(unknown.distinct(), "undetermined")
    return docs.join(unknown, (docs["doc_id"] == unknown["_id"]) & (F.xxhash64(docs["text"]) == unknown["text_hash"]), "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that others repeat; n_chars follows the text."""
    kept = line_dedup.drop_repeated_lines(docs).select(*docs.columns)
    if "n_chars" not in docs.columns:
        return kept
    changed = F.length(F.coalesce("text", F.lit(""))).cast(docs.schema["n_chars"].dataType)
    return kept.withColumn("n_chars", changed)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id.

    Rows that share that doc_id stay together; so do rows without doc_id.
    """
    groups = ngram_join.jaccard_groups(docs)
    others = materialize(groups.where("component_id < doc_id").select("doc_id").distinct(), "near-duplicates")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that large sources weigh less, in random order."""
    return source_mix.mix_sources(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every piece of every document, and its place in a 2048-token sequence."""
    return sequence_packing.packed_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of `folder`."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs

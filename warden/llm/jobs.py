"""Corpus jobs over a table folder: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warden.llm import exact_topk, filter_audit, graph_search, language_id, line_dedup, ngram_join, quality, secrets, sequence_packing, simhash, source_mix, toxicity
from warden.llm.labelled import held_out
from warden.session import materialize


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def ngram_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shingle count and group of near duplicates."""
    return ngram_join.jaccard_groups(_table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's lines before and after dropping those that three or more documents share."""
    kept = line_dedup.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed 2048-token sequences, with a digest of its ids."""
    pieces = sequence_packing.token_pieces(_table(spark, folder, "documents"))
    return sequence_packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def graph_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by graph search, of every vector whose id is divisible by 20."""
    return graph_search.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def integer_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best vectors by integer inner product of every vector whose id is divisible by 50."""
    return exact_topk.exact_top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of good quality; a fifth of the labels is held out."""
    out = held_out(F.col("doc_id"), 5, 0)
    scores = quality.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"), ~out)
    return scores.select("doc_id", out.alias("held_out"), "score", "predicted")


def text_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic; a third of the labels is held out."""
    out = held_out(F.col("doc_id"), 3, 1)
    scores = toxicity.toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"), ~out)
    return scores.select("doc_id", out.alias("held_out"), "score", "predicted")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts of the known forms, and where these and random strings lie."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    counts = [secrets.span_count(F.col("base"), kind).alias(f"n_{kind}") for kind in secrets.KINDS[:3]]
    return found.select(
        "doc_id", *counts, F.sha2(secrets.span_text(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        secrets.span_text(F.array_sort(F.concat("base", "random"))).alias("spans"),
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated so that large sources weigh less, in random order."""
    return source_mix.mix_sources(_table(spark, folder, "documents"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page's language, from its text, markup and address; documents teach the languages."""
    texts = _table(spark, folder, "documents").select("text", F.col("lang").alias("declared"))
    found = language_id.identify_languages(
        language_id.markup_records(_table(spark, folder, "pages")), language_id.learn_languages(texts)
    )
    return found.select(F.col("id").alias("page_id"), "language", "probability", "text_language")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five document filters removes, by language, at each step of all their orders."""
    failed = filter_audit.failure_combinations(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return filter_audit.removals_by_order(materialize(failed, "failure-combinations"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    groups = simhash.simhash_groups(_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))

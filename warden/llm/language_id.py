"""Language of texts by Bayesian fusion of several kinds of evidence.

The evidence is the text itself (character trigram likelihoods), the language
that the markup or record declares, and where the text comes from. The last is
a prior for each host, smoothed towards its domain, that towards its address
suffix, and that towards all texts; all counts come from grouped aggregation.
Declarations weigh as much as they agree with the texts across the corpus.

A text that fits no known language better than random letters is undetermined,
unless it declares a language that the model does not know: then it has that one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warden.llm.shingles import text_chunks
from warden.session import materialize

UNDETERMINED = "und"
BUCKETS = 1 << 14
# A text counts as at most this many independent trigrams, so that a long one
# does not drown all other evidence.
INDEPENDENT_TRIGRAMS = 100
PRIOR_WEIGHT = 10.0
# Occurrences that a trigram counts for when a language's texts have none.
UNSEEN = 0.01
UNKNOWN_PRIOR = 1e-3
# So many languages are compared with a chunk of texts at a time.
LANGUAGE_SLICE = 16
# Share of a text's trigrams that may be noise, such as numbers, keys and names.
NOISE = 0.3

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[[9, 10, 11, 12, 13, *range(48, 58)]] = 32  # white space and digits tell nothing


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_likelihood: np.ndarray  # (BUCKETS, languages)
    log_share: np.ndarray  # of the texts that declare each language


def learn_languages(texts: DataFrame, most: int = 1000) -> LanguageModel:
    """Trigram model of all languages that the texts declare, however few do.

    `texts` needs text and declared; rows where either is null are left out. The
    model's size depends on the number of languages alone. Of more than `most`
    it knows the most frequent; texts in the others count as what they declare.
    Without any declared language the model knows none.
    """
    known = texts.where("text is not null and declared is not null").select("text", language_code(F.col("declared")).alias("declared"))
    counts = known.mapInArrow(_count_trigrams, "declared string, bucket int, n long, texts long")
    counts = counts.groupBy("declared", "bucket").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))
    counts = materialize(counts, "trigram-counts")
    sizes = {r["declared"]: r["texts"] for r in counts.where("bucket < 0").collect()}
    named = sorted(sizes.keys() - {"", UNDETERMINED}, key=lambda k: (-sizes[k], k))
    languages = tuple(sorted(named[:most]))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    table = np.full((BUCKETS, len(languages)), UNSEEN)
    places = {name: i for i, name in enumerate(languages)}
    for row in counts.where("bucket >= 0").where(F.col("declared").isin(*languages)).toLocalIterator():
        table[row["bucket"], places[row["declared"]]] += row["n"]
    texts_of = np.array([sizes[name] for name in languages], dtype=float)
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32), np.log(texts_of / texts_of.sum()))


def language_code(declared: Column) -> Column:
    """The primary part of a language tag, in lower case; empty if there is none."""
    return F.coalesce(F.regexp_extract(F.lower(F.trim(declared)), "^([a-z]{2,3})(?:[-_].*)?$", 1), F.lit(""))


def identify_languages(records: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of each record and how probable it is.

    `records` needs id, text, declared and host; any may be null. Returns id,
    text_hash, language (a code or `und`), probability and text_language, what
    the text alone suggests. Equal rows each give a row; texts without letters
    are judged by the other evidence. A model that knows no language leaves all
    records undetermined.
    """
    languages = model.languages
    if not languages:
        unknown = F.lit(UNDETERMINED)
        return records.select(
            "id", F.xxhash64("text").alias("text_hash"), unknown.alias("language"), F.lit(1.0).alias("probability"),
            unknown.alias("text_language"),
        )
    host = F.lower(F.coalesce("host", F.lit("")))
    rows = records.select(
        "id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("string").alias("text"),
        language_code(F.col("declared")).alias("declared"), host.alias("host"),
    )
    kept = "text_hash long, declared string, host string"
    id_type = records.schema["id"].dataType.simpleString()
    scored = rows.mapInArrow(_score_texts(model), f"id {id_type}, {kept}, fit array<double>, guess int")
    scored = materialize(
        scored.withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1))
        .withColumn("suffix", F.regexp_extract("host", r"\.([^.]+)$", 1)),
        "language-scores",
    )

    one_hot = [F.count_if(F.col("guess") == i).cast("double") for i in range(len(languages))]
    by_host = materialize(scored.groupBy("host", "domain", "suffix").agg(F.array(*one_hot).alias("host_n")), "host-languages")
    def sums(column: str) -> Column:
        return F.array(*[F.sum(F.col(column)[i]) for i in range(len(languages))])

    by_domain = by_host.groupBy("domain", "suffix").agg(sums("host_n").alias("domain_n"))
    by_suffix = by_host.groupBy("suffix").agg(sums("host_n").alias("suffix_n"))
    whole = by_host.agg(sums("host_n")).first()[0]
    total = sum(n or 0 for n in whole)
    everywhere = F.array(*[F.lit(((n or 0) + 1) / (total + len(languages))) for n in whole])
    prior = _smoothed("suffix_n", everywhere)
    prior = _smoothed("domain_n", prior)
    prior = _smoothed("host_n", prior)
    priors = by_host.join(by_domain, ["domain", "suffix"]).join(by_suffix, "suffix").select("host", prior.alias("prior"))
    priors = materialize(priors, "host-priors")

    # No declaration, or one that the model does not know, tells nothing.
    trust = F.coalesce("trust", F.array_repeat(F.lit(0.0), len(languages) + 1))
    fused = scored.join(priors, "host").join(F.broadcast(_declaration_fit(scored, languages)), "declared", "left")
    weight = F.zip_with(
        F.concat("fit", F.array(F.lit(0.0))), F.concat(F.transform("prior", lambda p: F.log(p)), F.array(F.lit(float(np.log(UNKNOWN_PRIOR))))),
        lambda fit, prior: fit + prior,
    )
    fused = fused.withColumn("weight", F.zip_with(weight, trust, lambda w, t: w + t))
    top = fused.withColumn("top", F.array_max("weight"))
    names = F.array(*[F.lit(x) for x in (*languages, UNDETERMINED)])
    language = names[F.array_position("weight", F.col("top")).cast("int") - 1]
    untaught = (F.col("declared") != "") & ~F.col("declared").isin(*languages)
    evidence = F.aggregate("weight", F.lit(0.0), lambda a, w: a + F.exp(w - F.col("top")))
    text_language = F.when(F.col("guess") >= 0, names[F.greatest("guess", F.lit(0))]).otherwise(UNDETERMINED)
    return top.select(
        "id", "text_hash", F.when((language == UNDETERMINED) & untaught, F.col("declared")).otherwise(language).alias("language"),
        (1 / evidence).alias("probability"), text_language.alias("text_language"),
    )


def _smoothed(counts: str, parent: Column) -> Column:
    """Shares of the counts after PRIOR_WEIGHT more observations spread like `parent`."""
    total = F.aggregate(F.col(counts), F.lit(0.0), lambda a, n: a + n)
    return F.zip_with(F.col(counts), parent, lambda n, p: (n + PRIOR_WEIGHT * p) / (total + PRIOR_WEIGHT))


def _declaration_fit(scored: DataFrame, languages: tuple[str, ...]) -> DataFrame:
    """For each declaration, the log of how likely each language's texts, and last any text, declare it."""
    named = F.when(F.col("declared").isin(*languages), F.col("declared")).otherwise("")
    counts = 1 + PRIOR_WEIGHT * np.eye(len(languages), len(languages) + 1)  # as if some were seen to agree
    places = {name: i for i, name in enumerate((*languages, ""))}
    for row in scored.where("guess >= 0").groupBy("guess", named.alias("said")).count().collect():
        counts[row["guess"], places[row["said"]]] += row["count"]
    logs = np.log(np.vstack((counts / counts.sum(axis=1, keepdims=True), counts.sum(axis=0) / counts.sum())))
    rows = [(name, logs[:, places[name]].tolist()) for name in languages]
    return scored.sparkSession.createDataFrame(rows, "declared string, trust array<double>")


def _trigrams(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each trigram of bytes, and for each text the index after its last one.

    Trigrams of white space and digits alone are left out.
    """
    plain = _LOWER[data]
    codes = (plain[:-2] << 16) | (plain[1:-1] << 8) | plain[2:] if len(data) > 2 else np.zeros(0, np.uint32)
    keep = codes != 0x202020
    for back in (1, 2):  # those that cross into the next text
        cross = ends[:-1] - back
        keep[cross[(cross >= 0) & (cross < len(codes))]] = False
    total = np.append(0, np.cumsum(keep))
    buckets = ((codes[keep] * np.uint32(2654435761)) >> np.uint32(18)).astype(np.int64)
    return buckets, total[np.clip(ends, 0, len(codes))]


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts by declared language over one task's texts; bucket -1 has the number of texts."""
    counts: dict[str, np.ndarray] = {}
    texts: dict[str, int] = {}
    for batch in batches:
        declared = batch.column("declared").to_pylist()
        for first, data, ends in text_chunks(batch.column("text")):
            buckets, bounds = _trigrams(data, ends)
            names = declared[first : first + len(ends)]
            lows = np.append(0, bounds[:-1])
            for name in set(names):
                mine = np.repeat(np.array([n == name for n in names]), bounds - lows)
                counts[name] = counts.get(name, 0) + np.bincount(buckets[mine], minlength=BUCKETS)
                texts[name] = texts.get(name, 0) + names.count(name)
    for name, n in counts.items():
        some = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * (len(some) + 1)), pa.array(np.append(-1, some), pa.int32()), pa.array(np.append(0, n[some]), pa.int64()),
             pa.array(np.append(texts[name], np.zeros(len(some), np.int64)), pa.int64())],
            ["declared", "bucket", "n", "texts"],
        )


def _score_texts(model: LanguageModel) -> Callable:
    """fit: log likelihood ratio of each language to random letters; guess: the likeliest, or -1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(model.languages)
        ratio = np.log((1 - NOISE) * np.exp(model.log_likelihood) * BUCKETS + NOISE).astype(np.float32)
        for batch in batches:
            fits = [np.zeros((0, width))]
            for _, data, ends in text_chunks(batch.column("text")):
                buckets, bounds = _trigrams(data, ends)
                lows = np.append(0, bounds[:-1])
                total = np.zeros((len(ends), width))
                some = bounds > lows
                if some.any():
                    for i in range(0, width, LANGUAGE_SLICE):
                        part = ratio[:, i : i + LANGUAGE_SLICE]
                        total[some, i : i + LANGUAGE_SLICE] = np.add.reduceat(part[buckets], lows[some], axis=0, dtype=np.float64)
                n = np.maximum(bounds - lows, 1)[:, None]
                fits.append(total / n * np.minimum(n, INDEPENDENT_TRIGRAMS))
            fit = np.concatenate(fits)
            likely = np.where(fit > 0, fit + model.log_share, -np.inf)
            guess = np.where((fit > 0).any(axis=1), likely.argmax(axis=1), -1)
            lists = pa.ListArray.from_arrays(np.arange(len(fit) + 1, dtype=np.int32) * width, pa.array(fit.ravel()))
            names = ["id", "text_hash", "declared", "host"]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in names], lists, pa.array(guess, pa.int32())], [*names, "fit", "guess"]
            )

    return run


def markup_records(pages: DataFrame) -> DataFrame:
    """The records of web pages (page_id, url, html): visible text, declared language and host."""
    hidden = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"
    return pages.select(
        F.col("page_id").alias("id"),
        F.regexp_replace("html", hidden, " ").alias("text"),
        F.regexp_extract("html", r"""(?i)<html\b[^>]*\blang\s*=\s*["']?([A-Za-z_-]+)""", 1).alias("declared"),
        F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1).alias("host"),
    )

"""Toxicity from boosted trees over a few dense features of a text.

A lexicon of words and word stems that mark toxic texts is learned from labelled
documents, for all languages alike. The features say how densely a text uses it,
how close to second-person words, and how much the text shouts or disguises its
words; gradient-boosted trees weigh them, and an isotonic fit turns their output
into a probability. Digits and signs that stand for letters are read as these.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warden.llm.labelled import fit_calibration, has_both_labels, labelled_sample, share_as_score, with_decision
from warden.llm.shingles import SpanHasher, text_chunks, word_spans
from warden.session import materialize

# Second-person words of the languages at hand.
SECOND_PERSON = """you your yours yourself u ur du dich dir dein deine deinen deiner ihr euch euer sie ihnen
tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros os vuestro vuestra""".split()
# Signs that are written for letters.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
STEM_BYTES = (4, 5, 6, 7)
NEAR_WORDS = 6
MAX_LEXICON = 20_000
FEATURES = (
    "lexicon_density", "lexicon_hits", "strongest_term", "near_second_person", "second_person_density",
    "capitals", "shouted_words", "exclamations", "punctuation", "disguised_words", "disguised_hits", "log_words",
)

_GAP = np.ones(256, dtype=bool)
_GAP[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256), ord("@"), ord("$")]] = False
_PLAIN = np.arange(1, 257, dtype=np.uint64)
_PLAIN[65:91] += np.uint64(32)
for _sign, _letter in DISGUISES.items():
    _PLAIN[ord(_sign)] = ord(_letter) + 1
_SIGN = np.isin(np.arange(256), [ord(c) for c in DISGUISES])
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_EXCLAIM = np.isin(np.arange(256), [ord("!"), ord("?")])
_MARK = np.array([33 <= c < 127 and not chr(c).isalnum() for c in range(256)])


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, learnable: Column, threshold: float = 0.7, per_class: int = 8000,
    trees: int = 20, depth: int = 4,
) -> DataFrame:
    """doc_id, score (0 to 1, higher: label 1 likelier) and predicted for every row of `docs`.

    `docs` needs doc_id and text, `labels` doc_id and toxic (0 or 1). Only rows
    for which `learnable` (over doc_id) holds are learned from, at most
    `per_class` of each label: four tenths give the lexicon, three the trees,
    three the calibration. A null or empty text has all features 0. With too few
    labels to have both kinds in each part, every document gets the share of
    label 1 among them.
    """
    sample, weights = labelled_sample(docs, labels, "toxic", learnable, per_class)
    sample = materialize(sample, "toxicity-sample")
    if not has_both_labels(sample, "part < 4", "part between 4 and 6", "part >= 7"):
        return share_as_score(docs, sample, weights, threshold)
    lexicon = learn_lexicon(sample.where("part < 4"))
    measure = _features(lexicon)
    schema = "doc_id long, label int, part long, features array<double>"
    known = materialize(sample.select("doc_id", "text", "label", "part").mapInArrow(measure, schema), "toxicity-features")
    known = known.withColumn("features", array_to_vector("features")).withColumn("label", F.col("label").cast("double"))
    trees_model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1).fit(known.where("part between 4 and 6"))

    def raw_score(rows: DataFrame) -> DataFrame:
        scored = trees_model.transform(rows)
        return scored.withColumn("raw", vector_to_array("probability")[1]).drop("rawPrediction", "probability", "prediction")

    calibration = fit_calibration(raw_score(known.where("part >= 7")), "raw", weights)
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
        F.lit(None).cast("int").alias("label"), F.lit(None).cast("long").alias("part"),
    )
    rows = rows.mapInArrow(measure, schema).withColumn("features", array_to_vector("features"))
    return with_decision(calibration.transform(raw_score(rows)), threshold).select("doc_id", "score", "predicted")


def learn_lexicon(sample: DataFrame, least_documents: int = 4, least_odds: float = 2.0) -> dict[int, float]:
    """Hashes of the words and stems that mark label 1, with their log odds.

    `sample` needs texts of both labels. At most MAX_LEXICON terms that `least_documents` texts of label 1 have; a
    term's odds compare the shares of texts that have it.
    """
    totals = {row["label"]: row["n"] for row in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    terms = sample.select("text", "label").mapInArrow(_term_counts, "term long, toxic long, clean long")
    terms = terms.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    odds = F.log((F.col("toxic") + 0.5) / (totals[1] + 1)) - F.log((F.col("clean") + 0.5) / (totals[0] + 1))
    terms = terms.where(F.col("toxic") >= least_documents).withColumn("odds", odds).where(F.col("odds") >= least_odds)
    return {row["term"]: row["odds"] for row in terms.orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "term").limit(MAX_LEXICON).collect()}


def _terms(data: np.ndarray, ends: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """For each word its hash and those of its stems, then the words' starts, stops and bounds by text."""
    starts, stops, bounds = word_spans(data, ends, _GAP)
    hasher = SpanHasher(data, _PLAIN)
    hashes = [hasher(starts, stops)]
    for size in STEM_BYTES:
        hashes.append(np.where(stops - starts > size, ~hasher(starts, np.minimum(starts + size, stops)), np.uint64(0)))
    return hashes, starts, stops, bounds


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of either label have each word or stem, batch by batch."""
    for batch in batches:
        labels = batch.column("label").to_numpy(zero_copy_only=False)
        for first, data, ends in text_chunks(batch.column("text")):
            hashes, _, _, bounds = _terms(data, ends)
            lows = np.append(0, bounds[:-1])
            found: dict[int, list[np.ndarray]] = {0: [np.zeros(0, np.uint64)], 1: [np.zeros(0, np.uint64)]}
            for text, (low, high) in enumerate(zip(lows.tolist(), bounds.tolist())):
                found[int(labels[first + text])].append(np.unique(np.concatenate([h[low:high] for h in hashes])))
            (bad, toxic), (fine, clean) = (np.unique(np.concatenate(found[x]), return_counts=True) for x in (1, 0))
            terms = np.concatenate((bad, fine)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms), pa.array(np.append(toxic, np.zeros(len(fine), np.int64))),
                 pa.array(np.append(np.zeros(len(bad), np.int64), clean))],
                ["term", "toxic", "clean"],
            )


def _lookup(keys: np.ndarray, values: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """values[i] where asked is keys[i] (sorted), else 0."""
    if not len(keys):
        return np.zeros(len(asked))
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return np.where(keys[at] == asked, values[at], 0.0)


def _features(lexicon: dict[int, float]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = np.fromiter(lexicon, dtype=np.int64, count=len(lexicon)).view(np.uint64)
        order = np.argsort(terms)
        terms, odds = terms[order], np.fromiter(lexicon.values(), dtype=float, count=len(lexicon))[order]
        person = "\n".join(SECOND_PERSON).encode()
        person = np.sort(_terms(np.frombuffer(person, np.uint8), np.array([len(person)]))[0][0])
        for batch in batches:
            rows = [text_features(data, ends, terms, odds, person) for _, data, ends in text_chunks(batch.column("text"))]
            rows = np.concatenate(rows) if rows else np.zeros((0, len(FEATURES)))
            lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * len(FEATURES), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), batch.column("part"), lists],
                ["doc_id", "label", "part", "features"],
            )

    return run


def text_features(data: np.ndarray, ends: np.ndarray, terms: np.ndarray, odds: np.ndarray, person: np.ndarray) -> np.ndarray:
    """One row of FEATURES for each text."""
    hashes, starts, stops, bounds = _terms(data, ends)
    weight = np.zeros(len(starts))
    for h in hashes:
        weight = np.maximum(weight, _lookup(terms, odds, h))
    hit = weight > 0
    addressed = _lookup(person, np.ones(len(person)), hashes[0]) > 0

    def ranges(flags: np.ndarray) -> np.ndarray:
        return np.append(0, np.cumsum(flags, dtype=np.int64))

    lows = np.append(0, bounds[:-1])
    first = np.repeat(lows, bounds - lows)
    last = np.repeat(bounds, bounds - lows)
    place = np.arange(len(starts))
    people = ranges(addressed)
    near = people[np.minimum(place + NEAR_WORDS + 1, last)] > people[np.maximum(place - NEAR_WORDS, first)]
    upper, sign = ranges(_UPPER[data]), ranges(_SIGN[data])
    size = stops - starts
    signs = sign[stops] - sign[starts]
    disguised = (signs > 0) & (signs * 2 < size)
    shouted = (upper[stops] - upper[starts] == size) & (size > 2)
    words = np.maximum(bounds - lows, 1)
    chars = np.maximum(np.diff(np.append(0, ends)), 1)

    def by_text(flags: np.ndarray) -> np.ndarray:
        total = ranges(flags)
        return total[bounds] - total[lows]

    def by_char(flags: np.ndarray) -> np.ndarray:
        total = ranges(flags[data])
        return (total[ends] - total[np.append(0, ends[:-1])]) / chars

    strongest = np.zeros(len(ends))
    np.maximum.at(strongest, np.repeat(np.arange(len(ends)), bounds - lows)[hit], weight[hit])
    hits = by_text(hit)
    return np.column_stack([
        hits / words, np.log1p(hits), strongest, by_text(hit & near) / words, by_text(addressed) / words,
        by_char(_UPPER), by_text(shouted) / words, by_char(_EXCLAIM), by_char(_MARK), by_text(disguised) / words,
        by_text(hit & disguised) / words, np.log1p(bounds - lows),
    ])

"""Text quality from how well two dictionaries compress a text.

One zstandard dictionary is built from good labelled texts, one from bad ones.
A text that the good dictionary serves better than the bad one looks like the
good texts. A text is compressed in blocks, each on its own, since a long stretch
would soon refer to its own beginning instead of the dictionary. The difference
of the two compressed sizes, summed over all blocks, as a share of the text's
size, is calibrated to the probability of the good label.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warden.llm.labelled import fit_calibration, has_both_labels, labelled_sample, share_as_score, with_decision
from warden.session import materialize

DICTIONARY_BYTES = 110_000
BLOCK_BYTES = 4096
EXCERPTS = 4  # stretches taken from a text that is longer than its share of the training
LEVEL = 3


def quality_scores(
    docs: DataFrame, labels: DataFrame, learnable: Column, threshold: float = 0.3, per_class: int = 5000,
    training_characters: int = 8_000_000,
) -> DataFrame:
    """doc_id, score (0 to 1, higher: label 1 likelier) and predicted for every row of `docs`.

    `docs` needs doc_id and text, `labels` doc_id and quality (0 or 1). Only rows
    for which `learnable` (over doc_id) holds are learned from, and at most
    `per_class` of each label: seven tenths build the dictionaries, the rest
    calibrates. A dictionary is built from at most `training_characters`, shared out
    evenly: longer texts give stretches from beginning to end. A null or empty text scores like one that both dictionaries
    serve alike. With too few labels to have both kinds in either part, every
    document gets the share of label 1 among them.
    """
    sample, weights = labelled_sample(docs, labels, "quality", learnable, per_class)
    sample = materialize(sample, "quality-sample")
    if not has_both_labels(sample, "part < 7", "part >= 7"):
        return share_as_score(docs, sample, weights, threshold)
    learned = sample.where("part < 7")
    texts = max(row["count"] for row in learned.groupBy("label").count().collect())
    excerpts = learned.select("doc_id", "label", _excerpts(F.col("text"), training_characters // texts).alias("text"))
    dictionaries = {
        row["label"]: bytes(row["dictionary"])
        for row in excerpts.groupBy("label").applyInArrow(_dictionary, "label int, dictionary binary").collect()
    }
    measure = _differences(dictionaries)
    known = sample.where("part >= 7").select("doc_id", "text", "label")
    calibration = fit_calibration(known.mapInArrow(measure, "doc_id long, label int, difference double"), "difference", weights)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = rows.withColumn("label", F.lit(None).cast("int"))
    scored = calibration.transform(rows.mapInArrow(measure, "doc_id long, label int, difference double"))
    return with_decision(scored, threshold).select("doc_id", "score", "predicted")


def _excerpts(text: Column, characters: int) -> Column:
    """The text if it is short enough, else evenly spaced stretches of it with that many characters in all."""
    size = max(characters // EXCERPTS, 1)
    gap = (F.length(text) - size) / max(EXCERPTS - 1, 1)
    stretches = [text.substr(F.floor(gap * i).cast("int") + 1, F.lit(size)) for i in range(EXCERPTS)]
    return F.when(F.length(text) <= characters, text).otherwise(F.concat(*stretches))


def _dictionary(table: pa.Table) -> pa.Table:
    """A dictionary for the excerpts of one label; they are bounded, so one task holds them."""
    import zstandard

    texts = [text.encode() for text in table.sort_by("doc_id").column("text").to_pylist() if text]
    try:
        content = zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:  # too few texts to select from: they are the dictionary
        content = b"\n".join(texts)[-DICTIONARY_BYTES:] or b"\n" * 8
    return pa.table({"label": table.column("label").slice(0, 1), "dictionary": pa.array([content], pa.binary())})


def _differences(dictionaries: dict[int, bytes]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        bad, good = (
            zstandard.ZstdCompressor(
                level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionaries[label]),
                write_content_size=False, write_dict_id=False,
            )
            for label in (0, 1)
        )
        for batch in batches:
            found = []
            for text in batch.column("text"):
                data = (text.as_py() or "").encode()
                blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
                surplus = sum(len(bad.compress(b)) - len(good.compress(b)) for b in blocks)
                found.append(surplus / len(data) if data else 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array(found, pa.float64())],
                ["doc_id", "label", "difference"],
            )

    return run

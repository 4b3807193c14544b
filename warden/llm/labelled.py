"""Bounded samples of labelled documents, and calibration of scores on them."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document's label may not be learned from: crc32 of its id as text, modulo `folds`."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, learnable: Column, per_class: int) -> tuple[DataFrame, dict[int, float]]:
    """doc_id, text, label (0 or 1) and part (0 to 9) of at most `per_class` learnable documents of each class.

    The choice follows a hash of doc_id, so it does not change with the layout
    of the tables. Rows with other labels or a null doc_id are left out. Also
    returns how many learnable labels each sampled one of its class stands for.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(target).cast("int").alias("label"))
    known = known.where(F.col("doc_id").isNotNull() & learnable)
    counts = {row["label"]: row["count"] for row in known.where("label in (0, 1)").groupBy("label").count().collect()}
    weights = {label: max(counts.get(label, 0) / per_class, 1.0) for label in (0, 1)}
    order = F.xxhash64(F.lit(7), "doc_id")
    chosen = None
    for label in (0, 1):
        some = known.where(F.col("label") == label).orderBy(order, "doc_id").limit(per_class)
        chosen = some if chosen is None else chosen.unionAll(some)
    chosen = chosen.groupBy("doc_id").agg(F.max("label").alias("label"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.join(chosen, "doc_id").withColumn("part", F.pmod(F.xxhash64(F.lit(8), "doc_id"), F.lit(10))), weights


def _weight(weights: dict[int, float]) -> Column:
    return F.when(F.col("label") == 1, weights[1]).otherwise(weights[0])


def has_both_labels(sample: DataFrame, *parts: str) -> bool:
    """Whether each condition on `part` leaves texts of both labels."""
    return min(sample.agg(*[F.count_distinct(F.when(F.expr(p), F.col("label"))) for p in parts]).first()) == 2


def share_as_score(docs: DataFrame, sample: DataFrame, weights: dict[int, float], threshold: float) -> DataFrame:
    """Scores where nothing can be learned: each document gets the weighted share of label 1, or 0.5 without a sample."""
    share = sample.agg(F.sum(F.col("label") * _weight(weights)) / F.sum(_weight(weights))).first()[0]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(0.5 if share is None else share).alias("calibrated"))
    return with_decision(rows, threshold).select("doc_id", "score", "predicted")


def fit_calibration(scored: DataFrame, score: str, weights: dict[int, float]) -> IsotonicRegressionModel:
    """A rising step function from `score` to the share of label 1, fitted on a bounded sample.

    The weights undo the sample's bounds, so that the share is that of all
    learnable labels, whatever the size of the table.
    """
    return IsotonicRegression(featuresCol=score, labelCol="label", predictionCol="calibrated", weightCol="weight").fit(
        scored.select(
            F.col(score).cast("double").alias(score), F.col("label").cast("double").alias("label"), _weight(weights).alias("weight")
        )
    )


def with_decision(scored: DataFrame, threshold: float) -> DataFrame:
    """Adds the calibrated score as `score`, within 0 and 1, and `predicted`."""
    score = F.least(F.greatest(F.col("calibrated"), F.lit(0.0)), F.lit(1.0))
    return scored.withColumn("score", score).withColumn("predicted", (F.col("score") >= threshold).cast("int"))

"""Toxicity scores from confirmed toxic examples and unlabelled text.

Non-negative positive-unlabelled learning: the risk of calling clean text
toxic is estimated from unlabelled text, less the share that the class prior
says is toxic. When that estimate falls below zero the model overfits, and the
step is taken the other way.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from barlake.llm import bytetext
from barlake.llm.learning import FEATURE_BITS, by_hash, collect_features, fold, logistic, word_features
from barlake.sources.tables import read_table

MAX_POSITIVES = 10_000
MAX_UNLABELLED = 20_000
KEPT_FEATURES = 2_000
MIN_DEVIATION = 2.5
STEPS = 400
LEARNING_RATE = 0.05
WEIGHT_DECAY = 1e-4


class LinearModel(NamedTuple):
    """One weight per hashed word, zero for words without evidence."""

    weights: np.ndarray
    bias: float


def _shares(texts: list[np.ndarray]) -> np.ndarray:
    """Share of the texts that hold each feature."""
    counts = np.zeros(1 << FEATURE_BITS)
    for features in texts:
        counts[features] += 1
    return counts / len(texts)


def _select(positive: list[np.ndarray], unlabelled: list[np.ndarray]) -> np.ndarray:
    """The features whose share in the toxic examples stands out most from the unlabelled text."""
    p, u = _shares(positive), _shares(unlabelled)
    error = np.sqrt((p + 1 / len(positive)) / len(positive) + (u + 1 / len(unlabelled)) / len(unlabelled))
    z = (p - u) / error
    best = np.argsort(-np.abs(z), kind="stable")[:KEPT_FEATURES]
    return best[np.abs(z[best]) > MIN_DEVIATION]


def train(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> LinearModel:
    """Fit a linear model by the non-negative risk with logistic loss.

    Without toxic examples, unlabelled text or a prior between 0 and 1, every
    text scores the prior.
    """
    weights = np.zeros(1 << FEATURE_BITS)
    if not positive or not unlabelled or not 0 < prior < 1:
        return LinearModel(weights, float(np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))))
    chosen = _select(positive, unlabelled)
    place = np.full(1 << FEATURE_BITS, -1)
    place[chosen] = np.arange(len(chosen))
    rows, columns = [], []
    for i, features in enumerate(positive + unlabelled):
        at = place[features]
        at = at[at >= 0]
        rows.append(np.full(len(at), i))
        columns.append(at)
    rows, columns = np.concatenate(rows), np.concatenate(columns)
    n_p, n_u = len(positive), len(unlabelled)
    is_p = np.arange(n_p + n_u) < n_p
    w = np.zeros(len(chosen) + 1)
    w[-1] = np.log(prior / (1 - prior))
    mean, spread = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        score = np.bincount(rows, w[columns], n_p + n_u) + w[-1]
        toxic = logistic(score)
        clean_loss = np.logaddexp(0, score)
        clean_risk = clean_loss[~is_p].mean() - prior * clean_loss[is_p].mean()
        clean_slope = np.where(is_p, -prior * toxic / n_p, toxic / n_u)
        slope = np.where(is_p, -prior * (1 - toxic) / n_p, 0) + clean_slope if clean_risk >= 0 else -clean_slope
        gradient = np.append(np.bincount(columns, slope[rows], len(chosen)), slope.sum())
        gradient[:-1] += WEIGHT_DECAY * w[:-1] * prior
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.999 * spread + 0.001 * gradient ** 2
        w -= LEARNING_RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    weights[chosen] = w[:-1]
    return LinearModel(weights, float(w[-1]))


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> LinearModel:
    """Train on at most ``MAX_POSITIVES`` toxic and ``MAX_UNLABELLED`` other documents.

    Labels of the held-out fold are never read. The class prior is the share
    of toxic rows among all training labels.
    """
    known = labels.where(fold("doc_id") != 0).where("toxic is not null")
    prior = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    positives = by_hash(known.where("toxic = 1").select("doc_id").distinct(), MAX_POSITIVES).withColumn("label", F.lit(1))
    others = by_hash(documents.where(fold("doc_id") != 0).select("doc_id"), MAX_UNLABELLED).distinct()
    sample = collect_features(documents, positives.unionByName(others.withColumn("label", F.lit(0))))
    return train([f for y, f in sample if y == 1], [f for y, f in sample if y == 0], prior)


def _scores(batch: pa.RecordBatch, text: str, model: LinearModel) -> np.ndarray:
    row, feature = word_features(batch.column(text))
    return logistic(np.bincount(row, model.weights[feature], batch.num_rows) + model.bias)


def score_toxicity(documents: DataFrame, model: LinearModel, text: str = "text", name: str = "score") -> DataFrame:
    """Add the probability of being toxic to every row, in place of any column of that name.

    Null and empty texts get the score of a text without evidence.
    """
    if name == text:
        raise ValueError(f"{name!r} would replace the text column")
    held = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.drop(name)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bytetext.small_batches(batches, text):
            yield pa.record_batch([*batch.columns, pa.array(_scores(batch, text, held.value))], [*batch.schema.names, name])

    return rows.mapInArrow(score, StructType([*rows.schema.fields, StructField(name, DoubleType())]))


def drop_toxic(documents: DataFrame, model: LinearModel, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """Keep the rows that score below ``threshold``; all columns stay as they are."""
    held = documents.sparkSession.sparkContext.broadcast(model)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bytetext.small_batches(batches, text):
            yield batch.filter(pa.array(_scores(batch, text, held.value) < threshold))

    return documents.mapInArrow(clean, documents.schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, and whether its label was held out from training."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(documents, read_table(spark, folder, "labels"))
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", (fold("doc_id") == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))

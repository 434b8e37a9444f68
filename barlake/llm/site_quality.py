"""Document quality from a text classifier and the record of the site it comes from.

Sites with few documents say little about themselves, so their share of good
documents is shrunk towards the share of the level above: path towards host,
host towards the whole corpus. How strongly, the spread between the groups of
a level decides (empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import bytetext
from barlake.llm.fertility import base_counts
from barlake.llm.learning import by_hash, fold, logistic
from barlake.llm.staging import settle
from barlake.sources.tables import read_table

MAX_EXAMPLES = 20_000
STEPS = 60
RIDGE = 1e-2
CERTAIN = 1e-3
MEASURES = ("words", "word length", "repeated words", "repeated lines", "symbols", "capitals", "digits", "marks", "white space")
CLASSES = (bytetext.byte_class(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), bytetext.byte_class(b"0123456789"),
           bytetext.byte_class(b".,;:!?'\"()-"), bytetext.WHITESPACE)


class QualityModel(NamedTuple):
    """Logistic model over standardised text measures."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray


def text_measures(column: pa.Array) -> np.ndarray:
    """One row of ``MEASURES`` per text: logarithmic sizes and shares."""
    data, offsets = bytetext.utf8(column)
    base = base_counts(column)
    words = np.maximum(base["n_words"], 1)
    size = np.maximum(np.diff(offsets), 1)
    lines = np.maximum(bytetext.per_document(bytetext.NEWLINE[data], offsets) + 1, 1)
    return np.column_stack([
        np.log1p(base["n_words"]), base["word_chars"] / words, base["n_repeat_words"] / words,
        base["n_dup_lines"] / lines, base["n_symbols"] / size,
        *[bytetext.per_document(table[data], offsets) / size for table in CLASSES]])


def train(measures: np.ndarray, good: np.ndarray) -> QualityModel:
    """Ridge logistic regression by Newton steps, with squares so that both ends of a measure can count against a text."""
    if not len(good):
        return QualityModel(np.zeros(2 * len(MEASURES)), np.ones(2 * len(MEASURES)), np.zeros(2 * len(MEASURES) + 1))
    x = _expand(measures)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(STEPS):
        p = logistic(x @ w)
        slope = x.T @ (p - good) / len(x) + RIDGE * w
        curve = (x.T * (p * (1 - p))) @ x / len(x) + RIDGE * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w -= step / max(1, np.abs(step).max())
    return QualityModel(mean, scale, w)


def _expand(measures: np.ndarray) -> np.ndarray:
    return np.column_stack([measures, measures ** 2])


def fit_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on at most ``MAX_EXAMPLES`` labelled documents, none of the held-out fold."""
    known = labels.where(fold("doc_id") != 0).where("quality is not null").groupBy("doc_id").agg(
        F.min("quality").cast("double").alias("label"))
    # The sample is bounded, hence the broadcast.
    chosen = F.broadcast(by_hash(known, MAX_EXAMPLES))
    sample = documents.select("doc_id", "text").join(chosen, "doc_id").select("label", "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bytetext.small_batches(batches, "text"):
            rows = text_measures(batch.column("text"))
            yield pa.record_batch([batch.column("label"), pa.array(list(rows), pa.list_(pa.float64()))], ["label", "measures"])

    rows = sample.mapInArrow(measure, "label double, measures array<double>").collect()
    return train(np.array([r.measures for r in rows]).reshape(-1, len(MEASURES)), np.array([r.label for r in rows]))


def score_texts(documents: DataFrame, model: QualityModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``text_score``, the classifier's probability that the text is good."""
    held = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(*keep, "text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, scale, weights = held.value
        for batch in bytetext.small_batches(batches, "text"):
            x = (_expand(text_measures(batch.column("text"))) - mean) / scale
            yield pa.record_batch([*[batch.column(c) for c in keep], pa.array(logistic(x @ weights[:-1] + weights[-1]))],
                                  [*keep, "text_score"])

    fields = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in keep)
    return rows.mapInArrow(score, f"{fields}, text_score double")


def shrink_levels(scored: DataFrame, levels: list[str]) -> DataFrame:
    """Shrunken share of good documents for every group of ``levels``, coarse to fine.

    Each level's variance between groups beyond chance gives the number of
    documents that its parent counts for. Null keys form a group of their own.
    ``record`` lists what the share is made of, from the whole corpus down:
    number and score sum of the documents, and the parent's weight.
    """
    keys: list[str] = []
    whole = scored.agg(F.count("*").alias("n"), F.sum("text_score").alias("sum")).first()
    total = whole.sum / whole.n if whole.n else 0.5

    def entry(n, score_sum, weight) -> Column:
        return F.array(F.struct(F.lit(n).cast("double").alias("n"), F.lit(score_sum).cast("double").alias("sum"),
                                F.lit(weight).cast("double").alias("weight")))

    parent = None
    for level in levels:
        keys = [*keys, level]
        groups = scored.groupBy(*keys).agg(F.count("*").alias("n"), F.avg("text_score").alias("mean"),
                                           F.coalesce(F.var_samp("text_score"), F.lit(0.0)).alias("within"))
        if parent is None:
            groups = groups.withColumn("above", F.lit(total)).withColumn("record", entry(whole.n, whole.sum or 0.0, 0.0))
        else:
            up = parent.select(*[F.col(k).alias(f"_{k}") for k in keys[:-1]], F.col("share").alias("above"), "record")
            match = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys[:-1]]
            groups = groups.join(up, match).drop(*[f"_{k}" for k in keys[:-1]])
        groups = settle(groups)
        # Moment estimates: variance inside groups, and between groups less what sampling explains.
        spread = groups.agg(
            (F.sum(F.expr("(n - 1) * within")) / F.greatest(F.sum(F.expr("n - 1")), F.lit(1))).alias("inside"),
            (F.sum(F.expr("n * power(mean - above, 2)")) / F.sum("n")).alias("between"),
            (F.count("*") / F.sum("n")).alias("noise")).first()
        inside = spread.inside or 0.0
        between = max((spread.between or 0.0) - inside * (spread.noise or 0.0), 1e-6)
        weight = inside / between
        parent = groups.select(
            *keys, ((F.col("n") * F.col("mean") + weight * F.col("above")) / (F.col("n") + weight)).alias("share"),
            F.concat("record", entry(F.col("n"), F.col("n") * F.col("mean"), weight)).alias("record"))
    return parent


#: Share of good documents among the others of the site: every level's sum and number without this
#: document, shrunk towards the level above. A level without others takes over the share above it.
OTHERS_SHARE = """
aggregate({record}, cast(0.5 as double), (above, level) -> if(
    level.n - 1 + level.weight <= 0, above,
    (greatest(level.sum - text_score, 0) + level.weight * above) / (level.n - 1 + level.weight)))
"""


def judge_quality(documents: DataFrame, labels: DataFrame, levels: list[str]) -> DataFrame:
    """``doc_id``, ``text_score``, ``site_share``, ``quality`` and ``kept`` of every document.

    ``levels`` names the columns of the site hierarchy, such as host and
    path. The site's shrunken odds, relative to the whole corpus, are combined
    with the classifier's odds; documents of at least even odds are kept. A
    document's own score counts in its text's odds only, not in its site's. Null
    and empty texts are scored as texts without words.
    """
    scored = settle(score_texts(documents, fit_quality(documents, labels), ["doc_id", *levels]))
    shares = shrink_levels(scored, levels)
    shares = shares.select(*[F.col(k).alias(f"_{k}") for k in levels], "record")
    joined = (scored.join(shares, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in levels])
              .withColumn("site_share", F.expr(OTHERS_SHARE.format(record="record")))
              .withColumn("overall", F.expr(OTHERS_SHARE.format(record="slice(record, 1, 1)"))))

    def log_odds(name: str):
        p = F.greatest(F.least(F.col(name), F.lit(1 - CERTAIN)), F.lit(CERTAIN))
        return F.log(p / (1 - p))

    evidence = log_odds("text_score") + log_odds("site_share") - log_odds("overall")
    return (joined.withColumn("quality", 1 / (1 + F.exp(-evidence)))
            .select("doc_id", "text_score", "site_share", "quality", (F.col("quality") >= 0.5).alias("kept")))


def document_site_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, with its source as host and its language section as path."""
    return judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), ["source", "lang"])

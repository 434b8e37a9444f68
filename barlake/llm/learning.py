"""Bounded training samples and word features for the text classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm import bytetext

FEATURE_BITS = 18
STEM_BYTES = 5


def fold(doc_id) -> Column:
    """Fold 0 to 4 of a document by its id; fold 0 is held out from training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def word_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, hashed word or stem) pairs of a text column, in row order.

    Words are runs of ASCII letters and digits and of all non-ASCII
    characters, with A-Z lower-cased. A stem is the first five bytes of a word,
    so that inflected forms share their evidence.
    """
    data, offsets = bytetext.utf8(column)
    words = bytetext.pieces(data, offsets, bytetext.NOT_ALNUM, fold_case=True, stem_bytes=STEM_BYTES)
    features = np.concatenate([words.hash, ~words.stem]) >> np.uint64(64 - FEATURE_BITS)
    keys = np.unique((np.tile(words.doc, 2) << FEATURE_BITS) | features.astype(np.int64))
    return keys >> FEATURE_BITS, keys & ((1 << FEATURE_BITS) - 1)


def by_hash(ids: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` ids, picked by hash so that reruns pick the same.

    Only the range of hashes that holds about twice as many ids is sorted, so
    the one task that picks them gets few rows, however many there are.
    """
    share = min(1.0, 2 * limit / max(ids.count(), 1))
    least = F.lit(int(-(1 << 63) + share * ((1 << 64) - (1 << 12))))
    return ids.where(F.xxhash64("doc_id") <= least).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def logistic(x: np.ndarray) -> np.ndarray:
    """Logistic function without overflow."""
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def collect_features(documents: DataFrame, chosen: DataFrame) -> list[tuple[int, np.ndarray]]:
    """(label, distinct features) of the chosen documents.

    ``chosen`` (doc_id, label) is a bounded sample, hence the broadcast.
    """
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bytetext.small_batches(batches, "text"):
            row, feature = word_features(batch.column("text"))
            cuts = np.searchsorted(row, np.arange(batch.num_rows + 1)) * 4
            raw = feature.astype("<u4").tobytes()
            yield pa.record_batch([batch.column("label"),
                                   pa.array([raw[a:b] for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
                                  ["label", "features"])

    rows = sample.mapInArrow(extract, "label int, features binary").collect()
    return [(r.label, np.frombuffer(r.features, "<u4")) for r in rows]

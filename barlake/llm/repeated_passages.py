"""Passages that documents share, found by content-defined chunks.

A gear hash rolls over the bytes of every text, and a chunk ends where the
hash is the greatest of its neighbourhood. The cuts depend on nearby bytes
only, so an insertion shifts no cut beyond itself, and a shared passage
yields the same chunks wherever it stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm import bytetext
from barlake.sources.tables import read_table

GEAR = np.random.default_rng(11).integers(0, 1 << 32, 256, dtype=np.uint32)
GEAR_STEPS = 4
REACH = 16
MIN_WORDS = 25


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Rolling hash over the last 16 bytes at every place, two bits of shift per byte."""
    hashes = GEAR[data]
    for step in range(GEAR_STEPS):
        back = 1 << step
        if len(hashes) > back:
            shifted = hashes[:-back] << np.uint32(2 * back)
            hashes = np.concatenate([hashes[:back], hashes[back:] + shifted])
    return hashes


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Places after which a chunk of one text ends; the end of the text is always one.

    A cut stands where the hash exceeds all of the 16 before and is not
    exceeded by the 16 after, so chunks have at least 17 bytes, save the first and last.
    """
    n = len(data)
    if not n:
        return np.empty(0, np.int64)
    hashes = gear_hashes(data).astype(np.int64)
    padded = np.concatenate([np.full(REACH, -1), hashes, np.full(REACH, -1)])
    # Greatest of 16 neighbours from each place on, by doubling.
    window = padded
    for step in range(REACH.bit_length() - 1):
        window = np.maximum(window[:-(1 << step)], window[1 << step:])
    before, after = window[:n], window[REACH + 1:REACH + 1 + n]
    after = np.append(after, np.full(n - len(after), -1))
    cuts = np.flatnonzero((hashes > before) & (hashes >= after)) + 1
    return np.append(cuts[cuts < n], n)


def document_chunks(documents: DataFrame) -> DataFrame:
    """Chunks of every text: ``doc_id, text_hash, chunk, start, end, words, digest``; places are in bytes.

    Null and empty texts have none. Words are counted where they begin.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bytetext.small_batches(batches, "text"):
            data, offsets = bytetext.utf8(batch.column("text"))
            words = bytetext.pieces(data, offsets, bytetext.WHITESPACE).start
            ends = [chunk_ends(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            counts = [len(e) for e in ends]
            doc = np.repeat(np.arange(len(ends)), counts)
            end = np.concatenate(ends) if ends else np.empty(0, np.int64)
            first = np.append(True, doc[1:] != doc[:-1])[:len(doc)]
            start = np.where(first, 0, np.append(0, end[:-1])[:len(end)])
            base = offsets[doc]
            raw = data.tobytes()
            digests = np.fromiter((xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(base + start, base + end)),
                                  np.uint64, len(doc)).view(np.int64)
            texts = np.array([xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], np.uint64)
            yield pa.record_batch(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(texts.view(np.int64)[doc]),
                 pa.array((np.arange(len(doc)) - (np.cumsum(counts) - counts)[doc]).astype(np.int32)),
                 pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)),
                 pa.array((np.searchsorted(words, base + end) - np.searchsorted(words, base + start)).astype(np.int32)),
                 pa.array(digests)],
                ["doc_id", "text_hash", "chunk", "start", "end", "words", "digest"])

    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type}, text_hash long, chunk int, start int, end int, words int, digest long")


def repeated_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages whose chunks also stand in another document.

    A passage is a run of repeated chunks with at least ``min_words`` words. It
    is returned in spans of chunks with the same ``first_doc_id``, the smallest id
    that holds the chunk; ``start`` and ``end`` are in bytes, ``words`` counts
    those of the span. A span can be cut from every document but
    ``first_doc_id``, so one holder of each chunk keeps it, also where passages of
    different documents adjoin. The chunks at a passage's edges reach beyond it and
    are not counted, which can take some 20 words, so the default finds shared
    passages of over 50 words.
    """
    chunks = document_chunks(documents)
    shared = (chunks.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"))
              .where("first_doc_id < last").drop("last"))
    text = ["doc_id", "text_hash"]

    def stretch(*keys: str) -> Column:
        """The same number for chunks that follow each other among those with equal keys."""
        return F.col("chunk") - F.dense_rank().over(Window.partitionBy(*keys).orderBy("chunk"))

    runs = (chunks.join(shared, "digest").withColumn("run", stretch(*text))
            .withColumn("span", stretch(*text, "first_doc_id")))
    return (runs.dropDuplicates([*text, "chunk"]).groupBy(*text, "run", "first_doc_id", "span")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words"))
            .withColumn("run_words", F.sum("words").over(Window.partitionBy(*text, "run")))
            .where(F.col("run_words") >= min_words)
            .select("doc_id", "start", "end", "words", "first_doc_id"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that the documents share."""
    return repeated_passages(read_table(spark, folder, "documents"))

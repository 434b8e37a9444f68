"""Packs tokenised documents into as few fixed-length sequences as it can.

Only the histogram of lengths goes through the driver. Patterns of a few
lengths that fill a sequence are fitted to it by non-negative least squares,
the repeat counts are rounded, and what is left over is packed best-fit.
"""

from __future__ import annotations

import os
import re
import struct
import unicodedata
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barlake.llm import bytetext
from barlake.llm.staging import settle
from barlake.sources.tables import read_table

CAPACITY = 2048
END_OF_TEXT = 0
VOCABULARY = "word_bpe_49k.json"
MAX_CACHED_WORDS = 1_000_000
PATTERN_DOCUMENTS = 6
FIT_STEPS = 500
RANK_BUCKETS = 256

# Symbols after a word are tokens of their own, so splitting them off leaves fewer different words.
TRAILING_SYMBOLS = re.compile(rb"(?<=[a-z])([!-/:-@\[-`{-~]+)(?=[\t-\r ]|$)")

# Byte-level vocabularies spell the bytes that are no visible Latin-1 character by characters from U+0100 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_SPELLING = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


class WordCodes(dict):
    """Token ids of words as little-endian 32-bit integers, encoded when first asked for."""

    def __init__(self, tokenizer: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer)
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if text.isalpha() and text == text.lower() and unicodedata.is_normalized("NFC", text):
            # A word of small letters passes normalisation and splitting unchanged.
            ids = [t.id for t in self.model.tokenize(word.decode("latin-1").translate(BYTE_SPELLING))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        code = self[word] = struct.pack(f"<{len(ids)}I", *ids)
        return code


_CODES: dict[str, WordCodes] = {}


def tokenize(texts: list[bytes], tokenizer: str) -> list[bytes]:
    """Token ids of UTF-8 texts as little-endian 32-bit integers, without special tokens added.

    ``tokenizer`` is a byte-level vocabulary that lower-cases, drops white
    space and never merges over it. So every word is encoded once and looked
    up afterwards.
    """
    if tokenizer not in _CODES:
        _CODES[tokenizer] = WordCodes(tokenizer)
    codes = _CODES[tokenizer]
    out = []
    for text in texts:
        if len(codes) > MAX_CACHED_WORDS:
            codes.clear()
        if b"<|" not in text:  # else it may hold a special token, which is case-sensitive
            text = TRAILING_SYMBOLS.sub(rb" \1", text.lower())
        out.append(b"".join(map(codes.__getitem__, text.split())))
    return out


def cut_pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Token pieces of every document: ``doc_id, piece, start, length, ids_crc32``.

    Each document ends with the id 0. Only documents longer than ``capacity``
    are cut; null and empty texts are one piece of one token.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        for batch in bytetext.small_batches(batches, "text"):
            texts = batch.column("text").cast(pa.large_binary()).fill_null(b"").to_pylist()
            rows = []
            for row, ids in enumerate(tokenize(texts, tokenizer)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            row, piece, start, length, crc = np.array(rows, np.int64).T
            yield pa.record_batch([batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)),
                                   pa.array(start), pa.array(length), pa.array(crc)],
                                  ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


def length_patterns(capacity: int, most: int = PATTERN_DOCUMENTS) -> list[tuple[int, ...]]:
    """Patterns that fill a sequence: up to ``most`` - 1 pieces of one length and one that fills the rest."""
    patterns = {(capacity,)}
    for count in range(1, most):
        for length in range(1, (capacity - 1) // count + 1):
            rest = capacity - count * length
            patterns.add(tuple(sorted((length,) * count + (rest,), reverse=True)))
    return sorted(patterns)


def fit_repeats(histogram: np.ndarray, patterns: list[tuple[int, ...]]) -> np.ndarray:
    """How often to use each pattern: non-negative least squares by accelerated projected gradient."""
    width = max(map(len, patterns))
    lengths = np.array([p + (0,) * (width - len(p)) for p in patterns])
    target = histogram.astype(float)
    target[0] = 0

    def made(x: np.ndarray) -> np.ndarray:
        out = np.bincount(lengths.ravel(), np.repeat(x, width), len(histogram))
        out[0] = 0
        return out

    def slope(x: np.ndarray) -> np.ndarray:
        return (made(x) - target)[lengths].sum(axis=1, where=lengths > 0)

    # The largest eigenvalue, by power iteration, bounds the step.
    probe = np.ones(len(patterns))
    for _ in range(30):
        probe = made(probe)[lengths].sum(axis=1, where=lengths > 0)
        scale = np.linalg.norm(probe)
        probe /= scale
    x = ahead = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(FIT_STEPS):
        new = np.maximum(0, ahead - slope(ahead) / (1.05 * scale))
        following = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead = new + (momentum - 1) / following * (new - x)
        x, momentum = new, following
    return x


def plan_sequences(histogram: np.ndarray, capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, number of sequences) that use every piece of the histogram exactly once."""
    left = histogram.astype(np.int64).copy()
    plan = []
    patterns = length_patterns(capacity)
    repeats = fit_repeats(histogram, patterns)
    for i in np.argsort(-repeats, kind="stable"):
        if repeats[i] < 0.5:
            break
        lengths, needed = np.unique(patterns[i], return_counts=True)
        count = int(min(round(repeats[i]), (left[lengths] // needed).min()))
        if count:
            left[lengths] -= count * needed
            plan.append((patterns[i], count))
    return plan + pack_best_fit(left, capacity)


def pack_best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over a histogram; sequences with equal contents are handled together."""
    room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    sizes: list[int] = []

    def put(lengths: tuple[int, ...], count: int) -> None:
        free = capacity - sum(lengths)
        if free not in room:
            room[free] = []
            insort(sizes, free)
        room[free].append((lengths, count))

    for length in range(capacity, 0, -1):
        count = int(left[length])
        while count:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                each = capacity // length
                if count >= each:
                    put((length,) * each, count // each)
                    count %= each
                if count:
                    put((length,) * count, 1)
                break
            free = sizes[at]
            lengths, open_count = room[free].pop()
            if not room[free]:
                del room[free]
                sizes.pop(at)
            each = min(free // length, max(1, count // open_count))
            used = min(open_count, count // each)
            put(lengths + (length,) * each, used)
            if used < open_count:
                put(lengths, open_count - used)
            count -= used * each
    return [entry for entries in room.values() for entry in entries]


def _slots(plan: list[tuple[tuple[int, ...], int]], histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where the pieces of each length go, as runs: first place, sequence and offset, and each length's first place."""
    base = np.concatenate([[0], np.cumsum(histogram)[:-1]]).astype(np.int64)
    following = base.copy()
    runs, sequence = [], 0
    for lengths, count in plan:
        offset = 0
        for length in lengths:
            runs.append((following[length], sequence, offset))
            following[length] += count
            offset += length
        sequence += count
    place, first, offset = np.array(sorted(runs), np.int64).reshape(-1, 3).T
    return place, first, offset, base


def number_by_length(pieces: DataFrame) -> DataFrame:
    """Add ``rank``, from 0 among the pieces of one length, without sorting a common length in one task."""
    parts = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(RANK_BUCKETS)))
    counts = parts.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    return (parts.withColumn("row", F.row_number().over(within)).join(offsets, ["length", "bucket"])
            .withColumn("rank", F.col("before") + F.col("row") - 1).drop("bucket", "before", "row"))


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens."""
    pieces = settle(pieces)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    slots = pieces.sparkSession.sparkContext.broadcast(_slots(plan_sequences(histogram, capacity), histogram))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        start, sequence, offset, base = slots.value
        at = base[length.to_numpy()] + rank.to_numpy()
        run = np.searchsorted(start, at, "right") - 1
        return pd.DataFrame({"sequence_id": sequence[run] + at - start[run], "offset": offset[run]})

    names = pieces.columns
    return (number_by_length(pieces).select(*names, place("length", "rank").alias("_place"))
            .select(*names, "_place.sequence_id", "_place.offset"))


def pack_documents(documents: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise and pack all documents; see :func:`cut_pieces` and :func:`pack_pieces`.

    ``tokenizer`` is a vocabulary file that every executor can read, by
    default one in the folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack_pieces(cut_pieces(documents, tokenizer, capacity), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))

"""Finds benchmark items inside training documents, also when a few words differ.

Every document is looked at in windows as long as the items. A window's
SimHash is looked up in a multi-index of the items' SimHashes, and the items
found are compared by their exact shingles.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type

from barlake.llm import bytetext
from barlake.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
INDEX_BLOCKS = 4
BLOCK_FLIPS = 4
MAX_DISTANCE = INDEX_BLOCKS * (BLOCK_FLIPS + 1) - 1
ITEMS_BYTES = 1 << 20
ITEMS_COUNT = 2_000
PRESENCE_BITS = 20


class Match(NamedTuple):
    """Best window of one item in one document, in words from 0; the end is exclusive."""

    doc: int
    item: int
    first_word: int
    end_word: int
    distance: int
    similarity: float


def _shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of a text column and the row where each lies.

    Words are runs of letters and digits in lower case; ASCII punctuation and
    white space only separate them.
    """
    data, offsets = bytetext.utf8(pc.utf8_lower(column.cast(pa.large_string())))
    words = bytetext.pieces(data, offsets, bytetext.NOT_ALNUM)
    hashes, whole = bytetext.shingles(words.hash, words.doc, SHINGLE_WORDS)
    return hashes[whole], words.doc[:len(hashes)][whole]


def window_fingerprints(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """SimHash of the windows of ``width`` shingles at ``starts``; repeated shingles weigh more."""
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    total = np.zeros((len(hashes) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=total[1:])
    votes = total[starts + width] - total[starts]
    return np.packbits(2 * votes > width, axis=1).view(">u8").ravel().astype(np.uint64)


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared over total shingle weight, where a shingle weighs as often as it occurs."""
    x, y = Counter(a.tolist()), Counter(b.tolist())
    shared = (x & y).total()
    return shared / (len(a) + len(b) - shared)


class BenchmarkIndex:
    """Shingles and SimHashes of a bounded set of items.

    Fingerprints are cut into four blocks of 16 bits. Two fingerprints at most
    19 bits apart differ by at most four bits in some block, so looking up
    every block among the items' variants of up to four flips misses none.
    """

    def __init__(self, texts: list[str | None]):
        hashes, item = _shingles(pa.array(texts, pa.string()))
        cuts = np.searchsorted(item, np.arange(len(texts) + 1))
        self.items = [hashes[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
        widths = np.diff(cuts)
        self.known, inverse = np.unique(hashes, return_inverse=True)
        self.present = np.zeros(1 << PRESENCE_BITS, bool)
        self.present[self.known >> np.uint64(64 - PRESENCE_BITS)] = True
        # Shingles of the items of each length, as flags over the known shingles.
        self.by_width = {}
        for width in np.unique(widths[widths > 0]):
            flags = np.zeros(len(self.known), bool)
            flags[inverse[widths[item] == width]] = True
            self.by_width[int(width)] = flags
        self.fingerprints = np.array([window_fingerprints(h, np.zeros(1, int), len(h))[0] if len(h) else 0
                                      for h in self.items], np.uint64)
        usable = np.flatnonzero(widths)
        masks = np.array([sum(1 << b for b in bits) for k in range(BLOCK_FLIPS + 1)
                          for bits in combinations(range(16), k)], np.uint16)
        self.blocks = []
        for block in range(INDEX_BLOCKS):
            variants = (self._block(self.fingerprints[usable], block)[:, None] ^ masks).ravel()
            order = np.argsort(variants, kind="stable")
            starts = np.searchsorted(variants[order], np.arange((1 << 16) + 1))
            self.blocks.append((starts, np.repeat(usable, len(masks))[order]))

    @staticmethod
    def _block(fingerprints: np.ndarray, block: int) -> np.ndarray:
        return ((fingerprints >> np.uint64(16 * block)) & np.uint64(0xFFFF)).astype(np.uint16)

    def near(self, fingerprint: np.uint64) -> list[tuple[int, int]]:
        """(item, distance) of all items within ``MAX_DISTANCE`` bits."""
        found = np.unique(np.concatenate([
            items[starts[key]:starts[key + 1]] for block, (starts, items) in enumerate(self.blocks)
            for key in [int(self._block(fingerprint, block))]]))
        distance = np.bitwise_count(self.fingerprints[found] ^ fingerprint)
        near = distance <= MAX_DISTANCE
        return list(zip(found[near].tolist(), distance[near].tolist()))

    def find(self, column: pa.Array) -> list[Match]:
        """The best window of every item in every text, if similar enough."""
        hashes, doc = _shingles(column)
        at = np.flatnonzero(self.present[hashes >> np.uint64(64 - PRESENCE_BITS)])
        place = np.minimum(np.searchsorted(self.known, hashes[at]), max(len(self.known) - 1, 0))
        real = self.known[place] == hashes[at] if len(at) else np.zeros(0, bool)
        at, place = at[real], place[real]
        matches = []
        for row in np.unique(doc[at]):
            lo, hi = np.searchsorted(doc, [row, row + 1])
            mine = slice(*np.searchsorted(at, [lo, hi]))
            matches += self._find_in(int(row), hashes[lo:hi], at[mine] - lo, place[mine])
        return matches

    def _find_in(self, row: int, hashes: np.ndarray, at: np.ndarray, place: np.ndarray) -> list[Match]:
        best: dict[int, Match] = {}
        for item_width, flags in self.by_width.items():
            hits = at[flags[place]]
            width = min(item_width, len(hashes))
            # A similar window shares at least this many shingles with the item, whatever the item.
            least = int(np.ceil(MIN_SIMILARITY * (width + item_width) / (1 + MIN_SIMILARITY) - 1e-9))
            if len(hits) < least:
                continue
            # Only windows that begin shortly before a hit can hold enough of them.
            starts = np.unique((hits[:, None] - np.arange(width)).ravel()) if len(hits) * width < len(hashes) \
                else np.arange(len(hashes))
            starts = starts[(starts >= 0) & (starts <= len(hashes) - width)]
            held = np.searchsorted(hits, starts + width) - np.searchsorted(hits, starts)
            starts = starts[held >= least]
            for group in np.split(starts, np.flatnonzero(np.diff(starts) > width) + 1):
                if not len(group):
                    continue
                base = group[0]
                for i in range(0, len(group), 4096):
                    part = group[i:i + 4096]
                    base = part[0]
                    prints = window_fingerprints(hashes[base:part[-1] + width], part - base, width)
                    for start, fingerprint in zip(part.tolist(), prints):
                        for item, distance in self.near(fingerprint):
                            if len(self.items[item]) != item_width:
                                continue
                            similarity = weighted_similarity(hashes[start:start + width], self.items[item])
                            if similarity >= MIN_SIMILARITY and (item not in best or similarity > best[item].similarity):
                                best[item] = Match(row, item, start, start + width + SHINGLE_WORDS - 1, distance, similarity)
        return [best[item] for item in sorted(best)]


def _item_sets(benchmark: DataFrame, item_id: str, text: str) -> Iterator[tuple[list, list[str | None]]]:
    """The benchmark in sets of bounded size, so that each can be sent to every task."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(item_id, text).where(f"`{text}` is not null").toLocalIterator():
        if ids and (size + len(row[1]) > ITEMS_BYTES or len(ids) == ITEMS_COUNT):
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1])
    yield ids, texts


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each benchmark item that a document holds.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id``
    and ``text``; other columns are ignored. An item is found where a window
    of its length shares at least 0.8 of the weight of five-word shingles.
    Items and texts of fewer than five words have no shingle and match
    nothing, as do nulls. Repeated rows give repeated results. A benchmark
    beyond the size of one broadcast is searched set by set.
    """
    spark = documents.sparkSession
    rows = documents.select("doc_id", "text")
    id_type, item_type = (t.schema[c].dataType.simpleString() for t, c in ((documents, "doc_id"), (benchmark, "item_id")))
    item_arrow = to_arrow_type(benchmark.schema["item_id"].dataType)
    schema = (f"doc_id {id_type}, item_id {item_type}, first_word long, end_word long, distance int, similarity double")
    found = None
    for ids, texts in _item_sets(benchmark, "item_id", "text"):
        held = spark.sparkContext.broadcast((ids, BenchmarkIndex(texts)))

        def search(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            ids, index = held.value
            for batch in bytetext.small_batches(batches, "text"):
                matches = index.find(batch.column("text"))
                if matches:
                    _, item, first, end, distance, similarity = zip(*matches)
                    yield pa.record_batch(
                        [batch.column("doc_id").take(pa.array([m.doc for m in matches])), pa.array([ids[i] for i in item], item_arrow),
                         pa.array(first, pa.int64()), pa.array(end, pa.int64()), pa.array(distance, pa.int32()),
                         pa.array(similarity)],
                        ["doc_id", "item_id", "first_word", "end_word", "distance", "similarity"])

        part = rows.mapInArrow(search, schema)
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Keep the rows whose text holds no benchmark item; all columns stay as they are."""
    for _, texts in _item_sets(benchmark, "item_id", "text"):
        held = documents.sparkSession.sparkContext.broadcast(BenchmarkIndex(texts))

        def clean(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for batch in bytetext.small_batches(batches, text):
                keep = np.ones(batch.num_rows, bool)
                keep[[m.doc for m in held.value.find(batch.column(text))]] = False
                yield batch.filter(pa.array(keep))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in the documents, with its place and similarity."""
    return find_benchmark_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))

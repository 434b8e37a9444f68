"""Near-duplicate documents by word shingles, found with an LSH forest over MinHash signatures.

Every tree of the forest sorts the documents by another order of their
signature, so that documents with long common prefixes, which tend to be
similar, become neighbours. Neighbours are compared on their full shingle sets.
How deep a prefix they must share adapts to the region: where many documents are
alike, blocks of neighbours are cut where the common prefix is shortest.
Documents that share the base prefix but were parted by such cuts are compared
afterwards, unless they are linked already.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import bytetext
from barlake.llm.components import connected_components
from barlake.llm.staging import settle
from barlake.session import job_folder
from barlake.sources.tables import read_table

SHINGLE_WORDS = 4
SIMILARITY = 80
TREES = 24
FIRST_TREES = 6
BASE_DEPTH = 5
FULL_DEPTH = 12
BLOCK_DOCS = 256
BLOCK_SHINGLES = 1 << 20
MATRIX_CELLS = 1 << 22
PIECE_BYTES = 1 << 20
_RANDOM = np.random.default_rng(13)
_FACTORS = _RANDOM.integers(0, 1 << 31, TREES * BASE_DEPTH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, TREES * BASE_DEPTH, dtype=np.uint32)


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each text: text numbers in order, and 64-bit hashes.

    A-Z is lower-cased and words end at ASCII white space. A text with fewer
    words than ``width`` is one shingle, one without words has none.
    """
    data, offsets = bytetext.utf8(texts)
    words = bytetext.pieces(data, offsets, bytetext.WHITESPACE, fold_case=True)
    counts = np.bincount(words.doc, minlength=len(texts))
    docs, hashes = [], []
    for size in range(1, width + 1):
        values, inside = bytetext.shingles(words.hash, words.doc, size)
        at = np.flatnonzero(inside & ((counts[words.doc[:len(values)]] == size) | (size == width)))
        docs.append(words.doc[at])
        hashes.append(bytetext.mix(values[at] + np.uint64(size)))
    doc, value = np.concatenate(docs), np.concatenate(hashes)
    order = np.lexsort((value, doc))
    doc, value = doc[order], value[order]
    new = np.append(True, (doc[1:] != doc[:-1]) | (value[1:] != value[:-1]))[:len(doc)]
    return doc[new], value[new]


def signatures(doc: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text numbers, 128-bit digests of the whole sets and MinHash signatures of :func:`shingle_sets`."""
    start = np.flatnonzero(np.append(True, doc[1:] != doc[:-1])[:len(doc)])
    digest = np.stack([np.add.reduceat(bytetext.mix(value ^ np.uint64(k)), start) if len(start) else np.empty(0, np.uint64)
                       for k in (1, 2)], axis=1)
    short = (value >> np.uint64(32)).astype(np.uint32)
    least = np.empty((len(start), len(_FACTORS)), ">u2")
    for k, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
        if len(start):
            least[:, k] = np.minimum.reduceat(short * factor + shift, start) & np.uint32(0xFFFF)
    return doc[start], digest, least


def sketched(documents: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """Stored ``row, doc_id, packed, n_shingles, digest, signature`` of every document; the last two are null without words.

    ``packed`` is the compressed text, since texts are shuffled to be compared.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor().compress
        for batch in bytetext.small_batches(batches, "text"):
            doc, value = shingle_sets(batch["text"], width)
            held, digest, least = signatures(doc, value)
            at = np.full(batch.num_rows, -1)
            at[held] = np.arange(len(held))
            at = pa.array(at, mask=at < 0)
            yield pa.record_batch(
                [batch["doc_id"], pa.array([pack((t or "").encode()) for t in batch["text"].to_pylist()], pa.binary()),
                 pa.array(np.bincount(doc, minlength=batch.num_rows)),
                 pa.array([d.tobytes() for d in digest], pa.binary()).take(at),
                 pa.array([s.tobytes() for s in least], pa.binary()).take(at)],
                ["doc_id", "packed", "n_shingles", "digest", "signature"])

    folder = job_folder(documents.sparkSession, f"sketches-{uuid.uuid4().hex}")
    schema = f"doc_id {id_type}, packed binary, n_shingles long, digest binary, signature binary"
    (documents.select("doc_id", "text").mapInArrow(sketch, schema)
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(folder))
    return documents.sparkSession.read.schema(f"{schema}, row long").parquet(folder)


def _orders(sets: DataFrame, trees: int, depth: int) -> DataFrame:
    """``tree`` and ``place``, the first ``depth`` values of the tree's order of the signature, for each of ``trees``."""
    tree = F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree")
    turned = F.concat("signature", F.substring("signature", 1, 2 * FULL_DEPTH))
    return (sets.withColumn("signature", turned).select("*", tree)
            .withColumn("place", F.substring("signature", 1 + 2 * BASE_DEPTH * F.col("tree"), F.lit(2 * depth)))
            .drop("signature"))


def _cuts(shared: np.ndarray, weight: np.ndarray) -> Iterator[tuple[int, int]]:
    """Blocks of neighbours that share the base prefix.

    ``shared`` is the length of the prefix that each row shares with the one
    before. A region beyond the limits of a block is cut where it is shortest.
    """
    starts = np.append(np.flatnonzero(shared < BASE_DEPTH), len(shared))
    total = np.append(0, np.cumsum(weight))
    for start, end in zip(starts[:-1], starts[1:]):
        while end - start > 1:
            fits = min(start + BLOCK_DOCS, int(np.searchsorted(total, total[start] + BLOCK_SHINGLES, "right")) - 1)
            fits = max(fits, start + 2)
            cut = end
            if fits < end:
                middle = (start + fits) // 2 + 1
                cut = middle + int(np.argmin(shared[middle:fits + 1]))
            yield start, cut
            start = cut


def neighbour_blocks(sets: DataFrame, trees: int = FIRST_TREES) -> DataFrame:
    """Blocks ``block, node`` of neighbours in the sorted orders of the first trees."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tree, node = batch["tree"].to_numpy(), batch["node"].to_numpy()
            places = np.frombuffer(b"".join(batch["place"].to_pylist()), ">u2").reshape(-1, FULL_DEPTH)
            shared = np.zeros(len(tree), np.int64)
            shared[1:] = np.cumprod(places[1:] == places[:-1], axis=1).sum(axis=1) * (tree[1:] == tree[:-1])
            for start, end in _cuts(shared, batch["n_shingles"].to_numpy()):
                yield pa.record_batch([pa.array(np.full(end - start, tree[start])), pa.array(np.full(end - start, node[start])),
                                       pa.array(node[start:end])], ["tree", "first", "node"])

    order = ["tree", "place", "node"]
    return (_orders(sets, trees, FULL_DEPTH).repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(cut, "tree int, first long, node long")
            .select(F.xxhash64("tree", "first").alias("block"), "node"))


def _chunks(docs: str, shingles: str) -> Column:
    """Number of chunks of which any two fit a block."""
    return F.greatest(F.ceil(F.col(docs) / (BLOCK_DOCS // 2)), F.ceil(F.col(shingles) / (BLOCK_SHINGLES // 2)))


def unsettled_blocks(sets: DataFrame) -> DataFrame:
    """Blocks ``block, node`` of all documents that share a base prefix in any tree and are not of one ``component`` yet.

    The documents of a region's largest component are linked already, so they
    only have to meet the others. Both sides are dealt into chunks; each chunk of the
    others makes a block with every other chunk, so that every two documents not
    linked yet meet in a block of bounded size.
    """
    places = _orders(sets, TREES, BASE_DEPTH).select(F.xxhash64("tree", "place").alias("region"), "node", "component", "n_shingles")
    mixed = places.groupBy("region").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    places = settle(places.join(mixed.select("region"), "region"))
    parts = places.groupBy("region", "component").agg(F.count("*").alias("docs"), F.sum("n_shingles").alias("shingles"))
    regions = (parts.groupBy("region").agg(F.max(F.struct("docs", "shingles", "component")).alias("main"),
                                           F.sum("docs").alias("docs"), F.sum("shingles").alias("shingles"))
               .select("region", F.col("main.component").alias("main"), _chunks("main.docs", "main.shingles").alias("main_chunks"),
                       F.expr("docs - main.docs").alias("docs"), F.expr("shingles - main.shingles").alias("shingles"))
               .select("region", "main", "main_chunks", _chunks("docs", "shingles").alias("chunks")))
    # Chunks of the others count from 0, those of the largest component from -1 downwards.
    linked = F.col("component") == F.col("main")
    chunk = F.when(linked, -1 - F.pmod(F.xxhash64("node"), "main_chunks")).otherwise(F.pmod(F.xxhash64("node"), "chunks"))
    met = F.when(linked, F.expr("sequence(0L, chunks - 1)")).otherwise(
        F.expr("filter(sequence(-main_chunks, chunks - 1), x -> x <> chunk)"))
    return (places.join(regions, "region").withColumn("chunk", chunk).withColumn("other", F.explode(met))
            .select(F.xxhash64("region", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("block"), "node"))


def similar_groups(doc: np.ndarray, value: np.ndarray, count: int, similarity: int) -> np.ndarray:
    """For each of ``count`` sets the first one that it reaches over pairs of the demanded similarity."""
    sizes = np.bincount(doc, minlength=count)
    _, column, holders = np.unique(value, return_inverse=True, return_counts=True)
    doc, column = doc[holders[column] > 1], (np.cumsum(holders > 1) - 1)[column[holders[column] > 1]]
    order = np.argsort(column, kind="stable")
    doc, column = doc[order], column[order]
    common = np.zeros((count, count))
    width = max(1, MATRIX_CELLS // count)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [first, first + width]))
        held = np.zeros((count, min(width, int(column[-1]) + 1 - first)), np.float32)
        held[doc[part], column[part] - first] = 1
        common += held @ held.T
    near = 100 * common >= similarity * (sizes[:, None] + sizes - common)
    np.fill_diagonal(near, True)
    label = np.arange(count)
    while True:
        least = np.where(near, label, count).min(axis=1)
        if (least == label).all():
            return label
        label = least[least]


def confirmed_links(blocks: DataFrame, stored: DataFrame, width: int, similarity: int) -> DataFrame:
    """Links ``node, other`` that join all sufficiently similar documents of each block, judged by their full sets."""
    def judge(rows: pa.RecordBatch) -> pa.RecordBatch:
        unpack = zstandard.ZstdDecompressor().decompress
        doc, value = shingle_sets(pa.array([unpack(t).decode() for t in rows["packed"].to_pylist()], pa.string()), width)
        block, node = rows["block"].to_numpy(), rows["node"].to_numpy()
        starts = np.append(np.flatnonzero(np.append(True, block[1:] != block[:-1])), len(block))
        ends = np.searchsorted(doc, starts)
        first = [a + similar_groups(doc[i:j] - a, value[i:j], b - a, similarity)
                 for a, b, i, j in zip(starts[:-1], starts[1:], ends[:-1], ends[1:])]
        other = node[np.concatenate(first)]
        return pa.record_batch([pa.array(node[node != other]), pa.array(other[node != other])], ["node", "other"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            piece = np.cumsum(pc.binary_length(batch["packed"]).to_numpy(zero_copy_only=False)) // PIECE_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), len(piece)]
            for part in [batch.slice(a, b - a) for a, b in zip(cuts[:-1], cuts[1:]) if b > a]:
                block = part["block"].to_numpy()
                # All blocks but the last one of the part are complete.
                last = int(np.searchsorted(block, block[-1]))
                if last or held and held[-1]["block"][-1].as_py() != block[0]:
                    yield judge(pa.Table.from_batches([*held, part.slice(0, last)]).combine_chunks().to_batches()[0])
                    held = []
                held.append(part.slice(last))
        if held:
            yield judge(pa.Table.from_batches(held).combine_chunks().to_batches()[0])

    texts = stored.select(F.col("row").alias("node"), "packed")
    return (blocks.join(texts, "node").select("block", "node", "packed").repartition("block").sortWithinPartitions("block")
            .mapInArrow(compare, "node long, other long").distinct())


def near_duplicates(documents: DataFrame, width: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every row of a table with ``doc_id`` and ``text``.

    Two documents are linked if their sets of distinct ``width``-word shingles
    have a Jaccard similarity of ``similarity`` percent or more; ``component_id``
    is the smallest id reachable over links. Candidates share the first five
    MinHash values of one of 24 sorted orders; at a similarity of exactly 80
    percent the forest misses a link in one of 14,000 cases, and more similar
    pairs far less often. Every link is confirmed on the full sets.

    Texts with fewer words are one shingle. Null texts and texts without words
    are linked with nothing. ``kept`` holds where the id is the component's,
    so repeated rows of one id are kept or dropped together. Rows without
    an id are linked like others, and kept if no row of their component has one.
    An empty table gives an empty result.
    """
    stored = sketched(documents, width)
    sets = settle(stored.where("digest is not null").groupBy("digest").agg(
        F.min("row").alias("node"), F.min("doc_id").alias("least"), F.first("n_shingles").alias("n_shingles"),
        F.first("signature").alias("signature")))
    links = confirmed_links(neighbour_blocks(sets), stored, width, similarity)
    groups = connected_components(links)
    labelled = settle(sets.join(groups, "node", "left").select(
        "node", "n_shingles", "signature", F.coalesce("component", "node").alias("component")))
    more = confirmed_links(unsettled_blocks(labelled), stored, width, similarity)
    groups = connected_components(more.union(groups))
    classes = settle(sets.join(groups, "node", "left").select("digest", "least", F.coalesce("component", "node").alias("component")))
    least = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = classes.join(least, "component").select("digest", "component_id")
    return (stored.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id"))))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among the documents."""
    return near_duplicates(read_table(spark, folder, "documents"))

"""Hard negatives for contrastive training, read block by block along a Hilbert curve.

All vectors are stored in the order of a Hilbert curve through their space, so
that blocks of consecutive rows cover small boxes. Zone maps keep the least and
greatest value of every dimension. From them, interval arithmetic bounds the
inner products that an anchor can have with the rows of a block, and an anchor
is sent only to blocks that may hold a score in one of its windows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.session import job_folder

GRID_BITS = 4
BLOCK_VALUES = 1 << 20
ZONE_ROWS = 1024
ZONES_PER_TASK = 256
ASKED_AT_ONCE = 256
ROW = "key long, id long, label int, vector array<double>, low array<double>, high array<double>"
LIMIT = float(2**63 - 1024)


def hilbert_keys(cells: np.ndarray, bits: int = GRID_BITS) -> list[bytes]:
    """Place of grid cells (rows of ``bits``-bit coordinates) on a Hilbert curve, as sortable bytes."""
    x = cells.T.astype(np.uint8)
    if not len(x):
        return [b""] * len(cells)
    for bit in range(bits - 1, 0, -1):
        below = np.uint8((1 << bit) - 1)
        for axis in x:
            # Where the bit is set the first axis is mirrored, elsewhere the two axes swap their lower bits.
            swap = np.where(axis >> bit & 1, 0, (x[0] ^ axis) & below).astype(np.uint8)
            x[0] ^= np.where(axis >> bit & 1, below, swap).astype(np.uint8)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros_like(x[-1])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0).astype(np.uint8)
    x ^= turn
    planes = np.stack([x >> bit & 1 for bit in range(bits - 1, -1, -1)])
    return [row.tobytes() for row in np.packbits(planes.reshape(-1, planes.shape[2]).T, axis=1)]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists as the rows of a matrix; short ones are filled up with zeros."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    values = np.zeros((len(lengths), width))
    values[np.arange(width) < lengths[:, None]] = pc.list_flatten(column).to_numpy(zero_copy_only=False)
    return values


def _lists(values: np.ndarray) -> pa.Array:
    ends = np.arange(0, values.size + 1, max(values.shape[1], 1), dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends if values.shape[1] else np.zeros(len(values) + 1, np.int32)),
                                    pa.array(values.ravel()))


def _runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1), len(values)]
    return zip(cuts[:-1], cuts[1:])


def store_blocks(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Write ``id, label, vector`` along the curve; return the stored table with its block ``key``, and the dimensions."""
    spark = vectors.sparkSession
    ranges = (vectors.select(F.posexplode("vector").alias("axis", "x")).groupBy("axis")
              .agg(F.min("x").alias("low"), F.max("x").alias("high")).orderBy("axis").collect())
    low, high = np.array([r.low for r in ranges]), np.array([r.high for r in ranges])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = (_matrix(batch["vector"], len(low)) - low) / np.maximum(high - low, 1) * ((1 << GRID_BITS) - 1)
            keys = hilbert_keys(np.clip(cells, 0, (1 << GRID_BITS) - 1))
            yield pa.record_batch([*batch.columns, pa.array(keys, pa.binary())], [*batch.schema.names, "place"])

    folder = job_folder(spark, f"vector-blocks-{uuid.uuid4().hex}")
    rows = max(1, BLOCK_VALUES // max(1, len(low)))
    (vectors.mapInArrow(place, "id long, label int, vector array<double>, place binary")
     .repartitionByRange("place", "id").sortWithinPartitions("place", "id")
     .withColumn("row", F.monotonically_increasing_id())
     # The number within the partition has 33 bits; a block is named by its first row.
     .withColumn("key", F.expr(f"row - (row & {(1 << 33) - 1}) % {rows}"))
     .select("key", "id", "label", "vector").write.parquet(folder))
    return spark.read.schema("key long, id long, label int, vector array<double>").parquet(folder), len(low)


def zone_maps(blocks: DataFrame, width: int) -> DataFrame:
    """Least and greatest values, ``low`` and ``high``, of up to 1,024 consecutive rows of a block."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, keys = _matrix(batch["vector"], width), batch["key"].to_numpy()
            spans = [(a, min(a + ZONE_ROWS, end)) for start, end in _runs(keys) for a in range(start, end, ZONE_ROWS)]
            if len(keys):
                yield pa.record_batch([pa.array([keys[a] for a, _ in spans]),
                                       _lists(np.array([values[a:b].min(axis=0) for a, b in spans])),
                                       _lists(np.array([values[a:b].max(axis=0) for a, b in spans]))],
                                      ["id", "low", "high"])

    return blocks.select("key", "vector").mapInArrow(measure, "id long, low array<double>, high array<double>")


def _answer(held: DataFrame, asked: DataFrame, kernel: Callable, schema: str) -> DataFrame:
    """Run ``kernel(held rows, asked rows)`` per key: the held rows stay in memory, the asked ones stream past."""
    dealt = (held.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), True)
             .repartition("key").sortWithinPartitions("key", "asked", "id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, parts, table = None, [], None
        for batch in batches:
            keys, asks = batch["key"].to_numpy(), batch["asked"].to_numpy(zero_copy_only=False)
            for start, end in _runs(2 * keys + asks):
                if keys[start] != key:
                    key, parts, table = keys[start], [], None
                if not asks[start]:
                    parts.append(batch.slice(start, end - start))
                elif parts:
                    table = table or pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
                    for first in range(start, end, ASKED_AT_ONCE):
                        yield kernel(table, batch.slice(first, min(ASKED_AT_ONCE, end - first)))

    return dealt.mapInArrow(run, schema)


def blocks_to_read(zones: DataFrame, anchors: DataFrame, width: int) -> DataFrame:
    """One row per anchor and block whose bounds meet one of the anchor's windows ``low`` to ``high``."""
    packs = 1 + zones.count() // ZONES_PER_TASK

    def choose(zones: pa.RecordBatch, asked: pa.RecordBatch) -> pa.RecordBatch:
        low, high = _matrix(zones["low"], width), _matrix(zones["high"], width)
        vectors = _matrix(asked["vector"], width)
        up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
        most, least = up @ high.T + down @ low.T, up @ low.T + down @ high.T
        n = max(pc.max(pc.list_value_length(asked["low"])).as_py() or 0, 1)
        count = pc.list_value_length(asked["low"]).to_numpy()
        begin, end = _matrix(asked["low"], n), _matrix(asked["high"], n)
        meets = np.zeros(most.shape, bool)
        for w in range(n):
            meets |= (w < count)[:, None] & (most >= begin[:, w, None]) & (least <= end[:, w, None])
        row, zone = np.nonzero(meets)
        pairs = np.unique(np.stack([row, zones["id"].to_numpy()[zone]]), axis=1)
        rows = asked.take(pa.array(pairs[0]))
        return pa.record_batch([pa.array(pairs[1]), *[rows[c] for c in ("id", "label", "vector", "low", "high")]],
                               ["key", "id", "label", "vector", "low", "high"])

    held = zones.withColumn("key", F.pmod(F.xxhash64("id"), F.lit(packs)))
    asked = anchors.withColumn("key", F.explode(F.sequence(*[F.lit(i).cast("long") for i in (0, packs - 1)])))
    return _answer(held, asked, choose, ROW)


def best_in_windows(blocks: DataFrame, asked: DataFrame, width: int, same_label: bool, best: int) -> DataFrame:
    """``anchor_id, window, id, score, rank`` of the ``best`` rows in each window of every anchor.

    Only the blocks named by ``key`` are searched, among rows that have the
    anchor's label or only among those that do not. Higher scores come first, then smaller ids.
    """
    def search(block: pa.RecordBatch, asked: pa.RecordBatch) -> pa.RecordBatch:
        ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
        scores = _matrix(asked["vector"], width) @ _matrix(block["vector"], width).T
        found = [[np.empty(0, np.int64)] * 3 + [np.empty(0)]]
        for row, anchor, label, low, high in zip(scores, *[asked[c].to_pylist() for c in ("id", "label", "low", "high")]):
            if not low:
                continue
            at = np.flatnonzero(((labels == label) == same_label) & (ids != anchor) & (row >= min(low)) & (row <= max(high)))
            # Rows come in the order of their ids, so a stable sort breaks ties by id.
            at = at[np.argsort(-row[at], kind="stable")]
            for w, (least, most) in enumerate(zip(low, high)):
                first = np.searchsorted(-row[at], -most)
                hits = at[first:first + best]
                hits = hits[row[hits] >= least]
                found.append([np.full(len(hits), anchor), np.full(len(hits), w), ids[hits], row[hits]])
        anchor, window, held, score = map(np.concatenate, zip(*found))
        return pa.record_batch([pa.array(anchor), pa.array(window.astype(np.int32)), pa.array(held),
                                pa.array(np.clip(score, -LIMIT, LIMIT).astype(np.int64))], ["anchor_id", "window", "id", "score"])

    hits = _answer(blocks, asked, search, "anchor_id long, window int, id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def mine_hard_negatives(embeddings: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                        band: tuple[int, int] = (80, 100), scale: int = 256, vec_id: str = "vec_id", label: str = "label",
                        vector: str = "embedding") -> DataFrame:
    """Hard negatives ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components become ``floor(scale * x)``, and scores are integer inner
    products, exact below 2**53. For every row that meets the condition
    ``anchors`` and each of its ``positives`` best rows of the same label, the result
    has the ``negatives`` best rows of other labels whose score lies within
    ``band`` percent of the positive's. Ties go to the smaller id.

    Rows without an id or label, and vectors that are null or hold a null,
    NaN or infinite component take no part. Missing components at the end of
    short vectors count as 0. Repeated rows are rows of their own, but no row is
    a positive of an anchor with the same id, and an anchor id is used once. An
    empty table gives an empty result. No row is left out of the search by a cap.
    """
    x = F.col(vector)
    usable = (F.col(vec_id).isNotNull() & F.col(label).isNotNull() & x.isNotNull() &
              F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))))
    vectors = embeddings.where(usable).select(
        F.col(vec_id).cast("long").alias("id"), F.col(label).cast("int").alias("label"),
        F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("double")).alias("vector"), anchors.alias("asks"))
    asking = vectors.where("asks").select("id").distinct()
    blocks, width = store_blocks(vectors.drop("asks"))
    zones = zone_maps(blocks, width)
    asked = blocks.join(asking, "id", "left_semi").dropDuplicates(["id"])

    def window(low: Column, high: Column) -> dict[str, Column]:
        return {"low": low.cast("array<double>"), "high": high.cast("array<double>")}

    # An anchor's own block gives a first bound for the scores of its positives.
    everything = window(F.array(F.lit(float("-inf"))), F.array(F.lit(float("inf"))))
    near = (best_in_windows(blocks, asked.withColumns(everything), width, True, positives)
            .where(F.col("rank") == positives).select(F.col("anchor_id").alias("id"), F.col("score").alias("bound")))
    asked = asked.drop("key").join(near, "id", "left").withColumns(window(
        F.array(F.coalesce(F.col("bound").cast("double"), F.lit(float("-inf")))), F.array(F.lit(float("inf"))))).drop("bound")
    positive = best_in_windows(blocks, blocks_to_read(zones, asked, width), width, True, positives)

    windows = positive.groupBy(F.col("anchor_id").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct("rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))))
        .alias("found"))
    least, most = band
    asked = asked.drop("low", "high").join(windows, "id").withColumns(window(
        F.transform("found.positive_score", lambda p: F.ceil(p.cast("decimal(20,0)") * least / 100)),
        F.transform("found.positive_score", lambda p: F.floor(p.cast("decimal(20,0)") * most / 100))))
    negative = best_in_windows(blocks, blocks_to_read(zones, asked.drop("found"), width), width, False, negatives)
    return (negative.withColumnRenamed("id", "negative_id")
            .join(windows.select(F.col("id").alias("anchor_id"), F.posexplode("found").alias("window", "positive")),
                  ["anchor_id", "window"])
            .select("anchor_id", "positive.positive_id", "rank", "negative_id", "positive.positive_score",
                    F.col("score").alias("negative_score")))

"""Near-duplicate groups by SimHash, found by hashing the ball around every fingerprint.

Two fingerprints at most r bits apart share a variant that is within half of r
of both. So every distinct fingerprint emits all its variants within that
distance, the variants are shuffled, and fingerprints that meet are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.components import connected_components
from barlake.llm.staging import settle
from barlake.sources.tables import read_table

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
COUNT_ROWS = 1 << 16


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a whole text over word shingles; 0 without words.

    Words are separated by ASCII white space and A-Z is lower-cased. A bit is
    set when more than half of the shingles' XXH64 values set it. A text with
    fewer words than ``width`` is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    joined = map(b" ".join, zip(*(words[k:] for k in range(width))))
    n = len(words) - width + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(HASH_SEED)), np.uint64, n).astype(">u8")
    counts = np.zeros(64, np.int64)
    for i in range(0, n, COUNT_ROWS):
        counts += np.unpackbits(hashes[i:i + COUNT_ROWS].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big", signed=True)


def fingerprints(text, width: int = SHINGLE_WORDS):
    """Column of :func:`fingerprint` values."""
    @F.pandas_udf("long")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, width) for t in texts], dtype="int64")

    return compute(text)


def _flips(distance: int) -> list[tuple[int, int]]:
    """(mask, number of flipped bits) of every change within ``distance`` bits."""
    masks = [(sum(1 << b for b in bits), k) for k in range(distance + 1) for bits in combinations(range(64), k)]
    return [(m - (1 << 64) if m >> 63 else m, k) for m, k in masks]


def fingerprint_links(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links that connect all fingerprints within ``max_distance`` bits of each other.

    ``distinct`` has one column ``fingerprint`` without repeats. All
    fingerprints near a variant are within the distance of its centre, so each
    variant links them to that centre only, which joins the same groups as all
    pairs would. A variant has at most as many fingerprints as the ball around
    it has points (65 for two bits), whatever the size of the corpus.
    """
    far, near = (max_distance + 1) // 2, max_distance // 2
    flips = F.array(*[F.struct(F.lit(m).alias("mask"), F.lit(k <= near).alias("near")) for m, k in _flips(far)])
    variants = (distinct.select("fingerprint", F.explode(flips).alias("flip"))
                .select(F.col("fingerprint").bitwiseXOR(F.col("flip.mask")).alias("variant"),
                        "fingerprint", "flip.near"))
    met = (variants.groupBy("variant")
           .agg(F.min(F.when(F.col("near"), F.col("fingerprint"))).alias("centre"),
                F.collect_list("fingerprint").alias("members"))
           .where("size(members) > 1 and centre is not null"))
    return (met.select("centre", F.explode("members").alias("other"))
            .where("centre <> other").distinct()
            .where(F.bit_count(F.col("centre").bitwiseXOR(F.col("other"))) <= max_distance))


def near_duplicate_groups(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          width: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    ``component_id`` is the smallest id among all documents reachable over
    links of at most ``max_distance`` bits. Null and empty texts have
    fingerprint 0 and are linked like any other. Rows with a null or repeated
    id are kept; a group without any id has a null component.
    """
    marked = settle(documents.select(F.col(doc_id).alias("doc_id"), fingerprints(F.col(text), width).alias("fingerprint")))
    distinct = settle(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    groups = connected_components(fingerprint_links(distinct.select("fingerprint"), max_distance))
    labelled = (distinct.join(groups, F.col("fingerprint") == F.col("node"), "left")
                .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")))
    least = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = labelled.join(least, "component").select("fingerprint", "component_id")
    return marked.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         width: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    Where several rows share an id, each is judged by its own text: those that
    belong to a group with a smaller id go, and of the others one row of each
    fingerprint stays, so no text is lost. Rows without an id cannot be told
    apart and are kept.
    """
    groups = settle(near_duplicate_groups(documents, doc_id, text, width, max_distance).where("doc_id is not null"))
    rows = groups.groupBy("doc_id").agg(F.count("*").alias("copies"), F.min("component_id").alias("component_id"))
    dropped = rows.where("component_id <> doc_id and copies = 1").select(F.col("doc_id").alias(doc_id))
    kept = documents.join(dropped, doc_id, "left_anti")
    repeated = settle(rows.where("copies > 1").select(F.col("doc_id").alias(doc_id)))
    if repeated.isEmpty():
        return kept
    staying = groups.where("component_id = doc_id").select(F.col("doc_id").alias(doc_id), F.col("fingerprint").alias("_print")).distinct()
    again = (kept.join(repeated, doc_id, "left_semi")
             .withColumn("_print", F.lower(F.lpad(F.hex(fingerprints(F.col(text), width)), 16, "0")))
             .join(staying, [doc_id, "_print"], "left_semi").dropDuplicates([doc_id, "_print"]).drop("_print"))
    return kept.join(repeated, doc_id, "left_anti").unionByName(again)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))

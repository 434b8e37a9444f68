"""How the wording of every source differs from the other sources of its language.

Executors count terms in Arrow: whole texts are lower-cased, split and
dictionary-encoded, and a hash aggregation leaves one row per source and term
of a batch. Spark adds these partial counts up to one row per term, deals the
terms into columnar shards, and each shard measures its part of the
divergences between all sources.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm import bytetext
from barlake.llm.staging import settle
from barlake.sources.tables import read_table

TERM_BREAKS = r"[\x00-\x40\x5b-\x60\x7b-\x7f]+"
MIN_DOCUMENTS = 3
TOP_TERMS = 200
BATCH_BYTES = 1 << 23
PENDING_ROWS = 1 << 18
SHARD_ENTRIES = 1 << 18
BLOCK_CELLS = 1 << 20
GROUP = ["lang", "source", "term"]


def _merged(parts: list[pa.Table]) -> pa.Table:
    table = pa.concat_tables(parts).group_by(GROUP).aggregate([("n", "sum"), ("docs", "sum")])
    return table.rename_columns([*GROUP, "n", "docs"])


def term_counts(documents: DataFrame) -> DataFrame:
    """Partial counts ``lang, source, term, n, docs``: occurrences, and rows of ``documents`` with the term.

    A term is a run of ASCII letters and characters beyond ASCII; only A-Z is
    lower-cased. A group and term may have several rows.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in bytetext.small_batches(batches, "text", BATCH_BYTES):
            words = pc.split_pattern_regex(pc.ascii_lower(batch["text"]), TERM_BREAKS)
            terms = pc.list_flatten(words)
            filled = pc.not_equal(terms, "")
            rows, terms = pc.list_parent_indices(words).filter(filled), terms.filter(filled).dictionary_encode()
            if not len(terms):
                continue
            per_text = (pa.table({"row": rows, "code": terms.indices})
                        .group_by(["row", "code"]).aggregate([([], "count_all")]))
            pending.append(pa.table({
                "lang": batch["lang"].take(per_text["row"]), "source": batch["source"].take(per_text["row"]),
                "term": terms.dictionary.take(per_text["code"]),
                "n": per_text["count_all"], "docs": pa.array(np.ones(len(per_text), np.int64))}))
            pending = [_merged(pending)]
            if len(pending[0]) > PENDING_ROWS:
                yield from pending.pop().to_batches()
        if pending:
            yield from pending[0].to_batches()

    return documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")]).mapInArrow(
        count, "lang string, source string, term string, n long, docs long")


def shares(counts: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * (counts + 1) / size)``, exact for sizes below 9 * 10**15."""
    rest = counts + 1
    value = np.zeros_like(rest)
    for _ in range(3):
        rest = rest * 1000
        value = value * 1000 + rest // size
        rest = rest % size
    return value + 1


def shard_divergences(shard: pa.Table) -> pa.Table:
    """Divergence of a shard's terms between each two sources, and the terms that mark each source.

    The row without a term lists all sources of the language and their sizes.
    """
    header = shard.filter(pc.is_null(shard["term"])).to_pylist()[0]
    names, size = header["sources"], header["kept"]
    totals = np.array(header["counts"], np.int64)[:, None] + size
    terms = shard.filter(pc.is_valid(shard["term"])).select(["term", "n", "sources", "counts"])
    terms = terms.sort_by("term").combine_chunks()
    apart = np.zeros((len(names), len(names)), np.int64)
    marks = [[] for _ in names]
    step = max(1, BLOCK_CELLS // len(names))
    for first in range(0, len(terms), step):
        block = terms.slice(first, step).combine_chunks()
        counts = np.zeros((len(names), len(block)), np.int64)
        held = pc.index_in(pc.list_flatten(block["sources"]), value_set=pa.array(names, pa.string()))
        counts[held.to_numpy(), pc.list_parent_indices(block["sources"]).to_numpy()] = \
            pc.list_flatten(block["counts"]).to_numpy()
        p = shares(counts, totals)
        q = shares(block["n"].to_numpy(), np.int64(header["n"] + size))
        for s in range(len(names)):
            apart[s] += ((p[s] - p) ** 2 // p).sum(axis=1)
            at = np.flatnonzero((counts[s] > 0) & (p[s] > q))
            value = (p[s, at] - q[at]) ** 2 // q[at]
            # Terms are in order, so a stable sort breaks ties by term.
            best = np.argsort(-value, kind="stable")[:TOP_TERMS]
            marks[s].append((first + at[best], value[best]))
    s, t = np.nonzero(~np.eye(len(names), dtype=bool))
    at = [np.concatenate([a for a, _ in m]) if m else np.empty(0, np.int64) for m in marks]
    value = np.concatenate([apart[s, t], *[v for m in marks for _, v in m]])
    source = np.concatenate([s, np.repeat(np.arange(len(names)), [len(a) for a in at])])
    names = pa.array(names, pa.string())
    items = pa.concat_arrays([names.take(pa.array(t)),
                              *terms["term"].take(pa.array(np.concatenate(at).astype(np.int64))).chunks])
    return pa.table({"lang": pa.array([header["lang"]] * len(value), pa.string()), "source": names.take(pa.array(source)),
                     "part": pa.array(["pair"] * len(s) + ["term"] * (len(value) - len(s)), pa.string()),
                     "item": items, "value": pa.array(value.astype(np.int64))})


def source_divergences(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Ranked divergences ``lang, source, part, item, value, rank`` of every (lang, source) group.

    Each language keeps the terms that at least ``min_documents`` of its rows
    hold. A source's share ``p`` of a term is ``1 + floor(10**9 * (count + 1) /
    (all its kept occurrences + number of kept terms))``, and two shares differ
    by ``floor((p - q)**2 / q)``. Part ``pair`` adds this up over all kept terms
    against each other source of the language; part ``term`` lists the 200
    terms that the source uses most beyond the language as a whole. Ranks
    follow falling values, then items.

    Null texts, languages and sources count as empty strings. Repeated rows
    count as often as they occur, groups without terms take part with no
    occurrences, and an empty table gives an empty result. Memory per task is
    bounded but for the pairs of sources of a language, which are the result.
    """
    groups = documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    terms = settle(
        term_counts(documents).repartition("lang", "term")
        .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"),
                                     F.collect_list("source").alias("sources"), F.collect_list("n").alias("counts"))
        .where(F.col("docs") >= min_documents).drop("docs"))
    shards = 1 + (terms.agg(F.sum(F.size("sources"))).first()[0] or 0) // SHARD_ENTRIES

    sizes = (terms.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("e"))
             .groupBy("lang", F.col("e.sources").alias("source")).agg(F.sum("e.counts").alias("n")))
    kept = terms.groupBy("lang").agg(F.count("*").alias("kept"))
    headers = (groups.join(sizes, ["lang", "source"], "left").groupBy("lang")
               .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
                    F.collect_list(F.struct("source", F.coalesce("n", F.lit(0)).alias("n"))).alias("held"))
               .join(kept, "lang", "left")
               .select("lang", F.explode(F.sequence(*[F.lit(i).cast("long") for i in (0, shards - 1)])).alias("shard"),
                       F.lit(None).cast("string").alias("term"), "n", F.coalesce("kept", F.lit(0)).alias("kept"),
                       F.col("held.source").alias("sources"), F.col("held.n").alias("counts")))
    dealt = headers.unionByName(terms.select(
        "lang", F.pmod(F.xxhash64("term"), F.lit(shards)).alias("shard"), "term", "n", F.lit(0).cast("long").alias("kept"),
        "sources", "counts"))
    measured = dealt.groupBy("lang", "shard").applyInArrow(
        shard_divergences, "lang string, source string, part string, item string, value long")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (measured.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(order))
            .where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS)))


def document_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """Divergences between the sources of the documents."""
    return source_divergences(read_table(spark, folder, "documents"))

"""Source divergences against a count over plain Python dictionaries."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from barlake.llm import source_divergence
from barlake.sources.tables import read_table
from tests.conftest import data_dir

COLUMNS = ["lang", "source", "part", "item", "value", "rank"]


def brute_force(rows):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t)
                 for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang or ""].add(source or "")
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    result = []
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= 3]

        def shares(count):
            size = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // size for t in kept}

        base = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for s, p in own.items():
            pairs = [(sum((p[t] - q[t])**2 // q[t] for t in kept), o) for o, q in own.items() if o != s]
            terms = [((p[t] - base[t])**2 // base[t], t) for t in kept if counts[lang, s][t] and p[t] > base[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                result += [(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(items, 1)
                           if part == "pair" or rank <= 200]
    return sorted(result)


def divergences(df):
    return sorted(map(tuple, source_divergence.source_divergences(df).select(COLUMNS).collect()))


@pytest.mark.parametrize("limits", [{}, {"SHARD_ENTRIES": 50, "BLOCK_CELLS": 40, "BATCH_BYTES": 2000}])
def test_divergences_of_all_documents(spark, monkeypatch, limits):
    """Small limits cut the same work into many batches, shards and blocks."""
    for name, value in limits.items():
        monkeypatch.setattr(source_divergence, name, value)
    df = read_table(spark, data_dir(), "documents")
    assert divergences(df) == brute_force(df.select("lang", "source", "text").collect())


def test_odd_rows(spark):
    rows = [("en", "a", "Äpfel ÄPFEL x-ray 3x\x00y"), ("en", "a", None), ("en", "b", "äpfel x " * 20000), (None, "b", "x x"),
            ("en", None, "x ray"), ("en", "b", "x ray"), ("en", "b", "x ray"), ("de", "a", ""), ("de", "c", "!?"),
            ("zh", "a", "中文 x"), ("zh", "a", "中文 x"), ("zh", "a", "中文 x")]
    df = spark.createDataFrame(rows, "lang string, source string, text string").withColumn("Term", F.lit(1)).withColumn("n", F.lit(2))
    assert divergences(df) == brute_force(rows)
    assert divergences(df.where("false")) == []


def test_shares_are_exact_for_large_counts():
    import numpy as np
    counts, size = [0, 7, 10**15, 8 * 10**15], 9 * 10**15
    assert source_divergence.shares(np.array(counts), np.int64(size)).tolist() == [1 + 10**9 * (c + 1) // size for c in counts]

"""Near duplicates against a comparison of all pairs."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from barlake.llm import lsh_forest
from barlake.sources.tables import read_table
from tests.conftest import data_dir


def brute_force(rows, width=4):
    """Size of each row's set, and the smallest id reachable over pairs of similarity 0.8."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
    holders = defaultdict(list)
    for i, s in enumerate(sets):
        for gram in s:
            holders[gram].append(i)
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, s in enumerate(sets):
        common = defaultdict(int)
        for gram in s:
            for j in holders[gram]:
                common[j] += j < i
        for j, n in common.items():
            if n and 10 * n >= 8 * (len(s) + len(sets[j]) - n):
                group[root(i)] = root(j)
    ids = defaultdict(list)
    for i, (doc_id, _) in enumerate(rows):
        ids[root(i)].append(doc_id)
    return {(doc_id, len(sets[i]), min(ids[root(i)])) for i, (doc_id, _) in enumerate(rows)}


def found(df, **options):
    rows = lsh_forest.near_duplicates(df, **options).collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows) and len(rows) == df.count()
    return {(r.doc_id, r.n_shingles, r.component_id) for r in rows}


def edited(rng, words, share):
    return " ".join(rng.choice("xyz") + str(rng.randrange(10**6)) if rng.random() < share else w for w in words)


@pytest.mark.parametrize("limits", [{}, {"BLOCK_DOCS": 6, "BLOCK_SHINGLES": 2000, "MATRIX_CELLS": 100}])
def test_dense_groups_of_near_copies(spark, monkeypatch, limits):
    """Many copies lie just above or below the limit; small blocks part them in the sorted orders."""
    for name, value in limits.items():
        monkeypatch.setattr(lsh_forest, name, value)
    rng = random.Random(5)
    texts = []
    for k in range(6):
        base = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([40, 150, 400]))]
        texts += [edited(rng, base, rng.choice([0, 0.01, 0.02, 0.03])) for _ in range(60)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert found(spark.createDataFrame(rows, "doc_id long, text string")) == brute_force(rows)


def test_linked_documents_only_meet_the_others(spark, monkeypatch):
    """Where most documents of a region are linked already, the rows to compare grow with the region, not with its square."""
    monkeypatch.setattr(lsh_forest, "TREES", 1)
    sets = spark.range(2000).select(F.col("id").alias("node"), F.lit(100).cast("long").alias("n_shingles"),
                                    F.lit(bytes(240)).alias("signature"), F.least(F.lit(3), "id").alias("component"))
    blocks = defaultdict(set)
    for r in lsh_forest.unsettled_blocks(sets).collect():
        blocks[r.block].add(r.node)
    assert sum(map(len, blocks.values())) < 2 * 2000 and max(map(len, blocks.values())) < 2 * lsh_forest.BLOCK_DOCS
    for other in range(3):
        assert set().union(*[nodes for nodes in blocks.values() if other in nodes]) == set(range(2000))


def test_all_documents(spark):
    df = read_table(spark, data_dir("sf0.01"), "documents")
    assert found(df) == brute_force(df.select("doc_id", "text").collect())


def test_odd_rows(spark):
    long = " ".join(f"w{i * i % 99991}" for i in range(200_000))
    rows = [(9, "A b"), (3, "a B "), (4, "a b c"), (5, None), (6, ""), (7, " \t\n"), (8, "One two three four"),
            (2, "one TWO three\tfour"), (11, "É two three four"), (12, "é two three four"), (1, long), (0, long + " end")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("Text_", F.lit(1)).withColumn("node", F.lit("n"))
    assert found(df) == brute_force(rows)
    assert found(df.union(df)) == brute_force(rows)
    assert found(df.where("false")) == set()
    nameless = spark.createDataFrame([(None, "q r s t"), (None, "only here"), (4, "q r s t")], "doc_id long, text string")
    kept = {(r.doc_id, r.component_id, r.kept) for r in lsh_forest.near_duplicates(nameless).collect()}
    assert kept == {(None, 4, False), (4, 4, True), (None, None, True)}

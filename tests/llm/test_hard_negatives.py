"""Hard negatives against a search over all pairs."""

import math
import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlake.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, id string, Key int"


def brute_force(rows, anchor, positives=5, negatives=5):
    usable = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v, *_ in rows
              if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    result = set()
    for a, label, v in usable:
        if not anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in usable if i != a)
        for p, i, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(n, j) for n, j, other in scored if other != label and -80 * p <= -100 * n <= -100 * p]
            result |= {(a, i, rank, j, -p, -n) for rank, (n, j) in enumerate(fits[:negatives], 1)}
    return result


def vectors(seed, n, dims=6):
    """Noisy copies of a few centres, so that blocks differ and scores tie."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.4) for _ in range(dims)] for _ in range(12)]
    return [(i, rng.randrange(4), [x + rng.choice([0, 0, 0.02, -0.1]) for x in rng.choice(centres)], "x", i) for i in range(n)]


def test_curve_moves_one_step_at_a_time():
    for dims, bits in ((2, 4), (3, 3), (5, 2)):
        cells = np.array(list(product(range(1 << bits), repeat=dims)))
        keys = hard_negatives.hilbert_keys(cells, bits)
        path = cells[sorted(range(len(keys)), key=keys.__getitem__)]
        assert len(set(keys)) == len(keys) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("limits", [{}, {"BLOCK_VALUES": 120, "ZONE_ROWS": 7, "ZONES_PER_TASK": 5, "ASKED_AT_ONCE": 3}])
def test_negatives_of_all_anchors(spark, monkeypatch, limits):
    """Small limits cut the same rows into many blocks and zones."""
    for name, value in limits.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rows = vectors(1, 600)
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == brute_force(rows, lambda i: i % 20 == 0)


def test_zone_maps_spare_blocks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", 120)
    monkeypatch.setattr(hard_negatives, "ZONE_ROWS", 20)
    df = spark.createDataFrame(vectors(2, 600), SCHEMA)
    blocks, width = hard_negatives.store_blocks(df.selectExpr(
        "vec_id as id", "label", "transform(embedding, x -> double(floor(256 * x))) as vector"))
    own_score = "array(0.9 * aggregate(vector, 0d, (total, x) -> total + x * x))"
    asked = blocks.where("id = 0").drop("key").withColumns({"low": F.expr(own_score), "high": F.expr("array(1e9d)")})
    chosen = hard_negatives.blocks_to_read(hard_negatives.zone_maps(blocks, width), asked, width)
    assert 0 < chosen.count() < blocks.select("key").distinct().count() / 2


def test_odd_rows(spark):
    inf, nan = float("inf"), float("nan")
    rows = vectors(3, 60) + [(100, None, [0.1] * 6, "", 1), (101, 1, None, "", 1), (102, 1, [0.1] * 5 + [None], "", 1),
                             (103, 1, [0.1] * 5 + [inf], "", 1), (104, 1, [nan] * 6, "", 1), (None, 1, [0.1] * 6, "", 1),
                             (105, 1, [], "", 1), (106, 1, [0.5, 0.2], "", 1), (107, 2, [0.5, 0.2], "", 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 5 == 0).collect()
    assert set(map(tuple, found)) == brute_force(rows, lambda i: i % 5 == 0)
    repeated = hard_negatives.mine_hard_negatives(df.union(df), F.col("vec_id") % 5 == 0).collect()
    assert {r.anchor_id for r in repeated} == {r.anchor_id for r in found}
    assert all(r.anchor_id != r.positive_id and r.rank <= 5 for r in repeated)
    assert hard_negatives.mine_hard_negatives(df.where("false"), F.lit(True)).collect() == []

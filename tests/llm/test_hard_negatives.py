"""Hard negatives against a search through all pairs, on small made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from admarts.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score string, block int"


def made_up(n, width, seed):
    """Vectors in clusters, with copies, and some that can't take part."""
    r = np.random.default_rng(seed)
    centres = r.normal(size=(6, width))
    rows = []
    for i in range(n):
        v = (centres[i % 6] + r.normal(size=width) * [0.05, 0.8][i % 2]) * [1, 0.3, 2][i % 3] / 4
        rows.append([i, np.float32(v).tolist(), int(r.integers(0, 4))])
    for i in range(20, n, 9):
        rows[i][1] = rows[20][1]
    rows[3][1], rows[5][2], rows[6][1] = None, None, [None, *rows[6][1][1:]]
    rows[7][1], rows[10][1], rows[11][1] = [math.nan] * width, [math.inf] * width, [-math.inf] * width
    rows[12][1], rows[14][1], rows[15][1] = [], [0.0] * width, rows[15][1][:2]
    return [(*row, "x", 0) for row in rows] + [(None, rows[0][1], 1, "x", 0)]


def all_pairs(rows, anchors, positives=5, negatives=10, least=30, most=90):
    width = max(len(v) for _, v, *_ in rows if v)
    kept = {}
    for i, v, label, *_ in rows:
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v):
            kept[i] = min(kept.get(i, (label, v)), (label, v))
    whole = {i: [math.floor(256 * x) for x in v] + [0] * (width - len(v)) for i, (_, v) in kept.items()}
    out = []
    for a in filter(anchors, kept):
        scores = sorted((-sum(x * y for x, y in zip(whole[a], whole[i])), i) for i in kept if i != a)
        for p, positive in [(-s, i) for s, i in scores if kept[i][0] == kept[a][0]][:positives]:
            fit = [(-s, i) for s, i in scores if kept[i][0] != kept[a][0] and least * p <= -100 * s <= most * p]
            out += [(a, positive, k, i, p, s) for k, (s, i) in enumerate(fit[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("width,block", [(3, 50), (3, 10_000), (16, 100)])
def test_equals_all_pairs(spark, monkeypatch, width, block):
    monkeypatch.setattr(hn, "SMALLEST_BLOCK", block)
    rows = made_up(700, width, width)
    rows += [rows[0], (0, [9.0] * width, 3, "x", 0), rows[40]]  # ids that occur again, one with another vector
    random.Random(1).shuffle(rows)
    out = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0)
    assert out.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = all_pairs(rows, lambda i: i % 20 == 0)
    assert sorted(map(tuple, out.collect())) == want and len(want) > 500


def test_limits_are_parameters(spark):
    rows = made_up(200, 4, 9)
    out = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") < 20, positives=2, negatives=3, least_percent=50, most_percent=100)
    assert sorted(map(tuple, out.collect())) == all_pairs(rows, lambda i: i < 20, 2, 3, 50, 100)


def test_trees_skip_what_is_out_of_reach():
    """In clustered vectors a search scores only a part of them."""
    r = np.random.default_rng(4)
    vectors = np.floor(256 * np.repeat(r.normal(size=(40, 8)), 100, axis=0) + r.normal(size=(4000, 8)))
    tree = hn.CoverTree(np.arange(4000), np.zeros(4000), vectors)
    assert sorted(tree.ids) == list(range(4000))

    class Counted(np.ndarray):
        seen = 0

        def __getitem__(self, at):
            Counted.seen += len(at)
            return np.asarray(self)[at]

    tree.vectors = tree.vectors.view(Counted)
    _, ids, scores = tree.search(vectors[5], tree.ids != 5, np.array([-np.inf]), np.array([np.inf]), 5)
    best = sorted((-(v @ vectors[5]), i) for i, v in enumerate(vectors) if i != 5)[:5]
    assert [(-s, i) for s, i in zip(scores, ids)] == best and Counted.seen < 2000


def test_nothing_to_mine(spark):
    rows = spark.createDataFrame(made_up(100, 3, 2), SCHEMA)
    assert hn.hard_negatives(rows.limit(0), F.col("vec_id") % 2 == 0).count() == 0
    assert hn.hard_negatives(rows, F.lit(False)).count() == 0
    assert hn.hard_negatives(rows.withColumn("label", F.lit(1)), F.col("vec_id") == 0).count() == 0

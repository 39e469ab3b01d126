"""Hard negatives against brute force, on made-up vectors."""

import math

import numpy as np
from pyspark.sql import functions as F

from shopfloor.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def brute_force(rows):
    kept = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = []
    for own, label, vector in kept:
        if own % 50:
            continue
        others = sorted((-score(vector, v), i, same == label) for i, same, v in kept if i != own)
        for p, positive in [(-s, i) for s, i, same in others if same][:5]:
            hard = [(-s, i) for s, i, same in others if not same and 50 * p <= -100 * s <= 95 * p][:3]
            found += [(own, positive, n, i, p, s) for n, (s, i) in enumerate(hard, 1)]
    return sorted(found)


def made_up(size=70, n=400):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, size))
    rows = [(i, (centres[draw.integers(6)] / 9 + draw.normal(size=size) / 12).astype(np.float32).tolist(), int(draw.integers(0, 3))) for i in range(n)]
    # Ties, zero vectors, short ones, and rows that take no part.
    rows += [(n + i, rows[i % 4 * 50][1], i % 3) for i in range(40)]
    rows += [(1000, [0.0] * size, 1), (1050, [0.5], 1), (1100, [], 2), (1150, None, 1), (1200, [None] + [0.1] * (size - 1), 1)]
    return [*rows, (1250, [float("nan")] * size, 1), (1300, [float("inf")] * size, 1), (1350, [0.1] * size, None), (None, [0.1] * size, 1)]


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(mining, "ROWS_PER_BLOCK", 150)
    monkeypatch.setattr(mining, "ANCHORS_PER_BLOCK", 4)
    rows = made_up()
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = sorted(map(tuple, mining.hard_negatives(table, F.col("vec_id") % 50 == 0).collect()))
    want = brute_force(rows)
    assert len(want) > 60 and got == want


def test_intervals_hold_the_scores():
    draw = np.random.default_rng(1)
    vectors = draw.integers(-300, 300, (500, 90))
    codes = mining.Codes(vectors)
    for query in [*vectors[:20], np.zeros(90, np.int64), np.full(90, 7)]:
        low, high = codes.intervals(query)
        assert ((low <= vectors @ query) & (vectors @ query <= high)).all()
    low, high = codes.intervals(vectors[0])
    assert (high - low).mean() < 2 * (vectors @ vectors[0]).std()


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mining.hard_negatives(empty, F.col("vec_id") % 50 == 0).collect() == []
    alone = spark.createDataFrame([(0, [0.5, 0.5], 1, ""), (0, [0.5, 0.5], 1, "")], SCHEMA)
    assert mining.hard_negatives(alone, F.col("vec_id") % 50 == 0).collect() == []

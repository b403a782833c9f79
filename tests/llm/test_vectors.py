"""Searches over vectors against plain versions that compare everything."""

import math
import random

import pytest

from tradestat.llm.hard_negatives import hard_negatives
from tradestat.llm.top_search import nearest_vectors


def odd_vectors(seed, n=700, dims=9):
    """Made-up vectors: clusters, equal and nearly equal ones, and odd rows."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.4) for _ in range(dims)] for _ in range(4)]
    rows = []
    for i in range(n):
        kind = rng.randrange(5)
        if kind == 0:
            v = list(centres[0])
        elif kind == 1:
            v = [x + rng.gauss(0, 0.004) for x in centres[1]]
        else:
            v = [x + rng.gauss(0, 0.3) for x in rng.choice(centres)]
        rows.append((i, v, rng.randrange(3)))
    rows += [(n, None, 1), (n + 50, [None] * dims, 1), (n + 100, [float("nan")] * dims, 2), (None, centres[0], 0)]
    rows += [(n + 150, [float("inf")] * dims, 1), (n + 200, [0.5, 0.5], 1), (n + 250, [], 2), (n + 300, [1e6] * dims, None)]
    return rows


def whole(rows, dims=9):
    """The rows that take part, with whole components; shorter vectors end in zeros."""
    kept = [r for r in rows if r[0] is not None and r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    return [(i, [math.floor(256 * x) for x in v] + [0] * (dims - len(v)), label) for i, v, label in kept]


def product(a, b):
    return sum(x * y for x, y in zip(a, b))


SCHEMA = "vec_id long, embedding array<double>, label int"


def plain_nearest(rows, k, every):
    rows = whole(rows)
    for i, v, _ in rows:
        if i % every == 0:
            best = sorted((-product(v, w), j) for j, w, _ in rows if j != i)[:k]
            yield from ((i, rank, j, -score) for rank, (score, j) in enumerate(best, 1))


@pytest.mark.parametrize("k,every", [(5, 50), (12, 7), (2000, 350)])
def test_nearest_equal_plain_version(spark, k, every):
    rows = odd_vectors(k)
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA + ", score string, rank int").repartition(5)
    assert sorted(tuple(r) for r in nearest_vectors(vectors, k, every).collect()) == sorted(plain_nearest(rows, k, every))


def test_nearest_of_odd_tables(spark):
    vectors = spark.createDataFrame([(0, [0.5]), (0, [0.5]), (1, [0.25])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest_vectors(vectors).collect()] == [(0, 1, 1, 128 * 64)]
    assert nearest_vectors(vectors.limit(0)).collect() == []
    assert nearest_vectors(vectors.where("vec_id = 0")).collect() == []


def plain_negatives(rows, every, positives=5, negatives=10):
    rows = [r for r in whole(rows) if r[2] is not None]
    for i, v, label in rows:
        if i % every:
            continue
        scores = [(-product(v, w), j, other) for j, w, other in rows if j != i]
        for p, j, _ in sorted(x for x in scores if x[2] == label)[:positives]:
            fits = sorted(x for x in scores if x[2] != label and 30 * -p <= 100 * -x[0] <= 90 * -p)[:negatives]
            yield from ((i, j, rank, n, -p, -score) for rank, (score, n, _) in enumerate(fits, 1))


@pytest.mark.parametrize("seed,every", [(1, 20), (2, 7)])
def test_negatives_equal_plain_version(spark, seed, every):
    rows = odd_vectors(seed)
    vectors = spark.createDataFrame([(*r, "x", 1) for r in [*rows, rows[0]]], SCHEMA + ", low string, rank int").repartition(5)
    assert sorted(tuple(r) for r in hard_negatives(vectors, every=every).collect()) == sorted(plain_negatives(rows, every))


def test_negatives_of_odd_tables(spark):
    # one label only, and positives that score below zero
    vectors = spark.createDataFrame([(0, [1.0], 1), (1, [-1.0], 1), (2, [-0.5], 2)], SCHEMA)
    for table in (vectors, vectors.where("label = 1"), vectors.limit(0)):
        assert hard_negatives(table).collect() == []

"""Highest inner products against all products, on made-up vectors."""

import math

import numpy as np
from pyspark.sql import functions as F

from reelscope.llm import metric_tree
from reelscope.llm.metric_tree import top_products

SCHEMA = "vec_id long, embedding array<float>, rank int, score string"


def brute_force(rows, k=20, scale=64, every=20):
    good = [(i, [math.floor(scale * c) for c in v]) for i, v, *_ in rows if i is not None and v and None not in v and np.isfinite(v).all()]
    out = []
    for i, q in good:
        if i % every == 0:
            scores = sorted((-max(-2 ** 63, min(2 ** 63 - 1, sum(a * b for a, b in zip(q, x, strict=True)))), j) for j, x in good if j != i)
            out += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:k], 1)]
    return sorted(out)


def found(spark, rows, every=20, **options):
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    return sorted(map(tuple, top_products(table, F.col("vec_id") % every == 0, **options).collect()))


def made_up(n=1500, size=8):
    rng = np.random.default_rng(11)
    middles = rng.normal(size=(6, size))
    v = middles[rng.integers(6, size=n)] + rng.normal(size=(n, size)) * rng.choice([0, 0.02, 0.5], size=(n, 1))
    return [(k, np.float32(x).tolist(), 1, "x") for k, x in enumerate(v)]


def test_equals_all_products(spark, monkeypatch):
    rows = made_up()
    assert found(spark, rows) == brute_force(rows)
    # Small nodes, pages and groups, so that routing vectors have several of each.
    for name, value in {"NODE_ROWS": 100, "PAGE_ROWS": 16, "QUERIES": 10}.items():
        monkeypatch.setattr(metric_tree, name, value)
    assert found(spark, rows, every=10, k=3) == brute_force(rows, every=10, k=3)


def test_odd_rows(spark):
    assert found(spark, []) == []
    assert found(spark, [(0, [1.0], 1, "x")]) == []
    rows = [(0, [1.0, 2.0], 1, "x"), (1, None, 1, "x"), (2, [], 1, "x"), (3, [1.0, None], 1, "x"), (4, [float("nan"), 1.0], 1, "x"),
            (5, [float("inf"), 1.0], 1, "x"), (6, [0.0, 0.0], None, None), (7, [-1.0, -0.01], 1, "x"), (None, [1.0, 1.0], 1, "x")]
    rows += [(k, [0.5, 0.5], 1, "x") for k in range(40, 90)]
    assert found(spark, rows) == brute_force(rows)
    assert found(spark, [*rows, (91, [1.0], 1, "x")]) == brute_force(rows)
    large = rows + [(100, [3e8, 1.0], 1, "x"), (101, [-3e8, 5e7], 1, "x"), (102, [3e8, 2.0], 1, "x")]
    assert found(spark, large) == brute_force(large)
    assert len(found(spark, [(20, [1.0], 1, "x")] * 3 + [(21, [1.0], 1, "x")] * 2)) == 2

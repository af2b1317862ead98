"""The search returns what comparing every pair returns."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from saaspulse.llm import topk_search
from saaspulse.llm.topk_search import nearest

SCHEMA = "vec_id long, embedding array<float>, score int, row string"


def by_all_pairs(rows, step, k):
    whole = [
        (i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    result = Counter()
    for at, (query, q) in enumerate(whole):
        if query % step == 0:
            scores = [(-sum(a * b for a, b in zip(q, v, strict=False)), i) for other, (i, v) in enumerate(whole) if other != at]
            result.update((query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1))
    return result


def check(spark, rows, step=10, k=5):
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA).repartition(3)
    got = nearest(table, F.col("vec_id") % step == 0, k)
    assert Counter(tuple(r) for r in got.collect()) == by_all_pairs(rows, step, k)


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "BLOCK_QUERIES", 7)
    monkeypatch.setattr(topk_search, "BLOCK_ROWS", 100)
    draw = np.random.default_rng(1)
    check(spark, [(i, [float(x) for x in draw.normal(0, 0.1, 12)]) for i in range(350)])


def test_ties_repeats_and_odd_vectors(spark):
    rows = [(i, [0.5, -0.25]) for i in range(25)] + [(10, [0.5, -0.25]), (10, [3.0, 1e6]), (7, [0.0, 0.0])]
    rows += [(20, None), (30, [None, 1.0]), (40, [float("nan"), 1.0]), (50, [float("inf"), 1.0]), (None, [1.0, 1.0]), (60, []), (61, [2.0])]
    check(spark, rows)
    check(spark, [(0, [1.0]), (1, [2.0])])
    check(spark, [(0, [1.0])])
    check(spark, [])

"""Top-k search against all pairs."""

from __future__ import annotations

import math
import random

import pytest

from tidemark.llm.topk_search import integer_vectors, top_k


def brute(vectors: list, queries: list, k: int) -> list:
    out = []
    for q, x in sorted(dict(queries).items()):
        scores = sorted((-sum(a * b for a, b in zip(x, y)), v) for v, y in vectors if v != q)
        out += [(q, i + 1, v, -s) for i, (s, v) in enumerate(scores[:k])]
    return out


@pytest.mark.parametrize("n,spread", [(700, 3), (4, 3), (300, 1)])
def test_equals_all_pairs(spark, n, spread):
    r = random.Random(n)
    centres = [[r.randint(-90, 90) for _ in range(6)] for _ in range(5)]
    vectors = [(i, [c + r.randint(-spread, spread) for c in centres[i * i % 5]]) for i in range(n)]
    df = spark.createDataFrame(vectors, "vec_id long, vector array<long>").repartition(3)
    queries = [v for v in vectors if v[0] % 50 == 0]
    got = top_k(df, df.where("vec_id % 50 = 0"), 5, n_pivots=4)
    assert sorted(map(tuple, got.collect())) == brute(vectors, queries, 5)


def test_odd_vectors(spark):
    rows = [
        (0, [1.0, 0.5], "a"), (1, [1.0, None], "a"), (2, None, "a"), (3, [math.nan, 1.0], "a"), (4, [math.inf, 1.0], "a"),
        (5, [1.0], "a"), (6, [-0.001, 0.0], "a"), (7, [1e6, 1e6], "a"), (7, [1e6, 1e6], "a"), (8, [], "a"),
    ]
    df = integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string"))
    vectors = sorted((r.vec_id, r.vector) for r in df.collect())
    assert vectors[:3] == [(0, [256, 128]), (5, [256]), (6, [-1, 0])]
    got = top_k(df, df.where("vec_id = 0"), 5)
    assert [r.vec_id for r in got.orderBy("rank").collect()] == [7, 7, 5, 8, 6]
    assert top_k(df.limit(0), df.limit(0)).count() == 0
    assert top_k(df, df.limit(0)).count() == 0

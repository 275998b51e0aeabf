"""Highest inner products against all products."""

import math

import numpy as np
import pytest

from tallybook.llm import inner_products


def plain(rows, queries, k):
    vectors = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            vectors.setdefault(i, []).append([math.floor(1024 * x) for x in v])
    found = []
    for q in filter(queries, vectors):
        scores = sorted((-max(sum(a * b for a, b in zip(u, v)) for u in vectors[q] for v in others), i) for i, others in vectors.items() if i != q)
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(found)


def search(spark, rows, k=10):
    whole = inner_products.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    return sorted(map(tuple, inner_products.highest_products(whole.filter("id % 5 = 0"), whole, k).collect()))


@pytest.mark.parametrize("narrow", [0.9, 0.0, 2.0])
def test_products_match_a_plain_version(spark, monkeypatch, narrow):
    # By lengths and by coordinates, and by one of them alone.
    monkeypatch.setattr(inner_products, "NARROW", narrow)
    monkeypatch.setattr(inner_products, "BUCKET_ROWS", 32)
    monkeypatch.setattr(inner_products, "QUERY_BLOCK", 40)
    made = np.random.default_rng(3)
    middles = made.normal(size=(6, 8))
    vectors = (middles[made.integers(0, 6, 400)] + made.normal(size=(400, 8)) * 0.05) * made.gamma(1, size=(400, 1))
    rows = [(i, np.float32(v).tolist()) for i, v in enumerate(vectors)]
    # Many copies of one vector, a repeated row, an id with two vectors, and rows that take no part.
    rows += [(1000 + i, rows[7][1]) for i in range(60)] + [rows[5], (10, rows[3][1]), (20, [0.0] * 8), (2000, [1.0])]
    rows += [(3000, None), (3001, [1.0, None]), (3005, [math.nan] * 8), (3010, [math.inf] * 8), (None, rows[0][1])]
    assert search(spark, rows) == plain(rows, lambda i: i % 5 == 0, 10)


def test_few_rows_and_none(spark):
    rows = [(5, [1.0, 2.0]), (6, [0.5, 0.0]), (7, [0.5, 0.0])]
    assert search(spark, rows) == [(5, 1, 6, 524288), (5, 2, 7, 524288)]
    assert search(spark, []) == [] and search(spark, [(5, [1.0])]) == []

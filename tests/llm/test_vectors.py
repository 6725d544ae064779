"""Vector searches against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from tablecraft.llm.cover_tree import top_products
from tablecraft.llm.hash_forest import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    points = (centres[rng.integers(0, 12, 1500)] + 0.2 * rng.normal(size=(1500, 16))).astype(np.float32)
    points[700:1100] = points[700]  # one very common vector
    good = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(5000, None), (5100, []), (5200, [None] + [1.0] * 15), (5300, [float("nan")] * 16), (5400, [float("inf")] * 16), (None, [1.0] * 16), (5500, [0.0] * 16), (5600, [1.0, 2.0])]
    return good, odd


def expected(points, score, k=10):
    out = {}
    for q, (i, v) in enumerate(points):
        if i % 100 == 0:
            ranked = sorted((-score(np.array(v, float), np.array(w, float)), j) for j, w in points if j != i)
            out[i] = [(j, -s) for s, j in ranked[:k]]
    return out


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def test_largest_products_are_exact(spark, rows):
    good, odd = rows
    vectors = spark.createDataFrame(good + odd, SCHEMA).repartition(3)
    whole = lambda v: np.floor(1024 * v)
    result = found(top_products(vectors, vectors.where("vec_id % 100 = 0")))
    zero = [0.0] * 16
    assert result.pop(5500) == [(i, 0) for i in range(10)]
    truth = expected(good + [(5500, zero)], lambda a, b: whole(a) @ whole(b))
    truth.pop(5500)
    assert result == truth


def test_nearest_vectors_are_found(spark, rows):
    good, odd = rows
    vectors = spark.createDataFrame(good + odd, SCHEMA).repartition(3)
    result = found(nearest_vectors(vectors, vectors.where("vec_id % 100 = 0")))
    truth = expected(good, lambda a, b: -np.sqrt(((a - b) ** 2).sum()))
    assert result.keys() == truth.keys()
    hits = sum(len({j for j, _ in result[q]} & {j for j, _ in truth[q]}) for q in truth)
    assert hits >= 0.9 * 10 * len(truth)
    at = dict(good)
    for q, matches in result.items():
        for j, distance in matches:
            assert distance == pytest.approx(np.linalg.norm(np.array(at[q], float) - np.array(at[j], float)), rel=1e-12)


@pytest.mark.parametrize("search", [top_products, nearest_vectors])
def test_few_and_no_rows(spark, search):
    few = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0, 1.0]), (1, [2.0, 1.0])], SCHEMA)
    assert [r["vec_id"] for r in search(few, few.where("vec_id = 0")).collect()] == [1, 1]
    none = spark.createDataFrame([], SCHEMA)
    assert search(none, none).count() == 0 and search(few, none).count() == 0 and search(none, few).count() == 0

"""Near-duplicate vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from tablecraft.llm.binary_codes import embedding_near_duplicates, vector_near_duplicates
from tests.llm.test_near_duplicates import groups


def clusters(rng: np.random.Generator, count: int, size: int, width: int, noise: float) -> np.ndarray:
    centres = np.repeat(rng.normal(size=(count, width)), size, axis=0)
    return centres + noise * rng.normal(size=centres.shape)


def all_pairs(rows):
    """n_links and component_id of every row with an id, by comparing every pair."""
    good = [(n, np.array(v, float)) for n, (_, v) in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)]
    linked = [(a, b) for a, x in good for b, y in good if a != b and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.9]
    top = groups(range(len(rows)), linked)
    ids = {}
    for n, (i, _) in enumerate(rows):
        ids[top[n]] = min((x for x in (i, ids.get(top[n])) if x is not None), default=None)
    return sorted(((i, sum(a == n for a, _ in linked), ids[top[n]]) for n, (i, _) in enumerate(rows)), key=repr)


@pytest.mark.parametrize("slice_rows", [8192, 16])
def test_odd_vectors_copies_and_lengths(spark, slice_rows):
    rng = np.random.default_rng(5)
    rows = [(i, v.tolist()) for i, v in enumerate(clusters(rng, 40, 5, 64, 0.1))]
    rows += [(1000 + i, v.tolist()) for i, v in enumerate(clusters(rng, 5, 3, 7, 0.01))]
    rows += [(2000, None), (2001, []), (2002, [0.0] * 64), (2003, [1.0, None]), (2004, [float("nan")] * 64), (2005, [float("inf")] * 3)]
    rows += [(3, rows[3][1]), (3, rows[3][1]), (None, rows[8][1]), (None, [5.0] * 64), (3000, [x * 3 for x in rows[20][1]])]
    frame = spark.createDataFrame(rows, "node long, links array<double>")
    found = [tuple(r) for r in vector_near_duplicates(frame, slice_rows=slice_rows).select("id", "n_links", "component_id").collect()]
    assert sorted(found, key=repr) == all_pairs(rows)
    assert vector_near_duplicates(frame.limit(0)).count() == 0


@pytest.mark.parametrize("cosine, bucket_rows", [(0.905, 2048), (0.905, 1)])
def test_most_pairs_near_the_limit_are_found(spark, cosine, bucket_rows):
    rng = np.random.default_rng(6)
    a = rng.normal(size=(3000, 64))
    b = rng.normal(size=a.shape)
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = cosine * a + np.sqrt(1 - cosine**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    frame = spark.createDataFrame(list(enumerate(np.concatenate([a, b]).tolist())), "id long, v array<double>")
    found = vector_near_duplicates(frame, bucket_rows=bucket_rows).cache()
    assert found.where("n_links = 1").count() >= 0.95 * 2 * len(a)
    assert found.where("n_links = 1 and component_id <> pmod(id, 3000)").count() == 0


def test_embeddings_keep_one_of_each_group(spark, sf001):
    found = embedding_near_duplicates(spark, sf001)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert sorted((tuple(r[:3]) for r in found.collect()), key=repr) == all_pairs(rows)
    assert found.where("kept <> (vec_id = component_id)").count() == 0

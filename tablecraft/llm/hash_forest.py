"""Approximate nearest neighbours with a forest of hash prefixes.

Each tree gives every row a long bit string, one bit per random direction, and
keeps the strings sorted. Rows that share a long prefix with a query are likely
near it. A search finds the longest matching prefixes in all trees at once,
then shortens them in step until enough rows share them, and measures the exact
distance to those.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.vector_search import Best, search_all
from tablecraft.sources.tables import table_path


def bit_strings(points: np.ndarray, directions: np.ndarray, middles: np.ndarray) -> np.ndarray:
    """Per tree (first axis) and point, the bits of all directions as one number."""
    bits = np.einsum("nd,tbd->tnb", points, directions, optimize=True) > middles[:, None, :]
    return bits @ (1 << np.arange(bits.shape[2])[::-1])


def forest_search(
    query_ids: np.ndarray, queries: np.ndarray, k: int, trees: int = 100, bits: int = 24, per_tree: int = 32, seed: int = 5
) -> Callable[[np.ndarray, np.ndarray], Best]:
    """Search of further rows for the k nearest of each query; scores are negative distances.

    Zero vectors take no part. Prefixes are shortened until the trees hold
    ``per_tree`` matches each, on average.
    """
    directions = np.random.default_rng(seed).normal(size=(trees, bits, queries.shape[1]))
    best, asking = Best(len(queries), k), np.flatnonzero(queries.any(axis=1))

    def search(ids: np.ndarray, points: np.ndarray) -> Best:
        ids, points = ids[points.any(axis=1)], points[points.any(axis=1)]
        if not len(ids) or not len(asking):
            return best
        sample = points[:: max(1, len(points) // 512)]
        middles = np.median(np.einsum("nd,tbd->tnb", sample, directions, optimize=True), axis=1)
        strings = bit_strings(points, directions, middles)
        order = np.argsort(strings, axis=1, kind="stable")
        strings = np.take_along_axis(strings, order, axis=1)
        asked = bit_strings(queries[asking], directions, middles)
        first, last = np.zeros((2, trees, len(asking)), np.int64)
        open_ = np.arange(len(asking))
        for cut in range(bits + 1):
            low = asked[:, open_] >> cut << cut
            for t in range(trees):
                first[t, open_] = np.searchsorted(strings[t], low[t])
                last[t, open_] = np.searchsorted(strings[t], low[t] + (1 << cut))
            open_ = open_[(last - first)[:, open_].sum(axis=0) < per_tree * trees]
            if not len(open_):
                break
        for n, query in enumerate(asking):
            near = np.zeros(len(ids), bool)
            for t in range(trees):
                near[order[t, first[t, n]:last[t, n]]] = True
            near &= ids != query_ids[query]
            best.add(query, -np.sqrt(((points[near] - queries[query]) ** 2).sum(axis=1)), ids[near])
        return best

    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k nearest rows found for each query, by Euclidean distance, nearest first.

    Both frames hold an id and a vector. Equal distances go to the smaller id.
    Null and zero vectors and those with a null or non-finite component take
    no part; an empty side gives an empty result.
    """
    return search_all(vectors, queries, forest_search, k).withColumn("score", F.abs("score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours found of every hundredth vector among all others."""
    vectors = spark.read.parquet(table_path(root, "embeddings")).select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))

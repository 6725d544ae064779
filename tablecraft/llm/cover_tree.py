"""Exact search for the largest inner products with two cover trees.

Queries and rows each get a cover tree: every node has a centre and a radius
around it that holds all its points, and its children cover it with smaller
radii. Both trees are walked together. For a pair of nodes, the centres'
product and the two radii bound every product between their points; if the
bound is below the worst kth score among the node's queries, the pair is
skipped with all below it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.vector_search import Best, search_all
from tablecraft.sources.tables import table_path

LEAF = 48
#: Factor between the covering radii of one level and the next.
STEP = 1.5


class Node:
    """Points ``rows`` within ``radius`` of ``centre``; a leaf has no children."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, centre: np.ndarray):
        self.rows, self.centre, self.norm = rows, centre, float(np.linalg.norm(centre))
        away = np.linalg.norm(points[rows] - centre, axis=1)
        self.radius = float(away.max())
        self.children = self._cover(points, away) if len(rows) > LEAF and self.radius > 0 else []

    def _cover(self, points: np.ndarray, away: np.ndarray) -> list[Node]:
        """Children whose centres are over a level's radius apart and cover all points within it.

        Points so scattered that most would be children of their own stay together.
        """
        level = STEP ** (np.ceil(np.log(self.radius) / np.log(STEP)) - 1)
        groups, rest = [(self.centre, self.rows[away <= level])], self.rows[away > level]
        while len(rest):
            if len(groups) > max(8, len(self.rows) // LEAF):
                return []
            centre = points[rest[0]]
            near = np.linalg.norm(points[rest] - centre, axis=1) <= level
            groups.append((centre, rest[near]))
            rest = rest[~near]
        return [Node(points, rows, centre) for centre, rows in groups if len(rows)]


def tree(points: np.ndarray) -> Node:
    return Node(points, np.arange(len(points)), points[0])


def bound(a: Node, b: Node) -> float:
    """No inner product between a point of each node is larger."""
    most = float(a.centre @ b.centre) + a.norm * b.radius + b.norm * a.radius + a.radius * b.radius
    return most + 1e-9 * (a.norm + a.radius) * (b.norm + b.radius)


def dual_search(query_ids: np.ndarray, queries: np.ndarray, k: int) -> Callable[[np.ndarray, np.ndarray], Best]:
    """Search of further rows for the k largest inner products of each query."""
    top, best = tree(queries), Best(len(queries), k)

    def search(ids: np.ndarray, points: np.ndarray) -> Best:
        stack = [(top, tree(points))]
        while stack:
            a, b = stack.pop()
            if bound(a, b) < best.worst[a.rows].min():
                continue
            if a.children and (a.radius >= b.radius or not b.children):
                stack += sorted(((c, b) for c in a.children), key=lambda p: bound(*p))
            elif b.children:
                stack += sorted(((a, c) for c in b.children), key=lambda p: bound(*p))
            else:
                found = ids[b.rows]
                for query, scores in zip(a.rows, queries[a.rows] @ points[b.rows].T):
                    other = found != query_ids[query]
                    best.add(query, scores[other], found[other])
        return best

    return search


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """The k rows with the largest inner product for each query, on components floor(scale * x).

    Both frames hold an id and a vector. Equal scores go to the smaller id.
    Scores are exact while they stay below 2**53. Null vectors and those with
    a null or non-finite component take no part; an empty side gives an empty
    result.
    """

    def rounded(ids: np.ndarray, found: np.ndarray, k: int) -> Callable[[np.ndarray, np.ndarray], Best]:
        search = dual_search(ids, np.floor(scale * found), k)
        return lambda ids, rows: search(ids, np.floor(scale * rows))

    return search_all(vectors, queries, rounded, k).withColumn("score", F.col("score").cast("long"))


def embedding_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest products of every hundredth vector with all others."""
    vectors = spark.read.parquet(table_path(root, "embeddings")).select("vec_id", "embedding")
    return top_products(vectors, vectors.where("vec_id % 100 = 0"))

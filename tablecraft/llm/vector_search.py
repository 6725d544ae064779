"""Search of a stated set of query vectors against all rows, in blocks.

Queries are taken in blocks of bounded size. Each block travels to the rows,
every task searches its rows with the given index and keeps its best matches
per query, and Spark ranks those.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.sources.sinks import new_warehouse

#: Rows that one index holds.
INDEX_ROWS = 8192


def matrices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and double vectors of a batch (id, vector), by vector length.

    Null ids, null and empty vectors and those with a null or non-finite
    component are left out.
    """
    batch = batch.filter(pa.array([i.is_valid and v.is_valid for i, v in zip(batch.column(0), batch.column(1))], pa.bool_()))
    ids, vectors = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    sizes = np.diff(vectors.offsets.to_numpy())
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        found = values[starts[rows][:, None] + np.arange(size)]
        good = np.isfinite(found).all(axis=1)
        if good.any():
            yield ids[rows][good], found[good]


class Best:
    """The k best matches seen so far of each query; larger scores win, then smaller ids."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = [np.zeros(0)] * queries
        self.ids = [np.zeros(0, np.int64)] * queries
        self.worst = np.full(queries, -np.inf)

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        keep = scores >= self.worst[query]
        if keep.any():
            scores, ids = np.concatenate([self.scores[query], scores[keep]]), np.concatenate([self.ids[query], ids[keep]])
            order = np.lexsort((ids, -scores))[: self.k]
            self.scores[query], self.ids[query] = scores[order], ids[order]
            if len(order) == self.k:
                self.worst[query] = scores[order[-1]]


def search_all(
    vectors: DataFrame,
    queries: DataFrame,
    index: Callable[[np.ndarray, np.ndarray, int], Callable[[np.ndarray, np.ndarray], Best]],
    k: int,
    block: int = 20_000,
) -> DataFrame:
    """The k best rows for each query: query_id, rank, vec_id and score, larger scores first.

    Both frames hold an id and a vector. ``index(ids, vectors, k)`` prepares
    queries and returns a function that searches further rows and gives the
    best so far. Queries meet only rows with another id and a vector of the
    same length; of rows that repeat a query's id, the smallest vector asks.
    """
    spark, (id_name, vector_name) = vectors.sparkSession, vectors.columns
    asked = queries.groupBy(id_name).agg(F.min(vector_name).alias(vector_name))
    blocks = max(1, -(-queries.count() // block))
    path = new_warehouse(spark, "matches")
    schema = "query_id long, vec_id long, score double"
    for b in range(blocks):
        # at most about `block` vectors, whatever the number of queries
        part = asked.where(F.pmod(F.xxhash64(id_name), F.lit(blocks)) == b).toArrow().combine_chunks().to_batches()
        groups = {v.shape[1]: (i, v) for batch in part for i, v in matrices(batch)}

        def search(batches: Iterator[pa.RecordBatch], groups=groups) -> Iterator[pa.RecordBatch]:
            ready, best = {size: index(i, v, k) for size, (i, v) in groups.items()}, {}
            for batch in batches:
                for at in range(0, len(batch), INDEX_ROWS):
                    for ids, found in matrices(batch.slice(at, INDEX_ROWS)):
                        if found.shape[1] in ready:
                            best[found.shape[1]] = ready[found.shape[1]](ids, found)
            for size, top in best.items():
                counts = [len(i) for i in top.ids]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(groups[size][0], counts)), pa.array(np.concatenate(top.ids)), pa.array(np.concatenate(top.scores))],
                    names=["query_id", "vec_id", "score"],
                )

        vectors.mapInArrow(search, schema).write.mode("append").parquet(path)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = spark.read.schema(schema).parquet(path).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Near-duplicate vectors by iterative quantisation.

A rotation learned from a sample turns every vector into 64 balanced bits.
The bits are cut into tables. Vectors meet where they share a table's key, and
the original vectors decide whether they link. Longer tables, which more
vectors need, would miss more pairs, so there the bits that lie nearest to zero
may take either value.

Equal vectors are merged before the search, and a bucket with many vectors is
split into pairs of slices. A slice pair returns one row per vector: how many
others it links to, and one vector of its group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.common import stored
from tablecraft.llm.components import connected_components
from tablecraft.sources.tables import table_path

BITS = 64
#: Vectors that the rotation is learned from, at most.
SAMPLE = 20_000
#: Vectors that a bucket holds on average, and those that one task compares at once.
BUCKET, SLICE = 2048, 8192


def usable(vector: Column | str) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and one that isn't zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def units(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    found = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    found /= np.abs(found).max(axis=1, keepdims=True)  # squares neither vanish nor overflow
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def learn_rotation(sample: np.ndarray, width: int, rounds: int = 30, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection that give the sample balanced bits with little rounding.

    Principal axes are rotated until their signs fit the values best. Short
    vectors have fewer than 64 axes; further rotations then give further bits.
    """
    rng = np.random.default_rng(seed)
    middle = sample.mean(axis=0) if len(sample) else np.zeros(width)
    centred = sample - middle
    axes = np.linalg.svd(centred.T @ centred + 1e-12 * np.eye(width))[0][:, :BITS]
    parts = []
    for _ in range(ceil(BITS / axes.shape[1])):
        turn = np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2))[0]
        for _ in range(rounds if len(sample) else 0):
            u, _, v = np.linalg.svd(np.where(centred @ axes @ turn > 0, 1.0, -1.0).T @ (centred @ axes))
            turn = (u @ v).T
        parts.append(axes @ turn)
    return middle, np.concatenate(parts, axis=1)[:, :BITS]


def table_layout(vectors: int, bucket_rows: int) -> tuple[int, int]:
    """Bits of each table's key, and how many of them may take either value."""
    bits = min(21, max(6, ceil(log2(max(vectors, 1) / bucket_rows))))
    return bits, (bits - 4) // 4


def codes(rotations: dict[int, tuple[np.ndarray, np.ndarray]], bits: int, loose: int) -> Callable[[Column], Column]:
    """Function that gives a vector's bits, those that may take either value, and its keys in all tables."""
    tables = [range(at, at + bits) for at in range(0, BITS - bits + 1, bits)]
    one = np.uint64(1)

    @F.arrow_udf("struct<code long, loose long, keys array<long>>")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            sizes = np.asarray(vectors.value_lengths())
            code, free = np.zeros(len(vectors), np.uint64), np.zeros(len(vectors), np.uint64)
            keys = np.zeros((len(vectors), len(tables), 2**loose), np.uint64)
            for width in np.unique(sizes):
                rows = np.flatnonzero(sizes == width)
                middle, axes = rotations.get(width) or learn_rotation(np.zeros((0, width)), width)
                values = (units(vectors.take(pa.array(rows))) - middle) @ axes
                code[rows] = ((values > 0).astype(np.uint64) << np.arange(BITS, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
                for t, span in enumerate(tables):
                    unsure = one << (np.argsort(np.abs(values[:, span]), axis=1)[:, :loose] + span.start).astype(np.uint64)
                    all_unsure = unsure.sum(axis=1, dtype=np.uint64)
                    free[rows] |= all_unsure
                    mask = np.uint64(sum(1 << b for b in span))
                    subsets = [s for n in range(loose + 1) for s in combinations(range(loose), n)]
                    for i, chosen in enumerate(subsets):
                        key = code[rows] & mask & ~all_unsure | unsure[:, list(chosen)].sum(axis=1, dtype=np.uint64)
                        keys[rows, t, i] = (key >> np.uint64(span.start)) + np.uint64(t << bits)
            per_row = keys.reshape(len(vectors), -1).view(np.int64)
            offsets = pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * per_row.shape[1])
            lists = pa.ListArray.from_arrays(offsets, pa.array(per_row.ravel()))
            yield pa.StructArray.from_arrays([pa.array(code.view(np.int64)), pa.array(free.view(np.int64)), lists], ["code", "loose", "keys"])

    return of


def meeting_keys(a: np.ndarray, free_a: np.ndarray, b: np.ndarray, free_b: np.ndarray, bits: int) -> np.ndarray:
    """The one key under which each pair counts, though it may share several: in its first common table, with free bits at zero."""
    apart, settled = (a ^ b) & ~(free_a | free_b), a & ~free_a | b & free_a & ~free_b
    found = np.full(len(a), -1, np.int64)
    for t in reversed(range(BITS // bits)):
        mask = np.uint64(((1 << bits) - 1) << (t * bits))
        key = ((settled & mask) >> np.uint64(t * bits)).astype(np.int64) + (t << bits)
        found = np.where(apart & mask == 0, key, found)
    return found


def join_groups(first: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of each linked pair; ``first`` gives the smallest member of every row's group."""
    while len(a):
        a, b = first[a], first[b]
        apart = a != b
        a, b = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
        np.minimum.at(first, b, a)
        while (first[first] != first).any():
            first[:] = first[first]


def compare(bits: int, least: float, block: int = 1024) -> Callable[[tuple, pa.Table], pa.Table]:
    """Function that counts the links inside a slice, or between two slices, of a bucket."""

    def of(group: tuple, rows: pa.Table) -> pa.Table:
        key, left, right = [x.as_py() for x in group[:3]]
        rows = rows.combine_chunks()
        column = lambda name: rows.column(name).to_numpy()
        node, copies, side = column("node"), column("copies"), column("slice")
        code, free = column("code").view(np.uint64), column("loose").view(np.uint64)
        vectors = units(rows.column("vector").combine_chunks())
        links, first = np.zeros(len(node), np.int64), np.arange(len(node))
        ours, theirs = np.flatnonzero(side == left), np.flatnonzero(side == right)
        for i in range(0, len(ours), block):
            for j in range(i if left == right else 0, len(theirs), block):
                p, q = ours[i:i + block], theirs[j:j + block]
                a, b = np.nonzero(vectors[p] @ vectors[q].T >= least)
                a, b = p[a], q[b]
                if left == right:
                    a, b = a[a < b], b[a < b]
                here = meeting_keys(code[a], free[a], code[b], free[b], bits) == key
                a, b = a[here], b[here]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                join_groups(first, a, b)
        found = links > 0
        return pa.table({"a": node[found], "b": node[first[found]], "links": links[found]})

    return of


def vector_near_duplicates(vectors: DataFrame, least: float = 0.9, bucket_rows: int = BUCKET, slice_rows: int = SLICE) -> DataFrame:
    """Links and group of each vector whose cosine with others is ``least`` or more.

    ``vectors`` has an id and a vector, whatever their names. Returns for each
    row id, n_links (other rows found linked to it) and component_id (the
    smallest id reachable by links). A vector that is null, empty, zero or has
    a null or non-finite component links with nothing, and vectors of different
    lengths don't link. Equal vectors link, also in repeated rows. Rows without
    an id count as links but lend no id to their group.
    """
    rows = vectors.toDF("id", "vector")
    usable_rows = rows.where(usable("vector"))
    merged = usable_rows.groupBy("vector").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("id"))
    merged = stored(merged.withColumn("node", F.monotonically_increasing_id()), "vectors")
    bits, loose = table_layout(merged.count(), bucket_rows)
    sample = merged.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(SAMPLE).toArrow().column(0).combine_chunks()
    sizes = np.asarray(sample.value_lengths(), int)
    rotations = {int(w): learn_rotation(units(sample.take(pa.array(np.flatnonzero(sizes == w)))), int(w)) for w in np.unique(sizes)}

    coded = merged.withColumn("_code", codes(rotations, bits, loose)("vector"))
    placed = coded.select("node", "copies", "vector", F.size("vector").alias("width"), "_code.code", "_code.loose", F.explode("_code.keys").alias("key"))
    full = stored(placed.groupBy("key", "width").agg(F.ceil(F.count(F.lit(1)) / slice_rows).alias("slices")).where("slices > 1"), "full-buckets")
    # each slice meets every other slice of its bucket, and itself
    placed = placed.join(full, ["key", "width"], "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    placed = placed.withColumn("slice", F.pmod(F.xxhash64("node"), "slices")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    placed = placed.select("key", F.least("slice", "other").alias("left"), F.greatest("slice", "other").alias("right"), "width", "slice", "node", "copies", "code", "loose", "vector")
    links = stored(placed.groupBy("key", "left", "right", "width").applyInArrow(compare(bits, least), "a long, b long, links long"), "links")

    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = connected_components(links.where("a <> b"))
    named = merged.select("node", "vector", "copies", "id").join(counts, "node", "left").join(groups, "node", "left")
    named = stored(named.withColumn("component", F.coalesce("component", "node")), "vector-groups")
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    found = named.join(smallest, "component").select(
        "vector", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    return rows.join(stored(found, "vector-links"), "vector", "left").select(
        "id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("n_links").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings: cosine of 0.9 or more. The vector with the smallest id of a group is kept."""
    vectors = spark.read.parquet(table_path(root, "embeddings")).select("vec_id", "embedding")
    found = vector_near_duplicates(vectors).withColumnRenamed("id", "vec_id")
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))

"""Merkle manifests against a tree that is built node by node."""

from __future__ import annotations

import random
from hashlib import sha256

from pyspark.sql import functions as F

from tablecraft.llm.manifest import fold, leaf_digest, manifest

H = lambda *parts: sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root of some nodes, and for each node its siblings on the way up, joined level by level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, places):
            first = at // 3 * 3
            path.append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + 3])))
        places = [at // 3 for at in places]
        nodes = [H(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def plain_manifest(rows):
    leaves = {}
    for group, i, leaf in rows:
        slots = leaves.setdefault(group, {})
        slots[i] = min(leaf, slots.get(i, leaf))
    groups = sorted(leaves, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for group in groups:
        ids = sorted(leaves[group], key=lambda i: (i is not None, i))
        root, paths = plain_tree([leaves[group][i] for i in ids])
        trees[group] = root, dict(zip(ids, paths))
    root, tops = plain_tree([trees[g][0] for g in groups])
    return sorted(((i, leaf, trees[g][0], root, trees[g][1][i] + tops[groups.index(g)]) for g, i, leaf in rows), key=repr)


def found(frame):
    return sorted(((r["id"], r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["path"]]) for r in manifest(frame).collect()), key=repr)


def test_roots_and_paths_with_odd_ids_and_groups(spark):
    rng = random.Random(2)
    sizes = {None: 1, "": 3, "é": 4, "z": 82, "hot": 7000, "b": 243, "a\n": 10}
    rows = [(g, i, H(str(g), str(i))) for g, n in sizes.items() for i in rng.sample(range(-500, 90_000), n)]
    rows += [("far", i, H(str(i))) for i in (-(1 << 63), (1 << 63) - 1, 0, 1 << 40)]
    rows += [("z", None, "b" * 64), ("z", None, "a" * 64), rows[0], rows[50], (rows[50][0], rows[50][1], "0" * 64)]
    frame = spark.createDataFrame(rows, "group string, id long, leaf string").repartition(4)
    assert found(frame) == plain_manifest(rows)
    back = manifest(frame).withColumn("again", fold("leaf", "path"))
    assert back.where("again <> root").count() == 3  # the larger leaves of the two shared places, one of them twice
    assert manifest(frame.limit(0)).count() == 0


def test_many_groups(spark):
    rows = [(f"g{i % 400}", i, H(str(i))) for i in range(900)]
    assert found(spark.createDataFrame(rows, "group string, id long, leaf string")) == plain_manifest(rows)


def test_leaves_of_nulls_and_empty_texts(spark):
    rows = [(1, "é\n"), (None, ""), (-20, None)]
    leaves = spark.createDataFrame(rows, "n long, t string").select(leaf_digest(n=F.col("n"), t=F.col("t")))
    assert [r[0] for r in leaves.collect()] == [H("1:1", "3:é\n"), H("-", "0:"), H("3:-20", "-")]

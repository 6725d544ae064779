"""Merkle manifest of a table: one digest that vouches for every row, with a proof per row.

Each row is a leaf. The leaves of a group (a source) form a tree in the order
of their ids, three children to a node, and the groups' roots form a tree
likewise.

No leaf is sorted. The ids of a group are kept as a bitmap, 64 ids to a word,
beside a directory of the bits set before each word. An id's place among the
leaves is then the directory's count plus the set bits below its own. Places
are keys: 81 neighbours meet in one array, which is folded by up to four levels
at once, so that a tree of a billion leaves takes five shuffles, each of them
81 times smaller than the one before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.functions.columns import shift_left, shift_right
from tablecraft.llm.common import running_total, stored

#: Children of a node, and nodes that one array holds: four levels of them.
CHILDREN, ARRAY = 3, 81
#: Levels folded at once, by the nodes that one node of the level covers.
LEVELS = [1, 3, 9, 27]
PATH = "array<struct<left:string,right:string>>"


def digest(*parts: Column | str) -> Column:
    """Lowercase hex SHA-256 of texts joined without a gap."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(**values: Column) -> Column:
    """Digest of a row's values in the order given: '-' for null, else the UTF-8 bytes' count, ':' and the value."""
    texts = [v.cast("string") for v in values.values()]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(leaf: Column | str, path: Column | str) -> Column:
    """The root that a leaf leads to when its siblings are those in ``path``."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda below, side: digest(side["left"], below, side["right"]))


def leaf_places(leaves: DataFrame) -> DataFrame:
    """Add each leaf's place in its group (column group) by id (column id), and the group's number of places.

    Leaves that share group and id share a place; those without an id share the first.
    """
    word = F.coalesce(shift_right(F.col("id"), F.lit(6)), F.lit(-(1 << 62)))
    bit = F.coalesce(F.col("id").bitwiseAND(F.lit(63)), F.lit(0)).cast("int")
    leaves = leaves.withColumns({"_word": word, "_bit": bit})
    words = leaves.groupBy("group", "_word").agg(F.bit_or(shift_left(F.lit(1).cast("long"), F.col("_bit"))).alias("_bits"))
    words = stored(words.withColumn("_chunk", shift_right(F.col("_word"), F.lit(10))), "id-bitmaps")
    chunks = words.groupBy("group", "_chunk").agg(F.sum(F.bit_count("_bits")).alias("_ids"))
    chunks = stored(running_total(chunks, ["group", "_chunk"], F.col("_ids")), "id-directory")
    groups = chunks.groupBy("group").agg(F.min("before").alias("_first"), F.sum("_ids").alias("places"))
    within = Window.partitionBy("group", "_chunk").orderBy("_word").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("before") - F.col("_first") + F.coalesce(F.sum(F.bit_count("_bits")).over(within), F.lit(0))
    directory = words.join(chunks, ["group", "_chunk"]).join(groups, "group")
    directory = stored(directory.select("group", "_word", "_bits", "places", before.alias("_before")), "id-ranks")
    below = F.col("_bits").bitwiseAND(F.bitwise_not(shift_left(F.lit(-1).cast("long"), F.col("_bit"))))
    found = leaves.join(directory, ["group", "_word"])
    return found.withColumn("place", F.col("_before") + F.bit_count(below)).drop("_word", "_bit", "_bits", "_before")


def _parents(nodes: Column) -> Column:
    """Digests one level up."""
    last = F.floor((F.size(nodes) - 1) / CHILDREN).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.sha2(F.array_join(F.slice(nodes, i * CHILDREN + 1, F.lit(CHILDREN)), ""), 256))


def build_tree(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Fold the nodes of every group (group, place, places, node) to one.

    Returns the arrays of each pass, from the leaves up, and the roots (group, root).
    """
    passes = []
    while True:
        member = F.array_sort(F.collect_list(F.struct("place", "node")))
        arrays = nodes.groupBy("group", F.floor(F.col("place") / ARRAY).alias("array")).agg(
            F.first("places").alias("places"), F.transform(member, lambda m: m["node"]).alias("level0")
        )
        for n, covered in enumerate(LEVELS, 1):
            below = F.col(f"level{n - 1}")
            arrays = arrays.withColumn(f"level{n}", F.when(F.col("places") > covered, _parents(below)).otherwise(below))
        arrays = stored(arrays, "tree-arrays")
        passes.append(arrays)
        nodes = arrays.select("group", F.col("array").alias("place"), F.ceil(F.col("places") / ARRAY).alias("places"), F.col("level4")[0].alias("node"))
        if arrays.where(F.col("places") > ARRAY).isEmpty():
            return passes, nodes.select("group", F.col("node").alias("root"))


def _siblings(place: Column) -> Column:
    """Siblings of a place within its array, level by level, left and right of the node."""
    steps = []
    for n, covered in enumerate(LEVELS):
        at, nodes = F.floor(place % ARRAY / covered).cast("int"), F.col(f"level{n}")
        own = at % CHILDREN
        left = F.array_join(F.slice(nodes, at - own + 1, own), "")
        right = F.array_join(F.slice(nodes, at + 2, F.lit(CHILDREN - 1) - own), "")
        steps.append(F.when(F.col("places") > covered, F.struct(left.alias("left"), right.alias("right"))))
    return F.filter(F.array(*steps), lambda s: s.isNotNull())


def add_paths(passes: list[DataFrame], tops: DataFrame, leaves: DataFrame) -> DataFrame:
    """Add to leaves (group, place, …) the siblings on the way to the root.

    ``tops`` has the path above each group's own root: group, path.
    """
    above = tops.select("group", F.lit(0).cast("long").alias("array"), "path")
    for arrays in reversed(passes[1:]):
        found = arrays.join(above, ["group", "array"])
        first = F.col("array") * ARRAY
        found = found.select("*", F.explode(F.sequence(first, first + F.size("level0") - 1)).alias("_place"))
        path = F.concat(_siblings(F.col("_place")), "path")
        above = stored(found.select("group", F.col("_place").alias("array"), path.alias("path")), "tree-paths")
    arrays = passes[0].join(above, ["group", "array"])
    leaves = leaves.drop("places").withColumn("array", F.floor(F.col("place") / ARRAY))
    found = leaves.join(arrays, ["group", "array"]).withColumn("path", F.concat(_siblings(F.col("place")), "path"))
    return found.drop("array", "places", *[f"level{n}" for n in range(len(LEVELS) + 1)])


def manifest(rows: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Leaf, group root, root and siblings of each row.

    ``rows`` has group (text, may be null), id (whole number) and leaf (its
    digest). Returns id, leaf, subroot, root and path, which ``fold`` turns
    back into the root, and the columns named in ``carried``. Groups are
    ordered by their UTF-8 bytes, a null one first.

    An id has one place in its group. Of different rows that share group and
    id, the one with the smallest leaf stands in the tree; the others are
    returned, but their leaves don't lead to the root. Rows without an id share
    a place in the same way.
    """
    known = F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit("-"))  # '-' sorts first
    leaves = stored(rows.select(known.alias("group"), F.col("id").cast("long"), "leaf", F.struct(F.lit(0), *carried).alias("_carried")), "leaves")
    leaves = stored(leaf_places(leaves), "placed-leaves")
    passes, subroots = build_tree(leaves.groupBy("group", "place", "places").agg(F.min("leaf").alias("node")))
    # the groups' roots are the leaves of one more tree, whose only group is called ''
    tops = stored(running_total(subroots, ["group"], F.lit(1), "place"), "group-roots")
    tops = tops.select(F.lit("").alias("group"), "place", F.lit(tops.count()).alias("places"), F.col("root").alias("node"), F.col("group").alias("_group"))
    top_passes, root = build_tree(tops.drop("_group"))
    whole = root.first()
    root = F.lit(whole and whole["root"]).cast("string")
    tops = add_paths(top_passes, tops.select("group").distinct().withColumn("path", F.array().cast(PATH)), tops)
    tops = stored(tops.select(F.col("_group").alias("group"), F.col("node").alias("subroot"), "path"), "group-paths")
    found = add_paths(passes, tops, leaves)
    found = found.join(tops.select("group", "subroot"), "group")
    return found.select("id", "leaf", "subroot", root.alias("root"), "path", *[f"_carried.{c}" for c in carried])

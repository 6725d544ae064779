"""Property graph: vertex and edge tables with JSON properties.

A vertex is (identifier, type, properties); an edge is (subject identifier
and type, object identifier and type, edge_type, properties). Identifiers are
text; properties are JSON objects that keep NULL members.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.columns import json_object
from tablecraft.operators.dedup import tasks_for
from tablecraft.sources.sinks import new_warehouse, write_period

VERTEX_COLUMNS = ["identifier", "type", "properties"]
EDGE_COLUMNS = [
    "subject_identifier", "subject_type", "object_identifier", "object_type", "edge_type", "properties",
]
#: A task that counts so many different pairs needs about 200 MB.
PAIRS_PER_TASK = 1_000_000
EDGE_KEY = EDGE_COLUMNS[:-1]


def vertices(df: DataFrame, identifier: str | Column, vertex_type: str, properties: dict[str, Column]) -> DataFrame:
    """One vertex per row of ``df``."""
    ident = F.col(identifier) if isinstance(identifier, str) else identifier
    return df.select(
        ident.cast("string").alias("identifier"),
        F.lit(vertex_type).alias("type"),
        json_object(**properties).alias("properties"),
    )


def edges(
    df: DataFrame,
    subject: str | Column,
    subject_type: str,
    obj: str | Column,
    object_type: str,
    edge_type: str | Column,
    properties: dict[str, Column],
) -> DataFrame:
    """One edge per row of ``df``."""
    def as_col(c):
        return F.col(c) if isinstance(c, str) else c

    return df.select(
        as_col(subject).cast("string").alias("subject_identifier"),
        F.lit(subject_type).alias("subject_type"),
        as_col(obj).cast("string").alias("object_identifier"),
        F.lit(object_type).alias("object_type"),
        (F.lit(edge_type) if isinstance(edge_type, str) else edge_type).alias("edge_type"),
        json_object(**properties).alias("properties"),
    )


def hot_contexts(members: DataFrame, context: str, cell_rows: int) -> DataFrame:
    """Contexts with more than ``cell_rows`` members and the buckets ``_k`` to split each into.

    The counts are combined map-side, so a context holding a third of all rows
    costs one partial count per task.
    """
    return (
        members.groupBy(context)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > F.lit(cell_rows))
        .select(context, F.ceil(F.col("_n") / F.lit(cell_rows)).cast("int").alias("_k"))
    )


def pair_tasks(members: DataFrame, context: str) -> int:
    """Number of tasks that leaves each about ``PAIRS_PER_TASK`` pairs of members of one context."""
    sizes = members.groupBy(context).agg(F.count(F.lit(1)).cast("double").alias("_n"))
    pairs = sizes.agg(F.sum(F.col("_n") * F.col("_n") / 2)).first()[0] or 0
    return tasks_for(members, pairs, PAIRS_PER_TASK)


def pair_edges(
    members: DataFrame,
    member: str,
    context: str,
    side: str,
    value: str,
    member_type: str,
    same_side: str,
    other_side: str,
    name: str | None = None,
    cell_rows: int = 2048,
    sizes_from: DataFrame | None = None,
) -> DataFrame:
    """Edges between members that met in a context, one per pair and relation.

    ``members`` holds one row per (member, context). For each context and pair
    with ``a.member > b.member`` (and, when ``name`` is given, different names)
    the relation is ``same_side`` when both sides are non-NULL and equal, else
    ``other_side``. The subject is the larger id. Properties: ``num_games`` and
    the sums of ``value`` of each side.

    The self-join is an equi-join on the context; its output is quadratic in
    the context's size, which is the number of pairs the result must count.
    A context with more than ``cell_rows`` members is split: its members are
    hashed into ``k`` buckets, the left side is copied to each of the ``k``
    right buckets and the right side to each left bucket, and the join key
    becomes (context, left bucket, right bucket). Each pair then meets in
    exactly one of the ``k * k`` cells, which hash to different tasks, so no
    task holds more than about ``cell_rows`` squared pairs.
    The number of tasks follows from the number of pairs, as the few rows that
    make them say little about the memory that counting them takes.
    ``sizes_from`` may name a cheaper frame to count context sizes on, such as
    the raw rows before ``members`` was deduplicated; its counts must be at
    least the true ones, which only ever splits a context more finely. Members
    of one context seldom meet in the others of its task, so pairs are shuffled
    before they are counted, into that number of tasks too.
    """
    cols = [member, context, side, value] + ([name] if name else [])
    m = members.select(*cols)
    counted = (m if sizes_from is None else sizes_from).select(context)
    hot, tasks = hot_contexts(counted, context, cell_rows), pair_tasks(counted, context)
    if hot.isEmpty():
        keyed = m.repartition(tasks, context)
        a = keyed.select(*[F.col(c).alias(f"a_{c}") for c in cols])
        b = keyed.select(*[F.col(c).alias(f"b_{c}") for c in cols])
        cond = F.col(f"a_{context}") == F.col(f"b_{context}")
    else:
        keyed = m.join(hot, on=context, how="left").withColumn("_k", F.coalesce(F.col("_k"), F.lit(1)))
        keyed = keyed.withColumn("_bucket", F.pmod(F.xxhash64(F.col(member)), F.col("_k").cast("long")).cast("int"))
        every_bucket = F.explode(F.sequence(F.lit(0), F.col("_k") - 1))
        a = keyed.select(
            *[F.col(c).alias(f"a_{c}") for c in cols], F.col("_bucket").alias("a_i"), every_bucket.alias("a_j"),
        ).repartition(tasks, f"a_{context}", "a_i", "a_j")
        b = keyed.select(
            *[F.col(c).alias(f"b_{c}") for c in cols], every_bucket.alias("b_i"), F.col("_bucket").alias("b_j"),
        ).repartition(tasks, f"b_{context}", "b_i", "b_j")
        cond = (
            (F.col(f"a_{context}") == F.col(f"b_{context}"))
            & (F.col("a_i") == F.col("b_i"))
            & (F.col("a_j") == F.col("b_j"))
        )
    cond = cond & (F.col(f"a_{member}") > F.col(f"b_{member}"))
    if name:
        cond = cond & (F.col(f"a_{name}") != F.col(f"b_{name}"))
    same = F.col(f"a_{side}").isNotNull() & F.col(f"b_{side}").isNotNull() & (F.col(f"a_{side}") == F.col(f"b_{side}"))
    pairs = a.join(b, on=cond, how="inner").select(
        F.col(f"a_{member}").alias("_s"),
        F.col(f"b_{member}").alias("_o"),
        F.when(same, F.lit(same_side)).otherwise(F.lit(other_side)).alias("_rel"),
        F.col(f"a_{value}").alias("_sv"),
        F.col(f"b_{value}").alias("_ov"),
    )
    agg = pairs.repartition(tasks, "_s", "_o").groupBy("_s", "_o", "_rel").agg(
        F.count(F.lit(1)).alias("num_games"),
        F.sum("_sv").alias("subject_points"),
        F.sum("_ov").alias("object_points"),
    )
    return edges(
        agg, "_s", member_type, "_o", member_type, F.col("_rel"),
        {"num_games": F.col("num_games"), "subject_points": F.col("subject_points"), "object_points": F.col("object_points")},
    )


def max_edge_property(
    vertex_df: DataFrame,
    edge_df: DataFrame,
    label: str,
    prop: str,
    label_name: str,
    value_name: str,
) -> DataFrame:
    """Largest integer edge property ``prop`` per vertex property ``label``.

    Vertices join their outgoing edges on (identifier, type). Edges without
    the property contribute nothing; a label whose edges all lack it gets
    NULL. Ordered with NULL first, then descending.
    """
    v = vertex_df.select(
        F.col("identifier").alias("subject_identifier"),
        F.col("type").alias("subject_type"),
        F.get_json_object("properties", f"$.{label}").alias(label_name),
    )
    e = edge_df.select(
        "subject_identifier", "subject_type",
        F.get_json_object("properties", f"$.{prop}").try_cast("int").alias("_v"),
    )
    return (
        v.join(e, on=["subject_identifier", "subject_type"], how="inner")
        .groupBy(label_name)
        .agg(F.max("_v").alias(value_name))
        .orderBy(F.col(value_name).desc_nulls_first())
    )


def separation(links: DataFrame, member: str, context: str, start) -> DataFrame:
    """Fewest shared contexts that connect each member to ``start``; NULL when none do.

    A breadth-first search, one stored partition per distance. A member's links
    are read once, when it was just reached, and each distance drops the members
    reached before, so the rows that move add up to about the links.
    """
    spark, base = links.sparkSession, new_warehouse(links.sparkSession, "separation")
    links.select(member, context).distinct().write.parquet(f"{base}/links")
    links = spark.read.parquet(f"{base}/links")
    members, table = links.select(member).distinct(), f"{base}/reached"
    stored = spark.read.schema(f"{member} {links.schema[member].dataType.simpleString()}, separation int")
    latest, distance = members.where(F.col(member) == F.lit(start)), 0
    while write_period(latest.withColumn("separation", F.lit(distance)), table, "separation", distance):
        reached = stored.parquet(table)
        shared = links.join(reached.where(F.col("separation") == distance), member).select(context).distinct()
        latest = links.join(shared, context).select(member).distinct().join(reached, member, "left_anti")
        distance += 1
    return members.join(stored.parquet(table), member, "left")


def importance(links: DataFrame, member: str, context: str, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """Weight of each member in the network of shared contexts: members who often meet important ones are important.

    Two members are linked as often as they share a context. Each passes its
    weight on in proportion to its links, and a rest is spread over all. Weight
    travels through the contexts, not over pairs of members, so a step costs as
    much as there are rows in ``links``. Steps end when no weight changes by
    more than ``tolerance`` of itself; each is stored before the next.
    """
    spark, base = links.sparkSession, new_warehouse(links.sparkSession, "importance")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    links = stored(links.select(member, context).distinct(), "links")
    sizes = links.groupBy(context).agg((F.count(F.lit(1)) - 1).alias("_others"))
    members = stored(links.join(sizes, context).groupBy(member).agg(F.sum("_others").alias("_links"), F.count(F.lit(1)).alias("_contexts")), "members")
    count = members.count()
    weights, change, step = members.withColumn("importance", F.lit(1.0 / max(count, 1))), 1.0, 0
    while count and change > tolerance:
        alone = weights.where("_links = 0").agg(F.coalesce(F.sum("importance"), F.lit(0.0))).first()[0]
        share = weights.where("_links > 0").select(member, (F.col("importance") / F.col("_links")).alias("_share"))
        passed = links.join(share, member).groupBy(context).agg(F.sum("_share").alias("_passed"))
        received = links.join(passed, context).groupBy(member).agg(F.sum("_passed").alias("_received"))
        own = F.when(F.col("_links") > 0, F.col("_contexts") * F.col("importance") / F.col("_links"))  # what came back from the member itself
        new = (1 - damping) / count + damping * (F.coalesce(F.col("_received") - own, F.lit(0.0)) + alone / count)
        step += 1
        weights = stored(
            weights.join(received, member, "left").select(member, "_links", "_contexts", new.alias("importance"), F.abs(new / F.col("importance") - 1).alias("_change")),
            f"step{step}",
        )
        change = weights.agg(F.max("_change")).first()[0]
    return weights.select(member, "importance")

"""Connected components of a graph given as pairs of nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.common import stored


def _hang_on_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and itself.

    With ``larger_only``, every neighbour counts and the larger ones are moved;
    otherwise only the smaller neighbours count and they are moved with the
    node. Taken in turn, the two steps turn every component into a star around
    its smallest node.
    """
    pairs = links.select("a", "b")
    if larger_only:
        pairs = pairs.union(links.select("b", "a"))  # a: node, b: neighbour
    else:
        pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    # stored, so that the join has two sides of its own and Spark can split a node with many links
    least = stored(pairs.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("least")), "least")
    moved = pairs.join(least, F.col("a") == F.col("node"))
    if larger_only:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("node", "least"))
    return out.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node of each linked node's component: columns node and component.

    ``links`` has two integer columns a and b. Each round is written to the
    shared folder; rounds end when the links stay as they are. The number of
    rounds grows with the logarithm of a component's size.
    """
    mark = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    links = stored(links.select("a", "b"), "links")
    before = None
    while (now := mark(links)) != before:
        before = now
        links = stored(_hang_on_smallest(_hang_on_smallest(links, True), False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))

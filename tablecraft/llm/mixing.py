"""Mix sources to target weights by weighted sampling without replacement.

Each document gets an exponential key, scaled by its quality weight
(Efraimidis and Spirakis): the documents with the smallest keys of a source
form a weighted random sample. A source first passes complete epochs; the rest
of its word budget goes to its documents in key order. Everything is built
from Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.llm.common import running_total, stored
from tablecraft.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"
#: Characters that prose holds few of.
SYMBOLS = "#$%&*+<=>@[]^_`{|}~\\/!"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def plain_share(text: Column) -> Column:
    """Quality weight from 0.05 to 1 that falls with the share of symbols in a text."""
    kept = F.length(F.translate(text, SYMBOLS, ""))
    return F.coalesce(F.greatest(F.lit(0.05), 1 - 4 * (1 - kept / F.greatest(F.length(text), F.lit(1)))), F.lit(1.0))


def source_targets(
    sizes: DataFrame, weights: list[float], volume: float, most_epochs: float
) -> DataFrame:
    """Word target of each source, from its ``source_size``.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``volume`` times all words by them. A target stops at ``most_epochs`` times
    the source's size, and what is over goes to the others by weight. All
    targets below their stop then are one level times their weight. A source is
    stopped exactly if raising the level to its own stop uses no more than the
    total; the level follows from what the stopped ones leave.
    """
    by_name, every = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    by_stop = Window.orderBy("stop_level").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    before = by_name.rowsBetween(Window.unboundedPreceding, -1)
    stops = (
        sizes.withColumns({
            "weight": weight,
            "source_start": F.coalesce(F.sum("source_size").over(before), F.lit(0)),
            "stop": most_epochs * F.col("source_size"),
            "total": volume * F.sum("source_size").over(every),
        })
        .withColumn("stop_level", F.col("stop") / F.col("weight"))
        .withColumns({"stops_so_far": F.sum("stop").over(by_stop), "weight_so_far": F.sum("weight").over(by_stop)})
        .withColumn("used", F.col("stops_so_far") + F.col("stop_level") * (F.sum("weight").over(every) - F.col("weight_so_far")))
        .withColumn("stopped", F.col("used") <= F.col("total"))
    )
    left = F.col("total") - F.sum(F.when(F.col("stopped"), F.col("stop")).otherwise(0)).over(every)
    open_weight = F.sum(F.when(F.col("stopped"), 0).otherwise(F.col("weight"))).over(every)
    target = F.when(F.col("stopped"), F.col("stop")).otherwise(F.least("stop", left * F.col("weight") / open_weight))
    return stops.withColumn("target", target.cast("double")).select("source", "source_size", "source_start", "target")


def mix_sources(
    docs: DataFrame,
    weights: list[float],
    volume: float = 1.5,
    most_epochs: int = 2,
    quality: Column | None = None,
    seed: int = 17,
    row: Column | None = None,
) -> DataFrame:
    """How often each document enters the mix, and how many words that gives.

    ``docs`` needs doc_id, text and source. Returns one row per row of it:
    doc_id, size, source_size, target, copies and taken (= size * copies).
    The document at which a source's budget ends enters if over half of it is
    still within the budget. Runs agree: keys come from a hash of doc_id.
    ``row``, a value that tells rows apart, is returned in a column of that
    name; use it where ids repeat or are missing, to find the rows again. Such
    rows then get keys of their own from their texts.
    A null text has size 0, documents with a null source form a source of
    their own, and repeated rows are mixed as separate documents. An empty
    table gives an empty result.
    """
    named = [] if row is None else [row.alias("row")]
    seeds = [F.col("doc_id"), F.lit(seed), *([] if row is None else [F.col("text")])]
    chance = (F.pmod(F.xxhash64(*seeds), F.lit(1 << 52)) + 1) / F.lit(float((1 << 52) + 1))
    sized = stored(docs.select(
        "doc_id",
        "source",
        word_count(F.col("text")).alias("size"),
        (-F.log(chance) / (plain_share(F.col("text")) if quality is None else quality)).alias("key"),
        *named,
    ), "mix-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sources, weights, volume, most_epochs), "mix-targets").withColumnRenamed("source", "of")
    placed = running_total(sized, [F.col("source").asc_nulls_last(), "key", "doc_id", "size", *(["row"] if named else [])], F.col("size"))
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    reached = F.col("before") - F.col("source_start") + F.col("size") / 2
    part = (reached < F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")
    return (
        placed.join(targets, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("epochs", epochs)
        .withColumn("copies", F.col("epochs") + part)
        .select("doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"), *(["row"] if named else []))
    )


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents: sources weigh 5, 2 and 1 in turn and share one and a half times all words."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return mix_sources(docs, weights=[5.0, 2.0, 1.0]).select("doc_id", "size", "source_size", "target", "taken", "copies")

"""Helpers that several training-data operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.sources.sinks import new_warehouse


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame once to the session's shared folder and read it back.

    Later steps then reuse it instead of recomputing it, and a lost executor
    costs only a new read.
    """
    path = new_warehouse(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_total(df: DataFrame, order: list[Column | str], value: Column, name: str = "before") -> DataFrame:
    """Add the sum of ``value`` over all rows that come earlier in ``order``.

    Rows are dealt out in ranges of ``order``, each range is summed on its own,
    and the sums of the earlier ranges are added. No group has to fit in one
    task, however large. ``order`` should tell all different rows apart.
    """
    ranges = stored(
        df.repartitionByRange(*order).withColumns({"_range": F.spark_partition_id(), "_value": value}), "ranges"
    )
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("_range").agg(F.sum("_value").alias("_sum")).select(
        "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")
    )
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # one row per range, so at most as many as shuffle partitions
    return (
        ranges.join(F.broadcast(starts), "_range")
        .withColumn(name, F.col("_start") + F.coalesce(F.sum("_value").over(within), F.lit(0)))
        .drop("_range", "_value", "_start")
    )


def bounded_sample(rows: DataFrame, key: str, limit: int, stratum: str) -> DataFrame:
    """At most ``limit`` rows of each stratum, chosen by a hash of ``key``: the same ones on every run.

    Counts come first, so that each task passes on only about the share that is needed.
    """
    place = F.pmod(F.xxhash64(key), F.lit(1 << 40)) / F.lit(1 << 40)
    counts = stored(rows.groupBy(stratum).agg(F.count(F.lit(1)).alias("_rows")), "strata")  # stored, so that Spark knows its size
    likely = rows.withColumn("_place", place).join(counts, stratum).where(F.col("_place") * F.col("_rows") <= 1.2 * limit + 50)
    first = Window.partitionBy(stratum).orderBy("_place", key)
    return likely.withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") <= limit).drop("_place", "_rows", "_rank")


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept out of training: a fifth of all, by the CRC-32 of its id as text.

    A document without an id is never held out.
    """
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))

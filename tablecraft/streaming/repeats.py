"""Hit stream with bounded state: every repeated hit is dropped, however late it comes.

Most repeats follow soon after the first delivery. The stream remembers hits
for a set time after they arrive and drops these repeats at once. What is left
is compared with the stored hits of the same days and times, so that the
stream's state doesn't grow with its age. Stored hits lie by day and batch; a
batch that is run again after a stop replaces its own files.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablecraft.functions.columns import parse_event_time, row_digest, valid_event_time
from tablecraft.operators.visits import merge_visits, visit_slots
from tablecraft.sources.schemas import RAW_HIT_COLUMNS, STORED_HITS
from tablecraft.sources.sinks import new_warehouse, partition_path, read_stored, write_partitions, write_table
from tablecraft.streaming.hits import hit_stream, run_until_done

#: What visits need of a stored hit.
VISIT_HITS = StructType([f for f in STORED_HITS.fields if f.name not in ("url", "referrer", "device_id")])

#: Ranges of time that stored hits are looked up in, at most, for one batch.
RANGES = 64


def identified_hits(raw: DataFrame) -> DataFrame:
    """Valid hits with their time parsed and a digest of the whole raw row."""
    hits = raw.where(valid_event_time("event_time")).withColumn("row", row_digest(*RAW_HIT_COLUMNS))
    return hits.withColumn("event_time", parse_event_time("event_time")).withColumn("event_date", F.to_date("event_time"))


def _near(batch: DataFrame) -> Column:
    """Whether a stored hit's time lies within those of a batch, day by day."""
    days = batch.groupBy("event_date").agg(F.min("event_time"), F.max("event_time")).sort("event_date").collect()  # a row per day
    step = -(-len(days) // RANGES) or 1
    ranges = [(days[i], days[min(i + step, len(days)) - 1]) for i in range(0, len(days), step)]
    time = lambda t: F.lit(str(t)).cast("timestamp_ntz")
    within = [F.col("event_date").between(a[0], b[0]) & F.col("event_time").between(time(a[1]), time(b[2])) for a, b in ranges]
    return reduce(or_, within, F.lit(False))


def store_new(
    table: str, then: Callable[[DataFrame, int], None] | None = None, schema: StructType = STORED_HITS
) -> Callable[[DataFrame, int], None]:
    """Batch writer that stores the hits not stored before; ``then`` gets those hits and the batch's number."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.select(*[c for c in schema.fieldNames() if c != "batch"]).persist()
        stored = read_stored(spark, table, schema)
        earlier = stored.where(_near(batch) & (F.col("batch") < batch_id)).select("event_date", "row")
        new = batch.join(earlier, ["event_date", "row"], "left_anti").withColumn("batch", F.lit(batch_id).cast("long"))
        write_partitions(new, table, ["event_date", "batch"], rebalance=True)
        batch.unpersist()
        if then:
            then(read_stored(spark, table, schema).where(F.col("batch") == batch_id), batch_id)

    return write


def count_delivered(log: str) -> Callable[[DataFrame, int], None]:
    """Batch writer that logs how many valid hits of each day a batch delivered."""

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("event_date").agg(F.count(F.lit(1)).alias("delivered"))
        counts.write.mode("overwrite").parquet(partition_path(log, "batch", batch_id))

    return write


def distinct_hit_stream(
    spark: SparkSession,
    folder: str,
    base: str,
    remember: str = "1 day",
    then: Callable[[DataFrame, int], None] | None = None,
    schema: StructType = STORED_HITS,
) -> list[dict]:
    """Store every new hit in ``folder`` once, by day, in ``base``/hits; return the stream's progress reports.

    ``remember`` is how long a hit stays in the stream's state after it arrived.
    ``schema`` names the columns to store. Hits are told apart by all their raw columns in any case.
    """
    hits = identified_hits(hit_stream(spark, folder)).select(*[c for c in schema.fieldNames() if c != "batch"], F.current_timestamp().alias("arrived"))
    recent = hits.withWatermark("arrived", remember).dropDuplicatesWithinWatermark(["row"])
    query = recent.writeStream.foreachBatch(store_new(f"{base}/hits", then, schema)).option("checkpointLocation", f"{base}/_checkpoints/hits")
    return run_until_done(query.trigger(availableNow=True).start())


def delivery_count_stream(spark: SparkSession, folder: str, base: str) -> None:
    """Log the number of valid hits delivered, repeats included, in ``base``/delivered."""
    hits = hit_stream(spark, folder).where(valid_event_time("event_time")).select(F.to_date(parse_event_time("event_time")).alias("event_date"))
    query = hits.writeStream.foreachBatch(count_delivered(f"{base}/delivered")).option("checkpointLocation", f"{base}/_checkpoints/delivered")
    run_until_done(query.trigger(availableNow=True).start())


def repeat_audit(spark: SparkSession, base: str) -> DataFrame:
    """Hits delivered, kept and repeated per day, from the tables that the streams keep in ``base``."""
    delivered = spark.read.parquet(f"{base}/delivered").groupBy("event_date").agg(F.sum("delivered").alias("delivered"))
    hits = read_stored(spark, f"{base}/hits", StructType([STORED_HITS["event_date"]])).groupBy("event_date").agg(F.count(F.lit(1)).alias("hits"))
    return delivered.join(hits, "event_date").select(
        F.col("event_date").alias("activity_date"), "delivered", "hits", (F.col("delivered") - F.col("hits")).alias("repeats")
    )


def visit_stream(spark: SparkSession, folder: str, base: str, remember: str = "1 day") -> DataFrame:
    """Bring the stored visit slots up to date with ``folder`` and return all visits; late hits merge earlier ones."""
    slots = f"{base}/visit_slots"
    distinct_hit_stream(
        spark, folder, base, remember, lambda new, batch: write_table(visit_slots(new), partition_path(slots, "batch", batch)), VISIT_HITS
    )
    return merge_visits(spark.read.parquet(slots))


# ---------------------------------------------------------------- queries


def hit_stream_repeat_audit(spark: SparkSession, root: str) -> DataFrame:
    """How many hits the stream delivered per day, and how many of them were repeats."""
    base = new_warehouse(spark, "hit_audit")
    delivery_count_stream(spark, root, base)
    distinct_hit_stream(spark, root, base)
    return repeat_audit(spark, base)


def user_sessions_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each user's visits, kept from the hit stream."""
    return visit_stream(spark, root, new_warehouse(spark, "visits"))

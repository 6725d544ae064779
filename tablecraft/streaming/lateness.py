"""Late-arrival report: hits that arrive after the stream has moved past their time.

Hits are stored in arrival order: files by name, rows by their place in the
file. A hit is late when an earlier arrival already carried a later time; how
late is the gap to the newest time seen before it. The running maximum is
computed per block of rows and carried on through a table of one row per
block, so no step gathers the whole stream into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions.columns import parse_event_time, valid_event_time
from tablecraft.sources.tables import read_table

BLOCK_ROWS = 1_000_000


def late_arrivals(raw: DataFrame, min_lateness_seconds: float = 0.0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Valid hits later than ``min_lateness_seconds`` behind the newest time already seen.

    ``raw`` is read straight from Parquet files.
    """
    hits = raw.where(valid_event_time("event_time")).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
        "host", "user_id", parse_event_time("event_time").alias("event_time"),
    ).withColumn("_block", F.floor(F.col("row") / block_rows))
    block, earlier = ["file", "_block"], (Window.unboundedPreceding, -1)
    before = hits.groupBy(*block).agg(F.max("event_time").alias("_newest")).select(
        *block, F.max("_newest").over(Window.orderBy(*block).rowsBetween(*earlier)).alias("_before")
    )
    within = F.max("event_time").over(Window.partitionBy(*block).orderBy("row").rowsBetween(*earlier))
    seen = hits.withColumn("_within", within).join(before, block).withColumn("stream_time", F.greatest("_within", "_before"))
    late_by = F.unix_micros(F.col("stream_time").cast("timestamp")) - F.unix_micros(F.col("event_time").cast("timestamp"))
    return (
        seen.withColumn("late_by_seconds", late_by / F.lit(1_000_000.0))
        .where(F.col("late_by_seconds") > F.lit(min_lateness_seconds))
        .select("file", "row", "host", "user_id", "event_time", F.to_date("event_time").alias("event_date"), "stream_time", "late_by_seconds")
    )


def web_events_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Hits that arrived after a later-timed hit, with how late they were."""
    return late_arrivals(read_table(spark, root, "web_events"))

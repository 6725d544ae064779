"""Streaming hit ingest, per-user active days and per-host daily counters.

Sources are folders of hit files watched by Spark's file source; a glob
picks the hit files inside. Sinks:

* the clean and quarantine tables use the exactly-once file sink;
* running aggregates are emitted in update mode and written by
  ``foreachBatch`` into a log partitioned by batch id. Replaying a batch
  after a stop overwrites its own partition, and the current value of a key
  is its row from the latest batch, so nothing is counted twice.

Hits may arrive in any order and however late. So no watermark drops rows or
state: the streams remember a hash of every distinct hit, on disk in RocksDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablecraft.functions.columns import parse_event_time, row_digest, valid_event_time
from tablecraft.sources.schemas import HITS, RAW_HIT_COLUMNS, WEB_EVENTS
from tablecraft.sources.sinks import new_warehouse, partition_path, path_exists, read_stored, written_partitions

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def hit_stream(spark: SparkSession, folder: str, glob: str = "web_events*.parquet", files_per_batch: int = 1000) -> DataFrame:
    """Raw hits read as a stream from what matches ``glob`` in ``folder``: files, or tables of many files.

    The stream gets a session of its own, which keeps state on disk.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    session.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    return session.readStream.schema(WEB_EVENTS).option("maxFilesPerTrigger", files_per_batch).parquet(f"{folder}/{glob}")


def _distinct_hits(raw: DataFrame) -> DataFrame:
    """Valid hits parsed, each distinct raw row once."""
    hits = raw.where(valid_event_time("event_time")).withColumn("_row", row_digest(*RAW_HIT_COLUMNS))
    return (
        hits.withColumn("event_time", parse_event_time("event_time"))
        .withColumn("event_date", F.to_date("event_time"))
        .dropDuplicates(["_row"])
    )


def run_until_done(query: StreamingQuery) -> list[dict]:
    """Wait until a stream has caught up; return its latest progress reports."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query.recentProgress


def _log_batches(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(partition_path(path, "_batch", batch_id))  # a file even without rows
    return write


def _compacted_through(spark: SparkSession, table: str) -> int:
    """Last batch in the newest complete compaction, or -1."""
    done = [int(v) for v in written_partitions(spark, table, "through") if path_exists(spark, f"{table}/through={v}/_SUCCESS")]
    return max(done, default=-1)


def latest_per_key(spark: SparkSession, log_path: str, keys: list[str], columns: list[str]) -> DataFrame:
    """The newest value of each key: from the last compaction, if any, and the batches logged since."""
    through = _compacted_through(spark, f"{log_path}_compacted")
    log = spark.read.parquet(log_path).where(F.col("_batch") > through).select(*keys, *columns, "_batch")
    if through >= 0:
        earlier = spark.read.parquet(f"{log_path}_compacted/through={through}")
        log = log.unionByName(earlier.select(*keys, *columns, F.lit(through).alias("_batch")))
    newest = F.max_by(F.struct(*columns), "_batch").alias("_newest")
    return log.groupBy(*keys).agg(newest).select(*keys, "_newest.*")


def compact(spark: SparkSession, log_path: str, keys: list[str], columns: list[str]) -> DataFrame:
    """Store one current row per key, so that later reads skip the batches logged so far; return those rows.

    Each compaction is a folder of its own that counts once complete, so a stop
    leaves the one before in force. Run it while the stream is stopped. Logged
    batches stay, for the storage's own retention rules to remove.
    """
    table = f"{log_path}_compacted"
    last = max(map(int, written_partitions(spark, log_path, "_batch")), default=-1)
    if last > _compacted_through(spark, table):
        latest_per_key(spark, log_path, keys, columns).write.mode("overwrite").parquet(f"{table}/through={last}")
    return spark.read.parquet(f"{table}/through={last}")


def ingest_stream(
    spark: SparkSession,
    folder: str,
    clean_table: str,
    quarantine_table: str,
    checkpoint: str,
    glob: str = "web_events*.parquet",
    run_until_caught_up: bool = True,
) -> list[StreamingQuery]:
    """Stream raw hits into the clean table, by day, and malformed rows into quarantine.

    Repeats (all six raw columns equal) are dropped whenever they arrive. Returns the started queries; with ``run_until_caught_up``
    they process what is available and stop.
    """
    raw = hit_stream(spark, folder, glob)
    trigger = {"availableNow": True} if run_until_caught_up else {"processingTime": "1 minute"}
    clean = _distinct_hits(raw).select(*HITS.fieldNames())
    q1 = (clean.writeStream.format("parquet").partitionBy("event_date")
          .option("checkpointLocation", f"{checkpoint}/clean").trigger(**trigger).start(clean_table))
    bad = raw.where(~valid_event_time("event_time"))
    q2 = (bad.writeStream.format("parquet")
          .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(**trigger).start(quarantine_table))
    if run_until_caught_up:
        run_until_done(q1)
        run_until_done(q2)
    return [q1, q2]


def user_days_stream(spark: SparkSession, folder: str, log_table: str, checkpoint: str,
                     glob: str = "web_events*.parquet", run_until_caught_up: bool = True) -> StreamingQuery:
    """Keep each signed-in user's set of active days, updated as hits arrive, late ones included."""
    raw = hit_stream(spark, folder, glob)
    days = (
        raw.where(valid_event_time("event_time") & F.col("user_id").isNotNull())
        .select("user_id", F.to_date(parse_event_time("event_time")).alias("event_date"))
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_set("event_date")).alias("dates_active"),
             F.max("event_date").alias("last_active_date"))
    )
    trigger = {"availableNow": True} if run_until_caught_up else {"processingTime": "1 minute"}
    q = (days.writeStream.outputMode("update").foreachBatch(_log_batches(log_table))
         .option("checkpointLocation", checkpoint).trigger(**trigger).start())
    if run_until_caught_up:
        run_until_done(q)
    return q


def host_counts_stream(spark: SparkSession, folder: str, hits_log: str, visitors_log: str, checkpoint: str,
                       glob: str = "web_events*.parquet",
                       run_until_caught_up: bool = True) -> list[StreamingQuery]:
    """Running hits and distinct visitors per host and day from the deduplicated hits.

    Two queries share the source: one drops whole-row repeats and counts hits
    per (host, day); the other keeps each (host, day, user) once
    and counts them. Neither holds a set of users per host,
    so a host with a huge share of the traffic costs one counter per day.
    """
    raw = hit_stream(spark, folder, glob)
    trigger = {"availableNow": True} if run_until_caught_up else {"processingTime": "1 minute"}
    hits = (
        _distinct_hits(raw)
        .groupBy("host", F.col("event_date").alias("activity_date"))
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    visitors = (
        raw.where(valid_event_time("event_time") & F.col("user_id").isNotNull())
        .select("host", "user_id", F.to_date(parse_event_time("event_time")).alias("event_date"))
        .dropDuplicates()
        .groupBy("host", F.col("event_date").alias("activity_date"))
        .agg(F.count(F.lit(1)).alias("visitors"))
    )
    q1 = (hits.writeStream.outputMode("update").foreachBatch(_log_batches(hits_log))
          .option("checkpointLocation", f"{checkpoint}/hits").trigger(**trigger).start())
    q2 = (visitors.writeStream.outputMode("update").foreachBatch(_log_batches(visitors_log))
          .option("checkpointLocation", f"{checkpoint}/visitors").trigger(**trigger).start())
    if run_until_caught_up:
        run_until_done(q1)
        run_until_done(q2)
    return [q1, q2]


def run_and_compact(spark: SparkSession, folder: str, base: str) -> tuple[DataFrame, DataFrame]:
    """Bring the user and host streams up to date with ``folder`` and compact their logs in ``base``.

    Returns the current users (user_id, dates_active) and host days (host, activity_date, hits, visitors).
    """
    user_days_stream(spark, folder, f"{base}/user_days_log", f"{base}/_checkpoints/users")
    host_counts_stream(spark, folder, f"{base}/hits_log", f"{base}/visitors_log", f"{base}/_checkpoints/hosts")
    users = compact(spark, f"{base}/user_days_log", ["user_id"], ["dates_active", "last_active_date"])
    hits = compact(spark, f"{base}/hits_log", ["host", "activity_date"], ["hits"])
    visitors = compact(spark, f"{base}/visitors_log", ["host", "activity_date"], ["visitors"])
    return users, host_days(hits, visitors)


def host_days(hits: DataFrame, visitors: DataFrame) -> DataFrame:
    return hits.join(visitors, on=["host", "activity_date"], how="left").select(
        "host", "activity_date", F.col("hits").cast("long"), F.coalesce(F.col("visitors"), F.lit(0)).cast("long").alias("visitors")
    )


def activity_by_day(users: DataFrame, hosts: DataFrame) -> DataFrame:
    """Active users, active hosts and hits of each day that a host was hit."""
    active = users.select(F.explode("dates_active").alias("activity_date")).groupBy("activity_date").agg(F.count(F.lit(1)).alias("active_users"))
    days = hosts.groupBy("activity_date").agg(F.count(F.lit(1)).alias("active_hosts"), F.sum("hits").alias("hits"))
    return days.join(active, "activity_date", "left").select(
        "activity_date", F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users"), "active_hosts", "hits"
    )


# ---------------------------------------------------------------- queries


def web_events_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the raw hits into a clean table by day and return it once caught up."""
    base = new_warehouse(spark, "web_events_stream")
    ingest_stream(spark, root, f"{base}/web_events_clean", f"{base}/web_events_quarantine", f"{base}/_checkpoints")
    return read_stored(spark, f"{base}/web_events_clean", HITS)


def users_datelist_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each signed-in user's active days, maintained from the hit stream."""
    base = new_warehouse(spark, "users_datelist_stream")
    user_days_stream(spark, root, f"{base}/user_days_log", f"{base}/_checkpoints")
    return latest_per_key(spark, f"{base}/user_days_log", ["user_id"], ["dates_active", "last_active_date"])


def host_daily_hits_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running hits and visitors per host and day from the deduplicated hit stream."""
    base = new_warehouse(spark, "host_daily_hits_stream")
    host_counts_stream(spark, root, f"{base}/hits_log", f"{base}/visitors_log", f"{base}/_checkpoints")
    hits = latest_per_key(spark, f"{base}/hits_log", ["host", "activity_date"], ["hits"])
    visitors = latest_per_key(spark, f"{base}/visitors_log", ["host", "activity_date"], ["visitors"])
    return host_days(hits, visitors)

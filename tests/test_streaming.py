"""Streaming ingest: a restart on new files loses nothing and writes nothing twice."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tablecraft.plans.web import clean_hits
from tablecraft.sources.schemas import HITS
from tablecraft.sources.sinks import new_warehouse, read_stored
from tablecraft.sources.tables import read_table
from tablecraft.streaming.hits import ingest_stream, latest_per_key, user_days_stream


def test_stream_resumes_from_checkpoint(spark, sf0001):
    raw = read_table(spark, sf0001, "web_events").withColumn("_n", F.monotonically_increasing_id())
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    base = new_warehouse(spark, "test")
    clean, quarantine, checkpoint = f"{base}/clean", f"{base}/quarantine", f"{base}/cp"
    # Files arrive in arrival order: the first half of the hits, then the second half,
    # which also redelivers the last rows of the first file.
    half = raw.count() // 2
    part_a = raw.where(F.col("_n") < half).drop("_n")
    redelivered = raw.where((F.col("_n") >= half - 50) & (F.col("_n") < half)).drop("_n")
    part_b = raw.where(F.col("_n") >= half).drop("_n").unionByName(redelivered)
    part_a.coalesce(1).write.mode("overwrite").parquet(landing + "/a")
    os.rename(next(p for p in _files(landing + "/a")), landing + "/web_events_a.parquet")
    ingest_stream(spark, landing, clean, quarantine, checkpoint)
    assert spark.read.parquet(clean).count() == clean_hits(part_a).count()
    part_b.coalesce(1).write.mode("overwrite").parquet(landing + "/b")
    os.rename(next(p for p in _files(landing + "/b")), landing + "/web_events_b.parquet")
    ingest_stream(spark, landing, clean, quarantine, checkpoint)
    stored = read_stored(spark, clean, HITS)
    want = clean_hits(part_a.unionByName(part_b))
    assert stored.exceptAll(want).count() == 0 and want.exceptAll(stored).count() == 0
    bad = spark.read.parquet(quarantine)
    assert bad.count() == part_a.unionByName(part_b).count() - part_a.unionByName(part_b).where(
        F.col("event_time").rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$")
        & F.col("event_time").try_cast("timestamp_ntz").isNotNull()).count()
    log = f"{base}/user_days"
    user_days_stream(spark, landing, log, f"{base}/cp_users")
    days = latest_per_key(spark, log, ["user_id"], ["dates_active", "last_active_date"])
    assert days.count() == want.where("user_id is not null").select("user_id").distinct().count()


def _files(folder):
    return [os.path.join(folder, f) for f in os.listdir(folder) if f.startswith("part-")]

"""Visits, return gaps, visitors and the hit stream over several deliveries."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tablecraft.operators.visitors import daily_visitors, number_users, visitors_in_spans
from tablecraft.sources.schemas import WEB_EVENTS
from tablecraft.sources.sinks import new_warehouse
from tablecraft.sources.tables import read_table
from tablecraft.streaming.repeats import delivery_count_stream, distinct_hit_stream, repeat_audit, visit_stream


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


@pytest.fixture(scope="module")
def deliveries(spark, sf0001):
    """Three parts of the hits in one folder each: those of early January, the rest, and all of them again."""
    hits = read_table(spark, sf0001, "web_events")
    early = F.coalesce(F.col("event_time") < "2023-01-10", F.lit(False))
    return [hits.where(early), hits.where(~early), hits]


def deliver(folder, part):
    part.write.mode("append").parquet(f"{folder}/web_events.parquet")


def test_old_repeats_are_dropped_and_state_stays_small(spark, deliveries):
    folder, base = tempfile.mkdtemp(prefix="hits-", dir="/tmp"), new_warehouse(spark, "audit-test")
    for part in deliveries:
        deliver(folder, part)
        delivery_count_stream(spark, folder, base)
        progress = distinct_hit_stream(spark, folder, base, remember="0 seconds")
    distinct = deliveries[2].distinct().where(F.col("event_time").try_cast("timestamp_ntz").isNotNull() & F.col("event_time").rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?$"))
    found = repeat_audit(spark, base).agg(F.sum("hits"), F.sum("delivered") - F.sum("hits") - F.sum("repeats")).first()
    assert tuple(found) == (distinct.count(), 0)
    states = [s["numRowsTotal"] for p in progress for s in p["stateOperators"]]
    assert states and states[-1] < deliveries[2].count()  # earlier deliveries are forgotten
    again = distinct_hit_stream(spark, folder, base, remember="0 seconds")
    assert not any(p["numInputRows"] for p in again)  # a restart reads nothing twice


def test_visitors_over_spans_with_users_numbered_in_turns(spark):
    rng = random.Random(1)
    hits = [(rng.choice([None, *range(300)]), rng.choice("abc"), dt.date(2023, 1, rng.randint(1, 9))) for _ in range(2000)]
    frame = spark.createDataFrame(hits, "user_id long, host string, day date")
    known = number_users(frame.where("day < '2023-01-05'")).checkpoint()
    known = known.union(number_users(frame, known)).checkpoint()
    assert known.select("number").distinct().count() == known.count() == len({u for u, _, _ in hits if u is not None})
    days = daily_visitors(frame, known)
    spans = [(dt.date(2023, 1, a), dt.date(2023, 1, b)) for a, b in ((1, 9), (3, 4), (9, 9))] + [(dt.date(2022, 1, 1), dt.date(2022, 1, 2))]
    users = lambda span, hosts: len({u for u, h, d in hits if u is not None and h in hosts and span[0] <= d <= span[1]})
    assert rows(visitors_in_spans(days, ["host"], spans)) == [(h, n, users(spans[n], h)) for h in "abc" for n in range(3)]
    assert rows(visitors_in_spans(days.where("host <> 'c'"), [], spans)) == [(n, users(spans[n], "ab")) for n in range(3)]


def test_streams_accept_a_table_without_rows(spark):
    folder, base = tempfile.mkdtemp(prefix="hits-", dir="/tmp"), new_warehouse(spark, "empty-test")
    deliver(folder, spark.createDataFrame([], WEB_EVENTS))
    delivery_count_stream(spark, folder, base)
    assert visit_stream(spark, folder, base).count() == 0 and repeat_audit(spark, base).count() == 0

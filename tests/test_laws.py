"""Laws for the queries without exact reference SQL.

Loops must equal their one-pass rebuilds, streams their batch counterparts,
and the approximate counts must stay within their error bound.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tablecraft.plans import actors, players, web
from tablecraft.sources.sinks import new_warehouse, read_partition, read_stored
from tablecraft.sources.tables import read_table
from tablecraft.streaming import hits as stream_hits
from tests.compare import duck


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_device_mask_equals_user_mask(spark, sf001):
    got = web.device_activity_bits(spark, sf001)
    want = duck(sf001).sql(web.USER_ACTIVITY_BITS_SQL).fetchall()
    assert sorted((r.user_id, r.datelist_int) for r in got.collect()) == sorted((u, m) for u, m, _, _ in want)


def test_device_lists_cover_user_lists(spark, sf001):
    devices = web.user_devices_cumulated_step(spark, sf001)
    merged = devices.groupBy("user_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("device_activity_datelist")))).alias("d"))
    users = web.users_cumulated_step(spark, sf001).select("user_id", F.array_sort("dates_active").alias("d"))
    _same(merged, users)
    assert devices.groupBy("user_id", "browser_type").count().where("count > 1").count() == 0
    assert devices.where(F.col("browser_type").isNull()).count() == 0


def test_daily_loops_equal_one_pass_states(spark, sf0001):
    daily = web.users_cumulated_daily(spark, sf0001)
    for day in (dt.date(2023, 1, 1), dt.date(2023, 1, 17), dt.date(2023, 1, 31)):
        _same(daily.where(F.col("date") == day), web.month_state(spark, sf0001, web.USERS, day))
    hosts = web.hosts_cumulated_daily(spark, sf0001)
    _same(hosts.where(F.col("date") == dt.date(2023, 1, 31)), web.month_state(spark, sf0001, web.HOSTS))
    assert hosts.groupBy("host", "date").count().where("count > 1").count() == 0


def test_device_daily_loop_equals_one_pass_state(spark, sf0001):
    daily = web.user_devices_cumulated_daily(spark, sf0001)
    _same(daily.where(F.col("date") == dt.date(2023, 1, 31)), web.month_state(spark, sf0001, web.DEVICES))


def test_yearly_loads_equal_rebuilds(spark, sf0001):
    _same(players.players_yearly_load(spark, sf0001), players.players_backfill(players.player_seasons(spark, sf0001)))
    _same(actors.actors_yearly_load(spark, sf0001), actors.actors_backfill(actors.actor_films(spark, sf0001)))


def test_yearly_scd_loads_equal_one_pass_history(spark, sf0001):
    seasons = players.player_seasons(spark, sf0001)
    _same(players.players_scd_yearly_load(spark, sf0001), players.players_scd_history(players.players_backfill(seasons), 2022))
    credits = actors.actor_films(spark, sf0001)
    _same(actors.actors_scd_yearly_load(spark, sf0001), actors.actors_scd_history(actors.actors_backfill(credits), 2021))
    _same(actors.actors_scd_step(spark, sf0001), actors.actors_scd_history(actors.actors_backfill(credits), 2021))


def test_refresh_equals_one_pass_tables(spark, sf0001):
    base = new_warehouse(spark, "test")
    day = dt.date(2023, 1, 6)
    web.refresh_day(spark, sf0001, base, dt.date(2023, 1, 4))
    report = {r.table_name: r.rows for r in web.refresh_day(spark, sf0001, base, day).collect()}
    _same(read_partition(spark, f"{base}/users_cumulated", "date", day, web.USERS_CUMULATED), web.month_state(spark, sf0001, web.USERS, day))
    hits = web.parsed_hits(read_table(spark, sf0001, "web_events"))
    _same(read_stored(spark, f"{base}/array_metrics", web.ARRAY_METRICS), web.array_metrics_backfill(hits, web.MONTH_START, day))
    _same(read_stored(spark, f"{base}/host_activity_reduced", web.HOST_ACTIVITY_REDUCED), web.host_reduced_backfill(hits, web.MONTH_START, day))
    assert set(report) == {"users_cumulated", "user_devices_cumulated", "hosts_cumulated", "array_metrics", "host_activity_reduced"}


def test_streams_equal_batch_counts(spark, sf001):
    clean = web.clean_hits(read_table(spark, sf001, "web_events"))
    want_hosts = clean.groupBy("host", F.col("event_date").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("hits"), F.countDistinct("user_id").alias("visitors"))
    _same(stream_hits.host_daily_hits_stream(spark, sf001), want_hosts)
    want_users = clean.where("user_id is not null").groupBy("user_id").agg(
        F.array_sort(F.collect_set("event_date")).alias("dates_active"), F.max("event_date").alias("last_active_date"))
    _same(stream_hits.users_datelist_stream(spark, sf001), want_users)


def test_approximate_visitors_within_bound(spark, sf001):
    approx = web.host_daily_unique_visitors_approx(spark, sf001)
    hits = web.parsed_hits(read_table(spark, sf001, "web_events")).where("user_id is not null")
    exact = hits.groupBy("host", F.col("event_date").alias("activity_date")).agg(
        F.countDistinct("user_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    j = approx.join(exact, on=["host", "activity_date"], how="full")
    assert j.where(F.col("approx_visitors").isNull() | F.col("exact").isNull()).count() == 0
    assert j.where(F.col("hits") != F.col("n")).count() == 0
    bad = j.where(
        ((F.col("exact") < 20) & (F.abs(F.col("approx_visitors") - F.col("exact")) > 1))
        | ((F.col("exact") >= 20) & (F.abs(F.col("approx_visitors") - F.col("exact")) > 0.05 * F.col("exact")))
    )
    assert bad.count() == 0

"""Stored loads: re-runs add nothing, stopped runs resume, upserts keep other keys."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablecraft.plans import players, web
from tablecraft.sources.sinks import new_warehouse, read_stored, run_periods, upsert, write_partitions
from tablecraft.sources.tables import read_table


def test_rewriting_a_partition_adds_no_rows(spark):
    table = new_warehouse(spark, "test") + "/t"
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "v int, p string")
    write_partitions(df, table, ["p"])
    write_partitions(df.where("p = 'a'"), table, ["p"])
    assert spark.read.parquet(table).count() == 3


def test_upsert_inserts_replaces_and_keeps(spark):
    target = spark.createDataFrame([(1, "old"), (2, "keep")], "k int, v string")
    updates = spark.createDataFrame([(1, "new"), (3, "added")], "k int, v string")
    assert sorted(map(tuple, upsert(target, updates, ["k"]).collect())) == [(1, "new"), (2, "keep"), (3, "added")]


class Stop(Exception):
    pass


def test_stopped_yearly_load_resumes_and_matches_rebuild(spark, sf0001):
    seasons = read_table(spark, sf0001, "player_seasons")
    table = new_warehouse(spark, "test") + "/players"
    seasons_range = range(1996, 2023)

    def load_until_stop(season):
        if season == 2001:
            raise Stop()
        players.load_players_season(spark, seasons, table, season)

    with pytest.raises(Stop):
        run_periods(spark, table, "current_season", seasons_range, load_until_stop)
    resumed = run_periods(spark, table, "current_season", seasons_range,
                          lambda s: players.load_players_season(spark, seasons, table, s))
    assert resumed[0] == 2001 and resumed[-1] == 2022
    stored = read_stored(spark, table, players.PLAYERS)
    rebuilt = players.players_backfill(seasons)
    assert stored.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(stored).count() == 0
    assert stored.groupBy("player_name", "current_season").count().where("count > 1").count() == 0


def test_array_upserts_rerun_and_skipped_days(spark, sf0001):
    base = new_warehouse(spark, "test")
    hits_table = base + "/hits"
    web.stage_hits(read_table(spark, sf0001, "web_events"), hits_table)
    in_order, shuffled = base + "/a", base + "/b"
    for d in (1, 2, 3):
        web.load_array_metrics_day(spark, hits_table, in_order, dt.date(2023, 1, d))
    for d in (1, 3, 2, 2):
        web.load_array_metrics_day(spark, hits_table, shuffled, dt.date(2023, 1, d))
    a = read_stored(spark, in_order, web.ARRAY_METRICS)
    b = read_stored(spark, shuffled, web.ARRAY_METRICS)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.where(F.size("metric_array") != 3).count() == 0
    want = web.array_metrics_backfill(web.parsed_hits(read_table(spark, sf0001, "web_events")), dt.date(2023, 1, 1), dt.date(2023, 1, 3))
    assert a.exceptAll(want).count() == 0 and want.exceptAll(a).count() == 0


def test_host_reduced_rerun_replaces_day(spark, sf0001):
    base = new_warehouse(spark, "test")
    hits_table = base + "/hits"
    web.stage_hits(read_table(spark, sf0001, "web_events"), hits_table)
    table = base + "/r"
    for d in (1, 2, 2, 3):
        web.load_host_reduced_day(spark, hits_table, table, dt.date(2023, 1, d))
    got = read_stored(spark, table, web.HOST_ACTIVITY_REDUCED)
    hits = web.parsed_hits(read_table(spark, sf0001, "web_events"))
    want = web.host_reduced_backfill(hits, dt.date(2023, 1, 1), dt.date(2023, 1, 3))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_daily_lists_join_the_device_register_once(spark, sf0001, monkeypatch):
    enriched, enrich = [], web.enrich_hits
    monkeypatch.setattr(web, "enrich_hits", lambda *a, **k: enriched.append(1) or enrich(*a, **k))
    hits = web.activity_hits(read_table(spark, sf0001, "web_events"), web.MONTH_START, dt.date(2023, 1, 3))
    register, table = web.dedup_devices(read_table(spark, sf0001, "devices")), new_warehouse(spark, "lists") + "/daily"
    assert len(web.DEVICES.run(spark, hits, register, table, web.MONTH_START, dt.date(2023, 1, 3))) == 3
    assert len(enriched) == 1
    got = read_stored(spark, table, web.DEVICES.schema).where("date = '2023-01-03'")
    assert sorted(map(str, got.collect())) == sorted(map(str, web.DEVICES.backfill(hits, register, dt.date(2023, 1, 3)).collect()))

"""Cumulative snapshots: hand cases, and repeated steps equal to the one-pass rebuild."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablecraft.operators.cumulative import cumulative_backfill, cumulative_snapshot, cumulative_step
from tablecraft.plans import actors, players
from tablecraft.sources.tables import read_table

# Made-up season rows for the tests.
SEASON_COLS = "player_name string, height string, college string, country string, draft_year string, draft_round string, draft_number string, season int, gp int, pts float, reb float, ast float"


def _seasons(spark, rows):
    return spark.createDataFrame(rows, SEASON_COLS)


def test_idle_player_keeps_class_and_counts_idle_years(spark):
    rows = [
        ("P", "6-1", "Z", "X", "1999", "1", "1", 2000, 10, 21.0, 1.0, 1.0),
        ("P", "6-1", "Z", "X", "1999", "1", "1", 2000, 10, 21.0, 1.0, 1.0),
        ("P", "6-2", None, "X", "1999", "1", "1", 2002, 10, 12.0, 1.0, 1.0),
    ]
    snaps = cumulative_backfill(_seasons(spark, rows), players.PLAYER_SPEC, 2002).orderBy("current_season").collect()
    assert [len(r.season_stats) for r in snaps] == [1, 1, 2]
    assert [r.current_scoring_class for r in snaps] == ["star", "star", "average"]
    assert [r.years_since_last_session for r in snaps] == [0, 1, 0]
    assert [r.is_active for r in snaps] == [True, False, True]
    assert [r.height for r in snaps] == ["6-1", "6-1", "6-2"]
    assert [r.college for r in snaps] == ["Z", "Z", "Z"]


def test_attributes_take_newest_value(spark):
    rows = [
        ("Q", None, "Z", None, None, None, None, 2000, 1, 5.0, 1.0, 1.0),
        ("Q", None, "A", None, None, None, None, 2001, 1, 5.0, 1.0, 1.0),
    ]
    snaps = cumulative_backfill(_seasons(spark, rows), players.PLAYER_SPEC, 2001).orderBy("current_season").collect()
    assert [r.college for r in snaps] == ["Z", "A"]


def test_idle_actor_drops_to_bad(spark):
    # Made-up film credits.
    rows = [("A", 2000, "F1", 10, 9.0, "f1"), ("A", 2000, "F2", 10, 8.0, "f2"), ("A", 2000, None, 5, None, "f3")]
    credits = spark.createDataFrame(rows, "actor string, year int, film string, votes int, rating float, filmid string")
    snaps = cumulative_backfill(credits, actors.ACTOR_SPEC, 2001).orderBy("current_year").collect()
    assert [r.quality_class for r in snaps] == ["star", "bad"]
    assert [[f.filmid for f in r.films] for r in snaps] == [["f1", "f2"], ["f1", "f2"]]
    assert [r.is_active for r in snaps] == [True, False]


def _loop(spark, rows, spec, start, end, schema):
    prev = spark.createDataFrame([], schema)
    out = None
    for p in range(start, end + 1):
        prev = cumulative_step(prev, rows, spec, p).checkpoint(eager=True)
        out = prev if out is None else out.unionByName(prev)
    return out


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_player_steps_equal_backfill(spark, sf0001):
    seasons = read_table(spark, sf0001, "player_seasons")
    steps = _loop(spark, seasons, players.PLAYER_SPEC, 1996, 2005, players.PLAYERS)
    one_pass = players.players_backfill(seasons, end=2005)
    assert _rows(steps.select(*players.PLAYERS.fieldNames())) == _rows(one_pass)


def test_actor_steps_equal_backfill(spark, sf0001):
    credits = read_table(spark, sf0001, "actor_films")
    steps = _loop(spark, credits, actors.ACTOR_SPEC, 1970, 1980, actors.ACTORS)
    one_pass = actors.actors_backfill(credits, end=1980)
    assert _rows(steps.select(*actors.ACTORS.fieldNames())) == _rows(one_pass)


def test_single_snapshot_equals_backfill_slice(spark, sf0001):
    seasons = read_table(spark, sf0001, "player_seasons")
    snap = players.players_snapshot(seasons, 2001)
    sliced = players.players_backfill(seasons, end=2001).where("current_season = 2001")
    assert _rows(snap) == _rows(sliced)
    assert cumulative_snapshot(seasons, players.PLAYER_SPEC, 2001).count() == snap.count()


def test_history_flatten_restores_distinct_rows(spark, odd):
    seasons = read_table(spark, odd, "player_seasons")
    snap = players.players_snapshot(seasons, 2022)
    flat = snap.select("player_name", F.inline("season_stats"))
    assert flat.count() == seasons.select("player_name", "season").distinct().count()

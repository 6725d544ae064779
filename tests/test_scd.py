"""Type 2 histories: run boundaries, NULL-safe changes, the step law and expansion."""

from __future__ import annotations

from tablecraft.operators.scd import change_streaks, scd2_as_of, scd2_backfill, scd2_expand, scd2_step
from tablecraft.plans import players
from tablecraft.sources.tables import read_table

SNAP = "k string, t string, p int"
BOUNDS = {"start": "s", "end": "e", "current": "c"}


def _runs(df):
    return sorted(((r.k, r.t, r.s, r.e) for r in df.collect()), key=str)


def test_a_b_a_gives_three_rows(spark):
    df = spark.createDataFrame([("x", "A", 1), ("x", "A", 2), ("x", "B", 3), ("x", "A", 4)], SNAP)
    assert _runs(scd2_backfill(df, ["k"], "p", ["t"], 4, **BOUNDS)) == sorted([("x", "A", 1, 2), ("x", "A", 4, 4), ("x", "B", 3, 3)], key=str)


def test_null_is_a_value_and_gaps_split_runs(spark):
    df = spark.createDataFrame([("x", "A", 1), ("x", None, 2), ("x", "A", 3), ("y", "A", 1), ("y", "A", 3)], SNAP)
    got = _runs(scd2_backfill(df, ["k"], "p", ["t"], 3, **BOUNDS))
    assert got == sorted([("x", "A", 1, 1), ("x", None, 2, 2), ("x", "A", 3, 3), ("y", "A", 1, 1), ("y", "A", 3, 3)], key=str)
    streaks = change_streaks(df, ["k"], "p", ["t"]).where("k = 'x'").orderBy("p").collect()
    assert [r.streak_identifier for r in streaks] == [0, 1, 2]
    assert [r.changed for r in streaks] == [False, True, True]


def test_step_cases(spark):
    hist = spark.createDataFrame(
        [("open_same", "A", 1, 2), ("open_change", "A", 1, 2), ("closed", "A", 1, 1), ("missing", "A", 1, 2)],
        "k string, t string, s int, e int",
    )
    snap = spark.createDataFrame([("open_same", "A"), ("open_change", "B"), ("new", "C")], "k string, t string")
    got = _runs(scd2_step(hist, snap, ["k"], ["t"], 3, **BOUNDS))
    assert got == sorted([
        ("open_same", "A", 1, 3), ("open_change", "A", 1, 2), ("open_change", "B", 3, 3),
        ("closed", "A", 1, 1), ("missing", "A", 1, 2), ("new", "C", 3, 3),
    ], key=str)


def test_player_step_equals_backfill_and_expands_to_snapshots(spark, sf0001):
    seasons = read_table(spark, sf0001, "player_seasons")
    snaps = players.players_backfill(seasons)
    hist = players.players_scd_history(snaps, 1996)
    for season in range(1997, 2023):
        snap = players.snapshot_to_scd_input(snaps.where(f"current_season = {season}"))
        hist = scd2_step(hist, snap, ["player_name"], ["scoring_class", "is_active"], season,
                         "start_season", "end_season", "current_season").checkpoint(eager=True)
    one_pass = players.players_scd_history(snaps, 2022)
    cols = players.PLAYERS_SCD.fieldNames()
    assert sorted(map(tuple, hist.select(*cols).collect()), key=str) == sorted(map(tuple, one_pass.collect()), key=str)
    expanded = scd2_expand(one_pass, ["player_name"], ["scoring_class", "is_active"], "season", "start_season", "end_season")
    assert expanded.count() == expanded.select("player_name", "season").distinct().count()
    want = snaps.selectExpr("player_name", "current_season as season", "current_scoring_class as scoring_class", "is_active")
    assert expanded.exceptAll(want).count() == 0 and want.exceptAll(expanded).count() == 0
    as_of = scd2_as_of(one_pass, 2010, "start_season", "end_season")
    assert as_of.count() == as_of.select("player_name").distinct().count()


def test_changes_hand_case(spark):
    from tablecraft.operators.scd import scd2_changes

    # Runs of one key: a NULL class, then 'bad', a gap, then 'bad' again.
    hist = spark.createDataFrame(
        [("x", None, 1, 2), ("x", "bad", 3, 4), ("x", "bad", 7, 8), ("y", "good", 1, 9)], "k string, t string, s int, e int"
    )
    got = sorted(map(tuple, scd2_changes(hist, ["k"], ["t"], "s", "e", "at").collect()))
    assert got == [("x", 3, True, None, "bad"), ("x", 7, False, "bad", "bad")]


def test_player_changes_match_walk_over_snapshots(spark, sf0001):
    seasons = read_table(spark, sf0001, "player_seasons")
    snaps = players.players_backfill(seasons, end=2021)
    rows = sorted(
        (r.player_name, r.current_season, r.current_scoring_class, r.is_active)
        for r in snaps.select("player_name", "current_season", "current_scoring_class", "is_active").collect()
    )
    want = []
    for prev, cur in zip(rows, rows[1:]):
        if prev[0] != cur[0]:
            continue
        gap = cur[1] != prev[1] + 1
        if gap or (prev[2], prev[3]) != (cur[2], cur[3]):
            want.append((cur[0], cur[1], not gap, prev[2], prev[3], cur[2], cur[3]))
    got = players.players_scd_changes(spark, sf0001)
    assert got.columns == ["player_name", "change_season", "contiguous", "old_scoring_class", "old_is_active",
                           "new_scoring_class", "new_is_active"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert want

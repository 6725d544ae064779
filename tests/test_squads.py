"""Importance against a small matrix solution, groups and spells against enumeration, histories as once believed."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tablecraft.operators.graph import importance
from tablecraft.operators.revisions import believed_runs, load_reports, runs_of_levels
from tablecraft.operators.squads import frequent_groups
from tablecraft.plans.players import KNOWN_RUNS
from tablecraft.sources.sinks import new_warehouse


def test_importance_matches_the_solved_equations(spark):
    rng = random.Random(8)
    lines = [(p, g) for g in range(40) for p in rng.sample(range(25), rng.randint(2, 6))] + [(99, 1000), (98, 1001), (3, 0), (3, 0)]
    players = sorted({p for p, _ in lines})
    games = [{p for p, g in lines if g == game} for game in {g for _, g in lines}]
    weight = np.array([[sum(a != b and {a, b} <= game for game in games) for b in players] for a in players], float)
    total = weight.sum(axis=0)
    moves = np.where(total > 0, weight / np.maximum(total, 1), 1 / len(players))
    expected = np.linalg.solve(np.eye(len(players)) - 0.85 * moves, np.full(len(players), 0.15 / len(players)))
    found = dict(importance(spark.createDataFrame(lines, "p long, g long"), "p", "g").collect())
    assert [found[p] for p in players] == pytest.approx(expected.tolist(), rel=1e-3)
    assert importance(spark.createDataFrame([], "p long, g long"), "p", "g").count() == 0


def test_frequent_groups_equal_full_enumeration(spark):
    rng = random.Random(9)
    games = {(club, game): {p for p in range(9) if rng.random() < 0.45 + 0.06 * p} for club in "ab" for game in range(7)}
    rows = [(club, game, p) for (club, game), team in games.items() for p in team] * 2
    found = frequent_groups(spark.createDataFrame(rows, "club string, game long, p long"), ["club"], "game", "p", 2, 4)
    expected = set()
    for club in "ab":
        teams = [t for (c, _), t in games.items() if c == club and t]
        for size in (2, 3, 4):
            for group in combinations(range(9), size):
                together = sum(set(group) <= t for t in teams)
                if together >= 2 and 2 * together > len(teams):
                    expected.add((club, group, together, len(teams)))
    assert {(r["club"], tuple(r["members"]), r["together"], r["events"]) for r in found.collect()} == expected and expected


def test_any_past_belief_can_be_read_back(spark):
    rng = random.Random(10)
    reports = [(f"p{rng.randint(0, 9)}", rng.randint(2000, 2008), rng.randint(0, 3), rng.randint(2000, 2005)) for _ in range(120)]
    frame = spark.createDataFrame([r for r in reports if r[3] != 2003], "player_name string, period int, level int, known int")
    table = f"{new_warehouse(spark, 'revisions-test')}/runs"
    for year in range(2000, 2006):  # nothing is reported in 2003
        load_reports(spark, table, KNOWN_RUNS, frame.where(frame.known == year), year)
    load_reports(spark, table, KNOWN_RUNS, frame.where("known = 2005"), 2005)  # a repeated load changes nothing
    for year in range(2000, 2006):
        levels = frame.where(frame.known <= year).groupBy("player_name", "period").agg({"level": "max"}).toDF("player_name", "period", "level")
        found = believed_runs(spark, table, KNOWN_RUNS, 2005, year).select("player_name", "level", "start", "end")
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, runs_of_levels(levels, "player_name").collect()))

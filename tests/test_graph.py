"""Graph edges and checks on small hand-made box scores."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tablecraft.operators.checks import LoadRejected, require_valid
from tablecraft.operators.graph import max_edge_property
from tablecraft.plans.graph import player_pair_edges, player_vertices, plays_in_edges

# Made-up box-score lines: players 1 and 2 are teammates in game 10 and opponents in game 11.
LINES = [
    (10, 100, "AAA", 1, "One", 7), (10, 100, "AAA", 2, "Two", 3),
    (11, 100, "AAA", 1, "One", None), (11, 200, "BBB", 2, "Two", 4),
    (11, 200, None, 3, "Three", None), (11, 200, None, 4, "Three", 5),
]


def _details(spark):
    return spark.createDataFrame(LINES, "game_id bigint, team_id bigint, team_abbreviation string, player_id bigint, player_name string, pts int").withColumn("start_position", F.lit(None).cast("string"))


def test_pair_edges(spark):
    got = {(r.subject_identifier, r.object_identifier, r.edge_type): json.loads(r.properties)
           for r in player_pair_edges(_details(spark)).collect()}
    assert got[("2", "1", "shares_team")] == {"num_games": 1, "subject_points": 3, "object_points": 7}
    assert got[("2", "1", "plays_against")] == {"num_games": 1, "subject_points": 4, "object_points": None}
    assert ("4", "3", "plays_against") not in got
    assert got[("3", "2", "plays_against")]["num_games"] == 1


def test_max_points_puts_null_first(spark):
    d = _details(spark)
    rows = max_edge_property(player_vertices(d), plays_in_edges(d), "player_name", "pts", "player_name", "max_points").collect()
    got = {r.player_name: r.max_points for r in rows}
    assert got == {"One": 7, "Two": 4, "Three": 5}


def test_load_rejects_repeated_keys_and_unknown_types(spark):
    ok = spark.createDataFrame([("1", "player", "{}"), ("1", "game", "{}")], "identifier string, type string, properties string")
    require_valid(ok, ["identifier", "type"], {"type": ["player", "team", "game"]})
    with pytest.raises(LoadRejected):
        require_valid(ok.unionByName(ok), ["identifier", "type"])
    bad = spark.createDataFrame([("1", "coach", "{}")], "identifier string, type string, properties string")
    with pytest.raises(LoadRejected):
        require_valid(bad, ["identifier", "type"], {"type": ["player", "team", "game"]})


def _brute_pairs(lines):
    """Every pair per game by plain enumeration, aggregated per (subject, object, relation)."""
    out = {}
    for g, _, ta, pa, na, va in lines:
        for g2, _, tb, pb, nb, vb in lines:
            if g != g2 or not pa > pb or na == nb:
                continue
            rel = "shares_team" if ta is not None and tb is not None and ta == tb else "plays_against"
            key = (str(pa), str(pb), rel)
            n, sa, sb = out.get(key, (0, None, None))
            add = lambda s, v: s if v is None else (v if s is None else s + v)
            out[key] = (n + 1, add(sa, va), add(sb, vb))
    return {k: {"num_games": n, "subject_points": sa, "object_points": sb} for k, (n, sa, sb) in out.items()}


def test_pair_edges_split_hot_game_matches_enumeration(spark):
    from tablecraft.operators.graph import pair_edges

    # Made-up lines: game 1 is hot (40 players on three clubs, one club NULL, two players share a name),
    # games 2 and 3 are small and overlap with it.
    lines = [(1, None, ["AAA", "BBB", None][p % 3], p, f"P{p}" if p != 7 else "P6", p if p % 5 else None) for p in range(40)]
    lines += [(2, None, "AAA" if p < 3 else "BBB", p, f"P{p}", 2 * p) for p in range(6)]
    lines += [(3, None, "AAA", p, f"P{p}", None) for p in (0, 6, 7, 39)]
    df = spark.createDataFrame(lines, "game_id bigint, team_id bigint, team_abbreviation string, player_id bigint, player_name string, pts int")
    expected = _brute_pairs(lines)
    doubled = df.unionByName(df)
    for cell_rows, sizes in [(4, None), (10_000, None), (30, doubled)]:
        got = pair_edges(
            df, member="player_id", context="game_id", side="team_abbreviation", value="pts", member_type="player",
            same_side="shares_team", other_side="plays_against", name="player_name",
            cell_rows=cell_rows, sizes_from=sizes,
        ).collect()
        keys = [(r.subject_identifier, r.object_identifier, r.edge_type) for r in got]
        assert len(keys) == len(set(keys))
        assert {k: json.loads(r.properties) for k, r in zip(keys, got)} == expected

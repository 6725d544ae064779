"""Loads that keep one row per key, on the small tables with nulls, repeated rows and repeated keys.

Where differing rows share a key, any one of them may be kept; the check is
that exactly one row per key comes out and that it is one of the source rows.
"""

from __future__ import annotations

import pytest

from tablecraft.plans import games, graph, players
from tests.compare import assert_one_per_key, duck

CASES = {
    "fct_game_details_load": (games.fct_game_details_load, games.FACT_CANDIDATES_SQL, ["dim_game_id", "dim_team_id", "dim_player_id"]),
    "graph_plays_in_edges": (graph.graph_plays_in_edges, graph.PLAYS_IN_CANDIDATES_SQL, ["subject_identifier", "object_identifier"]),
    "player_season_scoring_class": (players.player_season_scoring_class, players.SEASON_SCORING_CLASS_SQL, ["player_name", "season"]),
    "players_history_flatten": (players.players_history_flatten, players.HISTORY_FLATTEN_SQL, ["player_name", "season"]),
}


@pytest.fixture(scope="module")
def con(odd):
    return duck(odd)


@pytest.mark.parametrize("name", sorted(CASES))
def test_one_row_per_key_from_candidates(spark, odd, con, name):
    job, sql, key = CASES[name]
    assert_one_per_key(job(spark, odd), con, sql, key)


def test_one_row_per_key_loads_do_not_depend_on_input_partitioning(spark, odd):
    from tablecraft.sources.tables import read_table
    from tests.compare import rows_of

    details = read_table(spark, odd, "game_details")
    game_rows = read_table(spark, odd, "games")
    layouts = [details, details.repartition(7), details.repartition(3, "player_id").sortWithinPartitions("pts")]
    for build in (
        lambda d: games.fact_game_details(d, game_rows),
        graph.player_pair_edges,
        graph.plays_in_edges,
    ):
        results = []
        for d in layouts:
            df = build(d)
            results.append(rows_of(df.collect(), df.columns))
        assert results[0] == results[1] == results[2]


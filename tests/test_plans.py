"""Plan checks: report queries stay on Spark's own operators and never funnel the data into one task.

Each query's physical plan must hold no Python evaluation, no cartesian or
nested-loop join, and no exchange to a single partition. The late-arrival
report is the one exception for the last rule: its running maximum across
input splits runs over one row per split, a table bounded by the number of
splits rather than by the data.
"""

from __future__ import annotations

import contextlib
import io

import pytest

from tablecraft.plans import actors, games, graph, players, web
from tablecraft.streaming import lateness

REPORTS = {
    f.__name__: f
    for f in [
        players.player_first_season, players.player_season_spine, players.player_season_scoring_class,
        players.players_lapsed, players.players_star_improvement, players.players_history_explode,
        players.players_history_flatten, players.players_change_streaks, players.players_scd_as_of,
        players.players_scd_to_seasons, players.players_scd_changes,
        actors.actor_year_quality_class, actors.actors_films_flatten,
        games.game_details_duplicate_keys, games.game_details_dedup, games.game_minutes_and_flags,
        games.start_position_violations, games.game_details_orphan_lines,
        graph.graph_game_vertices, graph.graph_player_vertices, graph.graph_team_vertices,
        graph.graph_plays_in_edges, graph.graph_player_pair_edges, graph.graph_max_points_by_player,
        web.web_events_duplicate_rows, web.devices_dedup, web.events_device_enrich, web.user_activity_bits,
        web.user_activity_summary, web.user_activity_streaks, web.host_activity_streaks, web.daily_active_users,
        web.user_retention_cohorts, web.device_activity_bits, web.host_activity_bits,
        web.host_daily_unique_visitors_approx, lateness.web_events_late_arrivals,
    ]
}
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]
BOUNDED_SINGLE_PARTITION = {"web_events_late_arrivals"}


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_plan_stays_on_spark_operators(spark, sf0001, name):
    plan = physical_plan(REPORTS[name](spark, sf0001))
    assert "Scan parquet" in plan
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"
    if name not in BOUNDED_SINGLE_PARTITION:
        assert "SinglePartition" not in plan, f"{name} gathers rows into one partition"

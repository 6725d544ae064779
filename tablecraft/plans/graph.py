"""The league as a property graph: game, player and club vertices; membership and pair edges.

Edge types: 'plays_in' (player to game), 'shares_team' and 'plays_against'
(player to player, per game met). 'plays_on' is an allowed type that no
load produces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators.checks import require_valid
from tablecraft.operators.dedup import deduplicate, first_rows_sql, spread
from tablecraft.operators.graph import (
    EDGE_COLUMNS,
    EDGE_KEY,
    VERTEX_COLUMNS,
    edges,
    max_edge_property,
    pair_edges,
    separation,
    vertices,
)
from tablecraft.sources.schemas import TEAMS
from tablecraft.sources.sinks import move_table, new_warehouse, read_stored, write_partitions
from tablecraft.sources.tables import read_table

VERTEX_TYPES = ["player", "team", "game"]
LINE_COLUMNS = ["game_id", "player_id", "player_name", "team_id", "team_abbreviation", "start_position", "pts"]
EDGE_TYPES = ["plays_against", "shares_team", "plays_in", "plays_on"]


def game_vertices(games: DataFrame) -> DataFrame:
    winner = F.when(F.col("home_team_wins") == 1, F.col("home_team_id")).otherwise(F.col("visitor_team_id"))
    return vertices(
        games, "game_id", "game",
        {"pts_home": F.col("pts_home"), "pts_away": F.col("pts_away"), "winning team": winner},
    )


def player_vertices(details: DataFrame) -> DataFrame:
    """One vertex per player id over raw lines, repeats included."""
    agg = details.groupBy("player_id").agg(
        F.max("player_name").alias("player_name"),
        F.count(F.lit(1)).alias("number_of_games"),
        F.sum("pts").alias("total_points"),
        F.array_sort(F.collect_set("team_id")).alias("teams"),
    )
    return vertices(
        agg, "player_id", "player",
        {c: F.col(c) for c in ["player_name", "number_of_games", "total_points", "teams"]},
    )


def team_vertices(teams: DataFrame) -> DataFrame:
    clubs = deduplicate(teams, ["team_id"])
    return vertices(
        clubs, "team_id", "team",
        {c: F.col(c) for c in ["abbreviation", "nickname", "city", "arena", "yearfounded"]},
    )


def player_game_lines(details: DataFrame) -> DataFrame:
    """One box-score line per (player, game).

    Only the columns the edges carry are kept, so the scan reads those alone;
    lines that agree on them give the same edges whichever one is kept. The
    deduplication shuffles on the (player, game) key, so a game with very many
    lines still spreads over many tasks. Few lines are repeated, so they are
    shuffled before they are sorted.
    """
    key = ["player_id", "game_id"]
    return deduplicate(spread(details.select(*LINE_COLUMNS), key), key)


def plays_in_edges(details: DataFrame) -> DataFrame:
    lines = player_game_lines(details)
    return edges(
        lines, "player_id", "player", "game_id", "game", "plays_in",
        {c: F.col(c) for c in ["start_position", "pts", "team_id", "team_abbreviation"]},
    )


def player_pair_edges(details: DataFrame) -> DataFrame:
    """Teammate and opponent edges; game sizes for the hot-game split are counted on the raw lines."""
    lines = player_game_lines(details)
    return pair_edges(
        lines, member="player_id", context="game_id", side="team_abbreviation", value="pts",
        member_type="player", same_side="shares_team", other_side="plays_against", name="player_name",
        sizes_from=details,
    )


def all_vertices(spark: SparkSession, root: str) -> DataFrame:
    return (
        game_vertices(read_table(spark, root, "games"))
        .unionByName(player_vertices(read_table(spark, root, "game_details")))
        .unionByName(team_vertices(read_table(spark, root, "teams")))
    )


def all_edges(spark: SparkSession, root: str) -> DataFrame:
    details = read_table(spark, root, "game_details")
    return plays_in_edges(details).unionByName(player_pair_edges(details))


def store_checked(df: DataFrame, table: str, partition: str, key: list[str], allowed: list[str]) -> DataFrame:
    """Write a new table once, check its key and types as written, then move it to its place."""
    spark, unchecked = df.sparkSession, f"{table}_unchecked"
    write_partitions(df, unchecked, [partition], rebuild=True)
    require_valid(read_stored(spark, unchecked, df.schema), key, {partition: allowed})
    move_table(spark, unchecked, table)
    return read_stored(spark, table, df.schema)


# ---------------------------------------------------------------- queries


def graph_game_vertices(spark: SparkSession, root: str) -> DataFrame:
    """One game vertex per game with both scores and the winning club."""
    return game_vertices(read_table(spark, root, "games"))


def graph_player_vertices(spark: SparkSession, root: str) -> DataFrame:
    """One player vertex per player id with name, line count, total points and clubs."""
    return player_vertices(read_table(spark, root, "game_details"))


def graph_team_vertices(spark: SparkSession, root: str) -> DataFrame:
    """One club vertex per club id after removing repeated rows."""
    return team_vertices(read_table(spark, root, "teams"))


def graph_vertices_load(spark: SparkSession, root: str) -> DataFrame:
    """Check and store the vertex table, partitioned by type; return it as stored."""
    table = new_warehouse(spark, "graph") + "/vertices"
    stored = store_checked(all_vertices(spark, root), table, "type", ["identifier", "type"], VERTEX_TYPES)
    return stored.select(*VERTEX_COLUMNS)


def graph_plays_in_edges(spark: SparkSession, root: str) -> DataFrame:
    """One plays_in edge per (player, game) with the line's facts."""
    return plays_in_edges(read_table(spark, root, "game_details"))


def graph_player_pair_edges(spark: SparkSession, root: str) -> DataFrame:
    """Teammate and opponent edges between players who met, with games and points."""
    return player_pair_edges(read_table(spark, root, "game_details"))


def graph_edges_load(spark: SparkSession, root: str) -> DataFrame:
    """Check and store the edge table, partitioned by edge type; return it as stored."""
    table = new_warehouse(spark, "graph") + "/edges"
    return store_checked(all_edges(spark, root), table, "edge_type", EDGE_KEY, EDGE_TYPES).select(*EDGE_COLUMNS)


def graph_max_points_by_player(spark: SparkSession, root: str) -> DataFrame:
    """Highest single-game points per player name over the players' outgoing edges.

    Only plays_in edges carry points, and every player has one.
    """
    details = read_table(spark, root, "game_details")
    return max_edge_property(
        player_vertices(details), plays_in_edges(details),
        "player_name", "pts", "player_name", "max_points",
    )


def graph_player_separation(spark: SparkSession, root: str, start: int | None = None) -> DataFrame:
    """Fewest shared games that connect each player to ``start``, by default the smallest player id."""
    links = read_table(spark, root, "game_details").select("player_id", "game_id")
    if start is None:
        start = links.agg(F.min("player_id")).first()[0]
    reached = separation(links, "player_id", "game_id", start)
    return reached.select(F.col("player_id").cast("string").alias("identifier"), "separation")


# ---------------------------------------------------------------- reference SQL (DuckDB)

GAME_VERTICES_SQL = """
select cast(game_id as varchar) as identifier, 'game' as type,
       cast(json_object('pts_home', pts_home, 'pts_away', pts_away,
            'winning team', case when home_team_wins = 1 then home_team_id else visitor_team_id end) as varchar) as properties
from games
"""

PLAYER_VERTICES_SQL = """
select cast(player_id as varchar) as identifier, 'player' as type,
       cast(json_object('player_name', max(player_name), 'number_of_games', count(*),
            'total_points', sum(pts), 'teams', list(distinct team_id order by team_id)) as varchar) as properties
from game_details group by player_id
"""

TEAM_VERTICES_SQL = f"""
select cast(team_id as varchar) as identifier, 'team' as type,
       cast(json_object('abbreviation', abbreviation, 'nickname', nickname, 'city', city,
            'arena', arena, 'yearfounded', yearfounded) as varchar) as properties
from ({first_rows_sql("teams", ["team_id"], TEAMS.fieldNames())})
"""

VERTICES_SQL = f"{GAME_VERTICES_SQL} union all {PLAYER_VERTICES_SQL} union all {TEAM_VERTICES_SQL}"

# One line per (player, game); where repeats differ, the first by the remaining line columns, NULL first.
_LINES_SQL = """
(select * exclude (rn) from (
   select *, row_number() over (partition by player_id, game_id
     order by player_name asc nulls first, team_id asc nulls first, team_abbreviation asc nulls first,
              start_position asc nulls first, pts asc nulls first) as rn
   from game_details) where rn = 1)
"""


def _plays_in_sql(lines: str) -> str:
    return f"""
select cast(player_id as varchar) as subject_identifier, 'player' as subject_type,
       cast(game_id as varchar) as object_identifier, 'game' as object_type, 'plays_in' as edge_type,
       cast(json_object('start_position', start_position, 'pts', pts, 'team_id', team_id,
            'team_abbreviation', team_abbreviation) as varchar) as properties
from {lines}
"""


PLAYS_IN_EDGES_SQL = _plays_in_sql(_LINES_SQL)

# Every plays_in edge the load may keep: one per raw line, before one line per (player, game) is chosen.
PLAYS_IN_CANDIDATES_SQL = _plays_in_sql("game_details")

PAIR_EDGES_SQL = f"""
select cast(a.player_id as varchar) as subject_identifier, 'player' as subject_type,
       cast(b.player_id as varchar) as object_identifier, 'player' as object_type,
       case when a.team_abbreviation = b.team_abbreviation then 'shares_team' else 'plays_against' end as edge_type,
       cast(json_object('num_games', count(*), 'subject_points', sum(a.pts), 'object_points', sum(b.pts)) as varchar) as properties
from {_LINES_SQL} a join {_LINES_SQL} b
  on a.game_id = b.game_id and a.player_id > b.player_id and a.player_name <> b.player_name
group by 1, 3, 5
"""

EDGES_SQL = f"{PLAYS_IN_EDGES_SQL} union all {PAIR_EDGES_SQL}"

MAX_POINTS_SQL = f"""
select v.player_name, max(l.pts) as max_points
from (select player_id, max(player_name) as player_name from game_details group by 1) v
join {_LINES_SQL} l on l.player_id = v.player_id
group by 1
"""

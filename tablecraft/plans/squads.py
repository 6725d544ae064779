"""Reports on who plays with whom: shared spells at a club, frequent line-ups and importance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators.graph import importance
from tablecraft.operators.squads import frequent_groups, overlapping_spells, spells
from tablecraft.sources.tables import read_table


def player_club_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of players who were at one club at the same time, with the days they shared."""
    lines = read_table(spark, root, "game_details").select("game_id", "team_id", "player_id").distinct()
    dates = lines.join(read_table(spark, root, "games").select("game_id", "game_date_est"), "game_id")
    pairs = overlapping_spells(spells(dates, ["team_id", "player_id"], "game_date_est"), "team_id", "player_id")
    return pairs.select(
        "team_id", F.col("a").alias("player_a"), F.col("b").alias("player_b"), F.col("start").alias("overlap_start"), F.col("end").alias("overlap_end"),
        (F.datediff("end", "start") + 1).alias("overlap_days"),
    )


def frequent_lineups(spark: SparkSession, root: str) -> DataFrame:
    """Three to five team-mates who played together in more than half of their club's games of a season."""
    played = read_table(spark, root, "game_details").where("pts is not null").select("game_id", "team_id", "player_id")
    found = frequent_groups(played.join(read_table(spark, root, "games").select("game_id", "season"), "game_id"), ["season", "team_id"], "game_id", "player_id", 3, 5)
    return found.select("season", "team_id", F.col("members").alias("players"), F.col("together").alias("games_together"), F.col("events").alias("club_games"))


def player_importance(spark: SparkSession, root: str) -> DataFrame:
    """Each player's weight in the network of shared games."""
    return importance(read_table(spark, root, "game_details"), "player_id", "game_id")


# ---------------------------------------------------------------- reference SQL (DuckDB)

OVERLAPS_SQL = """
with dates as (select distinct team_id, player_id, game_date_est as d from game_details join games using (game_id)),
     marked as (select *, case when d - lag(d) over (partition by team_id, player_id order by d) <= 365 then 0 else 1 end as starts from dates),
     numbered as (select *, sum(starts) over (partition by team_id, player_id order by d rows unbounded preceding) as n from marked),
     spells as (select team_id, player_id, min(d) as s, max(d) as e from numbered group by team_id, player_id, n)
select team_id, a.player_id as player_a, b.player_id as player_b, greatest(a.s, b.s) as overlap_start, least(a.e, b.e) as overlap_end,
       least(a.e, b.e) - greatest(a.s, b.s) + 1 as overlap_days
from spells a join spells b using (team_id) where a.player_id < b.player_id and a.s <= b.e and b.s <= a.e
"""

_TOGETHER_SQL = "select season, team_id, {players} as players, count(*) as games_together from {tables} where {ascending} group by all"
_PLAYERS = "abcde"
LINEUPS_SQL = f"""
with played as (select distinct g.season, d.team_id, d.game_id, d.player_id from game_details d join games g using (game_id) where d.pts is not null),
     club as (select season, team_id, count(distinct game_id) as club_games from played group by all),
     sets as ({" union all ".join(_TOGETHER_SQL.format(
         players="[" + ", ".join(f"{p}.player_id" for p in _PLAYERS[:n]) + "]",
         tables="played a " + " ".join(f"join played {p} using (season, team_id, game_id)" for p in _PLAYERS[1:n]),
         ascending=" and ".join(f"{p}.player_id < {q}.player_id" for p, q in zip(_PLAYERS[:n], _PLAYERS[1:n])),
     ) for n in (3, 4, 5))})
select season, team_id, players, games_together, club_games from sets join club using (season, team_id)
where 2 * games_together > club_games and games_together >= 2
"""

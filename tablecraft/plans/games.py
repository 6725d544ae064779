"""Box-score models: the player-game fact table, its audits, and the club dimension.

The fact has one row per game, club and player, with the game's date and
season, a home flag, participation flags parsed from the free-text comment
('DNP' did not play, 'DND' did not dress, 'NWT' not with team, matched
case-sensitively) and the minutes parsed from clock text.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablecraft.functions.columns import clock_minutes, token_flag
from tablecraft.operators.checks import domain_violations, key_violations
from tablecraft.operators.cumulative import CumulativeSpec, cumulative_backfill
from tablecraft.operators.dedup import deduplicate, duplicate_keys, first_rows_sql
from tablecraft.operators.facts import build_fact, flag_counts, orphans
from tablecraft.operators.form import form_before
from tablecraft.operators.scd import scd2_backfill
from tablecraft.plans.players import LAST_SEASON, SCORING_CUTOFFS
from tablecraft.sources.schemas import BOX_SCORE_STATS, GAME_DETAILS, TEAMS, table_schema
from tablecraft.sources.sinks import new_warehouse, read_stored, write_partitions, write_table
from tablecraft.sources.tables import read_csv, read_table

log = logging.getLogger(__name__)

GRAIN = ["game_id", "team_id", "player_id"]
DECLARED_FACT_KEY = ["dim_game_date", "dim_team_id", "dim_player_id"]
START_POSITIONS = ["F", "C", "G"]

# Comment codes of the participation flags, matched case-sensitively.
DID_NOT_PLAY, DID_NOT_DRESS, NOT_WITH_TEAM = "DNP", "DND", "NWT"

FACT = table_schema(
    "dim_game_id bigint, dim_game_date date, dim_season int, dim_team_id bigint, "
    "dim_player_id bigint, dim_player_name string, dim_start_position string, "
    "dim_is_playing_at_home boolean, dim_did_not_play boolean, dim_did_not_dress boolean, "
    "dim_not_with_team boolean, m_minutes float, "
    + ", ".join(f"m_{'turnovers' if c == 'TO' else c} int" for c in BOX_SCORE_STATS)
)


# Scoring class by player id and season, from the mean points of the fact rows.
FACT_CLASS_SPEC = CumulativeSpec(
    keys=("dim_player_id",), period="dim_season", items=("dim_season", "pts"), history="seasons", measure="pts",
    cutoffs=SCORING_CUTOFFS, default_tier="bad", tier_name="scoring_class", current="season",
)


def fact_game_details(details: DataFrame, games: DataFrame) -> DataFrame:
    """The deduplicated player-game fact rows (not yet stored)."""
    columns = [
        F.col("game_id").alias("dim_game_id"),
        F.col("game_date_est").alias("dim_game_date"),
        F.col("season").alias("dim_season"),
        F.col("team_id").alias("dim_team_id"),
        F.col("player_id").alias("dim_player_id"),
        F.col("player_name").alias("dim_player_name"),
        F.col("start_position").alias("dim_start_position"),
        (F.col("team_id") == F.col("home_team_id")).alias("dim_is_playing_at_home"),
        token_flag("comment", DID_NOT_PLAY).alias("dim_did_not_play"),
        token_flag("comment", DID_NOT_DRESS).alias("dim_did_not_dress"),
        token_flag("comment", NOT_WITH_TEAM).alias("dim_not_with_team"),
        clock_minutes("min").alias("m_minutes"),
    ] + [F.col(c).alias("m_turnovers" if c == "TO" else f"m_{c}") for c in BOX_SCORE_STATS]
    header = games.select("game_id", "game_date_est", "season", "home_team_id")
    return build_fact(details, header, ["game_id"], GRAIN, columns)


def fact_from_root(spark: SparkSession, root: str) -> DataFrame:
    return fact_game_details(read_table(spark, root, "game_details"), read_table(spark, root, "games"))


def load_fact(spark: SparkSession, fact: DataFrame, base: str) -> str:
    """Store the fact table by season after reporting breaks of its declared key.

    Violations are stored beside the table; the table is rebuilt on every run.
    """
    table = f"{base}/fct_game_details"
    write_partitions(fact, table, ["dim_season"], rebuild=True, rebalance=True)
    stored = read_stored(spark, table, FACT)
    violations = key_violations(stored, DECLARED_FACT_KEY)
    write_table(violations, f"{base}/fct_game_details_key_violations")
    n = spark.read.parquet(f"{base}/fct_game_details_key_violations").count()
    if n:
        log.warning("fct_game_details: %d values break the declared key %s", n, DECLARED_FACT_KEY)
    return table


def load_teams(spark: SparkSession, club_file: str, table: str) -> DataFrame:
    """Load the headerless club file into a one-row-per-club table and return it as stored."""
    clubs = read_csv(spark, club_file, TEAMS)
    write_table(deduplicate(clubs, ["team_id"]), table)
    return spark.read.schema(TEAMS).parquet(table)


# ---------------------------------------------------------------- queries


def game_details_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Box-score keys (game, club, player) held by more than one line."""
    return duplicate_keys(read_table(spark, root, "game_details"), GRAIN)


def game_details_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One whole box-score line per game, club and player."""
    return deduplicate(read_table(spark, root, "game_details"), GRAIN)


def game_minutes_and_flags(spark: SparkSession, root: str) -> DataFrame:
    """Typed flags and minutes for every distinct (comment, minutes text) pair."""
    pairs = read_table(spark, root, "game_details").select("comment", "min").distinct()
    return pairs.select(
        "comment",
        "min",
        token_flag("comment", DID_NOT_PLAY).alias("did_not_play"),
        token_flag("comment", DID_NOT_DRESS).alias("did_not_dress"),
        token_flag("comment", NOT_WITH_TEAM).alias("not_with_team"),
        clock_minutes("min").alias("minutes"),
    )


def fct_game_details_load(spark: SparkSession, root: str) -> DataFrame:
    """Build, check and store the player-game fact table; return it as stored."""
    base = new_warehouse(spark, "fct_game_details")
    table = load_fact(spark, fact_from_root(spark, root), base)
    return read_stored(spark, table, FACT)


def fct_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows breaking the declared key (game date, club, player)."""
    lines = read_table(spark, root, "game_details").select(*GRAIN).distinct()
    header = read_table(spark, root, "games").select("game_id", "game_date_est")
    key = [F.col(c).alias(k) for c, k in zip(["game_date_est", "team_id", "player_id"], DECLARED_FACT_KEY)]
    return key_violations(lines.join(header, "game_id").select(*key), DECLARED_FACT_KEY)


def not_with_team_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows flagged not-with-team per exact player name, zeros included, most first."""
    # the first columns of a line decide which repeat is kept, so the later ones need not be read
    names = GAME_DETAILS.fieldNames()
    lines = read_table(spark, root, "game_details").select(*names[:names.index("comment") + 1])
    flag = [F.col("player_name").alias("dim_player_name"), token_flag("comment", NOT_WITH_TEAM).alias("dim_not_with_team")]
    fact = build_fact(lines, read_table(spark, root, "games").select("game_id"), ["game_id"], GRAIN, flag)
    return flag_counts(fact, ["dim_player_name"], "dim_not_with_team", "bailed_num")


def player_season_performance(spark: SparkSession, root: str) -> DataFrame:
    """Games, participation flags, minutes, points and per-game averages of each player's season."""
    fact = fact_from_root(spark, root)
    return fact.groupBy("dim_player_id", "dim_season").agg(
        F.max("dim_player_name").alias("player_name"),
        F.count(F.lit(1)).alias("games_listed"),
        F.count("m_minutes").alias("games_played"),
        *[F.count_if(f"dim_{flag}").alias(flag) for flag in ("did_not_play", "did_not_dress", "not_with_team")],
        F.sum(F.col("m_minutes").cast("double")).alias("minutes"),
        F.sum("m_pts").alias("pts"),
        *[F.avg(f"m_{c}").alias(f"avg_{c}") for c in ("pts", "reb", "ast")],
    )


def player_class_history(fact: DataFrame, through: int = LAST_SEASON) -> DataFrame:
    """Type 2 history of each player id's scoring class and activity, from the points in the fact table."""
    seasons = fact.where("m_pts is not null").groupBy("dim_player_id", "dim_season").agg(F.avg("m_pts").alias("pts"))
    snapshots = cumulative_backfill(seasons, FACT_CLASS_SPEC, through)
    return scd2_backfill(snapshots, ["dim_player_id"], "season", ["scoring_class", "is_active"], through,
                         start="start_season", end="end_season", current="season")


def fct_player_class_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each fact row with the scoring class and activity valid for its player in its season."""
    fact = fct_game_details_load(spark, root)
    history = player_class_history(fact).withColumnRenamed("dim_player_id", "_player")
    valid = (F.col("dim_player_id") == F.col("_player")) & F.col("dim_season").between(F.col("start_season"), F.col("end_season"))
    return fact.join(history, valid, "left").select(
        "dim_game_id", "dim_team_id", "dim_player_id", "dim_season", "m_pts",
        "scoring_class", "is_active", "start_season", "end_season",
    )


def team_season_standings(spark: SparkSession, root: str) -> DataFrame:
    """Each club's wins, losses, points and rank per season, from the games with a result."""
    won = F.col("home_team_wins") == 1

    def side(club: str, wins: Column, own: str, other: str) -> Column:
        return F.struct(F.col(club).alias("team_id"), wins.alias("won"), F.col(own).alias("own"), F.col(other).alias("other"))

    sides = F.array(side("home_team_id", won, "pts_home", "pts_away"), side("visitor_team_id", ~won, "pts_away", "pts_home"))
    table = (
        read_table(spark, root, "games").where("home_team_wins is not null")
        .select("season", F.inline(sides))
        .groupBy("season", "team_id")
        .agg(F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins"), F.count_if(~F.col("won")).alias("losses"),
             F.sum("own").alias("points_for"), F.sum("other").alias("points_against"))
    )
    clubs = deduplicate(read_table(spark, root, "teams"), ["team_id"]).select("team_id", "nickname")
    best_first = Window.partitionBy("season").orderBy((F.col("wins") / F.col("games")).desc())
    return table.join(clubs, "team_id", "left").select(
        "season", "team_id", "nickname", "games", "wins", "losses", "points_for", "points_against",
        F.rank().over(best_first).alias("season_rank"),
    )


def player_form_before_game(spark: SparkSession, root: str) -> DataFrame:
    """Each player's points in earlier games, going into each game they have a line in."""
    lines = read_table(spark, root, "game_details").groupBy("player_id", "game_id").agg(F.max("pts").alias("points"))
    games = read_table(spark, root, "games").select("game_id", F.col("game_date_est").alias("game_date"), "season")
    return form_before(lines.join(games, "game_id"))


def start_position_violations(spark: SparkSession, root: str) -> DataFrame:
    """Start positions other than F, C, G or NULL in the raw box scores."""
    return domain_violations(read_table(spark, root, "game_details"), "start_position", START_POSITIONS)


def game_details_orphan_lines(spark: SparkSession, root: str) -> DataFrame:
    """Games referenced by box-score lines but missing from the games table."""
    return orphans(read_table(spark, root, "game_details"), read_table(spark, root, "games"), ["game_id"], "line_count")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_MINUTES_SQL = """
    cast(try_cast(case when strpos(min, ':') > 0 then split_part(min, ':', 1) else min end as double)
         + case when strpos(min, ':') > 0 then try_cast(substr(min, strpos(min, ':') + 1) as double) / 60.0 else 0 end
         as float)
"""

GAME_DETAILS_DEDUP_SQL = first_rows_sql("game_details", GRAIN, GAME_DETAILS.fieldNames())

DUPLICATE_KEYS_SQL = """
select game_id, team_id, player_id, count(*) as row_count from game_details
group by game_id, team_id, player_id having count(*) > 1
"""

MINUTES_AND_FLAGS_SQL = f"""
select comment, min,
       coalesce(strpos(comment, 'DNP') > 0, false) as did_not_play,
       coalesce(strpos(comment, 'DND') > 0, false) as did_not_dress,
       coalesce(strpos(comment, 'NWT') > 0, false) as not_with_team,
       {_MINUTES_SQL} as minutes
from (select distinct comment, min from game_details)
"""

def _fact_sql(lines: str) -> str:
    return f"""
select d.game_id as dim_game_id, g.game_date_est as dim_game_date, g.season as dim_season,
       d.team_id as dim_team_id, d.player_id as dim_player_id, d.player_name as dim_player_name,
       d.start_position as dim_start_position, d.team_id = g.home_team_id as dim_is_playing_at_home,
       coalesce(strpos(comment, 'DNP') > 0, false) as dim_did_not_play,
       coalesce(strpos(comment, 'DND') > 0, false) as dim_did_not_dress,
       coalesce(strpos(comment, 'NWT') > 0, false) as dim_not_with_team,
       {_MINUTES_SQL} as m_minutes,
       fgm as m_fgm, fga as m_fga, fg3m as m_fg3m, fg3a as m_fg3a, ftm as m_ftm, fta as m_fta,
       oreb as m_oreb, dreb as m_dreb, reb as m_reb, ast as m_ast, stl as m_stl, blk as m_blk,
       "TO" as m_turnovers, pf as m_pf, pts as m_pts, plus_minus as m_plus_minus
from {lines} d
join games g on g.game_id = d.game_id
"""


FACT_SQL = _fact_sql(f"({GAME_DETAILS_DEDUP_SQL})")

# Every fact row the load may keep: one per raw line, before one line per key is chosen.
FACT_CANDIDATES_SQL = _fact_sql("game_details")

KEY_VIOLATIONS_SQL = f"""
select dim_game_date, dim_team_id, dim_player_id, count(*) as row_count,
       case when dim_game_date is null or dim_team_id is null or dim_player_id is null then 'null' else 'duplicate' end as violation
from ({FACT_SQL}) f
group by 1, 2, 3
having count(*) > 1 or dim_game_date is null or dim_team_id is null or dim_player_id is null
"""

SEASON_PERFORMANCE_SQL = f"""
select dim_player_id, dim_season, max(dim_player_name) as player_name, count(*) as games_listed, count(m_minutes) as games_played,
       count(*) filter (where dim_did_not_play) as did_not_play, count(*) filter (where dim_did_not_dress) as did_not_dress,
       count(*) filter (where dim_not_with_team) as not_with_team, sum(cast(m_minutes as double)) as minutes,
       cast(sum(m_pts) as bigint) as pts, avg(m_pts) as avg_pts, avg(m_reb) as avg_reb, avg(m_ast) as avg_ast
from ({FACT_SQL}) f group by 1, 2
"""

# Every season from the first played to 2022 takes its class from the latest season played so far.
CLASS_LOOKUP_SQL = f"""
with fact as materialized ({FACT_SQL}),
     played as (select dim_player_id as p, dim_season as s, avg(m_pts) as pts from fact where m_pts is not null group by 1, 2),
     spine as (select p, cast(later.s as integer) as s from (select p, min(s) as f from played group by 1), generate_series(1900, 2022) as later(s) where later.s >= f),
     classes as (select spine.p, spine.s, spine.s = l.s as is_active,
                        case when l.pts > 20 then 'star' when l.pts > 15 then 'good' when l.pts > 10 then 'average' else 'bad' end as scoring_class
                 from spine asof join played l on spine.p = l.p and spine.s >= l.s),
     islands as (select *, s - row_number() over (partition by p, scoring_class, is_active order by s) as island from classes),
     history as (select p, scoring_class, is_active, min(s) as start_season, max(s) as end_season from islands group by p, scoring_class, is_active, island)
select dim_game_id, dim_team_id, dim_player_id, dim_season, m_pts, scoring_class, is_active, start_season, end_season
from fact left join history on p = dim_player_id and dim_season between start_season and end_season
"""

STANDINGS_SQL = """
with sides as (
  select season, home_team_id as team_id, home_team_wins = 1 as won, pts_home as own, pts_away as other from games where home_team_wins is not null
  union all
  select season, visitor_team_id, home_team_wins <> 1, pts_away, pts_home from games where home_team_wins is not null
), clubs as (
  select season, team_id, count(*) as games, count(*) filter (where won) as wins, count(*) filter (where not won) as losses,
         cast(sum(own) as bigint) as points_for, cast(sum(other) as bigint) as points_against
  from sides group by 1, 2
)
select season, team_id, (select min(nickname) from teams t where t.team_id = c.team_id) as nickname, games, wins, losses,
       points_for, points_against,
       1 + (select count(*) from clubs o where o.season = c.season and o.wins * c.games > c.wins * o.games) as season_rank
from clubs c
"""

NOT_WITH_TEAM_SQL = f"""
select dim_player_name, count(*) filter (where dim_not_with_team) as bailed_num
from ({FACT_SQL}) f group by 1
"""

START_POSITION_VIOLATIONS_SQL = """
select start_position, count(*) as row_count from game_details
where start_position is not null and start_position not in ('F', 'C', 'G') group by 1
"""

FORM_SQL = """
with played as (select d.player_id, d.game_id, g.game_date_est as game_date, g.season, max(d.pts) as points
                from game_details d join games g using (game_id) group by all),
     earlier as (select p.player_id, p.game_id, e.points, e.season = p.season as same_season, p.game_date - e.game_date as days,
                        row_number() over (partition by p.player_id, p.game_id order by e.game_date desc, e.game_id desc) as back
                 from played p join played e on e.player_id = p.player_id and e.game_date < p.game_date and e.points is not null)
select p.player_id, p.game_id, p.game_date, p.season, min(days)::int as days_since_played,
       count(points) filter (where same_season) as season_games, avg(points) filter (where same_season) as season_avg_pts,
       avg(points) filter (where back <= 5) as last5_avg_pts
from (select player_id, game_id, game_date, season from played) p left join earlier using (player_id, game_id) group by all
"""

ORPHAN_LINES_SQL = """
select game_id, count(*) as line_count from game_details d
where not exists (select 1 from games g where g.game_id = d.game_id) group by 1
"""

TEAMS_LOAD_SQL = """
select distinct on (team_id) * from teams
"""

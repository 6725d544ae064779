"""Player models: yearly cumulative snapshots and the type 2 history of their class.

``players`` holds one row per player and season from the player's first
season on, with the whole season history as an array of structs. Its tier is
the scoring class: more than 20 points per game is 'star', more than 15
'good', more than 10 'average', anything else 'bad'; an idle player keeps
the class of the last season played. ``players_scd`` collapses runs of equal
(scoring class, activity) into rows with inclusive season bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablecraft.functions.columns import tier
from tablecraft.operators.cumulative import (
    CumulativeSpec,
    cumulative_backfill,
    cumulative_snapshot,
    cumulative_step,
    first_last_ratio,
    first_period,
    lapsed,
    period_spine,
    unnest_history,
)
from tablecraft.operators.dedup import deduplicate
from tablecraft.operators.revisions import believed_runs, load_reports
from tablecraft.operators.scd import change_streaks, scd2_as_of, scd2_backfill, scd2_changes, scd2_expand, scd2_step
from tablecraft.sources.sinks import (
    new_warehouse,
    read_partition,
    read_stored,
    rows_by_period,
    run_periods,
    write_partitions,
    write_period,
)
from tablecraft.sources.schemas import PLAYER_SEASONS, array_of_struct, table_schema
from tablecraft.sources.tables import preview, read_table

FIRST_SEASON = 1996
LAST_SEASON = 2022

# Points-per-game cut-offs of the scoring class, strict, highest first.
SCORING_CUTOFFS = ((20.0, "star"), (15.0, "good"), (10.0, "average"))

TEXT_ATTRIBUTES = ("height", "college", "country", "draft_year", "draft_round", "draft_number")

PLAYER_SPEC = CumulativeSpec(
    keys=("player_name",),
    period="season",
    items=("season", "gp", "pts", "reb", "ast"),
    history="season_stats",
    measure="pts",
    cutoffs=SCORING_CUTOFFS,
    default_tier="bad",
    tier_name="current_scoring_class",
    attributes=TEXT_ATTRIBUTES,
    idle_tier="carry",
    idle_count="years_since_last_session",
    active="is_active",
    current="current_season",
)

PLAYERS = table_schema(
    "player_name string, height string, college string, country string, draft_year string, "
    "draft_round string, draft_number string, season_stats nested, "
    "current_scoring_class string, years_since_last_session int, current_season int, "
    "is_active boolean",
    season_stats=array_of_struct("season int, gp int, pts float, reb float, ast float"),
)

PLAYERS_SCD = table_schema(
    "player_name string, scoring_class string, is_active boolean, start_season int, "
    "end_season int, current_season int"
)

SCD_KEYS = ["player_name"]
KNOWN_RUNS = table_schema("player_name string, level int, start int, end int, known_from int")
SCD_TRACKED = ["scoring_class", "is_active"]
SCD_BOUNDS = {"start": "start_season", "end": "end_season", "current": "current_season"}


def _typed(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def player_seasons(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "player_seasons")


def players_backfill(seasons: DataFrame, end: int = LAST_SEASON, by_period: bool = False) -> DataFrame:
    """Every players snapshot from each player's first season through ``end``."""
    return _typed(cumulative_backfill(seasons, PLAYER_SPEC, end, by_period), PLAYERS)


def players_snapshot(seasons: DataFrame, season: int) -> DataFrame:
    """The players snapshot of one season, built directly from the rows up to it."""
    return _typed(cumulative_snapshot(seasons, PLAYER_SPEC, season), PLAYERS)


def load_players_season(spark: SparkSession, seasons: DataFrame, table: str, season: int) -> None:
    """Yearly load: snapshot ``season`` from the stored previous snapshot and that season's rows."""
    prev = read_partition(spark, table, "current_season", season - 1, PLAYERS)
    today = seasons.where(F.col("season") == F.lit(season))
    step = cumulative_step(prev, today, PLAYER_SPEC, season)
    write_period(step, table, "current_season", season)


def rebuild_players(seasons: DataFrame, table: str, end: int = LAST_SEASON) -> None:
    """Drop and rewrite the players table from the season rows, one partition per season."""
    write_partitions(players_backfill(seasons, end, by_period=True), table, ["current_season"], rebuild=True)


def snapshot_to_scd_input(snapshots: DataFrame) -> DataFrame:
    return snapshots.select(
        "player_name",
        F.col("current_scoring_class").alias("scoring_class"),
        "is_active",
        "current_season",
    )


def players_scd_history(snapshots: DataFrame, as_of: int) -> DataFrame:
    """Type 2 history of (scoring class, activity) as of ``as_of`` in one pass."""
    hist = scd2_backfill(
        snapshot_to_scd_input(snapshots), SCD_KEYS, "current_season", SCD_TRACKED, as_of, **SCD_BOUNDS
    )
    return _typed(hist, PLAYERS_SCD)


def load_players_scd_season(spark: SparkSession, players_table: str, scd_table: str, season: int) -> None:
    """Incremental SCD load: the history as of ``season`` from the one as of the season before."""
    prev = read_partition(spark, scd_table, "current_season", season - 1, PLAYERS_SCD)
    snap = snapshot_to_scd_input(read_partition(spark, players_table, "current_season", season, PLAYERS))
    step = scd2_step(prev, snap, SCD_KEYS, SCD_TRACKED, season, **SCD_BOUNDS)
    write_period(_typed(step, PLAYERS_SCD), scd_table, "current_season", season)


# ---------------------------------------------------------------- queries


def player_first_season(spark: SparkSession, root: str) -> DataFrame:
    """Earliest season in which each exact player name has a row."""
    return first_period(player_seasons(spark, root), "season", ["player_name"], "first_season")


def player_season_spine(spark: SparkSession, root: str) -> DataFrame:
    """Every season from each player's first season to the last, idle seasons included."""
    return period_spine(player_seasons(spark, root), ["player_name"], "season", LAST_SEASON)


def player_season_scoring_class(spark: SparkSession, root: str) -> DataFrame:
    """Scoring class of each distinct player season from its points per game."""
    rows = deduplicate(player_seasons(spark, root), ["player_name", "season"])
    return rows.select(
        "player_name", "season", "pts", tier("pts", SCORING_CUTOFFS, "bad").alias("scoring_class")
    )


def players_snapshot_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the players table in one pass and return it as stored."""
    table = new_warehouse(spark, "players") + "/players"
    rebuild_players(player_seasons(spark, root), table)
    return read_stored(spark, table, PLAYERS)


def players_snapshot_step(spark: SparkSession, root: str) -> DataFrame:
    """The 2002 snapshot loaded from the stored 2001 snapshot and the 2002 rows."""
    seasons = player_seasons(spark, root)
    table = new_warehouse(spark, "players") + "/players"
    write_partitions(players_snapshot(seasons, 2001), table, ["current_season"])
    load_players_season(spark, seasons, table, 2002)
    return read_partition(spark, table, "current_season", 2002, PLAYERS)


def players_yearly_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the players table season by season, 1996 to 2022, and return the whole table."""
    base = new_warehouse(spark, "players")
    seasons, table = rows_by_period(player_seasons(spark, root), f"{base}/season_rows", "season"), f"{base}/players"
    run_periods(
        spark, table, "current_season", range(FIRST_SEASON, LAST_SEASON + 1),
        lambda s: load_players_season(spark, seasons, table, s),
    )
    return read_stored(spark, table, PLAYERS)


def players_lapsed(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows of players idle for more than four seasons."""
    snaps = players_backfill(player_seasons(spark, root))
    return lapsed(snaps, "years_since_last_session", 4).select(
        "player_name", "current_scoring_class", "years_since_last_session", "season_stats", "current_season"
    )


def players_star_improvement(spark: SparkSession, root: str) -> DataFrame:
    """Star snapshot rows with first and latest season points and their ratio, highest first."""
    snaps = players_backfill(player_seasons(spark, root))
    out = first_last_ratio(snaps, "season_stats", "pts", "season", "current_scoring_class", "star")
    return out.select(
        "player_name",
        "current_season",
        F.col("old_pts").alias("old_stat_pts"),
        F.col("old_season").alias("old_stat_season"),
        F.col("latest_pts").alias("latest_stat_pts"),
        F.col("latest_season").alias("latest_stat_season"),
        F.col("ratio").alias("pts_performance"),
    ).orderBy(F.col("pts_performance").desc_nulls_first())


def players_history_explode(spark: SparkSession, root: str) -> DataFrame:
    """Each season-history element of the 2001 snapshot, kept as a struct."""
    snap = players_snapshot(player_seasons(spark, root), 2001)
    return unnest_history(snap, ["player_name"], "season_stats")


def players_history_flatten(spark: SparkSession, root: str) -> DataFrame:
    """The 2001 snapshot's season histories with the struct fields as columns."""
    snap = players_snapshot(player_seasons(spark, root), 2001)
    return unnest_history(snap, ["player_name"], "season_stats", flatten=True)


def player_seasons_preview(spark: SparkSession, root: str) -> DataFrame:
    """A hundred raw season rows, all columns, for inspection."""
    return preview(player_seasons(spark, root), n=100)


def players_change_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of unchanged scoring class and activity in each player's snapshots up to 2021."""
    snaps = players_backfill(player_seasons(spark, root), end=2021)
    out = change_streaks(
        snaps.select("player_name", "current_season", "current_scoring_class", "is_active"),
        ["player_name"], "current_season", ["current_scoring_class", "is_active"],
    )
    return out.select("player_name", "current_season", "current_scoring_class", "is_active", "changed", "streak_identifier")


def players_scd_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 history as of 2021, built in one pass and stored as the 2021 partition."""
    snaps = players_backfill(player_seasons(spark, root), end=2021)
    table = new_warehouse(spark, "players_scd") + "/players_scd"
    write_partitions(players_scd_history(snaps, 2021), table, ["current_season"])
    return read_partition(spark, table, "current_season", 2021, PLAYERS_SCD)


def players_scd_step(spark: SparkSession, root: str) -> DataFrame:
    """Extend the as-of-2021 history with the 2022 snapshot; store and return the as-of-2022 table."""
    seasons = player_seasons(spark, root)
    base = new_warehouse(spark, "players_scd")
    players_table, scd_table = f"{base}/players", f"{base}/players_scd"
    write_partitions(players_snapshot(seasons, 2022), players_table, ["current_season"])
    write_partitions(players_scd_history(players_backfill(seasons, end=2021), 2021), scd_table, ["current_season"])
    load_players_scd_season(spark, players_table, scd_table, 2022)
    return read_partition(spark, scd_table, "current_season", 2022, PLAYERS_SCD)


def players_scd_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each change of scoring class or activity, with old and new values, from the as-of-2021 history."""
    hist = players_scd_history(players_backfill(player_seasons(spark, root), end=2021), 2021)
    return scd2_changes(hist, SCD_KEYS, SCD_TRACKED, "start_season", "end_season", "change_season")


def players_scd_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each player's scoring class and activity valid in season 2010, from the as-of-2022 history."""
    hist = players_scd_history(players_backfill(player_seasons(spark, root)), LAST_SEASON)
    return scd2_as_of(hist, 2010, "start_season", "end_season").select(
        "player_name", "scoring_class", "is_active", "start_season", "end_season"
    )


def players_scd_to_seasons(spark: SparkSession, root: str) -> DataFrame:
    """The as-of-2022 history expanded back to one row per player and season."""
    hist = players_scd_history(players_backfill(player_seasons(spark, root)), LAST_SEASON)
    return scd2_expand(hist, SCD_KEYS, SCD_TRACKED, "season", "start_season", "end_season")


def players_scd_yearly_load(spark: SparkSession, root: str) -> DataFrame:
    """Incremental SCD loads 1997 to 2022 from the one-pass history as of 1996."""
    seasons = player_seasons(spark, root)
    base = new_warehouse(spark, "players_scd")
    players_table, scd_table = f"{base}/players", f"{base}/players_scd"
    rebuild_players(seasons, players_table)
    if not read_partition(spark, scd_table, "current_season", FIRST_SEASON, PLAYERS_SCD).take(1):
        first = read_partition(spark, players_table, "current_season", FIRST_SEASON, PLAYERS)
        write_partitions(players_scd_history(first, FIRST_SEASON), scd_table, ["current_season"])
    run_periods(
        spark, scd_table, "current_season", range(FIRST_SEASON + 1, LAST_SEASON + 1),
        lambda s: load_players_scd_season(spark, players_table, scd_table, s),
    )
    return read_partition(spark, scd_table, "current_season", LAST_SEASON, PLAYERS_SCD)


def players_history_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Runs of each player's scoring class, with the years in which they were believed to hold.

    A season row counts as reported up to two years late, by its number of games.
    """
    rows = read_table(spark, root, "player_seasons")
    level = sum((F.coalesce(F.col("pts") > cutoff, F.lit(False)).cast("int") for cutoff, _ in SCORING_CUTOFFS), F.lit(0))
    known = (F.col("season") + F.coalesce(F.col("gp") % 3, F.lit(0))).cast("int")
    reports = rows.select("player_name", F.col("season").alias("period"), level.alias("level"), known.alias("known"))
    base = new_warehouse(spark, "players_as_known")
    reports = rows_by_period(reports.groupBy("player_name", "period", "known").agg(F.max("level").alias("level")), f"{base}/reports", "known")
    first, last = reports.agg(F.min("known"), F.max("known")).first()
    years = range(first, last + 1) if first is not None else []
    table = f"{base}/runs"
    run_periods(spark, table, "as_of", years, lambda y: load_reports(spark, table, KNOWN_RUNS, reports.where(F.col("known") == y), y))
    names = F.array(F.lit("bad"), *[F.lit(name) for _, name in reversed(SCORING_CUTOFFS)])
    return believed_runs(spark, table, KNOWN_RUNS, last or 0).select(
        "player_name", F.get(names, F.col("level")).alias("scoring_class"),
        F.col("start").alias("start_season"), F.col("end").alias("end_season"), "known_from", "known_to",
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

AS_KNOWN_SQL = """
with reports as (select player_name, season, coalesce(pts, 0) as pts, season + coalesce(gp % 3, 0) as known from player_seasons),
     years as (select unnest(range((select min(known) from reports), (select max(known) + 1 from reports))) as k),
     classes as (select player_name, k, season, case when max(pts) > 20 then 'star' when max(pts) > 15 then 'good' when max(pts) > 10 then 'average' else 'bad' end as scoring_class
                 from reports join years on known <= k group by all),
     numbered as (select *, season - row_number() over (partition by player_name, k, scoring_class order by season) as n from classes),
     runs as (select player_name, scoring_class, min(season) as start_season, max(season) as end_season, k from numbered group by player_name, scoring_class, k, n),
     spans as (select *, k - row_number() over (partition by player_name, scoring_class, start_season, end_season order by k) as n from runs)
select player_name, scoring_class, start_season, end_season, min(k)::int as known_from,
       case when max(k) < (select max(k) from years) then max(k) end::int as known_to
from spans group by player_name, scoring_class, start_season, end_season, n
"""

FIRST_SEASON_SQL = """
select player_name, min(season) as first_season from player_seasons group by player_name
"""

SEASON_SPINE_SQL = """
select player_name, cast(s.season as integer) as season
from (select player_name, min(season) as f from player_seasons group by player_name) p,
     generate_series((select min(season) from player_seasons), 2022) as s(season)
where s.season >= p.f
"""

# Where repeated rows of one (player, season) differ, the models keep the first by the remaining
# columns in table order, NULL first; the reference SQL states the same choice.
_KEPT_SEASON_ORDER = ", ".join(
    f"{c} asc nulls first" for c in PLAYER_SEASONS.fieldNames() if c not in ("player_name", "season")
)
_KEPT_SEASONS_SQL = f"""
(select * exclude (rn) from (
   select *, row_number() over (partition by player_name, season order by {_KEPT_SEASON_ORDER}) as rn
   from player_seasons) where rn = 1)
"""

SEASON_SCORING_CLASS_SQL = f"""
select player_name, season, pts,
       case when pts > 20 then 'star' when pts > 15 then 'good' when pts > 10 then 'average' else 'bad' end as scoring_class
from {_KEPT_SEASONS_SQL}
"""

_SNAPSHOTS_SQL = f"""
(select s.player_name, s.season as current_season,
        list({{'season': k.season, 'gp': k.gp, 'pts': k.pts, 'reb': k.reb, 'ast': k.ast}} order by k.season) as season_stats
 from ({SEASON_SPINE_SQL}) s join {_KEPT_SEASONS_SQL} k on k.player_name = s.player_name and k.season <= s.season
 group by 1, 2)
"""

LAPSED_SQL = f"""
select player_name,
       case when season_stats[-1].pts > 20 then 'star' when season_stats[-1].pts > 15 then 'good'
            when season_stats[-1].pts > 10 then 'average' else 'bad' end as current_scoring_class,
       current_season - season_stats[-1].season as years_since_last_session, season_stats, current_season
from {_SNAPSHOTS_SQL} where current_season - season_stats[-1].season > 4
"""

STAR_IMPROVEMENT_SQL = f"""
select player_name, current_season, season_stats[1].pts as old_stat_pts, season_stats[1].season as old_stat_season,
       season_stats[-1].pts as latest_stat_pts, season_stats[-1].season as latest_stat_season,
       cast(season_stats[-1].pts as double)
         / case when season_stats[1].pts = 0 then 1 else cast(season_stats[1].pts as double) end as pts_performance
from {_SNAPSHOTS_SQL} where season_stats[-1].pts > 20
"""

HISTORY_EXPLODE_SQL = f"""
select player_name, {{'season': season, 'gp': gp, 'pts': pts, 'reb': reb, 'ast': ast}} as season_stats
from {_KEPT_SEASONS_SQL} where season <= 2001
"""

HISTORY_FLATTEN_SQL = f"""
select player_name, season, gp, pts, reb, ast from {_KEPT_SEASONS_SQL} where season <= 2001
"""

"""Actor models: yearly cumulative snapshots of film credits and their type 2 history.

``actors`` holds one row per actor and year from the first credit year on,
with every credit so far (year, then film id order) as an array of structs.
Its quality class comes from the mean rating of that year's credits: above 8
'star', above 7 'good', above 6 'average', otherwise 'bad'. An idle year, or
one without ratings, is 'bad'.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablecraft.functions.columns import tier
from tablecraft.operators.cumulative import (
    CumulativeSpec,
    cumulative_backfill,
    cumulative_snapshot,
    cumulative_step,
    lapsed,
    unnest_history,
)
from tablecraft.operators.scd import scd2_backfill, scd2_step
from tablecraft.sources.sinks import (
    new_warehouse,
    read_partition,
    read_stored,
    rows_by_period,
    run_periods,
    write_partitions,
    write_period,
)
from tablecraft.sources.schemas import array_of_struct, table_schema
from tablecraft.sources.tables import read_table

FIRST_YEAR = 1970
LAST_YEAR = 2021

# Mean-rating cut-offs of the quality class, strict, highest first.
QUALITY_CUTOFFS = ((8.0, "star"), (7.0, "good"), (6.0, "average"))

ACTOR_SPEC = CumulativeSpec(
    keys=("actor",),
    period="year",
    items=("film", "votes", "rating", "filmid"),
    item_order=("filmid",),
    item_filter="film IS NOT NULL",
    history="films",
    measure="rating",
    cutoffs=QUALITY_CUTOFFS,
    default_tier="bad",
    tier_name="quality_class",
    grouped=True,
    idle_tier="reset",
    active="is_active",
    current="current_year",
)

# Quality class and activity alone, for the type 2 history.
QUALITY_SPEC = replace(ACTOR_SPEC, items=())

ACTORS = table_schema(
    "actor string, current_year int, films nested, quality_class string, is_active boolean",
    films=array_of_struct("film string, votes int, rating float, filmid string"),
)

ACTORS_SCD = table_schema(
    "actor string, quality_class string, is_active boolean, start_date int, end_date int, "
    "current_year int"
)

SCD_KEYS = ["actor"]
SCD_TRACKED = ["quality_class", "is_active"]
SCD_BOUNDS = {"start": "start_date", "end": "end_date", "current": "current_year"}


def _typed(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def actor_films(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "actor_films")


def actors_backfill(credits: DataFrame, end: int = LAST_YEAR, by_period: bool = False) -> DataFrame:
    return _typed(cumulative_backfill(credits, ACTOR_SPEC, end, by_period), ACTORS)


def rebuild_actors(credits: DataFrame, table: str, end: int = LAST_YEAR) -> None:
    """Drop and rewrite the actors table from the credits, one partition per year."""
    write_partitions(actors_backfill(credits, end, by_period=True), table, ["current_year"], rebuild=True)


def actors_snapshot(credits: DataFrame, year: int) -> DataFrame:
    return _typed(cumulative_snapshot(credits, ACTOR_SPEC, year), ACTORS)


def load_actors_year(spark: SparkSession, credits: DataFrame, table: str, year: int) -> None:
    """Yearly load: snapshot ``year`` from the stored previous snapshot and that year's credits."""
    prev = read_partition(spark, table, "current_year", year - 1, ACTORS)
    step = cumulative_step(prev, credits.where(F.col("year") == F.lit(year)), ACTOR_SPEC, year)
    write_period(step, table, "current_year", year)


def actors_scd_history(snapshots: DataFrame, as_of: int) -> DataFrame:
    hist = scd2_backfill(snapshots, SCD_KEYS, "current_year", SCD_TRACKED, as_of, **SCD_BOUNDS)
    return _typed(hist, ACTORS_SCD)


def load_actors_scd_year(spark: SparkSession, actors_table: str, scd_table: str, year: int) -> None:
    prev = read_partition(spark, scd_table, "current_year", year - 1, ACTORS_SCD)
    snap = read_partition(spark, actors_table, "current_year", year, ACTORS)
    step = scd2_step(prev, snap, SCD_KEYS, SCD_TRACKED, year, **SCD_BOUNDS)
    write_period(_typed(step, ACTORS_SCD), scd_table, "current_year", year)


# ---------------------------------------------------------------- queries


def actor_year_quality_class(spark: SparkSession, root: str) -> DataFrame:
    """Quality class of each actor's year from the mean rating of its distinct credits."""
    credits = actor_films(spark, root).distinct()
    return (
        credits.groupBy("actor", "year")
        .agg(
            F.avg(F.col("rating").cast("double")).alias("avg_rating"),
            F.count(F.lit(1)).alias("films_in_year"),
        )
        .withColumn("quality_class", tier("avg_rating", QUALITY_CUTOFFS, "bad"))
    )


def actors_snapshot_step(spark: SparkSession, root: str) -> DataFrame:
    """The 1970 snapshot loaded from an empty 1969 snapshot; stored as the 1970 partition."""
    table = new_warehouse(spark, "actors") + "/actors"
    load_actors_year(spark, actor_films(spark, root), table, FIRST_YEAR)
    return read_partition(spark, table, "current_year", FIRST_YEAR, ACTORS)


def actors_snapshot_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the actors table, 1970 to 2021, in one pass."""
    table = new_warehouse(spark, "actors") + "/actors"
    rebuild_actors(actor_films(spark, root), table)
    return read_stored(spark, table, ACTORS)


def actors_yearly_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the actors table year by year, 1970 to 2021, each from the stored year before."""
    base = new_warehouse(spark, "actors")
    credits, table = rows_by_period(actor_films(spark, root), f"{base}/credits", "year"), f"{base}/actors"
    run_periods(
        spark, table, "current_year", range(FIRST_YEAR, LAST_YEAR + 1),
        lambda y: load_actors_year(spark, credits, table, y),
    )
    return read_stored(spark, table, ACTORS)


def actors_lapsed(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows of actors without a credit for more than four years."""
    idle = "years_since_last_film"
    snaps = cumulative_backfill(actor_films(spark, root), replace(ACTOR_SPEC, idle_count=idle), LAST_YEAR)
    films = F.col("films").cast(ACTORS["films"].dataType).alias("films")
    return lapsed(snaps, idle, 4).select("actor", "quality_class", idle, films, "current_year")


def actors_films_flatten(spark: SparkSession, root: str) -> DataFrame:
    """The 2021 snapshot's accumulated credits with the struct fields as columns."""
    snap = actors_snapshot(actor_films(spark, root), LAST_YEAR)
    return unnest_history(snap, ["actor"], "films", flatten=True)


def actors_scd_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 history of quality class and activity as of 2020, stored as the 2020 partition."""
    snaps = cumulative_backfill(actor_films(spark, root), QUALITY_SPEC, 2020)
    table = new_warehouse(spark, "actors_history_scd") + "/actors_history_scd"
    write_partitions(actors_scd_history(snaps, 2020), table, ["current_year"])
    return read_partition(spark, table, "current_year", 2020, ACTORS_SCD)


def actors_scd_step(spark: SparkSession, root: str) -> DataFrame:
    """Extend the as-of-2020 history with the 2021 snapshot; store and return the as-of-2021 table."""
    credits = actor_films(spark, root)
    base = new_warehouse(spark, "actors_history_scd")
    actors_table, scd_table = f"{base}/actors", f"{base}/actors_history_scd"
    write_partitions(actors_snapshot(credits, LAST_YEAR), actors_table, ["current_year"])
    write_partitions(actors_scd_history(cumulative_backfill(credits, QUALITY_SPEC, 2020), 2020), scd_table, ["current_year"])
    load_actors_scd_year(spark, actors_table, scd_table, LAST_YEAR)
    return read_partition(spark, scd_table, "current_year", LAST_YEAR, ACTORS_SCD)


def actors_scd_yearly_load(spark: SparkSession, root: str) -> DataFrame:
    """Incremental SCD loads 1971 to 2021 from the one-pass history as of 1970."""
    credits = actor_films(spark, root)
    base = new_warehouse(spark, "actors_history_scd")
    actors_table, scd_table = f"{base}/actors", f"{base}/actors_history_scd"
    rebuild_actors(credits, actors_table)
    if not read_partition(spark, scd_table, "current_year", FIRST_YEAR, ACTORS_SCD).take(1):
        first = read_partition(spark, actors_table, "current_year", FIRST_YEAR, ACTORS)
        write_partitions(actors_scd_history(first, FIRST_YEAR), scd_table, ["current_year"])
    run_periods(
        spark, scd_table, "current_year", range(FIRST_YEAR + 1, LAST_YEAR + 1),
        lambda y: load_actors_scd_year(spark, actors_table, scd_table, y),
    )
    return read_partition(spark, scd_table, "current_year", LAST_YEAR, ACTORS_SCD)


# ---------------------------------------------------------------- reference SQL (DuckDB)

YEAR_QUALITY_CLASS_SQL = """
select actor, year, avg(cast(rating as double)) as avg_rating, count(*) as films_in_year,
       case when avg(cast(rating as double)) > 8 then 'star' when avg(cast(rating as double)) > 7 then 'good'
            when avg(cast(rating as double)) > 6 then 'average' else 'bad' end as quality_class
from (select distinct * from actor_films) group by actor, year
"""

# Idle years follow a year with credits, up to the next one; films keep year, then film id order, then that of the other columns.
LAPSED_SQL = """
with credits as (select distinct * from actor_films),
     years as (select actor, year, lead(year) over (partition by actor order by year) as next_year
               from (select distinct actor, year from credits))
select y.actor, 'bad' as quality_class, cast(later.year - y.year as integer) as years_since_last_film,
       coalesce((select list({'film': film, 'votes': votes, 'rating': rating, 'filmid': filmid}
                               order by c.year, filmid nulls first, film nulls first, votes nulls first, rating nulls first)
                 from credits c where c.actor = y.actor and c.year <= y.year and film is not null), []) as films,
       cast(later.year as integer) as current_year
from years y join generate_series(1900, 2021) as later(year) on later.year > y.year + 4 and later.year < coalesce(y.next_year, 2022)
"""

FILMS_FLATTEN_SQL = """
select distinct actor, film, votes, rating, filmid from actor_films where film is not null and year <= 2021
"""

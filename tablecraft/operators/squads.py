"""Players who belong together: overlapping spells and frequent groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.sources.sinks import stage


def spells(dates: DataFrame, keys: Sequence[str], date: str, longest_gap: int = 365) -> DataFrame:
    """Runs of dates with at most ``longest_gap`` days from each to the next: the keys, start and end."""
    in_order = Window.partitionBy(*keys).orderBy(date)
    starts = F.coalesce(F.datediff(date, F.lag(date).over(in_order)) > longest_gap, F.lit(True))
    dates = dates.select(*keys, date).distinct().withColumn("_starts", F.when(starts, F.col(date)))
    start = F.max("_starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return dates.withColumn("start", start).groupBy(*keys, "start").agg(F.max(date).alias("end"))


def overlapping_spells(spells: DataFrame, place: str, who: str, bucket_days: int = 365) -> DataFrame:
    """Pairs of spells of different members at one place that share a day: place, a, b, start and end.

    Spells meet in the stretches of time that they touch. A pair that meets in
    several counts in the one that holds the later start, so it comes out once.
    """
    stretch = lambda day: F.floor(F.unix_date(day) / bucket_days)
    rows = spells.select(place, who, "start", "end", F.explode(F.sequence(stretch("start"), stretch("end"))).alias("_stretch"))
    a, b = (rows.select(place, "_stretch", *[F.col(c).alias(f"{side}_{c}") for c in (who, "start", "end")]) for side in "ab")
    start, end = F.greatest("a_start", "b_start"), F.least("a_end", "b_end")
    pairs = a.join(b, [place, "_stretch"]).where((F.col(f"a_{who}") < F.col(f"b_{who}")) & (start <= end) & (stretch(start) == F.col("_stretch")))
    return pairs.select(place, F.col(f"a_{who}").alias("a"), F.col(f"b_{who}").alias("b"), start.alias("start"), end.alias("end"))


def frequent_groups(appearances: DataFrame, by: Sequence[str], event: str, who: str, least: int, most: int) -> DataFrame:
    """Groups of ``least`` to ``most`` members who appear together in over half of the events, and in two at least.

    ``appearances`` has the columns ``by``, an event and a member. Groups grow
    by one member at a time, and only from groups that are frequent themselves,
    as no larger one can be more frequent. Each group carries its events, so
    the appearances are read once. Returns ``by``, members in ascending order,
    together and events.
    """
    appearances = appearances.select(*by, event, who).distinct()
    events = appearances.groupBy(*by).agg(F.count_distinct(event).alias("events"))
    often = (2 * F.size("_shared") > F.col("events")) & (F.size("_shared") >= 2)
    single = stage(appearances.groupBy(*by, who).agg(F.collect_list(event).alias("_shared")).join(events, by).where(often))
    found = groups = single.withColumn("members", F.array(who)).select(*by, "members", "_shared", "events")
    more = single.select(*by, F.col(who).alias("_next"), F.col("_shared").alias("_events"))
    for _ in range(most - 1):
        groups = stage(groups.join(more, by).where(F.col("_next") > F.element_at("members", -1)).select(
            *by, F.array_append("members", F.col("_next")).alias("members"), F.array_intersect("_shared", "_events").alias("_shared"), "events"
        ).where(often))
        found = found.union(groups)
    return found.where(F.size("members") >= least).select(*by, "members", F.size("_shared").cast("long").alias("together"), "events")

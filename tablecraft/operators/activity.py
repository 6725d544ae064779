"""Activity date lists, bitmasks and the activity metrics read from them.

A date list holds, per key, the distinct days the key was active, newest or
oldest first. The daily step extends yesterday's list with today's activity;
its backfill twin builds the same state in one aggregation. Both read only
(key, day) pairs, which are combined map-side before any shuffle, so a key
with a huge share of the events costs at most one partial row per task and day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.columns import activity_mask, mask_bits, shift_left, shift_right


def _day(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def datelist_step(
    prev: DataFrame,
    active: DataFrame,
    keys: Sequence[str],
    day,
    list_col: str,
    date_col: str = "date",
    newest_first: bool = True,
) -> DataFrame:
    """State of ``day`` from the state of the day before and the keys active on ``day``.

    ``active`` holds the keys seen that day, repeats allowed. Active keys add
    the day to their list (a new key starts one); idle keys carry their list.
    Every row is stamped with ``day``. One full outer join on the key.
    """
    keys = list(keys)
    d = F.lit(_day(day))
    today = active.select(*keys).distinct().withColumn("_today", F.lit(True))
    joined = prev.select(*keys, list_col).join(today, on=keys, how="full")
    extend = F.array_prepend(F.col(list_col), d) if newest_first else F.array_append(F.col(list_col), d)
    listed = (
        F.when(F.col("_today").isNull(), F.col(list_col))
        .when(F.col(list_col).isNull(), F.array(d))
        .otherwise(extend)
    )
    return joined.select(*keys, listed.alias(list_col), d.alias(date_col))


def datelist_backfill(
    activity: DataFrame,
    keys: Sequence[str],
    day_col: str,
    start,
    as_of,
    list_col: str,
    date_col: str = "date",
    newest_first: bool = True,
) -> DataFrame:
    """The state a run of daily steps from ``start`` to ``as_of`` would hold, in one aggregation."""
    rows = activity.where((F.col(day_col) >= F.lit(_day(start))) & (F.col(day_col) <= F.lit(_day(as_of))))
    days = F.array_sort(F.collect_set(day_col))
    if newest_first:
        days = F.reverse(days)
    return rows.groupBy(*keys).agg(days.alias(list_col)).withColumn(date_col, F.lit(_day(as_of)))


def activity_bits(
    lists: DataFrame,
    keys: Sequence[str],
    list_col: str,
    as_of,
    days: int = 31,
    top_bit: int = 31,
    mask_col: str = "datelist_int",
    by: Sequence[str] | None = None,
) -> DataFrame:
    """A bitmask per key of the last ``days`` days of its list, ``as_of`` in bit ``top_bit``.

    With ``by`` coarser than the list's keys, the masks of one ``by`` value are
    combined with a bitwise OR, so two lists active on one day set one bit.
    """
    masked = lists.select(*keys, activity_mask(list_col, _day(as_of), days, top_bit).alias(mask_col))
    if by is not None:
        masked = masked.groupBy(*by).agg(F.bit_or(mask_col).alias(mask_col))
    return masked


def with_mask_bits(df: DataFrame, mask_col: str = "datelist_int", name: str = "datelist_bits", width: int = 32) -> DataFrame:
    return df.withColumn(name, mask_bits(mask_col, width))


def bits_in(mask: Column, low: int, high: int) -> Column:
    """Number of set bits of ``mask`` from bit ``low`` to bit ``high``, inclusive."""
    window = ((1 << (high - low + 1)) - 1) << low
    return F.bit_count(mask.bitwiseAND(F.lit(window).cast("long"))).cast("int")


def streaks(dates: Column, as_of) -> tuple[Column, Column]:
    """Current and longest run of consecutive days in a list of distinct dates.

    The current run is the one ending on ``as_of`` (0 when that day is not in
    the list). Folded over the ascending list without leaving the JVM.
    """
    asc = F.array_sort(dates)
    init = F.struct(F.lit(None).cast("date").alias("prev"), F.lit(0).alias("run"), F.lit(0).alias("best"))

    def step(acc, d):
        run = F.when(F.date_add(acc["prev"], 1) == d, acc["run"] + 1).otherwise(F.lit(1))
        return F.struct(d.alias("prev"), run.alias("run"), F.greatest(acc["best"], run).alias("best"))

    folded = F.aggregate(asc, init, step)
    current = F.when(folded["prev"] == F.lit(_day(as_of)), folded["run"]).otherwise(F.lit(0))
    return current.cast("int"), folded["best"].cast("int")


def day_masks(activity: DataFrame, key: str, day_col: str, start, end) -> DataFrame:
    """Per key, a long with bit i set when the key was active on ``start + i`` days.

    The range must span at most 63 days. ``bit_or`` is a fixed-width
    aggregate, so it is hash-aggregated and combined map-side.
    """
    s, e = _day(start), _day(end)
    if (e - s).days >= 63:
        raise ValueError("day_masks covers at most 63 days")
    offset = F.datediff(F.col(day_col), F.lit(s))
    rows = activity.where((F.col(day_col) >= F.lit(s)) & (F.col(day_col) <= F.lit(e)))
    return rows.groupBy(key).agg(
        F.bit_or(shift_left(F.lit(1).cast("long"), offset)).alias("_mask"),
        F.min(offset).alias("_first"),
    )


def _bit(mask: Column, i: Column) -> Column:
    return shift_right(mask, i).bitwiseAND(F.lit(1).cast("long"))


def active_counts(activity: DataFrame, key: str, day_col: str, start, end, window: int = 7) -> DataFrame:
    """Daily, trailing ``window``-day and to-date counts of distinct active keys, every day.

    Each key's activity becomes one bitmask; every key then contributes one
    row per day, summed per day map-side, so the only large shuffle is the
    per-key one.
    """
    s, e = _day(start), _day(end)
    n = (e - s).days + 1
    masks = day_masks(activity, key, day_col, s, e)
    i = F.col("_i")
    upto = shift_left(F.lit(1).cast("long"), i + 1) - 1
    lower = shift_left(F.lit(1).cast("long"), F.greatest(i - (window - 1), F.lit(0))) - 1
    per_day = masks.select("_mask", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_i")).select(
        "_i",
        _bit(F.col("_mask"), i).alias("_d"),
        (F.col("_mask").bitwiseAND(upto - lower) != 0).cast("long").alias("_w"),
        (F.col("_mask").bitwiseAND(upto) != 0).cast("long").alias("_m"),
    )
    counts = per_day.groupBy("_i").agg(F.sum("_d").alias("_dau"), F.sum("_w").alias("_wau"), F.sum("_m").alias("_mtd"))
    days = activity.sparkSession.range(n).select(F.col("id").cast("int").alias("_i"))
    return (
        days.join(F.broadcast(counts), on="_i", how="left")
        .select(
            F.date_add(F.lit(s), F.col("_i")).alias("activity_date"),
            F.coalesce(F.col("_dau"), F.lit(0)).cast("long").alias("dau"),
            F.coalesce(F.col("_wau"), F.lit(0)).cast("long").alias("wau"),
            F.coalesce(F.col("_mtd"), F.lit(0)).cast("long").alias("mtd"),
        )
    )


def growth_counts(activity: DataFrame, key: str, day_col: str, start, end) -> DataFrame:
    """Per day, the keys seen so far as new, retained, resurrected, churned or stale; each counts once.

    Built from one bitmask per key, as :func:`active_counts`.
    """
    s, e = _day(start), _day(end)
    last, i = (e - s).days, F.col("_i")
    masks = day_masks(activity, key, day_col, s, e)
    rows = masks.select("_first", "_mask", F.explode(F.sequence("_first", F.lit(last))).alias("_i")).select(
        "_i",
        (i == F.col("_first")).alias("_new"),
        (_bit(F.col("_mask"), i) == 1).alias("_today"),
        (_bit(shift_left(F.col("_mask"), F.lit(1)), i) == 1).alias("_before"),
    )
    new, today, before = F.col("_new"), F.col("_today"), F.col("_before")
    groups = {
        "new_users": new,
        "retained_users": today & before,
        "resurrected_users": today & ~before & ~new,
        "churned_users": ~today & before,
        "stale_users": ~today & ~before,
    }
    counts = rows.groupBy("_i").agg(*[F.count_if(c).alias(name) for name, c in groups.items()])
    days = activity.sparkSession.range(last + 1).select(F.col("id").cast("int").alias("_i"))
    return days.join(F.broadcast(counts), "_i", "left").select(  # one row per day
        F.date_add(F.lit(s), i).alias("activity_date"), *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in groups]
    )


def trailing_active(lists: DataFrame, by: Sequence[str], list_col: str, as_of, window: int, name: str) -> DataFrame:
    """Per day up to ``as_of`` and ``by`` value, the date lists with a day in the trailing ``window`` days."""
    end = F.lit(_day(as_of))
    reach = F.transform(list_col, lambda d: F.sequence(d, F.least(F.date_add(d, window - 1), end)))
    days = lists.select(*by, F.explode(F.array_distinct(F.flatten(reach))).alias("activity_date"))
    return days.groupBy("activity_date", *by).agg(F.count(F.lit(1)).alias(name))


def retention_cohorts(activity: DataFrame, key: str, day_col: str, start, end, max_day: int = 7) -> DataFrame:
    """Day-N retention of keys grouped by their first active day, N from 0 to ``max_day``."""
    s, e = _day(start), _day(end)
    n = (e - s).days + 1
    masks = day_masks(activity, key, day_col, s, e)
    rows = masks.select(
        "_first", "_mask", F.explode(F.sequence(F.lit(0), F.lit(max_day))).alias("day_n")
    ).where(F.col("_first") + F.col("day_n") <= F.lit(n - 1))
    return rows.groupBy("_first", "day_n").agg(
        F.count(F.lit(1)).alias("cohort_users"),
        F.sum(_bit(F.col("_mask"), F.col("_first") + F.col("day_n"))).cast("long").alias("retained_users"),
    ).select(
        F.date_add(F.lit(s), F.col("_first")).alias("cohort_date"),
        F.col("day_n").cast("int"),
        "cohort_users",
        "retained_users",
    )

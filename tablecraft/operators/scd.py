"""Slowly changing dimensions, type 2.

A history row holds one run of unchanged tracked values with inclusive
``start`` and ``end`` periods, stamped with the period the history is as of.
Tracked values compare NULL-safely, and a gap between periods starts a new
run, so runs never overlap and A-B-A gives three rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _same(left: Sequence[Column], right: Sequence[Column]) -> Column:
    out = F.lit(True)
    for a, b in zip(left, right):
        out = out & a.eqNullSafe(b)
    return out


def change_streaks(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    tracked: Sequence[str],
    changed: str = "changed",
    streak: str = "streak_identifier",
) -> DataFrame:
    """Number the runs of unchanged tracked values per key, in period order.

    ``changed`` is True where a run starts after the key's first period: a
    tracked value differs from the previous row (NULL equals NULL) or the
    previous period is not the one just before. ``streak`` is the running count
    of changes, 0 on the first period. One window, one shuffle by key.
    """
    w = Window.partitionBy(*keys).orderBy(period)
    prev_period = F.lag(period).over(w)
    differs = ~_same([F.col(c) for c in tracked], [F.lag(c).over(w) for c in tracked])
    flag = F.when(prev_period.isNull(), F.lit(False)).otherwise(
        differs | (prev_period != F.col(period) - 1)
    )
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(changed, flag).withColumn(
        streak, F.sum(F.col(changed).cast("int")).over(running).cast("int")
    )


def scd2_changes(
    scd: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    start: str = "start_period",
    end: str = "end_period",
    changed_at: str = "change_period",
) -> DataFrame:
    """One row per change read from a type 2 history: every run after a key's first.

    Columns: the keys, ``changed_at`` (the new run's start), whether the run
    before ended just before it (``contiguous``; False after a gap), and for
    each tracked column ``old_<col>`` and ``new_<col>``. One window, one
    shuffle by key; each key has one row per run.
    """
    w = Window.partitionBy(*keys).orderBy(start)
    prev_end = F.lag(end).over(w)
    olds = [F.lag(c).over(w).alias(f"old_{c}") for c in tracked]
    news = [F.col(c).alias(f"new_{c}") for c in tracked]
    with_prev = scd.select(
        *keys,
        F.col(start).alias(changed_at),
        prev_end.alias("_prev_end"),
        *olds,
        *news,
    )
    return with_prev.where(F.col("_prev_end").isNotNull()).select(
        *keys,
        changed_at,
        (F.col("_prev_end") == F.col(changed_at) - 1).alias("contiguous"),
        *[f"old_{c}" for c in tracked],
        *[f"new_{c}" for c in tracked],
    )


def scd2_backfill(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    tracked: Sequence[str],
    as_of: int,
    start: str = "start_period",
    end: str = "end_period",
    current: str = "current_period",
) -> DataFrame:
    """Collapse the rows up to ``as_of`` into runs with inclusive bounds, stamped ``as_of``.

    The grouping on (key, run) reuses the window's partitioning by key, so the
    whole build is one shuffle.
    """
    streaks = change_streaks(df.where(F.col(period) <= F.lit(as_of)), keys, period, tracked, "_changed", "_streak")
    return (
        streaks.groupBy(*keys, "_streak")
        .agg(
            *[F.first(c).alias(c) for c in tracked],
            F.min(period).alias(start),
            F.max(period).alias(end),
        )
        .select(*keys, *tracked, start, end, F.lit(as_of).alias(current))
    )


def scd2_step(
    scd: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    period: int,
    start: str = "start_period",
    end: str = "end_period",
    current: str = "current_period",
) -> DataFrame:
    """Extend a history as of ``period - 1`` with the snapshot of ``period``.

    Closed rows pass through. Open rows (ending at ``period - 1``) meet the
    snapshot in one full outer join: unchanged values extend the row to
    ``period``; changed values keep the old row and open a new one; new keys
    open a row; open rows whose key is missing stay as they are. The full
    table is returned, stamped with ``period``.
    """
    keys = list(keys)
    is_open = F.col(end) == F.lit(period - 1)
    closed = scd.where(~is_open | F.col(end).isNull())
    opened = scd.where(is_open).select(*keys, *tracked, start, end, F.lit(True).alias("_old")).alias("o")
    snap = snapshot.select(*keys, *tracked, F.lit(True).alias("_new")).alias("s")

    def row(values: str, first: Column, last: Column) -> Column:
        return F.struct(*[F.col(f"{values}.{c}").alias(c) for c in tracked], first.alias(start), last.alias(end))

    has_old = F.col("o._old").isNotNull()
    has_new = F.col("s._new").isNotNull()
    same = _same([F.col(f"o.{c}") for c in tracked], [F.col(f"s.{c}") for c in tracked])
    p = F.lit(period)
    old = row("o", F.col(f"o.{start}"), F.col(f"o.{end}"))
    rows = (
        F.when(has_old & has_new & same, F.array(row("o", F.col(f"o.{start}"), p)))
        .when(has_old & has_new, F.array(old, row("s", p, p)))
        .when(has_old, F.array(old))
        .otherwise(F.array(row("s", p, p)))
    )
    merged = opened.join(snap, on=keys, how="full").select(*keys, F.inline(rows))
    return (
        closed.select(*keys, *tracked, start, end)
        .unionByName(merged)
        .withColumn(current, F.lit(period))
    )


def scd2_expand(
    scd: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    period: str,
    start: str = "start_period",
    end: str = "end_period",
) -> DataFrame:
    """One row per history row and period in its inclusive range."""
    return scd.select(*keys, F.explode(F.sequence(F.col(start), F.col(end))).alias(period), *tracked)


def scd2_as_of(scd: DataFrame, value: int, start: str = "start_period", end: str = "end_period") -> DataFrame:
    """The history rows valid at ``value``: ``start <= value <= end``."""
    return scd.where((F.col(start) <= F.lit(value)) & (F.col(end) >= F.lit(value)))

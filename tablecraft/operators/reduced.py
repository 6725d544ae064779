"""Reduced facts: one row per key and month holding daily metrics as arrays.

Dense arrays put day ``i`` of the month at position ``i`` (idle days are 0).
Sparse arrays keep a ``days`` array aligned with the metric arrays, so only
active days take space. Steps write a day's slot, so re-running a day
replaces its value rather than appending it again, and a skipped day loaded
later fills its own position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _len(arr: Column) -> Column:
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def dense_array_backfill(
    counts: DataFrame,
    keys: Sequence[str],
    day_col: str,
    value_col: str,
    length: int,
    array_col: str,
    element_type: str = "float",
) -> DataFrame:
    """Dense arrays of ``length`` positions from per-(key, day) values, in one aggregation."""
    g = counts.where(F.col(day_col).between(1, length)).groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct(day_col, value_col))).alias("_m")
    )
    arr = F.transform(
        F.sequence(F.lit(1), F.lit(length)),
        lambda i: F.coalesce(F.try_element_at(F.col("_m"), i).cast(element_type), F.lit(0).cast(element_type)),
    )
    return g.select(*keys, arr.alias(array_col))


def dense_array_step(
    prev: DataFrame,
    today: DataFrame,
    keys: Sequence[str],
    day: int,
    value_col: str,
    array_col: str,
    element_type: str = "float",
    min_length: int = 0,
) -> DataFrame:
    """Set position ``day`` of every key's array to today's value (0 when idle).

    Arrays are padded with zeros up to ``day`` (and ``min_length``); other
    positions are kept. One full outer join of the month's rows with today's values.
    """
    keys = list(keys)
    j = prev.select(*keys, array_col).join(today.select(*keys, value_col).hint("shuffle_hash"), on=keys, how="full")
    length = F.greatest(_len(F.col(array_col)), F.lit(day), F.lit(min_length))
    zero = F.lit(0).cast(element_type)
    arr = F.transform(
        F.sequence(F.lit(1), length),
        lambda i: F.when(i == F.lit(day), F.coalesce(F.col(value_col).cast(element_type), zero)).otherwise(
            F.coalesce(F.try_element_at(F.col(array_col), i).cast(element_type), zero)
        ),
    )
    return j.select(*keys, arr.alias(array_col))


def sparse_arrays_backfill(
    daily: DataFrame,
    keys: Sequence[str],
    day_col: str,
    metrics: Sequence[str],
    days_col: str = "days",
) -> DataFrame:
    """Sparse arrays from per-(key, day) metrics: ``days`` ascending, metric arrays aligned."""
    entries = F.array_sort(F.collect_list(F.struct(F.col(day_col).alias("d"), *[F.col(m).alias(m) for m in metrics])))
    g = daily.groupBy(*keys).agg(entries.alias("_e"))
    return g.select(
        *keys,
        *[F.col("_e")[m].alias(m) for m in metrics],
        F.col("_e")["d"].alias(days_col),
    )


def sparse_arrays_step(
    prev: DataFrame,
    today: DataFrame,
    keys: Sequence[str],
    day: int,
    metrics: Sequence[str],
    days_col: str = "days",
) -> DataFrame:
    """Rows of the keys active today with today's entry written into their arrays.

    An existing entry for ``day`` is replaced; the others are kept in day
    order. Keys idle today are not returned: an upsert leaves them as they are.
    """
    keys = list(keys)
    p = prev.select(*keys, days_col, *metrics).alias("p")
    t = today.select(*keys, *[F.col(m).alias(f"_t_{m}") for m in metrics])
    j = t.join(p, on=keys, how="left")
    old = F.transform(
        F.coalesce(F.col(days_col), F.array().cast("array<int>")),
        lambda d, i: F.struct(d.alias("d"), *[F.col(m)[i].alias(m) for m in metrics]),
    )
    kept = F.filter(old, lambda e: e["d"] != F.lit(day))
    new = F.struct(F.lit(day).alias("d"), *[F.col(f"_t_{m}").cast("int").alias(m) for m in metrics])
    entries = F.array_sort(F.concat(kept, F.array(new)))
    return j.select(
        *keys,
        *[entries[m].alias(m) for m in metrics],
        entries["d"].alias(days_col),
    )


def sum_arrays(df: DataFrame, keys: Sequence[str], array_col: str, out_col: str) -> DataFrame:
    """Element-wise sum of arrays across rows, per key, as doubles.

    Exploded positions are summed with map-side combining, so the shuffle
    carries one partial sum per key, position and task.
    """
    keys = list(keys)
    pos = df.select(*keys, F.posexplode(array_col).alias("_pos", "_v"))
    sums = pos.groupBy(*keys, "_pos").agg(F.sum(F.col("_v").cast("double")).alias("_s"))
    return sums.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_pos", "_s"))), lambda e: e["_s"]).alias(out_col)
    )


def array_to_daily(df: DataFrame, keys: Sequence[str], start_col: str, array_col: str, date_col: str, value_col: str) -> DataFrame:
    """One row per array position: the date is ``start_col`` plus the 0-based position."""
    return df.select(*keys, start_col, F.posexplode(array_col).alias("_pos", value_col)).select(
        *keys, F.date_add(F.col(start_col), F.col("_pos")).alias(date_col), value_col
    )

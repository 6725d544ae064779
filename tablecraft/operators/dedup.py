"""Duplicate audits and deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A task that sorts or counts so many rows needs about 200 MB.
ROWS_PER_TASK = 500_000


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """Keys that occur in more than one row, with their number of rows.

    NULL key parts group together. The count is combined map-side before the
    shuffle, so a hot key costs one partial row per task.
    """
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def together(df: DataFrame) -> DataFrame:
    """The rows shuffled so that equal ones meet in one task.

    For whole rows, most of which occur once: counting them before the shuffle
    would save little and hold all rows of a large file in one task's memory.
    """
    return df.repartition(*df.columns)


def tasks_for(df: DataFrame, rows: float, rows_per_task: int) -> int:
    """Number of tasks that leaves each about ``rows_per_task`` rows, with work for every core."""
    return max(df.sparkSession.sparkContext.defaultParallelism, 1 + int(rows / rows_per_task))


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows shuffled by key into as many tasks as their number asks for.

    For tables whose keys seldom repeat: the memory of a task then depends
    neither on the size of the files nor on the session's number of shuffle
    partitions. The rows are counted first, so ``df`` should be a stored table.
    """
    return df.repartition(tasks_for(df, df.count(), ROWS_PER_TASK), *keys)


def duplicate_rows(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Whole rows that occur more than once, with their number of copies.

    Grouping on every column treats NULL as equal to NULL and compares text exactly.
    """
    return duplicate_keys(together(df), df.columns, count_name)


def first_rows_sql(table: str, keys: Sequence[str], columns: Sequence[str]) -> str:
    """DuckDB reference SQL of :func:`deduplicate` with its default order."""
    order = ", ".join(f'"{c}" asc nulls first' for c in columns if c not in keys)
    rank = f"row_number() over (partition by {', '.join(keys)} order by {order})"
    selected = ", ".join(f'"{c}"' for c in columns)
    return f"select {selected} from {table} qualify {rank} = 1"


def deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column] | None = None,
) -> DataFrame:
    """Keep one whole row per key.

    The kept row is the first by ``order_by``; ties, and the default, are broken
    on the remaining columns so the choice is repeatable. ``row_number() = 1``
    is planned with a partial group limit before the shuffle, so each task
    sends at most one row per key however skewed the key is.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order = list(order_by or []) + [F.col(c).asc_nulls_first() for c in rest]
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )

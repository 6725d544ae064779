"""Fact-table building: join detail rows to their header, deduplicate to a grain, derive columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.operators.dedup import deduplicate


def build_fact(
    detail: DataFrame,
    header: DataFrame,
    on: Sequence[str],
    grain: Sequence[str],
    columns: Sequence[Column],
) -> DataFrame:
    """One row per ``grain`` of ``detail`` that has a header row, projected to ``columns``.

    Deduplication shuffles on the whole grain, so a header with a very large
    share of the detail rows still spreads over many tasks, and each task
    sends at most one row per grain. The join to the header is a plain
    many-to-one equi-join: Spark broadcasts the header when its measured size
    allows, and otherwise adaptive execution splits a skewed join partition
    of the detail side. Detail rows without a header are dropped by the
    inner join.
    """
    kept = deduplicate(detail, grain)
    return kept.join(header, on=list(on), how="inner").select(*columns)


def flag_counts(fact: DataFrame, keys: Sequence[str], flag: str, name: str) -> DataFrame:
    """Number of rows with ``flag`` true per key, zero included, most first."""
    return fact.groupBy(*keys).agg(F.count_if(F.col(flag)).alias(name)).orderBy(F.col(name).desc())


def orphans(detail: DataFrame, header: DataFrame, on: Sequence[str], name: str) -> DataFrame:
    """Key values of ``detail`` missing from ``header``, with their detail row counts."""
    on = list(on)
    return (
        detail.groupBy(*on)
        .agg(F.count(F.lit(1)).alias(name))
        .join(header.select(*on), on=on, how="left_anti")
    )

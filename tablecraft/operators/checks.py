"""Table checks run before a write: key and domain violations.

Parquet tables enforce neither primary keys nor enum labels, so a load
reports violations itself and may refuse to write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.operators.dedup import spread


class LoadRejected(ValueError):
    """A load would break its table's declared key or domain."""


def key_violations(df: DataFrame, keys: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """Key values with a NULL part or held by more than one row.

    One row per offending key value with its row count and ``violation``:
    ``'null'`` when a part is NULL, else ``'duplicate'``.
    """
    keys = list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .withColumn("violation", F.when(any_null, F.lit("null")).otherwise(F.lit("duplicate")))
        .where(any_null | (F.col(count_name) > 1))
    )


def domain_violations(
    df: DataFrame,
    column: str,
    allowed: Sequence[str],
    allow_null: bool = True,
    count_name: str = "row_count",
) -> DataFrame:
    """Values of ``column`` outside ``allowed`` (exact text), with their row counts."""
    bad = ~F.col(column).isin(list(allowed))
    if not allow_null:
        bad = F.coalesce(bad, F.lit(True))
    return df.where(bad).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))


def require_valid(
    df: DataFrame,
    keys: Sequence[str],
    domains: dict[str, Sequence[str]] | None = None,
) -> None:
    """Raise ``LoadRejected`` when the key repeats or is NULL, or a domain is broken.

    Each check is one aggregation that stops at the first offending row. As
    keys should not repeat, rows are shuffled before they are counted.
    """
    bad_keys = key_violations(spread(df, keys), keys).limit(1).collect()
    if bad_keys:
        raise LoadRejected(f"key {list(keys)} violated: {bad_keys[0].asDict()}")
    for column, allowed in (domains or {}).items():
        bad = domain_violations(df, column, allowed, allow_null=False).limit(1).collect()
        if bad:
            raise LoadRejected(f"{column} outside {list(allowed)}: {bad[0].asDict()}")

"""Readers for the raw source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablecraft.sources.schemas import SOURCES


def table_path(root: str, name: str) -> str:
    """Location of a source table stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a source table with its declared schema.

    Column pruning and filter pushdown reach the Parquet scan because the
    schema is given and nothing is inferred.
    """
    return spark.read.schema(SOURCES[name]).parquet(table_path(root, name))


def read_csv(spark: SparkSession, path: str, schema: StructType, multi_line: bool = False) -> DataFrame:
    """Read headerless CSV with a declared schema; empty fields become NULL.

    ``multi_line`` allows line breaks inside quoted fields. Spark then reads
    each file in one task, so it is off unless a file needs it.
    """
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("escape", '"')
        .option("multiLine", multi_line)
        .csv(path)
    )


def preview(
    df: DataFrame,
    columns: list[str] | None = None,
    n: int | None = 100,
    order_by: list[str] | None = None,
) -> DataFrame:
    """Read a table back for inspection, optionally projected, ordered and limited."""
    out = df.select(*columns) if columns else df
    if order_by:
        out = out.orderBy(*order_by)
    return out.limit(n) if n is not None else out

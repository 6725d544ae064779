"""Histories on two time axes: what held when, and from when to when it was believed.

A run of periods with the same level is stored once, with the time it became
known. Later reports never change a stored row: they close it and add others.
Reports can only raise a level, so a period's level is the highest reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tablecraft.operators.scd import change_streaks
from tablecraft.sources.sinks import read_partition, read_stored, write_period


def runs_of_levels(levels: DataFrame, key: str) -> DataFrame:
    """Longest runs of consecutive periods with one level: key, level, start and end."""
    runs = change_streaks(levels, [key], "period", ["level"])
    return runs.groupBy(key, "level", "streak_identifier").agg(F.min("period").alias("start"), F.max("period").alias("end")).drop("streak_identifier")


def _stored_as(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("known_to", IntegerType()), StructField("as_of", IntegerType())])


def load_reports(spark: SparkSession, table: str, schema: StructType, reports: DataFrame, year: int) -> None:
    """Take in one year's reports (key, period, level), building on the runs stored the year before.

    Each year's partition of ``table`` holds the runs that still hold and those that ended with it.
    ``schema`` has the key first, then level, start, end and known_from.
    """
    key, *run = schema.fieldNames()[:4]
    believed = read_partition(spark, table, "as_of", year - 1, _stored_as(schema)).where("known_to is null").drop("as_of")
    touched = reports.select(key).distinct().hint("merge")  # not broadcast every year
    before = believed.join(touched, key, "left_semi")
    levels = before.select(key, F.explode(F.sequence("start", "end")).alias("period"), "level").unionByName(reports.select(key, "period", "level"))
    after = runs_of_levels(levels.groupBy(key, "period").agg(F.max("level").alias("level")), key)
    both = before.select(key, *run, "known_from", F.lit(False).alias("_holds")).unionByName(
        after.select(key, *run, F.lit(None).cast("int").alias("known_from"), F.lit(True).alias("_holds"))
    )
    changed = both.groupBy(key, *run).agg(
        F.coalesce(F.max("known_from"), F.lit(year)).alias("known_from"), F.when(~F.bool_or("_holds"), F.lit(year - 1)).alias("known_to")
    )
    now = believed.join(touched, key, "left_anti").unionByName(changed)
    write_period(now.withColumn("as_of", F.lit(year)), table, "as_of", year)


def believed_runs(spark: SparkSession, table: str, schema: StructType, last: int, year: int | None = None) -> DataFrame:
    """All runs with known_from and known_to after the load of ``last``, or only those believed in ``year``."""
    stored = read_stored(spark, table, _stored_as(schema))
    runs = stored.where((F.col("as_of") <= last) & (F.col("known_to").isNotNull() | (F.col("as_of") == last))).drop("as_of")
    return runs if year is None else runs.where((F.col("known_from") <= year) & (F.coalesce("known_to", F.lit(year)) >= year))

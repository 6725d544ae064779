"""Exact distinct visitors over any span of days and any hosts, from stored bitmaps.

Users are numbered as they first appear. Each day's visitors of a host are the
set bits of 64-bit words; words without a visitor aren't stored. The visitors of
several days or hosts are the bits set in any of them, so a user who comes
twice counts once, and no hit is read again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.columns import shift_left, shift_right


def number_users(users: DataFrame, numbered: DataFrame | None = None) -> DataFrame:
    """Number the users that ``numbered`` (user_id, number) doesn't hold yet, with numbers that are still free.

    The numbers depend on how Spark deals out the rows: store the result before it is used.
    """
    new, first = users.select("user_id").where("user_id is not null").distinct(), 0
    if numbered is not None:
        new = new.join(numbered, "user_id", "left_anti")
        last = numbered.agg(F.max("number")).first()[0]
        first = 0 if last is None else ((last >> 33) + 1) << 33  # each task's numbers start at a multiple of 2^33
    return new.withColumn("number", F.monotonically_increasing_id() + F.lit(first))


def daily_visitors(hits: DataFrame, numbered: DataFrame) -> DataFrame:
    """Bitmap words of the visitors per host and day: host, word, bits, day. ``hits`` has user_id, host and day."""
    visits = hits.where("user_id is not null").select("user_id", "host", "day").distinct().join(numbered, "user_id")
    bit = shift_left(F.lit(1).cast("long"), F.col("number").bitwiseAND(F.lit(63)).cast("int"))
    return visits.groupBy("host", shift_right(F.col("number"), F.lit(6)).alias("word"), "day").agg(F.bit_or(bit).alias("bits"))


def visitors_in_spans(days: DataFrame, by: Sequence[str], spans: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Distinct visitors per group of hosts in each span of days, both ends included: the columns ``by``, span and visitors.

    ``days`` is what ``daily_visitors`` has stored; ``by`` is empty for all its hosts together. Spans
    are numbered from 0, and those without a visitor are left out.
    """
    first, last = min(s for s, _ in spans), max(e for _, e in spans)
    words = days.where(F.col("day").between(first, last)).groupBy(*by, "word", "day").agg(F.bit_or("bits").alias("bits"))
    per_word = words.groupBy(*by, "word").agg(F.collect_list(F.struct("day", "bits")).alias("days"))  # one element per day
    wanted = F.array(*[F.struct(F.lit(s).alias("start"), F.lit(e).alias("end")) for s, e in spans])

    def seen(span):
        inside = F.filter("days", lambda d: d["day"].between(span["start"], span["end"]))
        return F.bit_count(F.aggregate(inside, F.lit(0).cast("long"), lambda bits, d: bits.bitwiseOR(d["bits"])))

    counts = per_word.select(*by, F.posexplode(F.transform(wanted, seen)).alias("span", "visitors")).where("visitors > 0")
    return counts.groupBy(*by, "span").agg(F.sum("visitors").cast("long").alias("visitors"))

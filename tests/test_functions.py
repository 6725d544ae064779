"""Column expressions on small hand-made inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tablecraft.functions.columns import (
    activity_mask,
    clock_minutes,
    mask_bits,
    parse_event_time,
    tier,
    token_flag,
    valid_event_time,
)

CUTOFFS = ((20.0, "star"), (15.0, "good"), (10.0, "average"))


def test_tier_is_strict_and_null_is_default(spark):
    df = spark.createDataFrame([(20.1,), (20.0,), (15.0,), (10.0,), (None,)], "pts double")
    got = [r[0] for r in df.select(tier("pts", CUTOFFS, "bad")).collect()]
    assert got == ["star", "good", "average", "bad", "bad"]


def test_clock_minutes(spark):
    texts = ["34:30", "12", None, "27.000000:51", "abc", "34:", "1:2:3", "0:00"]
    df = spark.createDataFrame([(t,) for t in texts], "min string")
    got = [r[0] for r in df.select(clock_minutes("min")).collect()]
    assert got[0] == 34.5 and got[1] == 12.0 and got[2] is None
    assert abs(got[3] - 27.85) < 1e-5
    assert got[4] is None and got[5] is None and got[6] is None and got[7] == 0.0


def test_token_flag_is_case_sensitive(spark):
    df = spark.createDataFrame([("DNP - rest",), ("dnp",), (None,), ("x DNP",)], "c string")
    assert [r[0] for r in df.select(token_flag("c", "DNP")).collect()] == [True, False, False, True]


def test_event_time_validity(spark):
    cases = {
        "2023-01-01 00:00:38.242000": True,
        "2023-01-01 10:00:00": True,
        "2023-01-01 10:00:00.1": True,
        "2023-02-30 00:00:00": False,
        "2023-01-01 24:00:00": False,
        "2023-01-01 10:00:00.1234567": False,
        " 2023-01-01 10:00:00": False,
        "2023-01-01T10:00:00": False,
        "15/01/2023 08:12": False,
        "": False,
        "null": False,
        None: False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.ok for r in df.select("t", valid_event_time("t").alias("ok")).collect()}
    assert got == cases
    ts = df.where(F.col("t") == "2023-01-01 00:00:38.242000").select(parse_event_time("t")).first()[0]
    assert ts == dt.datetime(2023, 1, 1, 0, 0, 38, 242000)


def test_activity_mask_puts_as_of_in_top_bit(spark):
    days = [dt.date(2023, 1, 31), dt.date(2023, 1, 30), dt.date(2023, 1, 1), dt.date(2022, 12, 31)]
    df = spark.createDataFrame([(days,)], "d array<date>")
    row = df.select(activity_mask("d", "2023-01-31").alias("m")).select("m", mask_bits("m").alias("b")).first()
    assert row.m == 2**31 + 2**30 + 2**1
    assert row.b == "11" + "0" * 28 + "10"

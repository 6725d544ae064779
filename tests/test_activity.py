"""Date lists, masks, metric arrays and the activity counts read from them."""

from __future__ import annotations

import datetime as dt

from tablecraft.operators.activity import (
    active_counts,
    activity_bits,
    datelist_backfill,
    datelist_step,
    retention_cohorts,
    streaks,
)
from tablecraft.operators.reduced import (
    array_to_daily,
    dense_array_step,
    sparse_arrays_step,
    sum_arrays,
)

D = dt.date


def test_datelist_step_newest_first(spark):
    prev = spark.createDataFrame([], "k string, l array<date>, date date")
    state = None
    for day, active in [(1, ["a"]), (2, []), (3, ["a", "a", "b"]), (4, [])]:
        acts = spark.createDataFrame([(k,) for k in active], "k string")
        state = datelist_step(prev if state is None else state, acts, ["k"], D(2023, 1, day), "l").checkpoint(eager=True)
    got = {r.k: r.l for r in state.collect()}
    assert got == {"a": [D(2023, 1, 3), D(2023, 1, 1)], "b": [D(2023, 1, 3)]}
    assert {r.date for r in state.collect()} == {D(2023, 1, 4)}


def test_backfill_equals_steps(spark):
    # Made-up activity rows.
    rows = [("h1", D(2023, 1, 1)), ("h1", D(2023, 1, 3)), ("h2", D(2023, 1, 2)), ("h1", D(2023, 1, 3))]
    acts = spark.createDataFrame(rows, "k string, d date")
    state = spark.createDataFrame([], "k string, l array<date>, date date")
    for day in range(1, 5):
        today = acts.where(acts.d == D(2023, 1, day)).select("k")
        state = datelist_step(state, today, ["k"], D(2023, 1, day), "l", newest_first=False).checkpoint(eager=True)
    one_pass = datelist_backfill(acts, ["k"], "d", D(2023, 1, 1), D(2023, 1, 4), "l", newest_first=False)
    assert sorted(map(tuple, state.collect())) == sorted(map(tuple, one_pass.collect()))


def test_masks_are_or_combined_per_user(spark):
    lists = spark.createDataFrame(
        [("u", "chrome", [D(2023, 1, 29)]), ("u", "safari", [D(2023, 1, 29)])], "u string, b string, l array<date>"
    )
    got = activity_bits(lists, ["u", "b"], "l", D(2023, 1, 31), by=["u"]).first()
    assert got.datelist_int == 2**29


def test_streaks(spark):
    days = [D(2023, 1, d) for d in (1, 2, 3, 10, 30, 31)]
    df = spark.createDataFrame([(days,), ([D(2023, 1, 5)],)], "l array<date>")
    cur, best = streaks(df.l, D(2023, 1, 31))
    assert [tuple(r) for r in df.select(cur, best).collect()] == [(2, 3), (0, 1)]


def test_active_counts_and_cohorts(spark):
    # Made-up user activity: u1 on days 1 and 8, u2 on day 2, u3 on day 2 and 3.
    rows = [("u1", D(2023, 1, 1)), ("u1", D(2023, 1, 8)), ("u2", D(2023, 1, 2)), ("u3", D(2023, 1, 2)), ("u3", D(2023, 1, 3))]
    acts = spark.createDataFrame(rows, "u string, d date")
    counts = {r.activity_date.day: (r.dau, r.wau, r.mtd) for r in active_counts(acts, "u", "d", D(2023, 1, 1), D(2023, 1, 10)).collect()}
    # Day 8's window is days 2 to 8 (u1, u2, u3); day 9's is 3 to 9 (u1, u3); day 10's is 4 to 10 (u1).
    assert counts[1] == (1, 1, 1) and counts[2] == (2, 3, 3) and counts[8] == (1, 3, 3) and counts[9] == (0, 2, 3)
    assert counts[10] == (0, 1, 3) and len(counts) == 10
    cohorts = {(r.cohort_date.day, r.day_n): (r.cohort_users, r.retained_users)
               for r in retention_cohorts(acts, "u", "d", D(2023, 1, 1), D(2023, 1, 10)).collect()}
    assert cohorts[(1, 0)] == (1, 1) and cohorts[(1, 7)] == (1, 1) and cohorts[(2, 1)] == (2, 1)
    assert cohorts[(2, 7)] == (2, 0) and max(n for _, n in cohorts) == 7 and {c for c, _ in cohorts} == {1, 2}


def test_dense_array_pads_and_rerun_replaces(spark):
    empty = spark.createDataFrame([], "u string, a array<float>")
    day3 = spark.createDataFrame([("u", 2)], "u string, n long")
    none = spark.createDataFrame([], "u string, n long")
    s3 = dense_array_step(empty, day3, ["u"], 3, "n", "a").checkpoint(eager=True)
    s4 = dense_array_step(s3, none, ["u"], 4, "n", "a").checkpoint(eager=True)
    assert s4.first().a == [0.0, 0.0, 2.0, 0.0]
    again = dense_array_step(s4, day3, ["u"], 3, "n", "a")
    assert again.first().a == [0.0, 0.0, 2.0, 0.0]


def test_sparse_arrays_keep_day_alignment(spark):
    prev = spark.createDataFrame([], "h string, days array<int>, hits array<int>")
    s2 = sparse_arrays_step(prev, spark.createDataFrame([("h", 2)], "h string, hits long"), ["h"], 2, ["hits"]).checkpoint(eager=True)
    s4 = sparse_arrays_step(s2, spark.createDataFrame([("h", 1)], "h string, hits long"), ["h"], 4, ["hits"]).checkpoint(eager=True)
    assert (s4.first().days, s4.first().hits) == ([2, 4], [2, 1])
    rerun = sparse_arrays_step(s4, spark.createDataFrame([("h", 5)], "h string, hits long"), ["h"], 2, ["hits"]).first()
    assert (rerun.days, rerun.hits) == ([2, 4], [5, 1])


def test_sum_arrays_and_daily_rows(spark):
    df = spark.createDataFrame([("m", D(2023, 1, 1), [1.0, 2.0]), ("m", D(2023, 1, 1), [3.0])], "m string, s date, a array<float>")
    summed = sum_arrays(df, ["m", "s"], "a", "t")
    assert summed.first().t == [4.0, 2.0]
    daily = sorted(tuple(r) for r in array_to_daily(summed, ["m"], "s", "t", "d", "v").collect())
    assert daily == [("m", D(2023, 1, 1), 4.0), ("m", D(2023, 1, 2), 2.0)]

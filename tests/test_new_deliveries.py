"""Loads that take in what arrives later, and inputs with surprising text. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablecraft.functions.columns import clock_minutes, valid_event_time
from tablecraft.operators.graph import separation
from tablecraft.plans import web
from tablecraft.sources.sinks import new_warehouse, read_partition, read_stored, write_period
from tablecraft.sources.tables import read_table, table_path
from tablecraft.streaming import hits as stream_hits
from tablecraft.streaming.lateness import late_arrivals


def _rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def test_refresh_takes_in_new_hits_late_hits_and_new_devices(spark, sf0001):
    root, base = new_warehouse(spark, "source"), new_warehouse(spark, "refresh")
    hits, devices = read_table(spark, sf0001, "web_events"), read_table(spark, sf0001, "devices")
    second = dt.date(2023, 1, 2)
    early = (F.col("event_time") < "2023-01-03") & (F.crc32(F.col("url").cast("binary")) % 5 > 0)
    known = F.crc32(F.col("device_id").cast("string").cast("binary")) % 2 == 0
    hits.where(early).write.parquet(table_path(root, "web_events"))
    devices.where(known).write.parquet(table_path(root, "devices"))
    for day in (web.MONTH_START, second):
        web.refresh_day(spark, root, base, day).collect()
    hits.where(~early | early.isNull()).write.mode("append").parquet(table_path(root, "web_events"))
    devices.where(~known).write.mode("append").parquet(table_path(root, "devices"))
    day = dt.date(2023, 1, 3)
    web.refresh_day(spark, root, base, day).collect()
    for model, name in ((web.USERS, "users_cumulated"), (web.DEVICES, "user_devices_cumulated"), (web.HOSTS, "hosts_cumulated")):
        assert _rows(read_partition(spark, f"{base}/{name}", "date", day, model.schema)) == _rows(web.month_state(spark, sf0001, model, day))
    last = read_stored(spark, f"{base}/refreshes", web.REFRESHES).orderBy("run").tail(1)[0]
    assert (last.since, last.through) == (web.MONTH_START, day)
    assert _rows(web.register_as_of(spark, base, last.devices_delivery)) == _rows(web.dedup_devices(devices))
    clean = web.parsed_hits(hits)
    totals = web.reconcile_days(spark, base, day).collect()
    assert len(totals) == 3 and all(r.active_users == r.device_users and r.site_hits == r.host_hits > 0 for r in totals)
    assert _rows(read_stored(spark, f"{base}/array_metrics", web.ARRAY_METRICS)) == _rows(web.array_metrics_backfill(clean, web.MONTH_START, day))
    assert _rows(read_stored(spark, f"{base}/host_activity_reduced", web.HOST_ACTIVITY_REDUCED)) == _rows(web.host_reduced_backfill(clean, web.MONTH_START, day))


def test_refresh_reads_new_files_only(spark, sf0001, monkeypatch):
    root, base, day = new_warehouse(spark, "source"), new_warehouse(spark, "refresh"), dt.date(2023, 1, 4)
    hits = read_table(spark, sf0001, "web_events").where("event_time < '2023-01-05'")
    late = F.pmod(F.xxhash64(*hits.columns), F.lit(4)) == 0
    known = F.crc32(F.col("device_id").cast("string").cast("binary")) % 2 == 0
    devices = read_table(spark, sf0001, "devices")
    hits.where(~late).write.parquet(table_path(root, "web_events"))
    devices.where(known).write.parquet(table_path(root, "devices"))
    report = _rows(web.refresh_day(spark, root, base, day))

    raw_rows, parse = [], web.parsed_hits
    with monkeypatch.context() as patch:
        for name in ("parsed_hits", "hits_between", "hits_of_day", "dedup_devices"):
            patch.setattr(web, name, lambda *_: pytest.fail("read hits or devices again"))
        assert _rows(web.refresh_day(spark, root, base, day)) == report

    monkeypatch.setattr(web, "parsed_hits", lambda raw: raw_rows.append(raw.count()) or parse(raw))
    hits.where(late).write.mode("append").parquet(table_path(root, "web_events"))
    web.refresh_day(spark, root, base, day)
    assert sum(raw_rows) == hits.where(late).count()
    monkeypatch.undo()

    # devices registered later change the lists by browser alone
    with monkeypatch.context() as patch:
        patch.setattr(web, "user_activity", lambda *_: pytest.fail("loaded users again"))
        devices.where(~known).write.mode("append").parquet(table_path(root, "devices"))
        web.refresh_day(spark, root, base, day)
    for model, name in ((web.USERS, "users_cumulated"), (web.DEVICES, "user_devices_cumulated"), (web.HOSTS, "hosts_cumulated")):
        for each in (web.MONTH_START, day):
            assert _rows(read_partition(spark, f"{base}/{name}", "date", each, model.schema)) == _rows(web.month_state(spark, sf0001, model, each))
    assert _rows(read_stored(spark, f"{base}/array_metrics", web.ARRAY_METRICS)) == _rows(web.array_metrics_backfill(parse(hits), web.MONTH_START, day))


def test_refresh_takes_in_late_hits_of_the_month_before(spark, sf0001):
    root, base = new_warehouse(spark, "source"), new_warehouse(spark, "refresh")
    path = table_path(root, "web_events")
    some = read_table(spark, sf0001, "web_events").where("user_id is not null").limit(5)
    on = lambda day: some.withColumn("event_time", F.lit(f"{day} 10:00:00"))
    read_table(spark, sf0001, "devices").write.parquet(table_path(root, "devices"))
    on("2023-01-30").write.parquet(path)
    web.refresh_day(spark, root, base, dt.date(2023, 1, 30)).collect()
    on("2023-01-31").union(on("2023-02-02")).write.mode("append").parquet(path)
    end = dt.date(2023, 2, 2)
    web.refresh_day(spark, root, base, end).collect()
    clean = web.parsed_hits(spark.read.parquet(path))
    for model, name in ((web.USERS, "users_cumulated"), (web.DEVICES, "user_devices_cumulated"), (web.HOSTS, "hosts_cumulated")):
        register = web.dedup_devices(read_table(spark, root, "devices"))
        for day in (dt.date(2023, 1, 31), end):
            assert _rows(read_partition(spark, f"{base}/{name}", "date", day, model.schema)) == _rows(model.backfill(clean, register, day))
    months = [web.array_metrics_backfill(clean, web.MONTH_START, web.MONTH_END), web.array_metrics_backfill(clean, dt.date(2023, 2, 1), end)]
    assert _rows(read_stored(spark, f"{base}/array_metrics", web.ARRAY_METRICS)) == _rows(months[0].union(months[1]))


def test_stream_reads_a_table_of_many_files(spark, sf0001):
    root = new_warehouse(spark, "source")
    hits = read_table(spark, sf0001, "web_events")
    hits.repartition(3).write.parquet(table_path(root, "web_events"))
    assert _rows(stream_hits.web_events_stream_ingest(spark, root)) == _rows(web.clean_hits(hits))


def test_times_and_minutes_hold_nothing_else(spark):
    texts = ["2023-01-01 10:00:00", "2023-01-01 10:00:00\n"]
    assert [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(valid_event_time("t")).collect()] == [True, False]
    minutes = {"34:30": 34.5, "12": 12.0, "12.000000:30": 12.5, "12d": None, "NaN": None, "Infinity:00": None, "1e2": None, "3:x": None}
    found = spark.createDataFrame([(m,) for m in minutes], "m string").select("m", clock_minutes("m")).collect()
    assert dict(found) == minutes


def test_compacted_stream_logs_hold_the_whole_table(spark, sf0001):
    root, base = new_warehouse(spark, "source"), new_warehouse(spark, "streams")
    hits = read_table(spark, sf0001, "web_events").limit(400)
    future = hits.limit(1).withColumn("event_time", F.lit("2093-01-01 00:00:00"))
    hits.union(future).write.parquet(table_path(root, "web_events"))
    stream_hits.run_and_compact(spark, root, base)
    late = hits.limit(20).withColumn("event_time", F.lit("2022-12-01 00:00:00"))
    hits.union(late).write.mode("append").parquet(table_path(root, "web_events"))
    users, hosts = stream_hits.run_and_compact(spark, root, base)
    clean = web.clean_hits(hits.union(future).union(late))
    want = clean.groupBy("host", F.col("event_date").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("hits"), F.countDistinct("user_id").alias("visitors"))
    assert _rows(hosts) == _rows(want)
    want = clean.where("user_id is not null").groupBy("user_id").agg(F.array_sort(F.collect_set("event_date")).alias("dates_active"))
    assert _rows(users.select("user_id", "dates_active")) == _rows(want)


def test_late_hits_do_not_depend_on_files_or_blocks(spark):
    times = ["10:00", "12:00", "11:00", "13:00", "09:30", "13:00", "12:59"]
    hits = [("/", None, None, None, "made-up.example", f"2023-01-01 {t}:00") for t in times]
    schema = "url string, referrer string, user_id decimal(38,0), device_id decimal(38,0), host string, event_time string"
    root = new_warehouse(spark, "source")
    for name, cuts in (("one", [0, 7]), ("three", [0, 1, 5, 7])):
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            spark.createDataFrame(hits[a:b], schema).coalesce(1).write.parquet(f"{root}/{name}/part={i}")
        for block in (2, 1000):
            late = late_arrivals(spark.read.schema(schema).parquet(f"{root}/{name}/part=*"), block_rows=block)
            assert sorted(r.late_by_seconds for r in late.collect()) == [60, 3600, 12600]


def test_an_empty_rerun_clears_its_period(spark):
    table = new_warehouse(spark, "periods")
    rows = spark.createDataFrame([(1, 2020), (2, 2021)], "n int, year int")
    for year in (2020, 2021):
        assert write_period(rows.where(F.col("year") == year), table, "year", year) == 1
    assert write_period(rows.where("n > 5"), table, "year", 2020) == 0
    assert [tuple(r) for r in read_stored(spark, table, rows.schema).collect()] == [(2, 2021)]


def test_separation_counts_shared_contexts(spark):
    links = [(1, "a"), (2, "a"), (2, "b"), (2, "b"), (3, "b"), (4, "c"), (5, "c"), (3, "d"), (1, "d"), (6, "e"), (3, "e")]
    found = separation(spark.createDataFrame(links, "player long, game string"), "player", "game", 1).collect()
    assert dict(map(tuple, found)) == {1: 0, 2: 1, 3: 1, 4: None, 5: None, 6: 2}

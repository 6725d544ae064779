"""Plans whose cost must not outgrow the tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablecraft.operators import checks, dedup, graph as graph_operators, revisions
from tablecraft.operators.cumulative import cumulative_step
from tablecraft.operators.dedup import duplicate_rows
from tablecraft.plans import actors, graph, players, web
from tablecraft.sources.schemas import SOURCES
from tablecraft.sources.sinks import new_warehouse, read_partition, read_stored
from tablecraft.sources.tables import read_table
from tablecraft.streaming.repeats import visit_stream


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _rows(df):
    return sorted(map(str, df.collect()))


def test_visits_store_no_addresses(spark, sf0001):
    base = new_warehouse(spark, "visits")
    assert visit_stream(spark, sf0001, base).count() > 0
    assert not {"url", "referrer", "device_id"} & set(spark.read.parquet(f"{base}/hits").columns)


def test_array_upsert_writes_no_checkpoint(spark, sf0001, monkeypatch):
    base = new_warehouse(spark, "arrays")
    web.stage_hits(read_table(spark, sf0001, "web_events"), f"{base}/hits")
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", lambda *_, **__: pytest.fail("wrote the arrays twice"))
    for day in (1, 2):
        web.load_array_metrics_day(spark, f"{base}/hits", f"{base}/arrays", dt.date(2023, 1, day))
    want = web.array_metrics_backfill(web.parsed_hits(read_table(spark, sf0001, "web_events")), web.MONTH_START, dt.date(2023, 1, 2))
    assert _rows(read_stored(spark, f"{base}/arrays", web.ARRAY_METRICS)) == _rows(want)


def test_pairs_are_counted_in_enough_tasks(spark, sf0001, monkeypatch):
    details = read_table(spark, sf0001, "game_details")
    want = _rows(graph.player_pair_edges(details))
    monkeypatch.setattr(graph_operators, "PAIRS_PER_TASK", 500, raising=False)
    found = graph.player_pair_edges(details)
    assert "REPARTITION_BY_NUM" in _plan(found) and _rows(found) == want


def test_lists_of_several_days_are_not_shuffled_by_day(spark, sf0001, monkeypatch):
    written, write = [], web.write_partitions
    monkeypatch.setattr(web, "write_partitions", lambda df, *a, **k: written.append((_plan(df), k)) or write(df, *a, **k))
    hits = web.activity_hits(read_table(spark, sf0001, "web_events"), web.MONTH_START, dt.date(2023, 1, 4))
    table = new_warehouse(spark, "lists") + "/users"
    web.USERS.load_days(spark, hits, None, table, web.days_between(web.MONTH_START, dt.date(2023, 1, 4)))
    assert [("Exchange" in plan, k.get("rebalance", False)) for plan, k in written] == [(False, False)]
    for day in (1, 4):
        day = dt.date(2023, 1, day)
        assert _rows(read_partition(spark, table, "date", day, web.USERS_CUMULATED)) == _rows(web.USERS.backfill(hits, None, day))


def _stored(spark, root, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SOURCES[name]).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_refresh_stores_and_joins_days_instead_of_times(spark, tmp_path):
    # made-up hits: a user returns on one device within a day
    seen = [(1, 7, "2023-01-01 10:00:00"), (1, 7, "2023-01-01 11:30:00"), (1, 7, "2023-01-02 09:00:00"), (2, None, "2023-01-02 23:59:59.5"), (None, 7, "2023-01-02 08:00:00")]
    hits = [{"user_id": user and Decimal(user), "device_id": device and Decimal(device), "host": "a.test", "event_time": time} for user, device, time in seen]
    root = _stored(spark, tmp_path, web_events=hits, devices=[{"device_id": Decimal(7), "browser_type": "Made"}])
    base, first, second = new_warehouse(spark, "refresh"), dt.date(2023, 1, 1), dt.date(2023, 1, 2)
    web.refresh_day(spark, root, base, second).collect()
    assert set(spark.read.parquet(f"{base}/hits").columns) == {"user_id", "device_id", "host", "event_date", "delivery"}
    lists = read_partition(spark, f"{base}/user_devices_cumulated", "date", second, web.USER_DEVICES_CUMULATED)
    assert sorted(map(tuple, lists.collect())) == [("1", second, "Made", [first, second]), ("2", second, "NA", [second])]


def test_edge_load_counts_pairs_in_enough_tasks(spark, sf0001):
    assert "REPARTITION_BY_NUM" in _plan(graph.all_edges(spark, sf0001))


def test_edge_load_sizes_every_shuffle_by_rows(spark, tmp_path, monkeypatch):
    # made-up box scores: six players meet in each of twenty games, and every line comes twice
    lines = [{"game_id": g, "player_id": p, "player_name": f"P{p}", "team_abbreviation": "AB"[p % 2], "pts": p} for g in range(20) for p in range(6)]
    root = _stored(spark, tmp_path, game_details=lines * 2)
    plans, violations = [], checks.key_violations
    monkeypatch.setattr(checks, "key_violations", lambda df, keys: plans.append(_plan(violations(df, keys))) or violations(df, keys))
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 50, raising=False)
    edges = graph.graph_edges_load(spark, root)
    assert {r[0]: r[1] for r in edges.groupBy("edge_type").count().collect()} == {"plays_in": 120, "shares_team": 6, "plays_against": 9}
    assert {r[0] for r in edges.where("edge_type <> 'plays_in'").select(F.get_json_object("properties", "$.num_games")).collect()} == {"20"}
    for plan in [*plans, _plan(graph.all_edges(spark, root))]:
        assert "REPARTITION_BY_NUM" in plan and "ENSURE_REQUIREMENTS" not in plan


def test_rebuilt_snapshots_are_not_shuffled_by_year(spark, sf0001, monkeypatch):
    written, write = [], actors.write_partitions
    monkeypatch.setattr(actors, "write_partitions", lambda df, *a, **k: written.append((_plan(df), k)) or write(df, *a, **k))
    stored = actors.actors_snapshot_backfill(spark, sf0001)
    assert [("Exchange" in plan, k.get("rebalance", False)) for plan, k in written] == [(False, False)]
    assert _rows(stored) == _rows(actors.actors_backfill(actors.actor_films(spark, sf0001)))


def test_equal_rows_meet_before_they_are_counted(spark, sf0001):
    plan = _plan(duplicate_rows(read_table(spark, sf0001, "web_events")))
    assert "REPARTITION_BY_COL" in plan and plan.count("Exchange") == 1


def test_yearly_step_does_not_sort_histories(spark, sf0001):
    credits, empty = actors.actor_films(spark, sf0001), spark.createDataFrame([], actors.ACTORS)
    plan = _plan(cumulative_step(empty, credits, actors.ACTOR_SPEC, 1970))
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" in plan


def test_repeated_hits_meet_before_they_are_dropped(spark, sf0001):
    plan = _plan(web.clean_hits(read_table(spark, sf0001, "web_events")))
    assert "REPARTITION_BY_COL" in plan and plan.count("Exchange") == 1


def test_yearly_reports_are_not_broadcast(spark, monkeypatch):
    plans, write, base = [], revisions.write_period, new_warehouse(spark, "known")
    monkeypatch.setattr(revisions, "write_period", lambda df, *a: plans.append(_plan(df)) or write(df, *a))
    spark.createDataFrame([("Made Up", 2001, 2), ("No One", 2001, 0)], "player_name string, period int, level int").write.parquet(f"{base}/reports")
    for year in (2001, 2002):
        revisions.load_reports(spark, f"{base}/runs", players.KNOWN_RUNS, spark.read.parquet(f"{base}/reports"), year)
    assert len(plans) == 2 and not any("Broadcast" in plan for plan in plans)

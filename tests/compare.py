"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os
from collections import Counter

import duckdb

SOURCE_TABLES = ["teams", "games", "game_details", "player_seasons", "actor_films", "devices", "web_events"]
JSON_COLUMNS = {"properties"}


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.sql(f"create view {t} as select * from '{os.path.join(root, t + '.parquet')}'")
    return con


def _norm(v, column: str | None = None):
    if v is None:
        return None
    if column in JSON_COLUMNS and isinstance(v, str):
        return _norm(json.loads(v))
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return round(v, 4)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(round(v, 4))
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (dt.datetime, dt.date, int, str)):
        return v
    return v


def rows_of(values, columns) -> Counter:
    return Counter(tuple(_norm(v, c) for v, c in zip(row, columns)) for row in values)


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    columns = spark_df.columns
    got = rows_of(spark_df.collect(), columns)
    rel = con.sql(sql)
    assert [c.lower() for c in rel.columns] == [c.lower() for c in columns], (rel.columns, columns)
    want = rows_of(rel.fetchall(), columns)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"


def assert_one_per_key(spark_df, con: duckdb.DuckDBPyConnection, candidates_sql: str, key: list[str]) -> None:
    """One row per key, the same keys as the candidates, and each row one of its key's candidates.

    For loads that keep one of several differing rows sharing a key, where
    which one is kept is a free choice.
    """
    columns = spark_df.columns
    idx = [columns.index(k) for k in key]
    got = rows_of(spark_df.collect(), columns)
    rel = con.sql(candidates_sql)
    assert [c.lower() for c in rel.columns] == [c.lower() for c in columns], (rel.columns, columns)
    candidates: dict[tuple, set] = {}
    for row in rows_of(rel.fetchall(), columns):
        candidates.setdefault(tuple(row[i] for i in idx), set()).add(row)
    keys = Counter(tuple(row[i] for i in idx) for row in got.elements())
    repeated = [k for k, n in keys.items() if n > 1]
    assert not repeated, f"keys kept more than once {repeated[:3]}"
    assert set(keys) == set(candidates), f"missing keys {list(set(candidates) - set(keys))[:3]} extra {list(set(keys) - set(candidates))[:3]}"
    strays = [row for row in got if row not in candidates[tuple(row[i] for i in idx)]]
    assert not strays, f"rows not among their key's candidates {strays[:3]}"

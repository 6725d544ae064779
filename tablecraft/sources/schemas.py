"""Declared schemas of the raw source tables and of the stored models.

Reading with a declared schema keeps a job's types fixed whatever the files
carry, and lets Spark prune columns without sampling the data.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "binary": BinaryType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
    "decimal(38,0)": DecimalType(38, 0),
}


def table_schema(columns: str, **nested: DataType) -> StructType:
    """A schema from ``"name type, ..."`` with simple types; nested types are passed by name."""
    out = []
    for item in re.split(r",(?![^()]*\))", columns):
        item = item.strip()
        if not item:
            continue
        name, _, kind = item.partition(" ")
        kind = kind.strip()
        out.append(StructField(name, nested[name] if kind == "nested" else _TYPES[kind], True))
    return StructType(out)


def array_of_struct(columns: str) -> ArrayType:
    return ArrayType(table_schema(columns), True)

TEAMS = table_schema(
    "league_id int, team_id bigint, min_year int, max_year int, abbreviation string, "
    "nickname string, yearfounded int, city string, arena string, arena_capacity int, "
    "owner string, general_manager string, head_coach string, affiliate string"
)

GAMES = table_schema(
    "game_id bigint, game_date_est date, season int, home_team_id bigint, "
    "visitor_team_id bigint, pts_home int, pts_away int, home_team_wins int"
)

BOX_SCORE_STATS = [
    "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb",
    "reb", "ast", "stl", "blk", "TO", "pf", "pts", "plus_minus",
]

GAME_DETAILS = table_schema(
    "game_id bigint, team_id bigint, team_abbreviation string, player_id bigint, "
    "player_name string, start_position string, comment string, min string, "
    + ", ".join(f"{c} int" for c in BOX_SCORE_STATS)
)

PLAYER_SEASONS = table_schema(
    "player_name string, height string, college string, country string, "
    "draft_year string, draft_round string, draft_number string, season int, gp int, "
    "pts float, reb float, ast float"
)

ACTOR_FILMS = table_schema(
    "actor string, year int, film string, votes int, rating float, filmid string"
)

DEVICES = table_schema(
    "device_id decimal(38,0), browser_type string, browser_version_major int, "
    "os_type string, device_type string"
)

WEB_EVENTS = table_schema(
    "url string, referrer string, user_id decimal(38,0), device_id decimal(38,0), "
    "host string, event_time string"
)

# Parsed hits: the raw columns with the time as a zone-less timestamp and its day.
HITS = table_schema(
    "url string, referrer string, user_id decimal(38,0), device_id decimal(38,0), "
    "host string, event_time timestamp_ntz, event_date date"
)

# What the daily activity loads read of a parsed hit.
ACTIVITY_HITS = table_schema(
    "user_id decimal(38,0), device_id decimal(38,0), host string, event_date date"
)

RAW_HIT_COLUMNS = WEB_EVENTS.fieldNames()

# Hits that a stream has stored once each: by day and batch, with a digest of the raw row.
STORED_HITS = table_schema(
    "url string, referrer string, user_id decimal(38,0), device_id decimal(38,0), host string, "
    "event_time timestamp_ntz, row binary, event_date date, batch bigint"
)

SOURCES = {
    "teams": TEAMS,
    "games": GAMES,
    "game_details": GAME_DETAILS,
    "player_seasons": PLAYER_SEASONS,
    "actor_films": ACTOR_FILMS,
    "devices": DEVICES,
    "web_events": WEB_EVENTS,
}

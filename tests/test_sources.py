"""Readers of raw files and tables. The club rows are made up."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from tablecraft.plans.players import player_seasons_preview
from tablecraft.sources.schemas import table_schema
from tablecraft.sources.tables import read_csv, read_table


def test_csv_fields_may_hold_quotes_commas_and_line_breaks(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="clubs-"), "clubs.csv")
    with open(path, "w") as f:
        f.write('1,"The ""Old"" Hall, North",Ada\n2,"Upper\nHall",\n')
    clubs = read_csv(spark, path, table_schema("id int, arena string, coach string"), multi_line=True)
    assert sorted(map(tuple, clubs.collect())) == [(1, 'The "Old" Hall, North', "Ada"), (2, "Upper\nHall", None)]


def test_preview_returns_a_hundred_rows_of_the_table(spark, sf0001):
    shown, table = player_seasons_preview(spark, sf0001).collect(), read_table(spark, sf0001, "player_seasons").collect()
    assert len(shown) == min(100, len(table)) and not Counter(shown) - Counter(table)

"""What was known about a player before each game."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def form_before(games: DataFrame, last: int = 5) -> DataFrame:
    """Add each player's form going into each game, from games of earlier dates only.

    ``games`` has one row per player and game: player_id, game_id, game_date,
    season and points, null if the player didn't play. The newest earlier state
    is carried forward along each player's dates, so no range join is needed.
    A player's rows, one per game, meet in one task.
    """
    played = F.col("points").isNotNull()
    rows = games.repartition("player_id").withColumn("_day", F.unix_date("game_date"))
    recent = Window.partitionBy("player_id", played).orderBy("_day", "game_id").rowsBetween(1 - last, 0)
    rows = rows.withColumn("_state", F.when(played, F.struct("_day", "game_id", F.avg("points").over(recent).alias("average"))))
    before = Window.partitionBy("player_id").orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    season = Window.partitionBy("player_id", "season").orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("_newest", F.max("_state").over(before)).select(
        "player_id", "game_id", "game_date", "season",
        (F.col("_day") - F.col("_newest._day")).alias("days_since_played"),
        F.count("points").over(season).alias("season_games"),
        F.avg("points").over(season).alias("season_avg_pts"),
        F.col("_newest.average").alias(f"last{last}_avg_pts"),
    )

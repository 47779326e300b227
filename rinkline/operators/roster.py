"""Scratch (absent player) counts and readiness, the fraction of each roster available to play."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkline.functions.sides import (
    side_column_names,
    home_minus_away,
    per_side_columns,
)
from rinkline.sources.schemas import SIDES

log = logging.getLogger(__name__)

_LINEUP_SIZE = "({own}_forwards_count + {own}_defense_count + {own}_goalies_count)"


def scratch_counts(scratches: DataFrame) -> DataFrame:
    """Count distinct scratched players per game and side. Also supports streaming DataFrames."""
    players = (
        scratches.filter(
            "game_id IS NOT NULL AND player_name IS NOT NULL AND team_type IN ('home', 'away')"
        )
        .selectExpr("trim(game_id) AS game_id", "team_type", "player_name")
        .distinct()
    )
    return players.groupBy("game_id").agg(
        *(
            F.count_if(F.col("team_type") == side)
            .cast("int")
            .alias(f"{side}_scratch_count")
            for side in SIDES
        )
    )


def with_scratch_counts(games: DataFrame, scratches: DataFrame) -> DataFrame:
    """Add home and away `scratch_count` columns, joining on the trimmed game ID."""
    if scratches.isEmpty():
        log.warning("The scratches table is empty, so no absences are counted.")
    counts = scratch_counts(scratches).withColumnRenamed("game_id", "trimmed_id")
    games = games.withColumn("trimmed_id", F.trim("game_id")).join(
        counts, "trimmed_id", "left"
    )
    return games.drop("trimmed_id").fillna(0, side_column_names("scratch_count"))


def with_readiness(games: DataFrame) -> DataFrame:
    """Add roster size and readiness to games that have scratch counts. Both are null if a lineup count is missing."""
    roster_size_sql = f"({_LINEUP_SIZE} + {{own}}_scratch_count)"
    readiness_sql = f"if({_LINEUP_SIZE} IS NULL, NULL, least(greatest({_LINEUP_SIZE} / greatest({roster_size_sql}, 1), 0), 1))"
    games = games.withColumns(
        per_side_columns(total_players=roster_size_sql, readiness=readiness_sql)
    )
    return games.withColumns(home_minus_away(readiness_diff="{own}_readiness"))

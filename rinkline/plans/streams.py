"""Streaming jobs that process all available input, then stop. Reruns with the same `output_dir` read only new files."""

from pyspark.sql import DataFrame, SparkSession

from rinkline.dataset import Dataset
from rinkline.functions.sides import side_column_names
from rinkline.plans import resolve_output_folder
from rinkline.streaming import live_tables
from rinkline.streaming.ingest import GameIngest


def _run_stream_and_read(
    kind: type, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    job = kind(Dataset(spark, data_dir), resolve_output_folder(spark, output_dir))
    job.start().awaitTermination()
    return job.read()


def stream_games_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean incoming games and write each exactly once, quarantining games with an unknown team."""
    games = _run_stream_and_read(GameIngest, spark, data_dir, output_dir)
    return games.select(
        "game_id",
        "status",
        *side_column_names("team"),
        "game_date",
        "season",
        "total_goals"
    )


def stream_season_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each team's season record and league position as results arrive."""
    return _run_stream_and_read(live_tables.SeasonTable, spark, data_dir, output_dir)


def stream_team_fatigue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each team's last game location and travel fatigue, applying late-arriving games in event-time order."""
    return _run_stream_and_read(live_tables.TeamFatigue, spark, data_dir, output_dir)


def stream_pair_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each pair's trend forecast, applying late-arriving games in event-time order."""
    return _run_stream_and_read(live_tables.PairForecasts, spark, data_dir, output_dir)


def stream_line_movement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the movement of each match's median line since it was first fetched."""
    return _run_stream_and_read(live_tables.LineMovements, spark, data_dir, output_dir)


def stream_game_context(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit each game's pre-game context once all three document types have arrived."""
    contexts = _run_stream_and_read(
        live_tables.GameContexts, spark, data_dir, output_dir
    )
    return contexts.drop("game_date", "linesman_1", "linesman_2")


def stream_scratch_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count scratched players per game and side, deduplicating repeated reports."""
    return _run_stream_and_read(live_tables.ScratchCounts, spark, data_dir, output_dir)

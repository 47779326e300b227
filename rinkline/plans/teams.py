"""Queries about teams, coaches, home cities and leagues."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkline.dataset import Dataset
from rinkline.jobs.incremental import (
    FORM_KEY,
    FORM_VALUE_COLUMNS,
    form_table,
    upsert_form,
)
from rinkline.operators import coaches, form, leagues, standings, travel
from rinkline.plans import resolve_output_folder


def team_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per team and game, numbered chronologically within each team."""
    data = Dataset(spark, data_dir)
    return form.build_team_game_log(data.played, data.teams)


def matchup_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matchups for each pair of teams, with totals, to show which pairs have enough history."""
    data = Dataset(spark, data_dir)
    return leagues.count_matchups(data.known, data.teams)


def team_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise travel distances between teams in the same league."""
    return travel.compute_league_distances(Dataset(spark, data_dir).teams)


def climate_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's 20-year temperature normal for every calendar day."""
    return Dataset(spark, data_dir).normals


def coach_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coach's career averages."""
    return coaches.aggregate_coach_stats(Dataset(spark, data_dir).played)


def coach_team_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scoring average per coach and team."""
    return coaches.aggregate_coach_team_stats(Dataset(spark, data_dir).played)


def coach_profile_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coach's point-in-time averages before every game, avoiding target leakage in training."""
    return coaches.coach_appearances_with_record(Dataset(spark, data_dir).played)


def standings_same_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-day season points and positions, ranking only the teams that played that day."""
    data = Dataset(spark, data_dir)
    return standings.compute_same_day_standings(data.played, data.teams)


def standings_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each league's full standings as of the start of each of its game days."""
    data = Dataset(spark, data_dir)
    return standings.compute_standings_asof(data.played, data.teams)


def form_table_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    late: tuple[str, str] = ("2025-11-01", "2025-11-30"),
    new_from: str = "2026-01-01",
) -> DataFrame:
    """Write the initial team form table, upsert the late-arriving and new games, and report what changed."""
    played = Dataset(spark, data_dir).played
    is_incremental = F.col("game_date").between(*late) | (
        F.col("game_date") >= new_from
    )
    table = form_table(spark, resolve_output_folder(spark, output_dir))
    upsert_form(table, played.filter(~is_incremental))
    upsert_form(table, played.filter(is_incremental))
    return table.read().select(
        *FORM_KEY, "team", "game_date", *FORM_VALUE_COLUMNS, "action"
    )

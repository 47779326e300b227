"""Game-level features, computed across all leagues."""

from pyspark.sql import DataFrame, SparkSession

from rinkline.dataset import Dataset
from rinkline.functions.sides import side_column_names
from rinkline.jobs.tables import write_pregame_features
from rinkline.operators import (
    box_score,
    climate,
    coaches,
    form,
    games,
    roster,
    standings,
    travel,
)
from rinkline.plans import resolve_output_folder


def season_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's season and stage: preseason, early, mid, late or playoffs."""
    features = games.with_tournament_stage(Dataset(spark, data_dir).played)
    return features.select(
        "game_id", "game_date", "game_type", "season", "tournament_stage"
    )


def home_advantage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the home team's save, faceoff, shot and block differentials, and each side's efficiency."""
    return box_score.with_home_advantage(Dataset(spark, data_dir).played).select(
        *(
            "game_id",
            "savepctg_diff",
            "faceoff_diff",
            "sog_diff",
            "blockedshots_diff",
            "pim_diff",
            "pim_total",
        ),
        *("home_advantage_score", "is_home_favored", "faceoff_save_interaction"),
        *side_column_names("shooting_efficiency", "defense_stability"),
    )


def shot_attempt_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute possession metrics: each side's shot attempt share with (Corsi) and without (Fenwick) blocked shots."""
    shares = box_score.with_shot_shares(Dataset(spark, data_dir).played)
    return shares.select(
        "game_id", *side_column_names("cf", "ca", "ff", "fa", "cf_pct", "ff_pct")
    )


def roster_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each side's scratch count and the fraction of its roster that played."""
    data = Dataset(spark, data_dir)
    features = roster.with_readiness(
        roster.with_scratch_counts(data.played, data.read("scratches"))
    )
    return features.select(
        "game_id",
        *side_column_names("scratch_count", "total_players", "readiness"),
        "readiness_diff",
    )


def coach_game_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both coaches' career averages and their differences for each game."""
    return coaches.build_coach_features(Dataset(spark, data_dir).played)


def travel_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each side's travel distance, rest days and cumulative fatigue per game."""
    data = Dataset(spark, data_dir)
    return travel.build_travel_features(data.played, data.teams)


def game_climate_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the climate normal temperature in the home team's city on each game date."""
    data = Dataset(spark, data_dir)
    return climate.build_climate_features(data.played, data.normals)


def team_lagged_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total goals in each side's previous game."""
    return form.compute_lagged_totals(Dataset(spark, data_dir).played)


def recent_goals_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range of total goals over each side's last ten games."""
    features = form.build_form_features(Dataset(spark, data_dir).played)
    return features.select(
        "game_id", *side_column_names("team_goals_range_last"), "combined_goals_range"
    )


def recent_winrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each side's win rate over its last five games before the game date."""
    return form.build_form_features(Dataset(spark, data_dir).played).select(
        "game_id", *side_column_names("winrate")
    )


def game_standings_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both sides' conference, division and standings positions on each game date."""
    data = Dataset(spark, data_dir)
    return standings.build_standings_features(data.known, data.teams)


def pregame_training_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a point-in-time correct training table, using only features known before each game started."""
    return write_pregame_features(
        Dataset(spark, data_dir), resolve_output_folder(spark, output_dir)
    )

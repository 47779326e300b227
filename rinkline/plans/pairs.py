"""Head-to-head queries for each pair of teams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkline.dataset import Dataset
from rinkline.functions.sides import side_column_names
from rinkline.jobs.incremental import TravelCache
from rinkline.jobs.tables import write_pair_features, write_prematch_reports
from rinkline.operators import head_to_head, report, rolling, trend
from rinkline.operators.games import fill_missing_officials
from rinkline.plans import resolve_output_folder
from rinkline.sources.schemas import (
    BOX_SCORE_COLUMNS,
    COACH_COLUMNS,
    OFFICIAL_COLUMNS,
    PAIR_KEY,
)


def head_to_head_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's meetings in chronological order, with the winner and the previous result."""
    return head_to_head.build_meeting_history(Dataset(spark, data_dir).played)


def pair_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's mean total (the baseline for setting lines) and the span of its regular-season games."""
    return head_to_head.compute_pair_baselines(Dataset(spark, data_dir).played)


def pair_goal_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Kalman-filtered total after each meeting. A pair's latest value is its next forecast."""
    history = trend.build_trend_history(Dataset(spark, data_dir).played)
    return history.selectExpr(
        "game_id",
        *PAIR_KEY,
        "total_goals",
        "total_goals_trend",
        "position = length AS is_latest",
    )


def pair_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the central tendency, dispersion and shape of total goals over the five meetings before each game."""
    return rolling.rolling_statistics(Dataset(spark, data_dir).played)


def pair_box_score_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each box-score statistic for a pair's next meeting and include its value from the last meeting."""
    return head_to_head.forecast_statistics(
        Dataset(spark, data_dir).played, BOX_SCORE_COLUMNS
    )


def pair_category_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's most frequent venue, start time, coaches and officials, as defaults for unannounced values."""
    meetings = fill_missing_officials(Dataset(spark, data_dir).played)
    return head_to_head.compute_category_modes(
        meetings, ["venue", "game_time", *COACH_COLUMNS, *OFFICIAL_COLUMNS]
    )


def small_sample_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fallback forecast from recent home and away means for pairs with too little history for a model."""
    return head_to_head.compute_small_sample_forecasts(Dataset(spark, data_dir).played)


def h2h_win_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each team's overall, home, away and recent wins against every opponent."""
    return report.win_summary(Dataset(spark, data_dir).played)


def h2h_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 14 metrics for each team over its last ten meetings with every opponent."""
    return report.comparison_cards(Dataset(spark, data_dir).played)


def prematch_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each pair's pre-match report and return its metrics scaled for a radar chart."""
    return write_prematch_reports(
        Dataset(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def pair_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature table used to train the pair models and return a few columns from each feature group."""
    return write_pair_features(
        Dataset(spark, data_dir), resolve_output_folder(spark, output_dir)
    ).select(
        *(
            "game_id",
            *PAIR_KEY,
            "game_date",
            "home_team",
            "winner",
            "tournament_stage",
            "referee_1",
            "total_goals",
        ),
        *("lagged_total_goals", "lagged_goal_difference", "combined_goals_range"),
        *side_column_names("league_position", "scratch_count"),
        "home_advantage_score",
        *side_column_names("travel_distance", "travel_fatigue"),
        *(
            "coach_win_rate_diff",
            "home_coach_team_avg_scored",
            "readiness_diff",
            "home_cf_pct",
            "home_ff_pct",
        ),
        *(*side_column_names("winrate"), "total_goals_trend", "home_arena_avg_temp"),
    )


def travel_cache_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    new_from: str = "2026-01-01",
) -> DataFrame:
    """Cache per-pair travel for games before `new_from`, refresh with all games and report which pairs were reused."""
    data = Dataset(spark, data_dir)
    cache = TravelCache(spark, resolve_output_folder(spark, output_dir))
    cache.refresh(data.played.filter(F.col("game_date") < new_from), data.teams)
    cache.refresh(data.played, data.teams)
    agg_exprs = (
        F.count("*").alias("games"),
        F.expr("sum(home_travel_distance + away_travel_distance) AS total_km"),
    )
    pair_totals = (
        cache.read().groupBy(*PAIR_KEY, "fingerprint", "action").agg(*agg_exprs)
    )
    return pair_totals.select(*PAIR_KEY, "games", "fingerprint", "action", "total_km")

"""Per-pair models trained on head-to-head history, and forecasts for requested matches."""

import datetime as dt
import logging
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkline.dataset import Dataset
from rinkline.functions.sides import side_column_names
from rinkline.jobs.forecasting import ForecastRun
from rinkline.jobs.matchday import run_matchdays
from rinkline.jobs.model_store import ModelStore
from rinkline.jobs.pair_studies import boost_histograms, search_linear_models
from rinkline.jobs.tables import build_pair_features
from rinkline.models import splits
from rinkline.models.arma import arma_forecasts
from rinkline.models.input_trial import try_input_sets
from rinkline.models.linear import predict_pair_ridge
from rinkline.models.neighbours import pair_neighbour_predictions
from rinkline.models.recipes import Training
from rinkline.operators.next_match import (
    INPUTS,
    beside_last_meeting,
    input_cells,
    model_history,
    without_own_result,
)
from rinkline.operators.picks import PICK_COLUMNS
from rinkline.operators.requests import parse_requests
from rinkline.operators.skew import lookup
from rinkline.plans import resolve_output_folder
from rinkline.session import run_concurrently
from rinkline.sources.schemas import (
    COACH_COLUMNS,
    OFFICIAL_COLUMNS,
    PAIR_KEY,
    PLAY_COUNT_COLUMNS,
)
from rinkline.sources.storage import stage, write_table

log = logging.getLogger(__name__)

_ERROR_COLUMNS = ("mae", "rmse", "sigma")


def _create_forecast_run(
    spark: SparkSession, data_dir: str, training: Training | None = None
) -> ForecastRun:
    data = Dataset(spark, data_dir)
    return ForecastRun(
        data, parse_requests(data.read("forecast_requests")), training or Training()
    )


def _stage_pair_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    return stage(
        model_history(build_pair_features(data, data.played, data.normals)), "history"
    )


def pair_input_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per pair, feature and trainable game, with position 1 for the latest game."""
    log.info("The pair models have %d inputs.", len(INPUTS))
    data = Dataset(spark, data_dir)
    # Without staging, the wide rows stay partitioned by game, so the join only shuffles the positions.
    history = model_history(build_pair_features(data, data.played, data.normals))
    positions = splits.select_trainable_meetings(data.played).selectExpr(
        "game_id", "length + 1 - position AS position"
    )
    game_cols = ("game_id", "game_date", "position")
    feature_values = input_cells(
        without_own_result(history).join(positions, "game_id"), *PAIR_KEY, *game_cols
    )
    return feature_values.select(
        *PAIR_KEY, "feature", *game_cols, "number_value", "text_value"
    )


def pair_input_trial(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare per-pair test errors for plain, rolling and filtered features. The saved table also lists the features."""
    trials = try_input_sets(_stage_pair_histories(spark, data_dir))
    return write_table(
        trials, resolve_output_folder(spark, output_dir), "input_trials"
    ).drop("inputs")


def pair_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each pair's model tier and chronological train/test split."""
    return splits.summarize_pair_splits(Dataset(spark, data_dir).played)


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's five expanding-window tuning folds, with the mean predictor's error as a baseline."""
    return splits.build_pair_folds(Dataset(spark, data_dir).played)


def pair_ridge_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test game totals with a separate ridge regression for each pair."""
    return predict_pair_ridge(Dataset(spark, data_dir).played, PLAY_COUNT_COLUMNS)


def pair_linear_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return linear model errors by pair, hyperparameter setting and fold. Save the encodings and best models."""
    return search_linear_models(
        _stage_pair_histories(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def pair_histogram_boosting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit histogram gradient boosting on the training set of each pair with 30+ games and predict all its games."""
    return boost_histograms(
        _stage_pair_histories(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def pair_knn_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each pair's test game totals from the seven nearest neighbours in its training set."""
    return pair_neighbour_predictions(
        Dataset(spark, data_dir).played, PLAY_COUNT_COLUMNS
    )


def pair_arma_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast test games for pairs with short histories, using the ARMA model with the lowest AIC."""
    return arma_forecasts(
        splits.select_trainable_meetings(Dataset(spark, data_dir).played)
    )


def next_fixture_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested match's main features: announced values if available, otherwise forecast from history."""
    run = _create_forecast_run(spark, data_dir)
    return run.per_request(run.upcoming).select(
        *(
            "request_id",
            "match_date",
            "scheduled",
            "day_name",
            "match_month",
            "venue",
            *COACH_COLUMNS,
            *OFFICIAL_COLUMNS,
        ),
        *side_column_names("scratch_count", "total_players", "sog"),
        *("lagged_total_goals", "combined_goals_range", "home_arena_avg_temp"),
        *(*side_column_names("travel_distance", "readiness"), "home_cf_pct"),
    )


def next_and_last_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each requested match's features with those of the pair's last meeting, as a sanity check."""
    run = _create_forecast_run(spark, data_dir)
    return beside_last_meeting(run.upcoming, run.history)


def forecast_chosen_model(
    spark: SparkSession, data_dir: str, choice: Mapping[str, str] | None = None
) -> DataFrame:
    """Return each request's forecast, test errors and pick, using the model that `choice` specifies for its tier."""
    run = _create_forecast_run(spark, data_dir, Training("chosen", choice or {}))
    return run.per_request(run.forecasts).select(
        "request_id",
        *side_column_names("team"),
        "n",
        "tier",
        "model",
        "forecast",
        *_ERROR_COLUMNS,
        *PICK_COLUMNS,
    )


def forecast_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test errors for every model in a request's tier, with the forecast and pick from the best model."""
    run = _create_forecast_run(spark, data_dir, Training("best"))
    return run.per_request(run.forecasts).select(
        "request_id",
        "model",
        "n",
        "tier",
        *_ERROR_COLUMNS,
        "is_best",
        "forecast",
        *PICK_COLUMNS,
    )


def forecast_stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's forecast, test errors and pick, using a tuned stacking ensemble of its tier's models."""
    run = _create_forecast_run(spark, data_dir, Training("stacked"))
    return run.per_request(run.forecasts.filter("is_best")).select(
        "request_id",
        *side_column_names("team"),
        "n",
        "tier",
        "forecast",
        *_ERROR_COLUMNS,
        *PICK_COLUMNS,
    )


def model_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for each requested pair's games and chosen model, with forecast, prediction interval and line."""
    return _create_forecast_run(spark, data_dir).chart()


def pair_input_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 features by importance for each requested pair's chosen model."""
    return _create_forecast_run(spark, data_dir).models.input_importance()


def pair_model_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run_before: str = "2026-01-01",
) -> DataFrame:
    """Save models trained on games before `first_run_before`, refit pairs that have changed and serve every request."""
    output_path = resolve_output_folder(spark, output_dir)
    store = ModelStore(spark, output_path)
    run = replace(_create_forecast_run(spark, data_dir), store=store)
    initial_run = replace(
        run, data=run.data.as_of(dt.date.fromisoformat(first_run_before))
    )
    run_concurrently(spark, initial_run.refresh_store, lambda: run.upcoming)
    changes = (
        run.refresh_store()
        .drop("n")
        .join(store.summaries().select(*PAIR_KEY, "fitted_run"), list(PAIR_KEY))
    )

    models = run.models
    run_concurrently(
        spark,
        lambda: write_table(run.chart(), output_path, "model_chart"),
        lambda: write_table(models.input_importance(), output_path, "input_importance"),
    )
    request_forecasts = run.per_request(lookup(run.forecasts, changes, PAIR_KEY))
    fitted_run = F.expr("if(action = 'none', NULL, fitted_run) AS fitted_run")
    return request_forecasts.select(
        "request_id",
        *PAIR_KEY,
        "previous_n",
        "n",
        "action",
        fitted_run,
        "model",
        "forecast",
        *_ERROR_COLUMNS,
        *PICK_COLUMNS,
    )


def matchday_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_date: str = "2026-02-21",
    mode: str = "chosen",
) -> DataFrame:
    """Write the line, forecast, pick and report by date for every match scheduled on or after `first_date`."""
    return run_matchdays(
        spark, data_dir, resolve_output_folder(spark, output_dir), first_date, mode
    )

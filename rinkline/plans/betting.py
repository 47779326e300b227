"""Queries for trend forecast evaluation, over/under picks and backtests."""

from pyspark.sql import DataFrame, SparkSession

from rinkline.dataset import Dataset
from rinkline.operators import picks
from rinkline.operators.trend import (
    build_chart_series,
    compute_holdout_errors,
    build_trend_history,
)
from rinkline.sources.schemas import PAIR_KEY


def trend_holdout_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's trend holdout errors and its next forecast with a 95% prediction interval."""
    return compute_holdout_errors(build_trend_history(Dataset(spark, data_dir).played))


def forecast_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's chart series: totals, trend, predictions, prediction interval and next forecast."""
    return build_chart_series(build_trend_history(Dataset(spark, data_dir).played))


def over_under_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the more likely direction and its probability for every line offered on a pair's next meeting."""
    lines = picks.compute_line_probabilities(trend_holdout_errors(spark, data_dir))
    return lines.select(*PAIR_KEY, "line", "direction", "probability")


def over_under_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the safest bet on each pair's next meeting, if its win probability exceeds 80%."""
    return picks.with_pick(
        trend_holdout_errors(spark, data_dir).select(
            *PAIR_KEY, "forecast", "sigma", "mean_total"
        )
    )


def settle_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle the trend's historical over/under picks for every line."""
    return picks.settle_lines(build_trend_history(Dataset(spark, data_dir).played))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the recommended bets, comparing actual win rate with predicted probability per season."""
    return picks.summarize_pick_results(
        picks.backtest_picks(build_trend_history(Dataset(spark, data_dir).played))
    )


def market_line_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the trend forecast against the bookmakers' line for each past game."""
    data = Dataset(spark, data_dir)
    return picks.settle_against_market(
        build_trend_history(data.played), data.odds, data.teams
    )

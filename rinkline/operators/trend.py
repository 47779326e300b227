"""Kalman filter forecasts of total goals per team pair, with holdout evaluation on the latest meetings."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rinkline.functions.betting import prediction_interval
from rinkline.functions.kalman import STEADY_STATE_DECAY, warm_up_factor
from rinkline.functions.numeric import error_metrics, nearest_integer
from rinkline.functions.tiers import SMALL_FROM, training_size
from rinkline.operators.head_to_head import mean_total
from rinkline.operators.sequence import in_order, decay_lookback, with_decayed_sums
from rinkline.operators.skew import apply_by_group_size, lookup
from rinkline.sources.schemas import GAME_ORDER, PAIR_KEY

# Number of preceding meetings that can still affect the current meeting's trend.
TREND_LOOKBACK = decay_lookback(STEADY_STATE_DECAY) + 1


def gap_change(window: WindowSpec) -> Column:
    """Return a meeting's contribution to `gap`, the offset between the filter level and the observed total.

    The gap is an exponentially decayed sum of differences between consecutive totals. Tracking it instead of the
    level ensures that a pair with a constant total gets exactly that total as its trend.
    """
    total_decrease = F.coalesce(
        F.lag("total_goals").over(window) - F.col("total_goals"), F.lit(0)
    )
    return STEADY_STATE_DECAY * total_decrease / warm_up_factor(F.col("position") - 1)


def trend_from_gap() -> Column:
    """Return the filter level after a meeting, derived from the decayed sum in `gap`."""
    return F.col("total_goals") + F.col("gap") * warm_up_factor(F.col("position"))


def build_trend_history(played: DataFrame) -> DataFrame:
    """Return each pair's numbered meetings with the post-game trend and the pre-game `prediction`."""

    def with_predictions(meetings: DataFrame, window: WindowSpec) -> DataFrame:
        meetings = with_decayed_sums(
            meetings.withColumn("gap", gap_change(window)),
            window,
            gap=STEADY_STATE_DECAY,
        )
        meetings = meetings.withColumn("total_goals_trend", trend_from_gap()).drop(
            "gap"
        )
        meetings = meetings.withColumn(
            "previous_trend", F.lag("total_goals_trend").over(window)
        )
        return meetings.withColumn(
            "prediction", nearest_integer(F.col("previous_trend"))
        )

    return in_order(
        played.select(*PAIR_KEY, *GAME_ORDER, "total_goals"),
        PAIR_KEY,
        with_predictions,
        TREND_LOOKBACK + 1,
    )


def trend_before(played: DataFrame) -> DataFrame:
    """Return the pair's meeting count and trend for each game, as of the start of the game date."""
    day_key = [*PAIR_KEY, "game_date"]
    prior_aggs = {
        "prior_meetings": F.min(F.col("position") - 1),
        "prior_trend": F.min_by("previous_trend", "position"),
    }

    def aggregate_over_window(games: DataFrame) -> DataFrame:
        prior_cols = (
            agg.over(Window.partitionBy(*day_key)).alias(name)
            for name, agg in prior_aggs.items()
        )
        return build_trend_history(games).select("game_id", *prior_cols)

    def aggregate_and_join(games: DataFrame) -> DataFrame:
        daily_trends = (
            build_trend_history(games)
            .groupBy(*day_key)
            .agg(*(agg.alias(name) for name, agg in prior_aggs.items()))
        )
        return lookup(games, daily_trends, day_key).select("game_id", *prior_aggs)

    return apply_by_group_size(
        played, PAIR_KEY, aggregate_over_window, aggregate_and_join
    )


def compute_holdout_errors(history: DataFrame) -> DataFrame:
    """Compute holdout errors, the next forecast and its prediction interval for each pair with enough meetings."""
    is_test = F.col("position") > training_size(F.col("length"))
    pair_metrics = (
        history.filter(F.col("length") >= SMALL_FROM)
        .withColumn("error", F.when(is_test, F.expr("total_goals - prediction")))
        .groupBy(*PAIR_KEY)
        .agg(
            F.count("error").alias("test_games"),
            *error_metrics(F.col("error")),
            nearest_integer(F.max_by("total_goals_trend", "position")).alias(
                "forecast"
            ),
            mean_total(),
        )
    )
    return pair_metrics.withColumns(
        prediction_interval(F.col("forecast"), F.col("sigma"))
    ).select(
        *PAIR_KEY,
        "test_games",
        "mae",
        "rmse",
        "sigma",
        "forecast",
        "band_low",
        "band_high",
        "mean_total",
    )


def build_chart_series(history: DataFrame) -> DataFrame:
    """Build each pair's forecast chart series: one row per past meeting, plus one for the next meeting."""
    position = F.col("position")
    length = F.col("length")
    trend = F.col("total_goals_trend")
    segment = (
        F.when(length < SMALL_FROM, "history")
        .when(position <= training_size(length), "train")
        .otherwise("test")
    )
    meetings = lookup(
        history, compute_holdout_errors(history).select(*PAIR_KEY, "sigma"), PAIR_KEY
    )
    points = meetings.withColumn(
        "point",
        F.explode(F.sequence(position, position + (position == length).cast("int"))),
    )
    is_past = F.col("point") == position
    points = points.select(
        *PAIR_KEY,
        "point",
        F.when(is_past, F.col("game_id")).alias("game_id"),
        F.when(is_past, segment).otherwise("next").alias("segment"),
        F.when(is_past, F.col("total_goals")).alias("total_goals"),
        F.when(is_past, trend).alias("trend"),
        F.when(is_past, F.col("prediction"))
        .otherwise(nearest_integer(trend))
        .alias("prediction"),
        "sigma",
    )
    sigma = F.when(F.col("segment").isin("test", "next"), F.col("sigma"))
    return points.withColumns(prediction_interval(F.col("prediction"), sigma)).drop(
        "sigma"
    )

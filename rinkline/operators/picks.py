"""Over/under recommendations and backtesting."""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkline.functions import betting
from rinkline.functions.calendar import season_label
from rinkline.functions.numeric import stddev_from_sums, ratio_or_zero, rounded_ratio
from rinkline.functions.tiers import SMALL_FROM, training_size
from rinkline.operators.odds import with_total_line
from rinkline.operators.sequence import with_running_totals
from rinkline.operators.skew import lookup
from rinkline.sources.schemas import PAIR_KEY
from rinkline.sources.storage import stage

OUTCOMES = ("success", "failure", "return")
PICK_COLUMNS = ("pick", "line", "probability")


def compute_line_probabilities(forecasts: DataFrame) -> DataFrame:
    """Return one row per forecast and offered line, with the more likely `direction` and its `probability`."""
    forecast = F.col("forecast")
    line = F.col("line")
    mean_total = F.col("mean_total")
    offered_lines = betting.lines_between(
        betting.lowest_line(mean_total), betting.highest_line(mean_total)
    )
    lines = forecasts.filter("sigma <> 0").withColumn("line", F.explode(offered_lines))
    return lines.withColumns(
        {
            "direction": betting.favored_side(forecast, line),
            "probability": betting.favored_side_probability(
                forecast, line, F.col("sigma")
            ),
        }
    )


def with_pick(
    forecasts: DataFrame, min_probability: float = betting.MIN_PROBABILITY
) -> DataFrame:
    """Add the highest-probability bet to rows with `forecast`, `sigma` and `mean_total`.

    The pick columns are null if no bet exceeds `min_probability`. The line farthest from the forecast has the
    highest probability, so only the lowest and highest lines are compared.
    """
    forecast = F.col("forecast")
    line = F.col("line")
    mean_total = F.col("mean_total")
    min_line = betting.lowest_line(mean_total)
    max_line = betting.highest_line(mean_total)
    bets = forecasts.withColumn(
        "line",
        F.when(forecast - min_line > max_line - forecast, min_line).otherwise(max_line),
    )
    bets = bets.withColumns(
        {
            "pick": betting.favored_side(forecast, line),
            "probability": betting.favored_side_probability(
                forecast, line, F.col("sigma")
            ),
        }
    )
    exceeds_threshold = F.try_divide(
        F.abs(forecast - line), "sigma"
    ) > NormalDist().inv_cdf(min_probability)
    return bets.select(
        *forecasts.columns,
        *(F.when(exceeds_threshold, F.col(name)).alias(name) for name in PICK_COLUMNS),
    )


def _outcome_counts(weight: Column) -> list[Column]:
    outcome = betting.settle_bet(F.col("pick"), F.col("line"), F.col("total_goals"))
    return [
        F.sum(F.when(outcome == name, weight).otherwise(0)).alias(f"{name}_count")
        for name in OUTCOMES
    ]


def settle_lines(
    predictions: DataFrame, min_line: float = 3.5, max_line: float = 8.5
) -> DataFrame:
    """Settle the picks implied by `prediction` against `total_goals`; return outcome counts and rates per line and direction."""
    line = F.explode(betting.lines_between(F.lit(min_line), F.lit(max_line))).alias(
        "line"
    )
    # Pre-aggregate games by predicted and actual total before exploding the lines.
    game_counts = (
        predictions.filter("prediction IS NOT NULL")
        .groupBy("prediction", "total_goals")
        .count()
    )
    picks = game_counts.select("*", line).withColumn(
        "pick", betting.pick_side(F.col("prediction"), F.col("line"))
    )
    all_line_directions = (
        predictions.sparkSession.range(1)
        .select(line)
        .selectExpr("line", "stack(2, 'over', 'under') AS pick")
    )
    counts = (
        picks.filter("pick IS NOT NULL")
        .unionByName(
            all_line_directions.withColumn("count", F.lit(0)), allowMissingColumns=True
        )
        .groupBy("line", F.col("pick").alias("direction"))
        .agg(*_outcome_counts(F.col("count")), F.sum("count").alias("calls"))
    )
    rates = {
        f"{name}_rate": ratio_or_zero(f"{name}_count", "calls") for name in OUTCOMES
    }
    return counts.withColumns(rates).drop("calls")


def backtest_picks(history: DataFrame) -> DataFrame:
    """Compute the pick for each meeting from `build_trend_history`, using only the pair's earlier meetings.

    The test errors known before a meeting form a contiguous range of the pair's history, so their standard deviation
    is derived from differences of running totals instead of being recomputed per meeting.
    """
    columns = (*PAIR_KEY, "position", "game_date", "total_goals", "prediction")
    error = F.expr("double(total_goals - prediction)")
    running_totals = with_running_totals(
        stage(history.select(*columns), "trend"),
        PAIR_KEY,
        goals=F.col("total_goals"),
        errors=error,
        squares=error * error,
    )
    prior_count = F.col("position") - 1
    train_size = F.col("trained")
    meetings = running_totals.filter(prior_count >= SMALL_FROM).withColumn(
        "trained", training_size(prior_count)
    )
    train_totals = running_totals.selectExpr(
        *PAIR_KEY,
        "position AS trained",
        "errors AS train_errors",
        "squares AS train_squares",
    )
    test_error_sum = F.expr("errors - train_errors") - error
    test_squared_error_sum = F.expr("squares - train_squares") - error * error
    forecasts = meetings.join(train_totals, [*PAIR_KEY, "trained"]).select(
        *columns,
        F.col("prediction").alias("forecast"),
        stddev_from_sums(
            test_error_sum, test_squared_error_sum, prior_count - train_size
        ).alias("sigma"),
        rounded_ratio(F.expr("goals - total_goals"), prior_count, 2).alias(
            "mean_total"
        ),
    )
    return with_pick(forecasts)


def summarize_pick_results(picks: DataFrame) -> DataFrame:
    """Compare the actual success rate of picks with their mean predicted probability, per season and direction."""
    summary = (
        picks.groupBy(season_label("game_date").alias("season"), "pick")
        .agg(
            F.count("pick").alias("picks"),
            *_outcome_counts(F.lit(1)),
            F.avg("probability").alias("mean_probability"),
        )
        .filter("picks > 0")
    )
    return summary.selectExpr(
        "* EXCEPT (mean_probability)",
        "success_count / picks AS success_rate",
        "mean_probability",
    )


def settle_against_market(
    history: DataFrame, odds: DataFrame, teams: DataFrame
) -> DataFrame:
    """Settle each prediction from `build_trend_history` against the bookmakers' line, dropping games without one."""
    games = history.filter("prediction IS NOT NULL").selectExpr(
        "game_id",
        "team_a AS home_team",
        "team_b AS away_team",
        "game_date AS match_date",
        "prediction",
        "total_goals",
    )
    odds_dates = odds.selectExpr("odds_date AS match_date").distinct()
    games = with_total_line(
        lookup(games, odds_dates, ["match_date"], "left_semi"), odds, teams
    )
    line = F.col("total_line")
    bets = games.filter(line.isNotNull()).select(
        "game_id", line, "prediction", "total_goals"
    )
    bets = bets.withColumn("pick", betting.pick_side(F.col("prediction"), line))
    return bets.withColumn(
        "outcome", betting.settle_bet(F.col("pick"), line, F.col("total_goals"))
    )

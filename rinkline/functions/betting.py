"""Over/under betting expressions. Total goals are modeled as normal around the forecast, with std deviation sigma."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rinkline.functions.numeric import normal_cdf

# Lines are offered in half-goal steps, from one goal below a pair's mean total up to 1.5 above it (exclusive).
LINE_STEP = 0.5
LINES_BELOW_MEAN = 1.0
LINES_ABOVE_MEAN = 1.5
# Probability threshold for recommending a bet, and the z-score of the 95% prediction interval.
MIN_PROBABILITY = 0.8
INTERVAL_Z_SCORE = 1.96


def lowest_line(mean_total: Column) -> Column:
    """Return the lowest line offered for a pair."""
    return F.rint(mean_total - LINES_BELOW_MEAN) + 0.0


def highest_line(mean_total: Column) -> Column:
    """Return the highest line offered for a pair."""
    return F.rint(mean_total + LINES_ABOVE_MEAN) - LINE_STEP


def lines_between(low: Column, high: Column) -> Column:
    """Return an array of all lines from `low` to `high`, inclusive."""
    steps = F.sequence(F.lit(0), ((high - low) / LINE_STEP).cast("int"))
    return F.transform(steps, lambda step: low + step * LINE_STEP)


def favored_side(forecast: Column, line: Column) -> Column:
    """Return 'over' if the forecast is above the line, otherwise 'under'."""
    return F.when(forecast > line, "over").otherwise("under")


def favored_side_probability(forecast: Column, line: Column, sigma: Column) -> Column:
    """Return the probability of the favored side, or null if `sigma` is zero or null."""
    return normal_cdf(F.try_divide(F.abs(forecast - line), sigma))


def pick_side(prediction: Column, line: Column) -> Column:
    """Return 'over' or 'under' for a prediction, or null if it equals the line."""
    return F.when(prediction > line, "over").when(prediction < line, "under")


def settle_bet(pick: Column, line: Column, total: Column) -> Column:
    """Return the bet outcome: 'success', 'failure' or 'return' (a push, stake refunded). Null if `pick` is null."""
    outcome = (
        F.when(total == line, "return")
        .when(pick_side(total, line) == pick, "success")
        .otherwise("failure")
    )
    return F.when(pick.isNotNull(), outcome)


def prediction_interval(center: Column, sigma: Column) -> dict[str, Column]:
    """Return the lower and upper bounds of the 95% prediction interval."""
    return {
        "band_low": center - INTERVAL_Z_SCORE * sigma,
        "band_high": center + INTERVAL_Z_SCORE * sigma,
    }

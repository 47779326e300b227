"""Temperature normals for each team's home city by calendar day."""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkline.operators.skew import lookup

# Normals cover the end year and this many years before it.
CLIMATE_LOOKBACK_YEARS = 20


def compute_temperature_normals(weather: DataFrame, end_year: int) -> DataFrame:
    """Compute the multi-year `avg_temp` per team and calendar day, weighting each date equally.

    `span_temp` is the mean over all dates from that day in the first year through that day in the last year.
    """
    first_year = end_year - CLIMATE_LOOKBACK_YEARS
    readings = weather.filter(
        F.col("obs_date").between(dt.date(first_year, 1, 1), dt.date(end_year, 12, 31))
    )
    readings = readings.dropna(subset="tavg").selectExpr(
        "*", "month(obs_date) AS month", "day(obs_date) AS day"
    )
    # Few readings share a date, so map-side aggregation would not help. Repartition once for both aggregations.
    day_keys = ("team", "month", "day")
    daily_temps = (
        readings.repartition(*day_keys)
        .groupBy(*day_keys, "obs_date")
        .agg(F.avg("tavg").alias("temp"))
    )
    year, temp = F.year("obs_date"), F.col("temp")
    calendar_day_stats = daily_temps.groupBy(*day_keys).agg(
        F.count("*").cast("int").alias("years"),
        F.sum(temp).alias("total"),
        F.max(F.when(year == first_year, temp)).alias("in_first_year"),
        F.max(F.when(year == end_year, temp)).alias("in_last_year"),
    )

    # A span is the full period minus the earlier days of the first year and the later days of the last year.
    window = Window.partitionBy("team").orderBy("month", "day")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prior_window = window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)

    def sum_over_span(column: str, agg_func: Callable[[str], Column]) -> Column:
        before_span = F.zeroifnull(agg_func("in_first_year").over(prior_window))
        last_year_agg = agg_func("in_last_year")
        after_span = F.zeroifnull(last_year_agg.over(full_window)) - F.zeroifnull(
            last_year_agg.over(running_window)
        )
        return F.sum(column).over(full_window) - before_span - after_span

    span_temp = F.when(
        F.expr("month <> 2 OR day <> 29"),
        sum_over_span("total", F.sum) / sum_over_span("years", F.count),
    )
    return calendar_day_stats.select(
        "team",
        "month",
        "day",
        "years",
        F.expr("total / years AS avg_temp"),
        span_temp.alias("span_temp"),
    )


def with_home_normal_temp(
    df: DataFrame, normals: DataFrame, date_col: str
) -> DataFrame:
    """Add the home city's `normal_temp` for the calendar day of `date_col`, or null if there are no readings."""
    keyed_df = df.withColumns(
        {"month": F.month(date_col), "day": F.dayofmonth(date_col)}
    )
    home_normals = normals.selectExpr(
        "team AS home_team", "month", "day", "avg_temp AS normal_temp"
    )
    return lookup(keyed_df, home_normals, ["home_team", "month", "day"]).drop(
        "month", "day"
    )


def build_climate_features(played: DataFrame, normals: DataFrame) -> DataFrame:
    """Return each game's home temperature normal. Nulls are imputed with the mean over all games and flagged `filled`."""
    games = with_home_normal_temp(
        played.select("game_id", "game_date", "home_team"), normals, "game_date"
    )
    games = games.withColumn("mean_temp", games.agg(F.avg("normal_temp")).scalar())
    return games.selectExpr(
        "game_id",
        "home_team",
        "coalesce(normal_temp, mean_temp) AS home_arena_avg_temp",
        "normal_temp IS NULL AS filled",
    )

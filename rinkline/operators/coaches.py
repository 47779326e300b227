"""Coach statistics and features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkline.functions.numeric import ratio_or_zero
from rinkline.functions.sides import (
    GOALS_AGAINST_SQL,
    GOALS_FOR_SQL,
    WON_SQL,
    side_column_names,
    home_minus_away,
)
from rinkline.operators.games import pivot_sides, unpivot_sides
from rinkline.operators.skew import apply_by_group_size, lookup, join_both_sides
from rinkline.sources.schemas import GAME_ORDER

# Maps each metric to the per-game SQL expression it averages.
COACH_METRIC_EXPRS = {
    "avg_scored": GOALS_FOR_SQL,
    "avg_conceded": GOALS_AGAINST_SQL,
    "win_rate": WON_SQL,
    "avg_sog": "coalesce({own}_sog, 0)",
    "avg_pim": "coalesce({own}_pim, 0)",
}
COACH_AVERAGE_COLUMNS = (
    *side_column_names(*(f"coach_{name}" for name in COACH_METRIC_EXPRS)),
    "home_coach_team_avg_scored",
)


def _get_coach_appearances(played: DataFrame, *shared: str) -> DataFrame:
    return unpivot_sides(
        played, *shared, coach="{own}_coach", **COACH_METRIC_EXPRS
    ).filter("coach IS NOT NULL")


def aggregate_coach_stats(played: DataFrame) -> DataFrame:
    """Compute each coach's averages over all home and away appearances."""
    averages = (F.avg(name).alias(name) for name in COACH_METRIC_EXPRS)
    return (
        _get_coach_appearances(played)
        .groupBy("coach")
        .agg(F.count("*").alias("games"), *averages)
    )


def aggregate_coach_team_stats(played: DataFrame) -> DataFrame:
    """Compute the game count and average goals scored per coach and team."""
    grouped = _get_coach_appearances(played).groupBy("coach", "team")
    return grouped.agg(
        F.count("*").alias("games"), F.avg("avg_scored").alias("avg_scored")
    )


def compute_coach_stats_asof(played: DataFrame) -> DataFrame:
    """Return each coach appearance with point-in-time stats from strictly earlier dates.

    Coaches with too many games for one task are pre-aggregated by day, so their window holds one row per date.
    """
    prior_window = (
        Window.partitionBy("coach")
        .orderBy(F.unix_date("game_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    day_keys = ["coach", "game_date"]
    prior_games = F.sum("games").over(prior_window)
    averages = (
        ratio_or_zero(F.sum(name).over(prior_window), prior_games).alias(name)
        for name in COACH_METRIC_EXPRS
    )
    stat_cols = (
        *day_keys,
        F.coalesce(prior_games, F.lit(0)).alias("prior_games"),
        *averages,
    )

    def compute_from_daily_totals(sides: DataFrame) -> DataFrame:
        daily_totals = sides.groupBy(*day_keys).agg(
            *(F.sum(name).alias(name) for name in ("games", *COACH_METRIC_EXPRS))
        )
        return lookup(
            sides.select("game_id", "side", *day_keys),
            daily_totals.select(*stat_cols),
            day_keys,
        )

    appearances = _get_coach_appearances(played, *GAME_ORDER).withColumn(
        "games", F.lit(1)
    )
    return apply_by_group_size(
        appearances,
        ["coach"],
        lambda sides: sides.select("game_id", "side", *stat_cols),
        compute_from_daily_totals,
    )


def coach_appearances_with_record(played: DataFrame) -> DataFrame:
    """Return one row per game and side with the coach's stats from earlier dates, defaulting to 0."""
    sides_without_coach = unpivot_sides(played, "game_id", coach="{own}_coach").filter(
        "coach IS NULL"
    )
    sides = compute_coach_stats_asof(played).unionByName(
        sides_without_coach, allowMissingColumns=True
    )
    return sides.select(
        "game_id", "side", "coach", "prior_games", *COACH_METRIC_EXPRS
    ).fillna(0)


def build_coach_features(
    played: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Build per-game features: both coaches' full-history averages, their differences and two interaction terms.

    If `group_keys` are given (e.g. the pair key), averages are computed within each group. They include the current
    and later games; use `compute_coach_stats_asof` where that would cause data leakage.
    """
    sums = (F.sum(name).alias(name) for name in COACH_METRIC_EXPRS)
    coach_team_keys = [*group_keys, "coach", "team"]
    coach_team_totals = (
        _get_coach_appearances(played, *group_keys)
        .groupBy(*coach_team_keys)
        .agg(F.count("*").alias("games"), *sums)
    )
    coach_stats = coach_team_totals.groupBy(*group_keys, "coach").agg(
        *(F.expr(f"sum({n}) / sum(games) AS coach_{n}") for n in COACH_METRIC_EXPRS)
    )
    home_coach_stats = coach_team_totals.selectExpr(
        *group_keys,
        "coach AS home_coach",
        "team AS home_team",
        "avg_scored / games AS home_coach_team_avg_scored",
    )
    games = played.select(
        "game_id",
        *group_keys,
        *side_column_names("coach"),
        "home_team",
        "home_sog",
        "away_goalies_savepctg",
    )
    games = lookup(
        join_both_sides(games, coach_stats, "coach", group_keys),
        home_coach_stats,
        [*group_keys, "home_coach", "home_team"],
    )
    comparison_cols = coach_comparison_columns()
    return (
        games.fillna(0)
        .withColumns(comparison_cols)
        .select("game_id", *COACH_AVERAGE_COLUMNS, *comparison_cols)
    )


def with_coach_averages(played: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Add the same averages as `build_coach_features` in a single shuffle. Each group must fit in one task."""
    sides = unpivot_sides(
        played.repartition(*group_keys),
        *played.columns,
        coach="{own}_coach",
        **COACH_METRIC_EXPRS,
    )

    def average_by_coach(name: str, *extra_keys: str) -> Column:
        return F.when(F.isnull("coach"), 0.0).otherwise(
            F.avg(name).over(Window.partitionBy("coach", *group_keys, *extra_keys))
        )

    averages = {
        f"coach_{name}": average_by_coach(name) for name in COACH_METRIC_EXPRS
    } | {"coach_team_avg_scored": average_by_coach("avg_scored", "team")}
    return pivot_sides(
        sides.withColumns(averages), played.columns, list(averages)
    ).select(*played.columns, *COACH_AVERAGE_COLUMNS)


def coach_comparison_columns() -> dict[str, Column]:
    """Return home-minus-away differences and two interaction terms based on `COACH_AVERAGE_COLUMNS`."""
    return {
        **home_minus_away(
            coach_scored_diff="{own}_coach_avg_scored",
            coach_conceded_diff="{own}_coach_avg_conceded",
            coach_win_rate_diff="{own}_coach_win_rate",
            coach_sog_diff="{own}_coach_avg_sog",
            coach_pim_diff="{own}_coach_avg_pim",
        ),
        "coach_offense_power": F.expr("home_coach_avg_scored * home_sog"),
        "coach_defense_strength": F.expr(
            "away_coach_avg_conceded * away_goalies_savepctg"
        ),
    }

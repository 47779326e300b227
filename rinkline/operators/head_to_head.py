"""Head-to-head statistics per team pair: history, baselines, categorical modes and model-free forecasts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from rinkline.functions.calendar import REGULAR_SEASON
from rinkline.functions.kalman import final_levels
from rinkline.functions.numeric import nearest_integer, rounded_ratio
from rinkline.functions.sides import side_column_names
from rinkline.operators.games import unpivot_sides, pair_key_columns
from rinkline.operators.packing import shuffle_with_packed_integers
from rinkline.operators.sequence import in_order, get_latest_games
from rinkline.operators.skew import apply_by_group_size, join_both_sides
from rinkline.sources.schemas import GAME_ORDER, PAIR_KEY, UNKNOWN

RECENT_MEETINGS = 10
# Weight in the model-free blend for a team's games on the same side (home or away) as its upcoming game.
SAME_SIDE_WEIGHT = 0.6


def count_meetings(games: DataFrame) -> DataFrame:
    """Count the `meetings` for each pair of distinct teams in `games`."""
    pairs = games.filter("home_team <> away_team").withColumns(pair_key_columns())
    return pairs.groupBy(*PAIR_KEY).agg(F.count("*").alias("meetings"))


def mean_total() -> Column:
    """Return the `mean_total` aggregate, rounded to two decimals. This is the baseline for over/under lines."""
    return rounded_ratio(F.sum("total_goals"), F.count("*"), 2).alias("mean_total")


def result_columns() -> dict[str, Column]:
    """Return the `meeting_no`, `winner` and `goal_difference` expressions. Requires a `position` column."""
    margin = F.expr("home_score - away_score")
    winner = (
        F.when(margin > 0, F.col("home_team"))
        .when(margin < 0, F.col("away_team"))
        .otherwise("Tie")
    )
    return {
        "meeting_no": F.col("position"),
        "winner": winner,
        "goal_difference": margin,
    }


def lagged_result_columns(window: WindowSpec) -> dict[str, Column]:
    """Return the previous meeting's goal difference and total goals. A first meeting gets 0 and its own total."""
    return {
        "lagged_goal_difference": F.lag(F.expr("home_score - away_score"), 1, 0).over(
            window
        ),
        "lagged_total_goals": F.coalesce(
            F.lag("total_goals").over(window), "total_goals"
        ),
    }


def build_meeting_history(played: DataFrame) -> DataFrame:
    """Return each pair's meetings, numbered chronologically, with current and lagged results."""
    meetings = played.select(
        *PAIR_KEY, *GAME_ORDER, *side_column_names("team", "score"), "total_goals"
    )
    history = in_order(
        meetings,
        PAIR_KEY,
        lambda df, window: df.withColumns(lagged_result_columns(window)),
        lookback=1,
    )
    history = history.withColumns(result_columns())
    output_cols = (
        "winner",
        "total_goals",
        "goal_difference",
        "lagged_goal_difference",
        "lagged_total_goals",
    )
    return history.select(
        "game_id", *PAIR_KEY, "meeting_no", "game_date", "home_team", *output_cols
    )


def _expand_pair_directions(matchup_stats: DataFrame) -> DataFrame:
    """Return both home/away orderings of each pair, with that ordering's stats in `hosted` and the reverse in `visited`."""
    struct_sql = f"struct({', '.join(name for name in matchup_stats.columns if name not in side_column_names('team'))})"
    stacked = matchup_stats.selectExpr(
        f"""stack(2, home_team, away_team, {struct_sql}, NULL, away_team, home_team, NULL, {struct_sql})
        AS (home_team, away_team, hosted, visited)"""
    )
    return stacked.groupBy(*side_column_names("team")).agg(
        F.max("hosted").alias("hosted"), F.max("visited").alias("visited")
    )


def compute_pair_baselines(played: DataFrame) -> DataFrame:
    """Compute each pair's mean total goals, with the regular-season date range for each home/away ordering."""
    regular_season_date = F.when(
        F.col("game_type") == REGULAR_SEASON, F.col("game_date")
    )
    matchup_stats = played.groupBy(*side_column_names("team")).agg(
        F.count("*").alias("games"),
        F.sum("total_goals").alias("goals"),
        F.min(regular_season_date).alias("first_regular"),
        F.max(regular_season_date).alias("last_regular"),
    )
    game_count, goal_count = (
        F.expr(f"coalesce(hosted.{n}, 0) + coalesce(visited.{n}, 0)")
        for n in ("games", "goals")
    )
    return _expand_pair_directions(matchup_stats).select(
        *side_column_names("team"),
        game_count.alias("meetings"),
        F.expr("coalesce(hosted.games, 0) AS hosted"),
        rounded_ratio(goal_count, game_count, 2).alias("mean_total"),
        "hosted.first_regular",
        "hosted.last_regular",
    )


def _blend_home_away(same_side_col: str, other_side_col: str) -> Column:
    same_side = F.coalesce(same_side_col, F.lit(0.0))
    other_side = F.coalesce(other_side_col, F.lit(0.0))
    weighted_avg = SAME_SIDE_WEIGHT * same_side + (1 - SAME_SIDE_WEIGHT) * other_side
    return F.when((same_side != 0) & (other_side != 0), weighted_avg).otherwise(
        same_side + other_side
    )


def compute_blended_forecasts(played: DataFrame) -> DataFrame:
    """Compute a `forecast` for both orderings of each pair by blending recent goal totals at each team's rink.

    Within a pair, one team's home games are the other's away games, so the blend is the same for both teams.
    """
    recent_games = get_latest_games(
        played.select(*side_column_names("team"), *GAME_ORDER, "total_goals"),
        side_column_names("team"),
        RECENT_MEETINGS,
    )
    means = _expand_pair_directions(
        recent_games.groupBy(*side_column_names("team")).agg(
            F.avg("total_goals").alias("mean")
        )
    )
    blends = means.select(
        *side_column_names("team"),
        _blend_home_away("hosted.mean", "visited.mean").alias("blend"),
    )
    return blends.withColumn("forecast", nearest_integer(F.col("blend")))


def compute_small_sample_forecasts(played: DataFrame) -> DataFrame:
    """Extend `compute_blended_forecasts` with the same blend over each team's recent games against any opponent."""
    recent_games = get_latest_games(
        unpivot_sides(played, *GAME_ORDER, "total_goals"),
        ["team", "side"],
        RECENT_MEETINGS,
    )
    means = recent_games.groupBy("team").agg(
        F.expr("avg(total_goals) FILTER (WHERE side = 'home') AS hosted"),
        F.expr("avg(total_goals) FILTER (WHERE side = 'away') AS visited"),
    )
    pairs = (
        compute_blended_forecasts(played)
        .withColumns(pair_key_columns())
        .join(count_meetings(played), list(PAIR_KEY))
    )
    all_games_blend = (
        _blend_home_away("home_hosted", "home_visited")
        + _blend_home_away("away_visited", "away_hosted")
    ) / 2
    return join_both_sides(pairs, means).select(
        *side_column_names("team"),
        "meetings",
        "blend",
        all_games_blend.alias("all_games_blend"),
        "forecast",
    )


def compute_recent_kalman_levels(
    meetings: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return per-pair arrays of the `last` values of `columns` and their Kalman `levels` over recent meetings."""
    values_sql = f"array({', '.join(f'double({name})' for name in columns)}) AS values"
    meetings = meetings.select(*PAIR_KEY, *GAME_ORDER, *columns).fillna(
        0, list(columns)
    )
    recent_games = shuffle_with_packed_integers(
        meetings, lambda df: get_latest_games(df, PAIR_KEY, RECENT_MEETINGS)
    )
    recent_games = recent_games.selectExpr(*PAIR_KEY, "recency", values_sql)
    chronological_values = F.sort_array(
        F.collect_list(F.struct("recency", "values")), asc=False
    )["values"]
    series = recent_games.groupBy(*PAIR_KEY).agg(chronological_values.alias("series"))
    return series.select(
        *PAIR_KEY,
        final_levels(F.col("series")).alias("levels"),
        F.element_at("series", -1).alias("last"),
    )


def get_integer_columns(df: DataFrame) -> set[str]:
    """Return the names of integer columns. These hold counts, so their forecasts are rounded."""
    return {
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    }


def forecast_statistics(meetings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per pair and statistic with its next-meeting forecast and last observed value."""
    name_literals = ", ".join(f"'{name}'" for name in columns)
    levels = compute_recent_kalman_levels(meetings, columns).selectExpr(
        *PAIR_KEY,
        f"inline(arrays_zip(array({name_literals}), levels, last)) AS (feature, level, last_value)",
    )
    is_count = F.col("feature").isin(
        sorted(get_integer_columns(meetings) & set(columns))
    )
    next_value = F.when(is_count, nearest_integer(F.col("level"))).otherwise(
        F.col("level")
    )
    return levels.select(
        *PAIR_KEY, "feature", next_value.alias("next_value"), "last_value"
    )


def compute_category_modes(meetings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the overall and recent mode per pair and categorical column, breaking ties by smallest value.

    Modes are selected from aggregated counts, which avoids collecting a pair's values into a list.
    """
    meetings = meetings.select(*PAIR_KEY, *GAME_ORDER, *columns)
    unpivot_sql = f"stack({len(columns)}, {', '.join(f'{name!r}, {name}' for name in columns)}) AS (feature, value)"

    def get_mode(count_col: str) -> Column:
        mode_sql = f"min(struct(-{count_col}, value)) FILTER (WHERE value IS NOT NULL AND {count_col} > 0)"
        return F.coalesce(F.expr(mode_sql)["value"], F.lit(UNKNOWN))

    def aggregate_modes(occurrences: DataFrame) -> DataFrame:
        counts = occurrences.groupBy(*PAIR_KEY, "feature", "value").agg(
            *(F.sum(n).alias(n) for n in ("overall", "recent"))
        )
        return counts.groupBy(*PAIR_KEY, "feature").agg(
            F.count("value").alias("distinct_values"),
            get_mode("overall").alias("usual_value"),
            get_mode("recent").alias("recent_value"),
        )

    def aggregate_small_groups(df: DataFrame) -> DataFrame:
        recency = F.row_number().over(
            Window.partitionBy(*PAIR_KEY).orderBy(*map(F.desc, GAME_ORDER))
        )
        df = df.withColumn("recent", (recency <= RECENT_MEETINGS).cast("int"))
        return aggregate_modes(
            df.selectExpr(*PAIR_KEY, unpivot_sql, "1 AS overall", "recent")
        )

    def aggregate_large_groups(df: DataFrame) -> DataFrame:
        recent_values = get_latest_games(df, PAIR_KEY, RECENT_MEETINGS).selectExpr(
            *PAIR_KEY, unpivot_sql, "0 AS overall", "1 AS recent"
        )
        return aggregate_modes(
            df.selectExpr(
                *PAIR_KEY, unpivot_sql, "1 AS overall", "0 AS recent"
            ).unionByName(recent_values)
        )

    return apply_by_group_size(
        meetings, PAIR_KEY, aggregate_small_groups, aggregate_large_groups
    )

"""Game features computed only from each team pair's head-to-head meetings.

The league-wide definitions simplify within a pair. Both teams play the same games, so they have the same rest
days and recent totals, and travel distance is either zero or the distance between their two cities.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rinkline.functions.calendar import season_year
from rinkline.functions.geodesy import distance_km
from rinkline.functions.kalman import STEADY_STATE_DECAY
from rinkline.functions.sides import (
    POINTS_SQL,
    WON_SQL,
    side_column_names,
    format_for_side,
    per_side_columns,
)
from rinkline.operators import form, travel
from rinkline.operators.climate import with_home_normal_temp
from rinkline.operators.coaches import (
    COACH_AVERAGE_COLUMNS,
    coach_comparison_columns,
    build_coach_features,
    with_coach_averages,
)
from rinkline.operators.games import join_feature_groups, pair_key_columns
from rinkline.operators.head_to_head import lagged_result_columns, result_columns
from rinkline.operators.roster import with_scratch_counts
from rinkline.operators.sequence import (
    apply_in_single_window,
    in_order,
    with_decayed_sums,
)
from rinkline.operators.skew import (
    apply_by_group_size,
    lookup,
    join_both_sides,
    team_lookup,
)
from rinkline.operators.standings import GROUP_COLUMNS, POSITION_PARTITION_KEYS
from rinkline.operators.trend import TREND_LOOKBACK, gap_change, trend_from_gap
from rinkline.sources.schemas import GAME_ORDER, PAIR_KEY
from rinkline.sources.storage import stage

_RESULT_COLUMNS = (
    *PAIR_KEY,
    *GAME_ORDER,
    "total_goals",
    *side_column_names("team", "score"),
)
_DAILY_COLUMNS = ("morning", "full_range", "home_arena_avg_temp", "filled", "lead")
_LAGGED_COLUMNS = ("lagged_goal_difference", "lagged_total_goals")
_STRENGTH_COLUMNS = ("home_sog", "away_goalies_savepctg")
# Output columns of the per-pair step. Features derived from these are added after the last shuffle.
_MEETING_COLUMNS = (
    *(
        "game_id",
        "total_goals",
        *side_column_names("team", "score"),
        "position",
        "length",
        "moved",
        "rest",
        "fatigue_per_km",
        "gap",
    ),
    *(*_LAGGED_COLUMNS, *_DAILY_COLUMNS, *COACH_AVERAGE_COLUMNS, *_STRENGTH_COLUMNS),
)


def build_pair_history_features(
    played_games: DataFrame, teams: DataFrame, scratches: DataFrame, normals: DataFrame
) -> DataFrame:
    """Build within-pair history, trend, travel, form, standings, climate, coach and scratch features per played game."""
    games = stage(
        played_games.select(
            *_RESULT_COLUMNS,
            *side_column_names("abbrev", "coach", "sog", "pim"),
            "away_goalies_savepctg",
        ),
        "meetings",
    )
    meetings = apply_by_group_size(
        games,
        PAIR_KEY,
        partial(_build_small_pair_features, normals),
        partial(_build_oversized_pair_features, normals),
    )
    scratch_counts = with_scratch_counts(
        games.select("game_id", *side_column_names("abbrev")), scratches
    )
    team_attributes = travel.with_default_location(teams).select(
        "team", "league", *GROUP_COLUMNS, "lat", "lon"
    )
    meetings = join_both_sides(
        join_feature_groups(meetings, scratch_counts), team_attributes, join=team_lookup
    ).fillna(0, _STRENGTH_COLUMNS)
    route_km = distance_km("home_lat", "home_lon", "away_lat", "away_lon")

    def build_position_sql(keys: tuple[str, ...]) -> str:
        same_group_sql = " AND ".join(f"home_{key} = away_{key}" for key in keys)
        return f"if({same_group_sql} AND if({{own}}_team = team_a, lead < 0, lead > 0), 2, 1)"

    side_columns = per_side_columns(
        travel_distance="route_km * if(position = 1, int('{own}' = 'away'), moved)",
        days_since_last_trip="rest",
        travel_fatigue="route_km * fatigue_per_km",
        winrate="if({own}_team = team_a, morning.team_a, morning.team_b)",
        goals_range="morning.goals_range",
        **{
            name: build_position_sql(keys)
            for name, keys in POSITION_PARTITION_KEYS.items()
        },
    )
    trend_columns = {
        "total_goals_trend": trend_from_gap(),
        "is_latest": F.expr("position = length"),
    }
    feature_columns = {**result_columns(), **trend_columns, **side_columns}
    coach_comparisons = coach_comparison_columns()
    features = meetings.withColumns(
        {**pair_key_columns(), "route_km": route_km}
    ).withColumns(feature_columns | coach_comparisons)
    features = form.with_imputed_ranges(features).withColumns(
        travel.long_trip_columns()
    )
    return features.select(
        *(
            "game_id",
            *PAIR_KEY,
            *side_column_names("team", *GROUP_COLUMNS),
            *_LAGGED_COLUMNS,
            "home_arena_avg_temp",
            "filled",
            *feature_columns,
        ),
        *(
            *side_column_names("team_goals_range_last"),
            "combined_goals_range",
            *side_column_names("long_trip"),
        ),
        *(
            *COACH_AVERAGE_COLUMNS,
            *coach_comparisons,
            *side_column_names("abbrev", "scratch_count"),
        ),
    )


def _build_small_pair_features(normals: DataFrame, games: DataFrame) -> DataFrame:
    """Build meeting features for pairs that fit in one task. All windows share a single shuffle on the pair key."""
    games = with_home_normal_temp(
        games.drop(*PAIR_KEY, *side_column_names("abbrev")), normals, "game_date"
    ).withColumns(pair_key_columns())
    meetings = apply_in_single_window(
        with_coach_averages(games, PAIR_KEY), PAIR_KEY, _with_meeting_window_features
    )
    meetings = meetings.selectExpr(
        "*", "1 AS games", "total_goals AS most", "total_goals AS fewest"
    )
    return _with_daily_features(meetings).select(*_MEETING_COLUMNS)


def _build_oversized_pair_features(normals: DataFrame, games: DataFrame) -> DataFrame:
    """Build meeting features for oversized pairs. Daily features are computed on one row per pair, date and home team.

    The number of dates bounds a pair's aggregated rows, so plain windows are safe regardless of its game count.
    """
    lookback = max(travel.FATIGUE_LOOKBACK, TREND_LOOKBACK)
    day_keys = ["game_date", *side_column_names("team")]
    ordered = stage(
        in_order(
            games.select(*_RESULT_COLUMNS, *_STRENGTH_COLUMNS),
            PAIR_KEY,
            _with_meeting_window_features,
            lookback,
        ),
        "ordered-meetings",
    )
    daily_stats = ordered.groupBy(*PAIR_KEY, *day_keys).agg(
        F.min(F.struct("position", "form", *side_column_names("score"))).alias(
            "opener"
        ),
        F.count("*").alias("games"),
        F.max("total_goals").alias("most"),
        F.min("total_goals").alias("fewest"),
    )
    daily_stats = _with_daily_features(
        with_home_normal_temp(
            daily_stats.select("*", "opener.*"), normals, "game_date"
        ).repartition(*PAIR_KEY)
    )
    return join_feature_groups(
        lookup(ordered, daily_stats.select(*day_keys, *_DAILY_COLUMNS), day_keys),
        build_coach_features(games, PAIR_KEY),
    ).select(*_MEETING_COLUMNS)


def _pair_member_expr(team_column: str, sql_template: str) -> Column:
    """Evaluate a per-side SQL template for the team in `team_column`, whether it is home or away."""
    return F.expr(
        f"if(home_team = {team_column}, {format_for_side(sql_template, 'home')}, {format_for_side(sql_template, 'away')})"
    )


def _with_meeting_window_features(meetings: DataFrame, window: WindowSpec) -> DataFrame:
    venue_changed = F.coalesce(
        F.lag("home_team").over(window) != F.col("home_team"), F.lit(False)
    ).cast("int")
    meetings = meetings.withColumns(
        {
            "moved": venue_changed,
            "rest": travel.rest_days(window),
            "gap": gap_change(window),
        }
    )
    meetings = meetings.withColumn(
        "fatigue_per_km", travel.trip_fatigue(F.col("moved"), F.col("rest"))
    )
    meetings = with_decayed_sums(
        meetings, window, fatigue_per_km=travel.FATIGUE_DECAY, gap=STEADY_STATE_DECAY
    )
    winrates = (
        form.recent_winrate(_pair_member_expr(team_column, WON_SQL), window).alias(
            team_column
        )
        for team_column in PAIR_KEY
    )
    recent_form = F.struct(
        form.rolling_goals_range(window).alias("goals_range"), *winrates
    )
    return meetings.withColumns({"form": recent_form, **lagged_result_columns(window)})


def _with_daily_features(daily_stats: DataFrame) -> DataFrame:
    """Add features shared by same-day games. Each input row summarizes one or more `games` of a pair, date and home team."""
    pair_window = Window.partitionBy(*PAIR_KEY)
    day_window = Window.partitionBy(*PAIR_KEY, "game_date")
    # Only one game per day counts toward a team's points: its first home game, otherwise its first away game.
    points = [
        F.max_by(
            _pair_member_expr(team_column, POINTS_SQL),
            F.expr(f"struct(home_team = {team_column}, -position)"),
        ).over(day_window)
        for team_column in PAIR_KEY
    ]
    mean_temp = F.expr("sum(games * normal_temp)").over(pair_window) / F.expr(
        "sum(nvl2(normal_temp, games, NULL))"
    ).over(pair_window)
    daily_stats = daily_stats.withColumns(
        {
            "morning": F.min_by("form", "position").over(day_window),
            "gain": F.when(
                F.col("position") == F.min("position").over(day_window),
                points[0] - points[1],
            ),
            "full_range": F.max("most").over(pair_window)
            - F.min("fewest").over(pair_window),
            "home_arena_avg_temp": F.coalesce("normal_temp", mean_temp),
        }
    )
    season_window = Window.partitionBy(*PAIR_KEY, season_year("game_date")).orderBy(
        "game_date"
    )
    return daily_stats.withColumns(
        {"filled": F.isnull("normal_temp"), "lead": F.sum("gain").over(season_window)}
    )

"""Training tables assembled from the feature groups.

Each group is computed from a narrow staged copy of the games, then joined on `game_id`, which has no skew.
"""

from pyspark.sql import DataFrame

from rinkline.functions.sides import side_column_names
from rinkline.operators.box_score import with_home_advantage, with_shot_shares
from rinkline.operators.climate import build_climate_features
from rinkline.operators.coaches import compute_coach_stats_asof
from rinkline.operators.form import build_form_features
from rinkline.operators.games import (
    pivot_sides,
    join_feature_groups,
    fill_missing_values,
    with_tournament_stage,
)
from rinkline.operators.roster import with_readiness, with_scratch_counts
from rinkline.operators.skew import join_both_sides
from rinkline.operators.standings import compute_standings_asof
from rinkline.operators.travel import build_travel_features
from rinkline.operators.trend import trend_before
from rinkline.sources.schemas import GAME_ORDER, PAIR_KEY
from rinkline.sources.storage import stage

_INPUT_COLUMNS = (
    *PAIR_KEY,
    *GAME_ORDER,
    *side_column_names("team", "score", "coach", "sog", "pim"),
    "total_goals",
)

PREGAME_NUMERIC_COLUMNS = (
    *side_column_names(
        "travel_distance",
        "travel_fatigue",
        "days_since_last_trip",
        "winrate",
        "coach_win_rate",
    ),
    *side_column_names("points", "league_position", "scratch_count"),
    "home_arena_avg_temp",
    "prior_meetings",
    "prior_trend",
)
PREGAME_COLUMNS = (
    "game_id",
    "game_date",
    "season",
    "tournament_stage",
    *PREGAME_NUMERIC_COLUMNS,
    "total_goals",
)


def finalize_features(games: DataFrame) -> DataFrame:
    """Add row-level features and fill missing values. Expects `build_pair_history_features` output with all game columns."""
    return fill_missing_values(
        with_readiness(
            with_tournament_stage(with_shot_shares(with_home_advantage(games)))
        )
    )


def build_pregame_features(
    played: DataFrame, teams: DataFrame, scratches: DataFrame, normals: DataFrame
) -> DataFrame:
    """Return each played game with its label and league-wide features, using only results from earlier dates."""
    games = stage(
        with_tournament_stage(played).select(
            *_INPUT_COLUMNS, "season", "tournament_stage"
        ),
        "games",
    )
    coach_stats = compute_coach_stats_asof(games).withColumnRenamed(
        "win_rate", "coach_win_rate"
    )
    standings = compute_standings_asof(games, teams, list_idle=False).select(
        "team", "game_date", "points", "league_position"
    )
    features = join_feature_groups(
        with_scratch_counts(
            games.select(*GAME_ORDER, "season", "tournament_stage", "total_goals"),
            scratches,
        ),
        pivot_sides(coach_stats, ["game_id"], ["coach_win_rate"]),
        join_both_sides(
            games.select(*GAME_ORDER, *side_column_names("team")),
            standings,
            "team",
            ["game_date"],
        ),
        trend_before(games),
        build_travel_features(games, teams),
        build_form_features(games),
        build_climate_features(games, normals),
    )
    return features.fillna(0, side_column_names("coach_win_rate")).select(
        *PREGAME_COLUMNS
    )

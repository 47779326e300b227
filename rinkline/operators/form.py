"""Per-team game logs, lagged goal totals and rolling form features."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rinkline.functions.calendar import season_label
from rinkline.functions.sides import (
    GOALS_AGAINST_SQL,
    OPPONENT_SQL,
    POINTS_SQL,
    GOALS_FOR_SQL,
    WON_SQL,
    side_column_names,
    per_side_columns,
)
from rinkline.operators.games import pivot_sides, unpivot_sides
from rinkline.operators.sequence import in_order, get_latest_games
from rinkline.operators.skew import join_both_sides, team_lookup
from rinkline.sources.schemas import GAME_ORDER

RANGE_WINDOW_GAMES = 10
WINRATE_WINDOW_GAMES = 5


def build_team_game_log(played: DataFrame, teams: DataFrame) -> DataFrame:
    """Return one row per team and game, from that team's perspective and numbered across seasons."""
    side_exprs = {
        "scored": GOALS_FOR_SQL,
        "conceded": GOALS_AGAINST_SQL,
        "points": POINTS_SQL,
        "coach": "{own}_coach",
        "sog": "{own}_sog",
        "pim": "{own}_pim",
    }
    hierarchy_cols = ("league", "conference", "division")
    sides = in_order(
        unpivot_sides(played, *GAME_ORDER, opponent=OPPONENT_SQL, **side_exprs),
        ["team"],
    )
    sides = team_lookup(sides, teams.select("team", *hierarchy_cols), ["team"])
    sides = sides.withColumns(
        {"season": season_label("game_date"), "game_no": F.col("position")}
    )
    return sides.select(
        "game_id",
        "side",
        "team",
        "opponent",
        *hierarchy_cols,
        "season",
        "game_date",
        "game_no",
        *side_exprs
    )


def compute_lagged_totals(played: DataFrame) -> DataFrame:
    """For each game, return the total goals in each side's previous game.

    A team's first game falls back to its own total; a team with only one game gets the overall mean.
    """

    def with_lagged_total(sides: DataFrame, window: WindowSpec) -> DataFrame:
        fallback = F.when(F.col("length") > 1, F.col("total_goals"))
        return sides.withColumn(
            "lagged_total", F.coalesce(F.lag("total_goals").over(window), fallback)
        )

    sides = in_order(
        unpivot_sides(played, *GAME_ORDER, "total_goals"),
        ["team"],
        with_lagged_total,
        lookback=1,
    )
    games = pivot_sides(sides, ["game_id", "total_goals"], ["lagged_total"])
    games = games.withColumn("mean_total", played.agg(F.avg("total_goals")).scalar())
    return games.withColumns(
        per_side_columns(lagged_total="coalesce({own}_lagged_total, mean_total)")
    ).drop("mean_total")


def rolling_goals_range(window: WindowSpec) -> Column:
    """Return the rolling range (max - min) of total goals over preceding games, or null if there are none."""
    rolling_window = window.rowsBetween(-RANGE_WINDOW_GAMES, -1)
    return F.max("total_goals").over(rolling_window) - F.min("total_goals").over(
        rolling_window
    )


def recent_winrate(won: Column, window: WindowSpec) -> Column:
    """Return the rolling win rate over preceding games, or null until the window is full."""
    rolling_window = window.rowsBetween(-WINRATE_WINDOW_GAMES, -1)
    return F.when(
        F.count("*").over(rolling_window) == WINRATE_WINDOW_GAMES,
        F.sum(won).over(rolling_window) / WINRATE_WINDOW_GAMES,
    )


def compute_form_asof(sides: DataFrame) -> DataFrame:
    """Compute each team's form as of the start of each game date. Requires `total_goals` and `won` in `sides`.

    Only the last few games of a date can fall in a later date's rolling window. Filtering to those bounds the
    partition size by the number of dates, regardless of how many games a team plays.
    """
    window = Window.partitionBy("team").orderBy(*GAME_ORDER)
    form = get_latest_games(
        sides, ["team", "game_date"], max(RANGE_WINDOW_GAMES, WINRATE_WINDOW_GAMES)
    ).select(
        "team",
        "game_date",
        F.lag("game_date").over(window).alias("previous_date"),
        rolling_goals_range(window).alias("goals_range"),
        recent_winrate(F.col("won"), window).alias("winrate"),
    )
    return form.filter("previous_date IS DISTINCT FROM game_date").drop("previous_date")


def with_imputed_ranges(games: DataFrame) -> DataFrame:
    """Impute a null `goals_range` (no prior games) with `full_range`, and add the sum of both sides' ranges."""
    games = games.withColumns(
        per_side_columns(
            team_goals_range_last="coalesce({own}_goals_range, full_range)"
        )
    )
    return games.withColumn(
        "combined_goals_range",
        F.expr("home_team_goals_range_last + away_team_goals_range_last"),
    )


def build_form_features(played: DataFrame) -> DataFrame:
    """Build each side's rolling win rate and total goals range per game, using strictly earlier dates."""
    form = compute_form_asof(
        unpivot_sides(played, *GAME_ORDER, "total_goals", won=WON_SQL)
    )
    games = join_both_sides(
        played.select(*GAME_ORDER, *side_column_names("team")),
        form,
        shared=["game_date"],
    )
    games = games.withColumn(
        "full_range", played.agg(F.max("total_goals") - F.min("total_goals")).scalar()
    )
    games = with_imputed_ranges(games)
    return games.select(
        "game_id",
        *side_column_names("winrate", "team_goals_range_last"),
        "combined_goals_range"
    )

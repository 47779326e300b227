"""Pre-game features for upcoming matches, including pairs with no prior meetings.

Each match gets the row it would have in the pre-game table if it alone were appended as the last game of its date.
History is aggregated into end-of-day snapshots, and an as-of join finds the latest snapshot before each match.
Dates before the first match are collapsed into one, since only their final snapshot is ever needed.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rinkline.functions.calendar import season_start
from rinkline.functions.geodesy import distance_km
from rinkline.functions.sides import WON_SQL, side_column_names, per_side_columns
from rinkline.operators import travel
from rinkline.operators.climate import with_home_normal_temp
from rinkline.operators.feature_tables import PREGAME_NUMERIC_COLUMNS
from rinkline.operators.form import WINRATE_WINDOW_GAMES
from rinkline.operators.games import (
    unpivot_sides,
    pair_key_columns,
    with_tournament_stage,
)
from rinkline.operators.skew import lookup, join_both_sides
from rinkline.operators.standings import compute_standings_asof
from rinkline.operators.trend import build_trend_history
from rinkline.sources.schemas import GAME_ORDER, NOT_AVAILABLE, PAIR_KEY, SIDES
from rinkline.sources.storage import stage


def as_of(
    spine: DataFrame, snapshots: DataFrame, keys: Sequence[str], inclusive: bool = False
) -> DataFrame:
    """Return the latest daily snapshot before each key and `game_date` in `spine` (on or before, if `inclusive`)."""
    day_keys = [*keys, "game_date"]
    snapshots = snapshots.select(
        *day_keys,
        F.struct(*(name for name in snapshots.columns if name not in day_keys)).alias(
            "state"
        ),
    )
    timeline = (
        spine.select(*day_keys)
        .distinct()
        .unionByName(snapshots, allowMissingColumns=True)
    )
    window = Window.partitionBy(*keys).orderBy(
        "game_date", F.isnull("state") == inclusive
    )
    return (
        timeline.withColumn("known", F.last("state", True).over(window))
        .filter("state IS NULL")
        .select(*day_keys, "known.*")
    )


def build_upcoming_features(
    matches: DataFrame,
    played: DataFrame,
    teams: DataFrame,
    normals: DataFrame,
    contexts: DataFrame,
) -> DataFrame:
    """Add pre-game features to `matches` between listed teams. Requires `game_id`, `game_date` and `game_type`.

    Coaches and scratch counts come from the game's `contexts` row. Missing scratch counts default to 0, and an
    unannounced coach defaults to the team's most recent one.
    """
    games = stage(
        played.select(
            *PAIR_KEY,
            *GAME_ORDER,
            *side_column_names("team", "score", "coach"),
            "total_goals",
        ),
        "games",
    )
    team_dates = (
        unpivot_sides(matches, "game_date").select("team", "game_date").distinct()
    )
    (first_match_date,) = matches.agg(F.min("game_date")).first()
    features = join_both_sides(
        matches,
        stage(
            _get_team_states_asof(team_dates, games, teams, first_match_date),
            "team-states",
        ),
        shared=["game_date"],
    )
    features = lookup(
        features,
        contexts.select("game_id", *side_column_names("coach", "scratch_count")),
        ["game_id"],
    )
    features = features.withColumns(
        per_side_columns(
            coach=f"coalesce(nullif({{own}}_coach, '{NOT_AVAILABLE}'), {{own}}_last_coach)"
        )
    )
    features = stage(
        _with_upcoming_travel(features).withColumns(pair_key_columns()), "coming"
    )

    meetings_by_day = build_trend_history(games).groupBy(
        *PAIR_KEY, _asof_date(first_match_date)
    )
    trends = meetings_by_day.agg(
        F.max("position").alias("prior_meetings"),
        F.expr("max_by(total_goals_trend, position)"),
    )
    trends = as_of(
        features,
        trends.toDF(*PAIR_KEY, "game_date", "prior_meetings", "prior_trend"),
        PAIR_KEY,
    )
    coach_stats = as_of(
        unpivot_sides(features, "game_date", coach="{own}_coach"),
        _get_coach_states_asof(games, first_match_date),
        ["coach"],
    )
    features = join_both_sides(
        lookup(features, trends, [*PAIR_KEY, "game_date"]),
        coach_stats,
        "coach",
        ["game_date"],
    )
    mean_temp = (
        with_home_normal_temp(games, normals, "game_date")
        .agg(F.avg("normal_temp"))
        .scalar()
    )
    features = with_home_normal_temp(
        with_tournament_stage(features), normals, "game_date"
    ).withColumn("usual_temp", mean_temp)
    features = features.withColumn(
        "home_arena_avg_temp", F.coalesce("normal_temp", "usual_temp")
    )
    features = features.fillna(
        0, ["prior_meetings", *side_column_names("scratch_count", "coach_win_rate")]
    )
    return features.select(
        *matches.columns, "tournament_stage", *PREGAME_NUMERIC_COLUMNS
    )


def _asof_date(first_match_date: dt.date | None) -> Column:
    """Clamp `game_date` to no earlier than the day before `first_match_date`."""
    return F.greatest(
        "game_date", F.date_sub(F.lit(first_match_date).cast("date"), 1)
    ).alias("game_date")


def _get_team_states_asof(
    team_dates: DataFrame,
    games: DataFrame,
    teams: DataFrame,
    first_match_date: dt.date | None,
) -> DataFrame:
    """Return the location, last venue and start-of-day form, coach and standing for each row of `team_dates`."""
    day_keys = ["team", "game_date"]
    locations = travel.get_team_locations(teams)
    sides = travel.build_team_trips(
        games, teams, then=_with_postgame_winrate, won=WON_SQL, last_coach="{own}_coach"
    )
    snapshot_sql = "struct(home_team AS host, travel_fatigue AS last_fatigue, game_date AS last_date, winrate, last_coach)"
    snapshots = sides.groupBy("team", _asof_date(first_match_date)).agg(
        F.max_by(F.expr(snapshot_sql), "position").alias("evening")
    )
    snapshots = stage(snapshots.select(*day_keys, "evening.*"), "evenings")

    last_venues = as_of(
        team_dates,
        snapshots.select(*day_keys, "host", "last_fatigue", "last_date"),
        ["team"],
        True,
    )
    last_venues = last_venues.withColumn("host", F.coalesce("host", "team"))
    last_venues = lookup(
        last_venues, locations.toDF("host", "from_lat", "from_lon"), ["host"]
    )
    form = as_of(
        team_dates, snapshots.select(*day_keys, "winrate", "last_coach"), ["team"]
    )
    season_games = games.filter(
        F.col("game_date") >= season_start(F.lit(first_match_date).cast("date"))
    )
    standings = compute_standings_asof(
        season_games, teams, team_dates, list_idle=False
    ).select(*day_keys, "points", "league_position")
    return (
        last_venues.join(locations, "team")
        .join(form, day_keys)
        .join(standings, day_keys)
    )


def _with_postgame_winrate(sides: DataFrame, window: WindowSpec) -> DataFrame:
    rolling_window = window.rowsBetween(1 - WINRATE_WINDOW_GAMES, 0)
    winrate = F.when(
        F.count("*").over(rolling_window) == WINRATE_WINDOW_GAMES,
        F.sum("won").over(rolling_window) / WINRATE_WINDOW_GAMES,
    )
    return sides.withColumn("winrate", winrate)


def _with_upcoming_travel(df: DataFrame) -> DataFrame:
    for side in SIDES:
        distance_col = f"{side}_travel_distance"
        rest_days_col = f"{side}_days_since_last_trip"
        df = df.withColumn(
            distance_col,
            distance_km(f"{side}_from_lat", f"{side}_from_lon", "home_lat", "home_lon"),
        )
        df = df.withColumn(
            rest_days_col, F.zeroifnull(F.datediff("game_date", f"{side}_last_date"))
        )
        fatigue = travel.FATIGUE_DECAY * F.col(
            f"{side}_last_fatigue"
        ) + travel.trip_fatigue(F.col(distance_col), F.col(rest_days_col))
        df = df.withColumn(f"{side}_travel_fatigue", F.zeroifnull(fatigue))
    return df


def _get_coach_states_asof(
    games: DataFrame, first_match_date: dt.date | None
) -> DataFrame:
    games_by_day = (
        unpivot_sides(games, "game_date", coach="{own}_coach", won=WON_SQL)
        .dropna()
        .groupBy("coach", _asof_date(first_match_date))
    )
    running_window = Window.partitionBy("coach").orderBy("game_date")
    win_rate = (
        F.sum("wins").over(running_window) / F.sum("games").over(running_window)
    ).alias("coach_win_rate")
    return games_by_day.agg(
        F.sum("won").alias("wins"), F.count("*").alias("games")
    ).select("coach", "game_date", win_rate)

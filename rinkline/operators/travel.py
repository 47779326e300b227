"""Travel distance, rest day and cumulative fatigue features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from rinkline.functions.geodesy import distance_km
from rinkline.functions.sides import side_column_names
from rinkline.operators.games import pivot_sides, unpivot_sides
from rinkline.operators.leagues import cross_join_league_teams
from rinkline.operators.sequence import (
    WindowStep,
    in_order,
    decay_lookback,
    with_decayed_sums,
)
from rinkline.operators.skew import fits_broadcast, team_lookup
from rinkline.sources.schemas import GAME_ORDER, SIDES

# Per-game fatigue decay factor. Each trip adds one unit of fatigue per KM_PER_UNIT, discounted by rest days.
FATIGUE_DECAY = 0.9
KM_PER_UNIT = 1000
FULL_REST_DAYS = 7
LONG_TRIP_KM = 2000

# Number of preceding games that can still affect the current game's fatigue.
FATIGUE_LOOKBACK = decay_lookback(FATIGUE_DECAY) + 1
TRAVEL_COLUMNS = side_column_names(
    "travel_distance", "days_since_last_trip", "travel_fatigue", "long_trip"
)


def with_default_location(teams: DataFrame) -> DataFrame:
    """Default a team's location to (0, 0) if either coordinate is null or NaN."""
    has_coordinates = F.expr("nanvl(lat + lon, NULL) IS NOT NULL")
    return teams.withColumns(
        {
            name: F.when(has_coordinates, F.col(name)).otherwise(0.0)
            for name in ("lat", "lon")
        }
    )


def get_team_locations(teams: DataFrame) -> DataFrame:
    """Return each team's `lat` and `lon`."""
    return with_default_location(teams).select("team", "lat", "lon")


def long_trip_flag(distance_col: str) -> Column:
    """Return 1 if the distance exceeds `LONG_TRIP_KM`, otherwise 0."""
    return (F.col(distance_col) > LONG_TRIP_KM).cast("int")


def long_trip_columns() -> dict[str, Column]:
    """Return the home and away `long_trip` expressions, derived from `travel_distance`."""
    return {
        f"{side}_long_trip": long_trip_flag(f"{side}_travel_distance") for side in SIDES
    }


def trip_fatigue(distance: Column, rest_days: Column) -> Column:
    """Return the fatigue added by a single trip, discounted by rest days."""
    return (
        distance / KM_PER_UNIT * (1 - F.least(rest_days / FULL_REST_DAYS, F.lit(1.0)))
    )


def compute_league_distances(teams: DataFrame) -> DataFrame:
    """Compute pairwise distances between teams in the same league."""
    routes = cross_join_league_teams(with_default_location(teams), "lat", "lon")
    routes = routes.withColumn(
        "distance_km", distance_km("from_lat", "from_lon", "to_lat", "to_lon")
    )
    return routes.select(
        "league",
        "from_team",
        "to_team",
        "distance_km",
        long_trip_flag("distance_km").alias("long_trip"),
    )


def build_travel_features(
    played: DataFrame, teams: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each side's distance from its previous game location, rest days and fatigue, with one row per game.

    If `partition_cols` is given (e.g. the pair key), a team's travel is tracked separately within each partition.
    """
    value_cols = ["team", "travel_distance", "days_since_last_trip", "travel_fatigue"]
    return pivot_sides(
        build_team_trips(played, teams, partition_cols), ["game_id"], value_cols
    ).withColumns(long_trip_columns())


def build_team_trips(
    played: DataFrame,
    teams: DataFrame,
    partition_cols: Sequence[str] = (),
    then: WindowStep | None = None,
    **exprs: str,
) -> DataFrame:
    """Compute the metrics for `build_travel_features` in long format, with one numbered row per team and game.

    `exprs` defines additional columns. `then` is an optional follow-up transform applied over the same window.
    """
    locations = get_team_locations(teams)
    team_games = unpivot_sides(
        played, *partition_cols, *GAME_ORDER, "home_team", **exprs
    )
    # A broadcast join preserves partitioning, so the coordinates can be joined after the shuffle.
    can_broadcast = fits_broadcast(locations)

    def join_locations(df: DataFrame) -> DataFrame:
        df = team_lookup(
            df, locations.toDF("home_team", "home_lat", "home_lon"), ["home_team"]
        )
        return team_lookup(df, locations.toDF("team", "own_lat", "own_lon"), ["team"])

    def compute_trips(df: DataFrame, window: WindowSpec) -> DataFrame:
        trips = _with_trip_metrics(join_locations(df) if can_broadcast else df, window)
        return then(trips, window) if then else trips

    return in_order(
        team_games if can_broadcast else join_locations(team_games),
        [*partition_cols, "team"],
        compute_trips,
        FATIGUE_LOOKBACK,
    )


def _with_trip_metrics(team_games: DataFrame, window: WindowSpec) -> DataFrame:
    trips = team_games.withColumns(
        {
            "from_lat": F.coalesce(F.lag("home_lat").over(window), "own_lat"),
            "from_lon": F.coalesce(F.lag("home_lon").over(window), "own_lon"),
            "days_since_last_trip": rest_days(window),
        }
    ).withColumn(
        "travel_distance", distance_km("from_lat", "from_lon", "home_lat", "home_lon")
    )
    added_fatigue = F.when(
        F.col("position") > 1,
        trip_fatigue(F.col("travel_distance"), F.col("days_since_last_trip")),
    )
    trips = trips.select("*", added_fatigue.otherwise(0.0).alias("travel_fatigue"))
    return with_decayed_sums(trips, window, travel_fatigue=FATIGUE_DECAY)


def rest_days(window: WindowSpec) -> Column:
    """Return the number of days since a team's previous game, or 0 for its first game."""
    return F.coalesce(
        F.datediff("game_date", F.lag("game_date").over(window)), F.lit(0)
    )

"""League standings: two points for a win and one for a draw, reset each season."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkline.functions.calendar import season_label, season_year
from rinkline.functions.sides import (
    GOALS_AGAINST_SQL,
    POINTS_SQL,
    GOALS_FOR_SQL,
    side_column_names,
    per_side_columns,
)
from rinkline.operators.games import unpivot_sides, filter_played_games
from rinkline.operators.skew import (
    lookup,
    join_both_sides,
    find_oversized_groups,
    with_ranks,
)
from rinkline.session import get_compute_partition_count, get_max_group_rows
from rinkline.sources.schemas import GAME_ORDER
from rinkline.sources.storage import stage

SEASON_SUM_COLUMNS = (
    "games",
    "wins",
    "draws",
    "losses",
    "scored",
    "conceded",
    "points",
)
GROUP_COLUMNS = ("conference", "division")
# Partition keys for each rank column. All include the league, as conference and division names repeat across leagues.
POSITION_PARTITION_KEYS = {
    "league_position": ("league",),
    "conf_position": ("league", "conference"),
    "div_position": ("league", "division"),
}
# Target number of daily standings rows sorted per task.
TABLE_ROWS_PER_TASK = 250_000


def _select_team_hierarchy(teams: DataFrame) -> DataFrame:
    return teams.select("team", "league", *GROUP_COLUMNS)


def _has_oversized_league(teams: DataFrame) -> bool:
    return not find_oversized_groups(teams, ["league"]).isEmpty()


def compute_same_day_standings(played_games: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute cumulative season points after each game day and rank the teams that played that day.

    Only one game counts per team and day: home games take priority, then the lowest game ID.
    """
    team_games = unpivot_sides(played_games, *GAME_ORDER, points=POINTS_SQL)
    counted_game = F.expr(
        "min(struct(side = 'away' AS is_guest, game_id, points)) AS counted"
    )
    team_days = team_games.groupBy("team", "game_date").agg(counted_game)
    season_window = Window.partitionBy("team", season_year("game_date")).orderBy(
        "game_date"
    )
    team_days = team_days.select(
        "team",
        "game_date",
        season_label("game_date").alias("season"),
        "counted.game_id",
        "counted.points",
        F.sum("counted.points").over(season_window).alias("cum_points"),
    )
    partition_keys = {
        name: ["game_date", *keys] for name, keys in POSITION_PARTITION_KEYS.items()
    }
    ranked = with_ranks(
        lookup(team_days, _select_team_hierarchy(teams), ["team"]),
        "cum_points",
        partition_keys,
        _has_oversized_league(teams),
    )
    return ranked.select(*team_days.columns, *POSITION_PARTITION_KEYS)


def build_standings_features(known: DataFrame, teams: DataFrame) -> DataFrame:
    """Return both teams' conference, division and same-day positions for each known game.

    Missing positions default to the maximum league position plus one.
    """
    standings = stage(
        compute_same_day_standings(filter_played_games(known), teams).select(
            "team", "game_date", *POSITION_PARTITION_KEYS
        ),
        "standings",
    )
    games = join_both_sides(
        known.select(*GAME_ORDER, *side_column_names("team")),
        teams.select("team", *GROUP_COLUMNS),
    )
    games = join_both_sides(games, standings, shared=["game_date"])
    games = games.withColumn(
        "unranked",
        standings.selectExpr("coalesce(max(league_position), 0) + 1").scalar(),
    )
    games = games.withColumns(
        per_side_columns(
            **{
                name: f"coalesce({{own}}_{name}, unranked)"
                for name in POSITION_PARTITION_KEYS
            }
        )
    )
    return games.select(
        "game_id", *side_column_names(*GROUP_COLUMNS, *POSITION_PARTITION_KEYS)
    )


def aggregate_daily_results(team_games: DataFrame) -> DataFrame:
    """Aggregate `games` and `points` per team and day."""
    team_days = team_games.groupBy("team", "game_date").agg(
        F.count("points").alias("games"), F.sum("points").alias("points")
    )
    return team_days.withColumn("season", season_label("game_date"))


def compute_season_record_asof(days: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Replace each team's daily `games` and `points` with season-to-date totals, excluding the current day."""
    season_window = Window.partitionBy("team", "season", *scope).orderBy("game_date")
    preceding_window = season_window.rowsBetween(Window.unboundedPreceding, -1)
    return days.withColumns(
        {
            name: F.zeroifnull(F.sum(name).over(preceding_window))
            for name in ("games", "points")
        }
    )


def compute_standings_asof(
    played_games: DataFrame,
    teams: DataFrame,
    extra_team_days: DataFrame | None = None,
    list_idle: bool = True,
) -> DataFrame:
    """Compute each league's full standings as of the start of its game days and its teams' dates in `extra_team_days`.

    Teams that are idle on a date are always ranked, but are included in the output only if `list_idle` is set.

    A season has at most 366 days, so a league's calendar and a team's results fit in a small array and map. These are
    joined and repartitioned before being exploded into daily rows. The calendars give the exploded row count in
    advance, which determines the number of partitions.
    """
    team_hierarchy = _select_team_hierarchy(teams)
    result_entry = F.struct("game_date", F.struct("games", "points"))
    team_games = unpivot_sides(played_games, "game_date", points=POINTS_SQL)
    team_games = (
        team_games
        if extra_team_days is None
        else team_games.unionByName(extra_team_days, allowMissingColumns=True)
    )
    team_seasons = aggregate_daily_results(team_games).groupBy("team", "season")
    team_seasons = stage(
        team_seasons.agg(
            F.map_from_entries(F.collect_list(result_entry)).alias("results")
        ),
        "team-seasons",
    )
    calendars = (
        team_seasons.join(team_hierarchy, "team")
        .selectExpr("league", "season", "explode(map_keys(results)) AS game_date")
        .groupBy("league", "season")
        .agg(F.collect_set("game_date").alias("dates"))
    )
    calendars = stage(calendars, "calendars")
    season_sizes = calendars.join(
        team_hierarchy.groupBy("league").count(), "league"
    ).selectExpr("count * size(dates) AS size")
    total_rows, max_season_rows = (
        season_sizes.agg(F.sum("size"), F.max("size")).fillna(0).first()
    )
    num_partitions = max(
        get_compute_partition_count(teams.sparkSession),
        math.ceil(total_rows / TABLE_ROWS_PER_TASK),
    )
    season_fits_task = max_season_rows <= get_max_group_rows(teams.sparkSession)
    has_oversized_groups = not season_fits_task and _has_oversized_league(teams)

    team_calendars = lookup(team_hierarchy, calendars, ["league"], "inner").repartition(
        num_partitions, "team", "season"
    )
    team_calendars = team_calendars.join(team_seasons, ["team", "season"], "left")
    team_days = (
        (
            team_calendars.repartition(num_partitions, "league", "season")
            if season_fits_task
            else team_calendars
        )
        .withColumn("game_date", F.explode("dates"))
        .selectExpr(
            *team_hierarchy.columns,
            "season",
            "game_date",
            "results[game_date] AS result",
        )
        .selectExpr("* EXCEPT (result)", "result.*", "result IS NULL AS is_idle")
    )
    team_days = compute_season_record_asof(team_days, ["league"])
    team_days = (
        team_days
        if season_fits_task or has_oversized_groups
        else team_days.repartition(num_partitions, "league", "game_date")
    )
    partition_keys = {
        name: ["game_date", *keys, "season"]
        for name, keys in POSITION_PARTITION_KEYS.items()
    }
    ranked = with_ranks(team_days, "points", partition_keys, has_oversized_groups)
    ranked = ranked if list_idle else ranked.filter("NOT is_idle")
    return ranked.select(
        "team",
        "game_date",
        "league",
        "season",
        "games",
        "points",
        *POSITION_PARTITION_KEYS,
    )


def season_records(played_games: DataFrame) -> DataFrame:
    """Aggregate wins, draws, losses, goals and points per team and season. Also supports streaming DataFrames."""
    team_games = unpivot_sides(
        played_games,
        "season",
        scored=GOALS_FOR_SQL,
        conceded=GOALS_AGAINST_SQL,
        points=POINTS_SQL,
    )
    return team_games.groupBy("season", "team").agg(
        F.count("*").alias("games"),
        F.expr("count_if(scored > conceded) AS wins"),
        F.expr("count_if(scored = conceded) AS draws"),
        F.expr("count_if(scored < conceded) AS losses"),
        *(F.sum(name).alias(name) for name in ("scored", "conceded", "points")),
    )


def rank_season_standings(records: DataFrame, teams: DataFrame) -> DataFrame:
    """Rank the output of `season_records` by points within each season and league."""
    league_records = lookup(records, teams.select("team", "league"), ["team"])
    ranked = with_ranks(
        league_records,
        "points",
        {"league_position": ["season", "league"]},
        _has_oversized_league(teams),
    )
    return ranked.select(
        "season", "team", "league", *SEASON_SUM_COLUMNS, "league_position"
    )

"""Pairwise tables for teams in the same league."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkline.operators.games import unpivot_sides
from rinkline.operators.head_to_head import count_meetings
from rinkline.operators.skew import join_group_aggregate
from rinkline.session import get_compute_partition_count

TOTAL_LABEL = "Total"


def cross_join_league_teams(
    teams: DataFrame, *extra_cols: str, tile_teams: int = 256
) -> DataFrame:
    """Return one row per ordered pair of distinct teams in a league, with their `extra_cols` as `from_*` and `to_*`.

    The output is quadratic in league size. The join is split into tiles of about `tile_teams` squared rows, so
    a very large league is distributed across many tasks.
    """
    columns = ("team", *extra_cols)
    num_buckets = F.ceil(F.count("*") / tile_teams)
    league_teams = join_group_aggregate(
        teams.select("league", *columns), "strips", teams, ["league"], num_buckets
    )
    join_keys = ["league", "from_strip", "to_strip"]

    def build_join_side(prefix: str, other_prefix: str) -> DataFrame:
        return league_teams.selectExpr(
            "league",
            *(f"{name} AS {prefix}_{name}" for name in columns),
            f"pmod(xxhash64(team), strips) AS {prefix}_strip",
            f"explode(sequence(0L, strips - 1)) AS {other_prefix}_strip",
        )

    from_teams = build_join_side("from", "to").repartition(
        get_compute_partition_count(teams.sparkSession), *join_keys
    )
    return (
        from_teams.join(build_join_side("to", "from"), join_keys)
        .filter("from_team <> to_team")
        .drop("from_strip", "to_strip")
    )


def count_matchups(known_games: DataFrame, teams: DataFrame) -> DataFrame:
    """Build a symmetric, long-format crosstab of game counts with totals. Same-league pairs with no games get 0."""
    pairs = count_meetings(known_games)
    matchups = unpivot_sides(
        pairs.toDF("home_team", "away_team", "games"), "games", opponent="{other}_team"
    )
    league_pairs = cross_join_league_teams(teams).selectExpr(
        "from_team AS team", "to_team AS opponent", "0L AS games"
    )
    games_sum = F.sum("games").alias("games")
    matchup_counts = (
        matchups.drop("side")
        .unionByName(league_pairs)
        .groupBy("team", "opponent")
        .agg(games_sum)
    )
    team_totals = (
        matchups.select("team", "games")
        .unionByName(teams.selectExpr("team", "0L AS games"))
        .groupBy("team")
        .agg(games_sum)
    )
    totals_sql = f"stack(2, 'row_total', team, '{TOTAL_LABEL}', 'column_total', '{TOTAL_LABEL}', team)"
    return (
        matchup_counts.selectExpr("'cell' AS level", "team", "opponent", "games")
        .union(team_totals.selectExpr(totals_sql, "games"))
        .union(
            pairs.selectExpr(
                "'grand_total'",
                f"'{TOTAL_LABEL}'",
                f"'{TOTAL_LABEL}'",
                "coalesce(sum(meetings), 0)",
            )
        )
    )

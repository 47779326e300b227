"""Tests that splitting large groups across tasks distributes their rows without changing results."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rinkline.operators.leagues import cross_join_league_teams
from rinkline.operators.sequence import in_order, decay_lookback, with_decayed_sums
from rinkline.operators.skew import lookup
from rinkline.operators.trend import build_trend_history
from rinkline.plans.catalog import QUERIES
from rinkline.session import MAX_GROUP_ROWS_KEY
from tests.comparing import (
    to_pandas,
    assert_same_rows,
    run_reference_sql,
    run_queries_concurrently,
)
from tests.made_up import make_series, team

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
ORDER_DEPENDENT = (
    *(
        "pair_feature_table",
        "walk_forward_backtest",
        "travel_fatigue",
        "team_game_log",
        "team_lagged_totals",
    ),
    *(
        "head_to_head_history",
        "pair_rolling_stats",
        "expanding_folds",
        "standings_same_day",
        "standings_asof",
    ),
)


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(scope="module")
def split_results(spark, awkward, selected):
    session = spark.newSession()
    for key, value in {MAX_GROUP_ROWS_KEY: "11", **NO_BROADCAST_CONF}.items():
        session.conf.set(key, value)
    return run_queries_concurrently(
        session, selected(test_results_are_the_same_when_groups_are_split), awkward
    )


@pytest.mark.parametrize("name", ORDER_DEPENDENT)
def test_results_are_the_same_when_groups_are_split(split_results, awkward, name):
    assert_same_rows(split_results[name].result(), run_reference_sql(name, awkward))


def test_hot_key_on_single_date_is_split_into_bounded_blocks(spark, configure):
    configure({MAX_GROUP_ROWS_KEY: "1500"})
    skewed_df = spark.range(6000).selectExpr(
        "if(id % 3 = 0, -1, id % 50) AS team",
        "DATE '2024-01-01' AS game_date",
        "string(id) AS game_id",
        "sin(id) AS x",
    )

    def add_window_columns(numbered_df, window):
        block_size = F.count("*").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        return with_decayed_sums(
            numbered_df.withColumns({"held": block_size, "decayed": F.col("x")}),
            window,
            decayed=0.9,
        )

    result = to_pandas(
        in_order(skewed_df, ["team"], add_window_columns, decay_lookback(0.9))
    )
    hot_rows = result[result.team == -1].sort_values("game_id")
    assert len(result) == 6000
    assert result.held.max() == 300 + decay_lookback(0.9)
    assert list(hot_rows.position) == list(range(1, 2001))
    assert set(hot_rows["length"]) == {2000}
    assert list(hot_rows.decayed) == pytest.approx(
        np.convolve(hot_rows.x, 0.9 ** np.arange(2000))[:2000], abs=1e-12
    )


def test_long_history_trend_matches_full_recursion(configure, dataset):
    configure({MAX_GROUP_ROWS_KEY: "150"})
    data = dataset(games=make_series("A", "B", 500, 0.2))
    trends_df = build_trend_history(data.played).select("game_id", "total_goals_trend")
    assert_same_rows(
        trends_df,
        run_reference_sql("pair_goal_trend", data.folder)[trends_df.columns],
        tolerance=1e-13,
    )


def test_lookup_against_aggregate_splits_skewed_partition(spark, configure):
    configure(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, -1, id % 900) AS key", "md5(string(id)) AS x"
    )
    aggregated_df = (
        lookup(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("x"), F.max("count"))
    )
    assert "SortMergeJoin(skew=true)" in get_final_plan(aggregated_df)


def test_tiled_cross_join_returns_each_ordered_league_pair_once(dataset):
    team_codes = [f"T{i}" for i in range(13)]
    teams_df = dataset(teams=[*map(team, team_codes), team("ALONE", "SOUTH")]).teams
    pairs = sorted(
        (row.from_team, row.to_team)
        for row in cross_join_league_teams(teams_df, tile_teams=3).collect()
    )
    assert pairs == sorted(
        (first, second)
        for first in team_codes
        for second in team_codes
        if first != second
    )


@pytest.mark.parametrize(
    "name",
    ["h2h_card", "small_sample_forecast", "recent_winrate", "pair_box_score_forecast"],
)
def test_recent_games_limit_is_applied_before_shuffle(spark, awkward, name):
    plan = get_final_plan(QUERIES[name](spark, awkward))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )
    assert not any(
        node in plan for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )


def test_travel_fatigue_needs_no_python_worker(spark, awkward):
    assert "Python" not in get_final_plan(QUERIES["travel_fatigue"](spark, awkward))


def test_scans_push_down_filters_and_prune_columns(spark, configure, awkward):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    assert "GreaterThanOrEqual(obs_date,2006-01-01)" in get_final_plan(
        QUERIES["climate_normals"](spark, awkward)
    )
    plan = get_final_plan(QUERIES["coach_team_profile"](spark, awkward))
    assert "IsNotNull(home_score)" in plan
    assert "home_hits" not in plan

"""Check queries against hand-calculated results for small game histories."""

import datetime as dt

import pytest

from rinkline.plans.catalog import QUERIES
from rinkline.sources.schemas import GAME_NUMERIC_COLUMNS
from tests.made_up import make_game, make_rows, team

# Distance spanned by ten degrees of longitude at the equator.
ROUTE_KM = 1113.194908
TEAMS = [team("A", lat=0.0, lon=0.0), team("B", lat=0.0, lon=10.0), team("C", lat=40.0)]


def make_minimal_game(*args, **stats) -> dict:
    """Build a game whose numeric columns, other than scores, are null unless provided."""
    return make_game(
        *args,
        **{name: None for name in GAME_NUMERIC_COLUMNS if not name.endswith("_score")}
        | stats,
    )


def make_games_with_totals(*totals: int) -> list[dict]:
    return [
        make_minimal_game(f"{i:02}", f"2024-10-{i + 1:02}", "A", "B", total, 0)
        for i, total in enumerate(totals)
    ]


def assert_row_values(df, condition: str, **expected) -> None:
    (row,) = df.filter(condition).collect()
    for name, value in expected.items():
        assert row[name] == (
            pytest.approx(value, rel=1e-5) if type(value) in (int, float) else value
        ), name


def test_rolling_statistics(spark, dataset):
    assert_row_values(
        QUERIES["pair_rolling_stats"](
            spark, dataset(games=make_games_with_totals(4, 10, 2, 5, 4, 99)).folder
        ),
        "game_id = '05'",
        **{
            "ts_min": 2,
            "ts_max": 10,
            "ts_mean": 5,
            "ts_median": 4,
            "ts_variance": 7.2,
            "ts_std": 2.683282,
        },
        **{
            "ts_energy": 161,
            "ts_rms": 5.674504,
            "ts_range": 8,
            "ts_iqr": 1,
            "ts_mean_abs_dev": 2,
        },
        **{
            "ts_median_abs_dev": 1,
            "ts_skewness": 0.993808,
            "ts_kurtosis": -0.268519,
            "ts_entropy": 0.827729,
        },
    )


def test_h2h_card_and_scaled_prematch_report(spark, dataset):
    stats = {
        **{
            "home_sog": 30,
            "away_sog": 20,
            "total_shots_home": 60,
            "total_shots_away": 40,
            "home_hits": 10,
        },
        **{
            "home_goalies_saves": 19,
            "home_goalies_total_shots_against": 20,
            "away_goalies_saves": 25,
        },
        **{
            "home_forwards_shifts": 200,
            "home_defense_shifts": 100,
            "home_defense_blockedshots": 6,
        },
        **{"home_powerplaypctg": 0.5, "home_faceoffwinningpctg": 0.6},
    }
    win = ("1", "2024-10-01", "A", "B", 3, 1)
    loss = ("2", "2024-10-03", "B", "A", 2, 1)
    input_dir = dataset(
        games=[
            make_minimal_game(*win, **stats),
            make_minimal_game(*loss, period_number=4),
        ]
    ).folder
    assert_row_values(
        QUERIES["h2h_card"](spark, input_dir),
        "team = 'A'",
        **{
            "games": 2,
            "win_pct": 50,
            "goals": 2,
            "sog": 15,
            "hits": 5,
            "pim": 0,
            "plusminus": 0,
            "powerplay_pct": 25,
        },
        **{
            "faceoff_pct": 30,
            "shooting_efficiency": 0.6,
            "puck_control": 80,
            "shifts_per_min": 2.5,
            "save_pct": 95,
        },
        **{"defense_pct": 20, "overtime_pct": 10},
    )
    report_df = QUERIES["prematch_report"](spark, input_dir)
    assert_row_values(
        report_df, "team = 'A' AND metric = 'goals'", value=2, scale=3, scaled=66.66667
    )
    assert_row_values(
        report_df, "team = 'B' AND metric = 'sog'", value=10, scale=30, scaled=33.33333
    )
    assert_row_values(
        report_df, "team = 'A' AND metric = 'win_pct'", value=50, scale=None, scaled=50
    )


def test_walk_forward_backtest(spark, dataset):
    """Before the last game, test errors are 0 and 1 and the forecast is 5, so 6.5 is three standard deviations away."""
    backtest_df = QUERIES["walk_forward_backtest"](
        spark, dataset(games=make_games_with_totals(*[5] * 10, 6, 4)).folder
    )
    assert_row_values(
        backtest_df,
        "true",
        season="2024-2025",
        pick="under",
        picks=1,
        success_count=1,
        mean_probability=0.99865,
    )


def test_next_fixture_row(spark, dataset):
    """The filter applies a gain of 3/8 to the difference between the first and second observations."""
    games = [
        row | {"home_sog": shots}
        for row, shots in zip(make_games_with_totals(4, 6), (20, 31), strict=True)
    ]
    requests = make_rows(
        "forecast_requests",
        (1, dt.datetime(2025, 10, 1, tzinfo=dt.UTC), "a", "b", "05.10.25"),
    )
    assert_row_values(
        QUERIES["next_fixture_row"](
            spark, dataset(games=games, teams=TEAMS, forecast_requests=requests).folder
        ),
        "request_id = 1",
        **{
            "scheduled": False,
            "day_name": "Sunday",
            "match_month": "October",
            "venue": "Unknown",
            "home_sog": 24,
        },
        **{"lagged_total_goals": 4, "combined_goals_range": 2},
        **{"home_travel_distance": 0, "away_travel_distance": ROUTE_KM},
    )


def test_pair_features_are_independent_of_other_pairs(spark, dataset):
    games = [
        make_minimal_game("1", "2024-10-01", "A", "B", 3, 1),
        make_minimal_game("2", "2024-10-03", "B", "A", 2, 4),
    ]
    other_games = [
        make_game("3", "2024-10-02", "C", "A", 9, 0),
        make_game("4", "2024-10-03", "B", "C", 7, 0),
    ]
    input_dirs = (
        dataset(games=rows, teams=TEAMS).folder for rows in (games, games + other_games)
    )
    single_pair_df, all_pairs_df = (
        QUERIES["pair_feature_table"](spark, input_dir) for input_dir in input_dirs
    )
    assert_row_values(
        single_pair_df,
        "game_id = '2'",
        **{
            "winner": "A",
            "total_goals": 6,
            "lagged_total_goals": 4,
            "lagged_goal_difference": 2,
        },
        **{
            "combined_goals_range": 0,
            "home_league_position": 2,
            "away_league_position": 1,
            "total_goals_trend": 4.75,
        },
        **{"home_travel_distance": ROUTE_KM, "away_travel_fatigue": 0.795139},
    )
    assert sorted(all_pairs_df.filter("team_b = 'B'").collect()) == sorted(
        single_pair_df.collect()
    )

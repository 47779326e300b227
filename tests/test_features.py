"""Feature tests against hand-computed values and invariants that must hold for any input."""

import math

import pytest

from rinkline.functions.geodesy import EQUATORIAL_RADIUS_KM
from rinkline.operators import (
    coaches,
    form,
    head_to_head,
    leagues,
    picks,
    standings,
    travel,
    trend,
)
from rinkline.plans.game_features import pregame_training_table
from rinkline.sources.storage import create_local_dataframe
from tests.comparing import to_pandas, assert_same_rows
from tests.made_up import parse_date, make_game, make_series, team


def column(df, name, order_by="game_id"):
    return [row[name] for row in df.orderBy(order_by).collect()]


def test_travel_features_track_each_team_between_venues(dataset):
    data = dataset(
        teams=[team(code, lat=0.0, lon=10.0 * i) for i, code in enumerate("ABC")],
        games=[
            make_game("1", "2024-01-01", "A", "B"),
            make_game("2", "2024-01-03", "B", "C"),
            make_game("3", "2024-01-04", "C", "A"),
            make_game("4", "2024-01-14", "A", "C"),
        ],
    )
    leg_km = EQUATORIAL_RADIUS_KM * math.radians(10)
    trips = to_pandas(
        travel.build_travel_features(data.played, data.teams)
    ).sort_values("game_id")
    fatigue_c = leg_km / 1000 * 6 / 7
    fatigue_a = 2 * leg_km / 1000 * 4 / 7
    assert list(trips.home_travel_distance) == pytest.approx(
        [0, leg_km, leg_km, 2 * leg_km]
    )
    assert list(trips.away_travel_distance) == pytest.approx(
        [leg_km, leg_km, 2 * leg_km, 2 * leg_km]
    )
    assert list(trips.home_days_since_last_trip) == [0, 2, 1, 10]
    assert list(trips.home_travel_fatigue) == pytest.approx(
        [0, leg_km / 1000 * 5 / 7, fatigue_c, 0.9 * fatigue_a]
    )
    assert list(trips.away_travel_fatigue) == pytest.approx(
        [0, 0, fatigue_a, 0.9 * fatigue_c]
    )
    assert list(trips.away_long_trip) == [0, 0, 1, 1]


def test_trend_moves_towards_each_observed_total(dataset):
    games = [
        make_game(str(n), f"2024-01-0{n}", "A", "B", total, 0)
        for n, total in enumerate([2, 4, 4, 8], 1)
    ]
    constant_games = [
        make_game(f"s{n}", "2024-01-01", "C", "D", 3, 4) for n in range(9)
    ]
    trends = column(
        trend.build_trend_history(dataset(games=games + constant_games).played),
        "total_goals_trend",
    )
    assert trends[:4] == pytest.approx([2, 2.75, 3.1525424, 4.59118])
    assert trends[4:] == [7.0] * 9


def test_form_features_do_not_leak_between_same_day_games(dataset):
    results = [
        (1, 3, 0),
        (2, 0, 1),
        (3, 2, 2),
        (4, 5, 4),
        (5, 1, 0),
        (6, 0, 12),
        (6, 1, 0),
        (7, 1, 0),
    ]
    games = [
        make_game(str(n), f"2024-01-0{day}", "A", "B", *score)
        for n, (day, *score) in enumerate(results)
    ]
    features = form.build_form_features(dataset(games=games).played)
    assert column(features, "home_winrate") == [None] * 5 + [0.6, 0.6, 0.6]
    assert column(features, "home_team_goals_range_last") == [11, 0, 2, 3, 8, 8, 8, 11]


def test_tied_teams_share_rank_with_gaps(dataset):
    results = [("01", "A", "B", 2, 1), ("01", "C", "D", 1, 1), ("02", "B", "C", 3, 0)]
    data = dataset(
        games=[
            make_game(str(n), f"2024-01-{day}", *rest)
            for n, (day, *rest) in enumerate(results)
        ]
    )
    second_day = "game_date = '2024-01-02'"
    before = standings.compute_standings_asof(data.played, data.teams).where(second_day)
    after = standings.compute_same_day_standings(data.played, data.teams).where(
        second_day
    )
    assert column(before, "league_position", "team") == [1, 4, 2, 2]
    assert column(after, "league_position", "team") == [1, 2]


def test_coach_stats_count_games_with_null_statistics(dataset):
    games = [
        make_game(
            str(sog), "2024-01-01", "A", "B", 2, 1, home_coach="Kim", home_sog=sog
        )
        for sog in (30, None)
    ]
    record = (
        coaches.aggregate_coach_stats(dataset(games=games).played)
        .where("coach = 'Kim'")
        .first()
    )
    assert (record.games, record.avg_sog, record.win_rate) == (2, 15, 1)


def test_category_mode_breaks_ties_by_smallest_value(dataset):
    venues = ["b", "É", "b", "É", "a", None, None, None]
    games = [
        make_game(str(n), "2024-01-01", "A", "B", venue=venue, game_time=None)
        for n, venue in enumerate(venues)
    ]
    modes = head_to_head.compute_category_modes(
        dataset(games=games).played, ["game_time", "venue"]
    )
    assert column(modes, "usual_value", "feature") == ["Unknown", "b"]


def test_pick_requires_positive_sigma_and_minimum_probability(spark):
    cases = [
        (1, 6, 0.0, 6.0),
        (2, 6, None, 6.0),
        (3, 6, 3.0, 6.0),
        (4, 8, 0.4, 6.0),
        (5, 4, 0.4, 6.0),
    ]
    cases.append((6, 6.25, 0.4, 6.0))
    bets = picks.with_pick(
        create_local_dataframe(
            spark, cases, "n int, forecast double, sigma double, mean_total double"
        )
    )
    assert column(bets, "pick", "n") == [None, None, None, "over", "under", "under"]
    assert column(bets, "line", "n") == [None, None, None, 5.0, 7.5, 7.5]


def test_bets_settle_as_win_loss_or_push(spark):
    predictions = create_local_dataframe(
        spark,
        [(5, 6), (6, 6), (7, 5), (7, 9), (None, 3)],
        "prediction int, total_goals int",
    )
    settled = picks.settle_lines(predictions, 6.0, 6.0).orderBy("direction").collect()
    assert [tuple(row) for row in settled] == [
        (6, "over", 1, 1, 0, 0.5, 0.5, 0),
        (6, "under", 0, 0, 1, 0, 0, 1),
    ]


def test_matchup_counts_are_symmetric_and_match_grand_total(dataset):
    data = dataset(
        games=[
            *make_series("A", "B", 7),
            *make_series("C", "A", 2),
            make_game("undated", None, "A", "B"),
        ]
    )
    counts = {
        row[:3]: row.games
        for row in leagues.count_matchups(data.known, data.teams).collect()
    }
    cells = {key[1:]: games for key, games in counts.items() if key[0] == "cell"}
    assert len(cells) == 12
    assert all(
        games == cells[team_b, team_a] for (team_a, team_b), games in cells.items()
    )
    assert sum(cells.values()) == 2 * counts["grand_total", "Total", "Total"] == 20


def test_pregame_features_do_not_leak_future_results(spark, dataset):
    games = [*make_series("A", "B", 30, 0.5), *make_series("A", "C", 15, 1)]
    cutoff = parse_date("2026-02-05")
    overrides = {"home_score": 0, "away_score": 19, "home_sog": 1}
    modified_games = [
        row | overrides if row["game_date"] >= cutoff else row for row in games
    ]
    before, after = (
        to_pandas(pregame_training_table(spark, dataset(games=rows).folder)).drop(
            columns="total_goals"
        )
        for rows in (games, modified_games)
    )
    assert_same_rows(
        after[after.game_date <= cutoff], before[before.game_date <= cutoff]
    )
    assert after.prior_trend.max() > before.prior_trend.max()

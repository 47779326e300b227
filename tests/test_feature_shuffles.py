"""Tests that features minimize shuffling and are unchanged when oversized groups are split across tasks."""

from rinkline.jobs import incremental
from rinkline.operators import coaches, standings
from rinkline.operators.head_to_head import compute_category_modes
from rinkline.operators.packing import shuffle_with_packed_integers
from rinkline.operators.pair_history import build_pair_history_features
from rinkline.operators.trend import trend_before
from rinkline.plans import pair_models
from rinkline.session import MAX_GROUP_ROWS_KEY
from rinkline.sources.storage import create_local_dataframe, stage
from tests.comparing import assert_same_rows, get_physical_plan, count_shuffles
from tests.made_up import make_series

GAMES = [*make_series("A", "B", 30, 0.4), *make_series("C", "D", 8, 90)]


def test_packed_integers_round_trip(spark):
    values = [None, 0, 127, 128, -1, -129, 2**31 - 1, -(2**31)]
    df = create_local_dataframe(
        spark,
        [(value, str(value), 0.5) for value in values],
        "hits int, key string, share double",
    )
    shuffled = shuffle_with_packed_integers(
        df, lambda packed: packed.repartition("key")
    )
    assert shuffled.dtypes == df.dtypes
    assert set(shuffled.collect()) == set(df.collect())


def test_pair_features_share_one_shuffle_by_pair(dataset, no_broadcast, configure):
    data = dataset(games=GAMES)
    inputs = (
        data.played,
        data.teams,
        data.read("scratches"),
        stage(data.normals, "normals"),
    )
    features = build_pair_history_features(*inputs)
    assert count_shuffles(features) <= 8
    configure({MAX_GROUP_ROWS_KEY: "20"})
    assert_same_rows(build_pair_history_features(*inputs), features)


def test_start_of_day_coach_and_pair_features_use_one_shuffle_each(
    dataset, no_broadcast, configure
):
    games = stage(dataset(games=GAMES).played, "games")
    unsplit_results = {
        transform: transform(games)
        for transform in (coaches.coach_appearances_with_record, trend_before)
    }
    configure({MAX_GROUP_ROWS_KEY: "10"})
    for transform, df in unsplit_results.items():
        assert count_shuffles(df) == 1
        assert_same_rows(transform(games), df)


def test_climate_normals_use_one_shuffle(dataset):
    assert (
        count_shuffles(dataset().normals.select("team", "month", "day", "avg_temp"))
        == 1
    )


def test_pair_input_history_does_not_materialize_intermediate_history(spark, dataset):
    history = pair_models.pair_input_history(spark, dataset(games=GAMES).folder)
    assert not any("/history-" in path for path in history.inputFiles())


def test_latest_meeting_lookup_avoids_window_sort(spark, dataset):
    assert "Window" not in get_physical_plan(
        pair_models.next_and_last_inputs(spark, dataset(games=GAMES).folder)
    )


def test_category_modes_use_one_shuffle(dataset, configure):
    games = stage(dataset(games=GAMES).played, "games")
    modes = compute_category_modes(games, ["venue", "referee_1"])
    assert count_shuffles(modes) == 1
    configure({MAX_GROUP_ROWS_KEY: "10"})
    assert_same_rows(compute_category_modes(games, ["venue", "referee_1"]), modes)


def test_team_form_uses_one_shuffle(spark, dataset, configure, monkeypatch, tmp_path):
    played, upserts = dataset(games=GAMES).played, []
    monkeypatch.setattr(
        incremental.KeyedTable, "upsert", lambda _, df: upserts.append(df)
    )
    incremental.upsert_form(incremental.form_table(spark, str(tmp_path)), played)
    assert count_shuffles(unsplit := upserts[-1]) == 1
    configure({MAX_GROUP_ROWS_KEY: "10"})
    incremental.upsert_form(incremental.form_table(spark, str(tmp_path)), played)
    assert_same_rows(upserts[-1], unsplit)


def test_daily_standings_partition_count_scales_with_rows(dataset, monkeypatch):
    data = dataset(games=make_series("A", "B", 100, 90))
    monkeypatch.setattr(standings, "TABLE_ROWS_PER_TASK", 20)
    daily_standings = standings.compute_standings_asof(data.played, data.teams)
    assert (daily_standings.count(), daily_standings.rdd.getNumPartitions()) == (
        400,
        20,
    )
    assert_same_rows(
        standings.compute_standings_asof(data.played, data.teams, list_idle=False),
        daily_standings.filter("team <= 'B'"),
    )

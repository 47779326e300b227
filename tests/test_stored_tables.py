"""Tests for jobs that write tables: reruns, upserts, partial failures, and empty or malformed inputs."""

import uuid
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rinkline.dataset import Dataset
from rinkline.jobs import incremental
from rinkline.operators.games import with_load_status
from rinkline.operators.roster import with_scratch_counts
from rinkline.operators.travel import build_travel_features
from rinkline.plans.pairs import pair_baseline, travel_cache_refresh
from rinkline.session import MAX_BROADCAST_BYTES_KEY
from rinkline.sources.schemas import PAIR_KEY
from rinkline.sources.storage import get_checkpoint_root, stage
from tests.comparing import to_pandas, assert_same_rows, run_reference_sql
from tests.made_up import parse_date, make_game, make_series, team


def test_stage_writes_to_shared_checkpoint_dir(spark):
    (file,) = stage(spark.range(1).coalesce(1), "one").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_requires_checkpoint_dir():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_checkpoint_root(cluster)


def test_broadcast_cleaning_scans_once_and_matches_non_broadcast_result(
    spark, configure, awkward
):
    data = Dataset(spark, awkward)
    broadcast_df = with_load_status(data.read("games"), data.teams, data.aliases)
    plan = broadcast_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("FileScan parquet [game_id"),
        plan.count("Exchange hashpartitioning"),
    ) == (1, 0)
    configure({MAX_BROADCAST_BYTES_KEY: "0"})
    assert_same_rows(
        with_load_status(data.read("games"), data.teams, data.aliases), broadcast_df
    )
    expected = run_reference_sql("travel_fatigue", awkward)
    assert_same_rows(
        build_travel_features(stage(data.played, "games"), data.teams).select(
            *expected.columns
        ),
        expected,
    )


def test_logs_skipped_document_count(spark, awkward, awkward_rows, caplog):
    skipped_count = (
        len(awkward_rows["odds_docs"]) - Dataset(spark, awkward).odds.count()
    )
    assert f"Skipped {skipped_count} failed or unreadable odds documents" in caplog.text


def test_fixture_upsert_is_idempotent_and_independent_of_batch_order(
    spark, awkward, tmp_path
):
    schedules = Dataset(spark, awkward).schedules
    table = incremental.fixture_table(spark, str(tmp_path))
    for remainder in (2, 0, 1, 0):
        incremental.upsert_fixtures(
            table, schedules.where(F.pmod("doc_id", 3) == remainder)
        )
    expected = run_reference_sql("fixture_upsert", awkward)
    assert_same_rows(table.read().select(*expected.columns), expected)


def test_form_upsert_is_idempotent_and_propagates_corrections(spark, dataset, tmp_path):
    games = [*make_series("A", "B", 20), *make_series("C", "D", 20, 20)]
    data = dataset(games=games)
    table = incremental.form_table(spark, str(tmp_path))
    is_late = F.expr(
        "date_format(game_date, 'yyyy-MM') = '2025-11' OR year(game_date) = 2026"
    )
    for batch_filter in (~is_late, is_late, is_late):
        incremental.upsert_form(table, data.played.where(batch_filter))
    expected = run_reference_sql("form_table_merge", data.folder)
    assert_same_rows(table.read().select(*expected.columns), expected)

    games[6] = games[6] | {"away_team": "C", "game_date": parse_date("2025-12-30")}
    incremental.upsert_form(table, dataset(games=games[6:7]).played)
    expected = run_reference_sql("form_table_merge", dataset(games=games).folder).drop(
        columns="action"
    )
    assert_same_rows(table.read().select(*expected.columns), expected)


def test_travel_cache_reuses_unchanged_pairs(spark, awkward, tmp_path):
    trips = run_reference_sql("sides", awkward).merge(
        run_reference_sql("pair_travel", awkward)
    )
    pairs = trips.assign(is_new=trips.game_date >= parse_date("2026-01-01")).groupby(
        list(PAIR_KEY)
    )
    expected = pairs.agg(
        games=("game_id", "nunique"), action=("is_new", "mean"), total_km=("km", "sum")
    ).reset_index()
    expected["action"] = expected.action.map(
        lambda new_ratio: {0: "reused", 1: "added"}.get(new_ratio, "recomputed")
    )
    actual = to_pandas(travel_cache_refresh(spark, awkward, str(tmp_path)))
    assert_same_rows(actual.drop(columns="fingerprint"), expected)
    assert actual.fingerprint.is_unique
    assert (
        spark.read.parquet(f"{tmp_path}/travel_rows/run=1").count()
        == actual.query("action != 'reused'").games.sum()
    )


def test_travel_cache_handles_relocated_teams_and_deleted_games(
    spark, dataset, tmp_path
):
    common = [*make_series("A", "B", 6), *make_series("A", "C", 6)]
    first = dataset(
        games=[*common, *make_series("A", "D", 2)], teams=list(map(team, "ABCD"))
    )
    second = dataset(
        games=[*common[::-1], *make_series("B", "D", 2)],
        teams=[*map(team, "ABD"), team("C", lon=40.0)],
    )
    cache = incremental.TravelCache(spark, str(tmp_path))
    for data in (first, second):
        cache.refresh(data.played, data.teams)
    expected = build_travel_features(second.played, second.teams, PAIR_KEY)
    assert_same_rows(cache.read().select(*expected.columns), expected)
    actions = {
        row.team_a + row.team_b: row.action for row in cache.index.read().collect()
    }
    assert actions == {"AB": "reused", "AC": "recomputed", "BD": "added"}


def test_fingerprint_reflects_duplicates_and_home_team_but_not_game_ids(dataset):
    def compute_fingerprint(*games):
        data = dataset(
            games=[make_game(game_id, "2024-01-01", *teams) for game_id, teams in games]
        )
        return (
            incremental.history_fingerprints(data.played, data.teams)
            .first()
            .fingerprint
        )

    baseline = compute_fingerprint(("1", "AB"))
    assert baseline == compute_fingerprint(("2", "AB"))
    assert (
        len(
            {
                baseline,
                compute_fingerprint(("1", "BA")),
                compute_fingerprint(("1", "AB"), ("2", "AB"), ("3", "AB")),
            }
        )
        == 3
    )

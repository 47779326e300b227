"""Tests of league-wide models against brute-force reference implementations and for accuracy on held-out games."""

import gc
import weakref

import numpy as np
import pandas as pd
import pytest

from rinkline.dataset import Dataset
from rinkline.models.encoding import CATEGORICAL_COLUMNS, SparseRidge
from rinkline.models.splits import ChronologicalIndex, build_league_split
from rinkline.models.vectors import build_category_index, with_feature_vector
from rinkline.plans import feeds
from rinkline.sources.schemas import PLAY_COUNT_COLUMNS
from rinkline.sources.storage import create_local_dataframe
from tests.comparing import to_pandas, run_reference_sql
from tests.made_up import make_series
from tests.textbook import ridge_predictions, rmse, standardized

INPUT_COLUMNS = list(PLAY_COUNT_COLUMNS)


@pytest.fixture(scope="module")
def played(awkward) -> pd.DataFrame:
    games = run_reference_sql("played", awkward).sort_values(
        ["game_date", "game_id"], ignore_index=True
    )
    games[INPUT_COLUMNS] = games[INPUT_COLUMNS].fillna(0)
    games[list(CATEGORICAL_COLUMNS)] = (
        games[list(CATEGORICAL_COLUMNS)].fillna("Unknown").replace("nan", "Unknown")
    )
    return games.assign(is_train=games.index < len(games) * 8 // 10)


@pytest.fixture(scope="module")
def sample_split(spark, samples):
    return build_league_split(
        Dataset(spark, str(samples / "sf0.01")).played, PLAY_COUNT_COLUMNS
    )


def test_chronological_index_splits_within_a_day(dataset):
    games = dataset(games=make_series("A", "B", 20, 0.15)).played.select(
        "game_date", "game_id"
    )
    sorted_ids = [game_id for _, game_id in sorted(games.collect())]
    for count, condition in zip(
        (0, 1, 6, 9, 19),
        ChronologicalIndex(games).among_first(0, 1, 6, 9, 19),
        strict=True,
    ):
        assert {row.game_id for row in games.where(condition).collect()} == set(
            sorted_ids[:count]
        )


@pytest.fixture(scope="module")
def exact_sparse_ridge(played) -> pd.Series:
    x = np.hstack(
        [
            standardized(played[INPUT_COLUMNS], played[INPUT_COLUMNS]),
            pd.get_dummies(played[list(CATEGORICAL_COLUMNS)]),
        ]
    )
    return pd.Series(ridge_predictions(x, played.total_goals, x), played.game_id)


def test_sparse_ridge_indexes_categories_with_join(
    spark, awkward, played, exact_sparse_ridge
):
    games = Dataset(spark, awkward).played
    model = SparseRidge.fit(games)
    scored = to_pandas(model.score(games, "total_goals"))
    assert model.encoding.categories.inputFiles()
    assert rmse(scored.prediction, scored.total_goals) < 1.002 * rmse(
        exact_sparse_ridge, played.total_goals
    )
    assert scored.prediction.mean() == pytest.approx(played.total_goals.mean())


def test_sparse_vectors_match_spark_ml_layout(spark):
    rows = [("a", [1.5, 0.0], ["y", "x"]), ("b", [0.0, 2.5], ["unseen", "y"])]
    games = create_local_dataframe(
        spark, rows, "key string, numbers array<double>, categories array<string>"
    )
    vectors = (
        with_feature_vector(
            games, "key", build_category_index(games.where("key = 'a'"))
        )
        .orderBy("key")
        .collect()
    )
    assert [list(row.features.toArray()) for row in vectors] == [
        [1.5, 0, 1, 1],
        [0, 2.5, 0, 1],
    ]


def test_approx_line_quartiles_are_quoted_values_within_rank_tolerance(spark, awkward):
    quotes = run_reference_sql("odds_quotes", awkward).fillna({"bookmaker": "Unknown"})
    groups = quotes.groupby(
        ["bookmaker", quotes.odds_date.map(lambda date: date.replace(day=1))]
    ).line
    estimates = feeds.approx_median_lines(spark, awkward).collect()
    assert len(estimates) == groups.ngroups
    for bookmaker, month, count, *quartiles in estimates:
        lines = groups.get_group((bookmaker, month))
        assert count == len(lines)
        for quantile, line in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert line in set(lines)
            assert (
                (lines < line).sum() - 0.01 * count
                <= quantile * count
                <= (lines <= line).sum() + 0.01 * count + 1
            )

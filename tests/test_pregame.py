"""Tests for the league-wide model trained on pregame features."""

import json

import numpy as np
import pandas as pd
import pytest

from rinkline.dataset import Dataset
from rinkline.jobs.pregame import forecast_fixtures
from rinkline.operators.feature_tables import PREGAME_NUMERIC_COLUMNS
from tests.comparing import to_pandas, assert_same_rows, run_reference_sql
from tests.made_up import (
    MATCH_DAY,
    make_edge_case_tables,
    parse_date,
    make_game,
    team,
    write_tables,
)
from tests.textbook import ridge_predictions, standardized

NUMERIC_FEATURES = list(PREGAME_NUMERIC_COLUMNS)


def reference_ridge_predictions(train: pd.DataFrame, test: pd.DataFrame) -> np.ndarray:
    def impute(games: pd.DataFrame) -> pd.DataFrame:
        return (
            games[NUMERIC_FEATURES]
            .fillna({"prior_trend": train.total_goals.mean()})
            .fillna(0)
        )

    def encode(games: pd.DataFrame) -> np.ndarray:
        one_hot_stages = (
            games[["tournament_stage"]].to_numpy() == train.tournament_stage.unique()
        )
        return np.hstack([standardized(impute(train), impute(games)), one_hot_stages])

    return ridge_predictions(encode(train), train.total_goals, encode(test))


def test_each_upcoming_match_has_same_features_as_its_training_row(
    spark, caplog, tmp_path
):
    tables = make_edge_case_tables()
    first_date = parse_date("2025-11-15")
    tables["teams"].append(team("NEW", lat=10.0))
    matchups = [("BBB", "AAA"), ("NEW", "CCC"), ("CCC", "CCC"), ("OLD", "BBB")]
    scheduled_games = [
        {"gameType": 3, "homeTeam": {"abbrev": home}, "awayTeam": {"abbrev": away}}
        for home, away in matchups
    ]
    doc_overrides = {
        "doc_id": 1,
        "schedule_date": first_date,
        "body": json.dumps({"games": scheduled_games}),
    }
    tables["schedule_docs"].append(tables["schedule_docs"][0] | doc_overrides)
    input_dir = write_tables(tmp_path / "input", **tables)
    actual = to_pandas(forecast_fixtures(Dataset(spark, input_dir), first_date))
    assert len(actual) == 6
    assert "Left out 5 matches" in caplog.text

    history = run_reference_sql("sides", input_dir).sort_values(
        ["game_date", "game_id"]
    )
    for i, match in actual.iterrows():
        coaches = (
            history[history.game_date < match.schedule_date]
            .groupby("team")
            .tail(1)
            .set_index("team")
            .coach
        )
        simulated_game = make_game(
            "ÿ last", match.schedule_date, match.home_team, match.away_team
        )
        simulated_game |= {
            f"{side}_coach": coaches.get(match[f"{side}_team"])
            for side in ("home", "away")
        }
        simulated_game |= {
            "game_type": None if pd.isna(match.game_type) else int(match.game_type)
        }
        simulated_dir = write_tables(
            tmp_path / str(i), **{**tables, "games": [*tables["games"], simulated_game]}
        )
        expected = run_reference_sql("pregame_training_table", simulated_dir).query(
            "game_id == 'ÿ last'"
        )
        expected = expected.assign(home_scratch_count=4 * (match.game_id == "71"))
        assert_same_rows(
            actual.loc[[i], ["tournament_stage", *NUMERIC_FEATURES]],
            expected[["tournament_stage", *NUMERIC_FEATURES]],
        )

    train = run_reference_sql("pregame_training_table", input_dir).query(
        "game_date < @first_date"
    )
    assert list(actual.prediction) == pytest.approx(
        reference_ridge_predictions(train, actual)
    )
    assert list(
        actual.total_line[
            (actual.game_id == "71") & (actual.schedule_date == MATCH_DAY)
        ]
    ) == [5.75]

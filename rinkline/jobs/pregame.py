"""Backtesting and forecasting jobs for the league-wide pre-game model."""

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkline.dataset import Dataset
from rinkline.functions import betting
from rinkline.functions.sides import side_column_names
from rinkline.models import TARGET
from rinkline.models.pregame import predict_pregame_totals
from rinkline.models.scoring import report_errors
from rinkline.models.splits import build_league_split
from rinkline.operators.coming import build_upcoming_features
from rinkline.operators.feature_tables import (
    PREGAME_NUMERIC_COLUMNS,
    build_pregame_features,
)
from rinkline.operators.odds import with_total_line
from rinkline.operators.picks import OUTCOMES
from rinkline.operators.pregame import game_contexts
from rinkline.operators.schedule import BOARD_KEY, current_entries
from rinkline.operators.skew import lookup, join_both_sides
from rinkline.sources.schemas import FIXTURE_KEY
from rinkline.sources.storage import stage

log = logging.getLogger(__name__)


def backtest(dataset: Dataset) -> DataFrame:
    """Train on the earlier games, predict the later ones, and settle each pick against the bookmakers' line."""
    features = build_pregame_features(
        dataset.played, dataset.teams, dataset.read("scratches"), dataset.normals
    )
    split = build_league_split(features, ["tournament_stage", *PREGAME_NUMERIC_COLUMNS])
    games = predict_pregame_totals(split.train, split.test).join(
        dataset.played.select("game_id", *side_column_names("team")), "game_id"
    )
    bets = _add_picks(games, dataset).select(
        *(
            "game_id",
            "game_date",
            TARGET,
            "prediction",
            "predicted_goals",
            "total_line",
            "pick",
        ),
        betting.settle_bet(F.col("pick"), F.col("total_line"), F.col(TARGET)).alias(
            "outcome"
        ),
    )
    bets = stage(bets, "bets")
    report_errors(bets, "Pre-game model, test games")
    for pick, *counts in sorted(
        bets.dropna()
        .groupBy("pick")
        .pivot("outcome", OUTCOMES)
        .count()
        .fillna(0)
        .collect()
    ):
        breakdown = (
            f"{count} {name} ({count / sum(counts):.1%})"
            for name, count in zip(OUTCOMES, counts, strict=True)
        )
        log.info("Picks of %s: %s.", pick, ", ".join(breakdown))
    return bets


def forecast_fixtures(dataset: Dataset, start_date: dt.date) -> DataFrame:
    """Return the features, prediction, line and pick for each match scheduled on or after `start_date`."""
    dataset = dataset.from_date(start_date)
    schedule = current_entries(dataset.schedules).select(
        *BOARD_KEY, "game_id", "game_type", *side_column_names("team")
    )
    schedule = join_both_sides(
        schedule, dataset.teams.selectExpr("team", "true AS is_listed")
    )
    usable_expr = "(home_is_listed AND away_is_listed AND home_team <> away_team) IS TRUE AS usable"
    schedule = stage(
        schedule.selectExpr("* EXCEPT (home_is_listed, away_is_listed)", usable_expr),
        "board",
    )
    if skipped_count := schedule.filter("NOT usable").count():
        log.warning(
            "Left out %d matches that are not between two different listed teams.",
            skipped_count,
        )

    matches = (
        schedule.filter("usable")
        .drop("usable")
        .withColumn("game_date", F.col("schedule_date"))
    )
    normals = stage(
        dataset.normals.select("team", "month", "day", "avg_temp"), "normals"
    )
    contexts = game_contexts(dataset.documents_of(matches))
    upcoming_features = build_upcoming_features(
        matches, dataset.played, dataset.teams, normals, contexts
    )
    historical_features = build_pregame_features(
        dataset.played, dataset.teams, dataset.read("scratches"), normals
    )
    train = stage(
        historical_features.filter(F.col("game_date") < start_date), "pregame"
    )
    return _add_picks(
        stage(predict_pregame_totals(train, upcoming_features), "predictions"), dataset
    )


def _add_picks(games: DataFrame, dataset: Dataset) -> DataFrame:
    games = games.withColumn("match_date", F.col("game_date"))
    lines = with_total_line(
        games.select(*FIXTURE_KEY).distinct(), dataset.odds, dataset.teams
    ).drop("quotes")
    games = lookup(games, lines, FIXTURE_KEY).drop("match_date")
    return games.withColumn(
        "pick", betting.pick_side(F.col("predicted_goals"), F.col("total_line"))
    )

"""Full-refresh jobs for the two training tables and the pre-match report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkline.dataset import Dataset
from rinkline.operators.feature_tables import finalize_features, build_pregame_features
from rinkline.operators.games import filter_played_games
from rinkline.operators.pair_history import build_pair_history_features
from rinkline.operators.report import (
    MATCHUP,
    METRICS,
    comparison_cards,
    radar_metrics,
    win_summary,
)
from rinkline.sources.storage import stage, write_table


def build_pair_features(
    dataset: Dataset, played: DataFrame, normals: DataFrame
) -> DataFrame:
    """Build the pair models' training table with all columns and features. `played` must hold each pair's full history."""
    return finalize_features(
        dataset.with_all_columns(
            build_pair_history_features(
                played, dataset.teams, dataset.read("scratches"), normals
            )
        )
    )


def write_pair_features(dataset: Dataset, folder: str) -> DataFrame:
    """Write the `pair_features` table for all pairs and return the stored table."""
    return write_table(
        build_pair_features(
            dataset, filter_played_games(dataset.loaded), dataset.normals
        ),
        folder,
        "pair_features",
    )


def write_pregame_features(dataset: Dataset, folder: str) -> DataFrame:
    """Write the leakage-free `pregame_features` table partitioned by season. Existing data is kept if validation fails."""
    features = stage(
        build_pregame_features(
            dataset.played, dataset.teams, dataset.read("scratches"), dataset.normals
        ),
        "pregame",
    )
    count_deltas = features.selectExpr("game_id", "1 AS surplus").union(
        dataset.played.selectExpr("game_id", "-1")
    )
    mismatch = (
        count_deltas.groupBy("game_id")
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus <> 0")
        .first()
    )
    if mismatch:
        raise ValueError(
            f"The game {mismatch.game_id!r} does not come exactly once; are the team codes unique?"
        )
    return write_table(
        features, folder, "pregame_features", partition_by="season"
    ).select(*features.columns)


def write_prematch_reports(dataset: Dataset, folder: str) -> DataFrame:
    """Write the `report_metrics` and `report_wins` tables for all pairs and return the metrics."""
    metrics = stage(
        radar_metrics(comparison_cards(dataset.played), dataset.played, dataset.teams),
        "metrics",
    )
    metric_counts = metrics.groupBy(*MATCHUP).agg(F.count("value").alias("metrics"))
    if mismatch := metric_counts.filter(F.col("metrics") != len(METRICS)).first():
        raise ValueError(
            f"The card of {mismatch.team} against {mismatch.opponent} has {mismatch.metrics} metrics."
        )
    write_table(win_summary(dataset.played), folder, "report_wins")
    return write_table(metrics, folder, "report_metrics")

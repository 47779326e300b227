"""Ingestion and data quality checks for the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from rinkline.dataset import Dataset
from rinkline.functions.sides import side_column_names
from rinkline.jobs.loading import store_details, store_games
from rinkline.operators import quality
from rinkline.operators.games import (
    fill_missing_values,
    is_trainable,
    filter_known_games,
    missing_numeric_count,
    filter_played_games,
)
from rinkline.plans import resolve_output_folder
from rinkline.sources.schemas import OFFICIAL_COLUMNS


def load_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write games between known teams, partitioned by season, with current team codes and base columns."""
    return store_games(
        Dataset(spark, data_dir), resolve_output_folder(spark, output_dir)
    ).select(
        *(
            "game_id",
            "game_date",
            "season",
            "day_name",
            "match_month",
            *side_column_names("team", "abbrev"),
            "total_goals",
        ),
        *side_column_names("shifts_sum", "giveaways_sum", "takeaways_sum"),
        *(
            "game_duration",
            "hits_per_minute",
            "sog_per_minute",
            "pim_per_minute",
            "shifts_per_minute",
        ),
    )


def load_game_details(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid rows from the three detail tables, quarantine the rest and return counts by validation status."""
    return store_details(
        Dataset(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def team_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each raw team code is resolved during ingestion, to identify missing aliases."""
    data = Dataset(spark, data_dir)
    return quality.audit_team_codes(data.read("games"), data.teams, data.aliases)


def games_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate games by trimmed ID and flag fixtures that have multiple IDs."""
    return quality.deduplicate_games(Dataset(spark, data_dir).read("games"))


def games_null_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each played game's missing values are imputed and whether it is usable for training."""
    quality_cols = {
        "filled_numbers": missing_numeric_count(),
        "trainable": is_trainable(),
    }
    output_cols = (
        "game_id",
        *OFFICIAL_COLUMNS,
        *side_column_names("hits", "goalies_savepctg"),
        "game_duration",
        *quality_cols,
    )
    data = Dataset(spark, data_dir)
    # Count missing values first so that most columns can be pruned before the team joins.
    known_games = filter_known_games(
        data.read("games").withColumns(quality_cols), data.teams, data.aliases
    )
    return fill_missing_values(filter_played_games(known_games).select(*output_cols))


def period_score_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each final score, which the models train on, with the game's per-period goals."""
    data = Dataset(spark, data_dir)
    return quality.check_period_scores(
        data.read("games"), data.read("game_period_stats")
    )

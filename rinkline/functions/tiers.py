"""Model tiers, train/test splits and cross-validation folds, based on the number of games in a pair's history."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum game counts for the 'small', 'medium' and 'large' tiers. Pairs with fewer games are 'tiny'.
SMALL_FROM, MEDIUM_FROM, LARGE_FROM = 10, 30, 100
# Pairs with at most this many games hold out only the last one.
LEAVE_ONE_OUT_MAX_GAMES = 5
NUM_FOLDS = 5


def size_tier(games: Column) -> Column:
    """Return the model tier for a pair's game count."""
    return (
        F.when(games < SMALL_FROM, "tiny")
        .when(games < MEDIUM_FROM, "small")
        .when(games < LARGE_FROM, "medium")
        .otherwise("large")
    )


def training_size(games: Column) -> Column:
    """Return the training set size for a pair. Longer histories hold out a larger fraction for testing."""
    train_percent = (
        F.when(games < MEDIUM_FROM, 90).when(games < LARGE_FROM, 85).otherwise(80)
    )
    return F.when(games.between(1, LEAVE_ONE_OUT_MAX_GAMES), games - 1).otherwise(
        F.floor(games * train_percent / 100)
    )


def fold_boundaries(games: int) -> list[int]:
    """Return expanding-window fold boundaries. Fold j trains up to boundary j and validates up to boundary j + 1."""
    fold_size = games // (NUM_FOLDS + 1)
    return [
        games - remaining_folds * fold_size
        for remaining_folds in range(NUM_FOLDS, -1, -1)
    ]


def fold_boundaries_column(games: Column) -> Column:
    """Return `fold_boundaries` as an array column. Histories too short for all folds get fewer, single-game folds."""
    fold_size = F.greatest(F.floor(games / (NUM_FOLDS + 1)), F.lit(1))
    return F.filter(
        F.sequence(games - NUM_FOLDS * fold_size, games, fold_size),
        lambda boundary: boundary > 0,
    )


def fold_train_size(games: Column, position: Column) -> Column:
    """Return the training set size of the fold that validates the game at `position`.

    The result is `games` for positions after the last fold, and null for positions before the first.
    """
    return F.array_max(
        F.filter(fold_boundaries_column(games), lambda boundary: boundary < position)
    )

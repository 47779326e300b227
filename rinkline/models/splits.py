"""Chronological train/test splits that prevent future games from leaking into training."""

from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkline.functions.tiers import NUM_FOLDS, SMALL_FROM, size_tier, training_size
from rinkline.models import TARGET
from rinkline.operators.games import is_trainable
from rinkline.operators.sequence import in_order
from rinkline.sources.schemas import GAME_ORDER, PAIR_KEY
from rinkline.sources.storage import stage

LEAGUE_TRAINING_PERCENT = 80


def select_trainable_meetings(
    played_df: DataFrame, *columns: str | Column, order: Callable = in_order
) -> DataFrame:
    """Return each pair's trainable games with row numbers, the pair's `tier` and `train_games`, and `is_test`."""
    trainable_df = played_df.filter(is_trainable()).select(
        *PAIR_KEY, *GAME_ORDER, TARGET, *columns
    )
    length = F.col("length")
    numbered_df = order(trainable_df, PAIR_KEY).withColumns(
        {"tier": size_tier(length), "train_games": training_size(length)}
    )
    return numbered_df.withColumn("is_test", F.expr("position > train_games"))


def select_model_eligible_meetings(
    played_df: DataFrame, *columns: str | Column
) -> DataFrame:
    """Filter `select_trainable_meetings` to pairs with enough games to fit a model."""
    return select_trainable_meetings(played_df, *columns).filter(
        F.col("length") >= SMALL_FROM
    )


def count_trainable_games_by_pair(
    played_df: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return each pair's trainable game count `n` (possibly 0), its `tier` and any additional `aggregates`."""
    counts_df = played_df.groupBy(*PAIR_KEY).agg(
        F.count_if(is_trainable()).alias("n"), *aggregates
    )
    return counts_df.withColumn("tier", size_tier(F.col("n")))


def summarize_pair_splits(played_df: DataFrame) -> DataFrame:
    """Return each pair's tier and the size and date range of its training and test sets."""
    train_date = F.when(~F.col("is_test"), F.col("game_date"))
    test_date = F.when(F.col("is_test"), F.col("game_date"))
    split_stats = select_trainable_meetings(played_df).groupBy(*PAIR_KEY)
    split_stats = split_stats.agg(
        F.count(train_date).alias("train_games"),
        F.count(test_date).alias("test_games"),
        F.min(train_date).alias("train_from"),
        F.max(train_date).alias("train_to"),
        F.min(test_date).alias("test_from"),
        F.max(test_date).alias("test_to"),
        F.expr("max(if(position = train_games + 1, game_id, NULL)) AS first_test_game"),
    )
    return (
        count_trainable_games_by_pair(played_df)
        .join(split_stats, list(PAIR_KEY), "left")
        .fillna(0)
    )


def build_pair_folds(played_df: DataFrame) -> DataFrame:
    """Return each pair's expanding-window folds with their boundaries and the MAE of a training-mean baseline."""
    train_df = select_model_eligible_meetings(played_df).filter("NOT is_test")
    train_df = train_df.withColumn(
        "check_games", F.expr(f"train_games DIV {NUM_FOLDS + 1}")
    )
    # Fold 0 is the initial training window and is never used for validation.
    fold = F.expr(
        f"int(greatest({NUM_FOLDS} - (train_games - position) DIV check_games, 0)) AS fold"
    )
    game_key = F.struct("position", "game_id")
    counts_df = train_df.groupBy(*PAIR_KEY, fold, TARGET).agg(
        F.count("*").alias("games"),
        F.min(game_key).alias("first"),
        F.max(game_key).alias("last"),
    )
    prior_folds = (
        Window.partitionBy(*PAIR_KEY)
        .orderBy("fold")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    num_games, target = F.col("games"), F.col(TARGET)
    counts_df = counts_df.withColumns(
        {
            "fit_games": F.sum(num_games).over(prior_folds),
            "goals": F.sum(num_games * target).over(prior_folds),
        }
    )
    return (
        counts_df.filter("fold > 0")
        .groupBy(*PAIR_KEY, "fold", "fit_games")
        .agg(
            F.sum(num_games).alias("check_games"),
            F.min("first")["game_id"].alias("first_check_game"),
            F.max("last")["game_id"].alias("last_check_game"),
            (
                F.sum(num_games * F.abs(target - F.expr("goals / fit_games")))
                / F.sum(num_games)
            ).alias("mean_mae"),
        )
    )


class ChronologicalIndex:
    """Locates games by chronological position without a global sort.

    Daily counts, whose number is bounded by the calendar, identify the date containing a position. Row numbers are
    then assigned only to the games on that date.
    """

    def __init__(self, games: DataFrame):
        self._games = games
        daily_counts = sorted(games.groupBy(F.unix_date("game_date")).count().collect())
        self._days = [day for day, _ in daily_counts]
        self._games_before = [0, *accumulate(count for _, count in daily_counts)]
        self.size = self._games_before[-1]

    def among_first(self, *counts: int) -> list[Column]:
        """For each n in `counts`, return a predicate matching the first n games. Each n must be less than `size`."""
        day_indexes = [bisect_right(self._games_before, count) - 1 for count in counts]
        cutoffs = [
            (self._days[i], count - self._games_before[i] + 1)
            for i, count in zip(day_indexes, counts, strict=True)
        ]
        day = F.unix_date("game_date")
        cutoff_days_df = self._games.filter(
            day.isin([date for date, _ in cutoffs])
        ).select(*GAME_ORDER)
        cutoffs_df = in_order(cutoff_days_df, ["game_date"]).filter(
            F.col("position").isin([pos for _, pos in cutoffs])
        )
        game_ids = {
            (date, pos): game_id
            for date, pos, game_id in cutoffs_df.select(
                day, "position", "game_id"
            ).collect()
        }
        return [
            (day < date) | ((day == date) & (F.col("game_id") < game_ids[date, pos]))
            for date, pos in cutoffs
        ]


@dataclass(frozen=True)
class LeagueSplit:
    """A chronological train/test split across all leagues, with `is_train` flagging the earlier games."""

    games: DataFrame
    timeline: ChronologicalIndex
    train_games: int

    @property
    def train(self) -> DataFrame:
        """The training set (earlier games)."""
        return self.games.filter("is_train")

    @property
    def test(self) -> DataFrame:
        """The test set (later games)."""
        return self.games.filter("NOT is_train")


def build_league_split(
    played_df: DataFrame, feature_cols: Sequence[str]
) -> LeagueSplit:
    """Stage the target and `feature_cols`, filling missing numeric values with 0, and split them chronologically."""
    games = stage(
        played_df.select(*GAME_ORDER, TARGET, *feature_cols).fillna(0), "model-inputs"
    )
    timeline = ChronologicalIndex(games)
    train_size = timeline.size * LEAGUE_TRAINING_PERCENT // 100
    is_train = timeline.among_first(train_size)[0] if train_size else F.lit(False)
    return LeagueSplit(games.withColumn("is_train", is_train), timeline, train_size)

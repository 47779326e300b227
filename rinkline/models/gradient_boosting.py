"""Gradient-boosted trees with squared error loss. Features are binned once and reused in each round."""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from rinkline.models.shallow_trees import (
    BinnedGames,
    Block,
    Tree,
    TreeModel,
    boost,
    from_features,
)


@dataclass(eq=False)
class GradientBoostingModel(Model):
    """Fitted trees and their learning rates. `prediction` is the weighted sum of the tree outputs."""

    trees: list[TreeModel]
    rates: list[float]

    def __post_init__(self) -> None:
        super().__init__()

    def _transform(self, games: DataFrame) -> DataFrame:
        predict_fn = partial(
            _weighted_sum, [model.tree for model in self.trees], self.rates
        )
        return games.withColumn("prediction", from_features(predict_fn))


@dataclass(eq=False)
class GradientBoosting(Estimator):
    """Gradient boosting on `features`. As in Spark ML, the first tree has weight 1 and later trees fit residuals."""

    trees: int = 200
    learning_rate: float = 0.05
    depth: int = 5
    bins: int = 32

    def __post_init__(self) -> None:
        super().__init__()

    def _fit(self, games: DataFrame) -> GradientBoostingModel:
        rates = [1.0] + [self.learning_rate] * (self.trees - 1)
        return GradientBoostingModel(
            *boost(games, self.bins, partial(_fit_boosting_rounds, rates, self.depth))
        )


def _fit_boosting_rounds(
    rates: list[float], depth: int, games: BinnedGames
) -> tuple[list[Tree], list[float]]:
    """Fit one tree per entry in `rates`. Each game's score holds its cumulative prediction."""
    tree, trees = None, []
    for rate in rates:
        trees.append(tree := games.grow(_compute_residuals, depth, tree))
        games.rescore(partial(_update_scores, tree._replace(values=rate * tree.values)))
    return trees, rates


def _compute_residuals(block: Block) -> tuple[None, np.ndarray]:
    return None, block.totals - block.score


def _update_scores(tree: Tree, block: Block) -> np.ndarray:
    return block.score + tree.predict(block.bins)


def _weighted_sum(
    trees: list[Tree], rates: list[float], columns: np.ndarray
) -> np.ndarray:
    return sum(
        rate * tree.predict(columns) for tree, rate in zip(trees, rates, strict=True)
    )

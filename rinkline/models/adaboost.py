"""AdaBoost.R2 (Drucker, 1997). Features are binned once and reused to fit a weighted tree in each round."""

import math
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
class AdaBoostModel(Model):
    """Fitted trees and their estimator weights (`votes`). `prediction` is the weighted median of the tree outputs."""

    trees: list[TreeModel]
    votes: list[float]

    def __post_init__(self) -> None:
        super().__init__()

    def _transform(self, games: DataFrame) -> DataFrame:
        predict_fn = partial(
            _weighted_median, [model.tree for model in self.trees], np.array(self.votes)
        )
        return games.withColumn("prediction", from_features(predict_fn))


@dataclass(eq=False)
class AdaBoost(Estimator):
    """AdaBoost.R2 regressor with linear loss on the `features` column. Sample weights are updated after each tree.

    Training stops early if a tree fits perfectly or is no better than chance.
    """

    trees: int = 200
    learning_rate: float = 0.05
    depth: int = 3
    bins: int = 256

    def __post_init__(self) -> None:
        super().__init__()

    def _fit(self, games: DataFrame) -> AdaBoostModel:
        return AdaBoostModel(
            *boost(
                games,
                self.bins,
                partial(
                    _run_boosting_rounds, self.trees, self.learning_rate, self.depth
                ),
            )
        )


def _run_boosting_rounds(
    count: int, learning_rate: float, depth: int, games: BinnedGames
) -> tuple[list[Tree], list[float]]:
    """Fit up to `count` trees and return them with their weights. Each game's score holds its log sample weight."""
    tree, trees, votes = None, [], []
    for _ in range(count):
        tree = games.grow(_weights_and_targets, depth, tree)
        max_error, num_rows, weight_sum, weighted_error = games.measure(
            partial(_compute_loss_stats, tree), _merge_loss_stats
        ).tolist()
        loss = weighted_error / weight_sum / max_error if max_error > 1e-9 else 0.0
        if not 0 < loss < 0.5:
            # A perfect tree replaces the ensemble. A tree with loss >= 0.5 is kept only if it is the first.
            return (trees, votes) if loss and trees else ([tree], [1.0])
        trees.append(tree)
        votes.append(learning_rate * math.log((1 - loss) / loss))
        games.rescore(
            partial(
                _update_log_weights,
                tree,
                votes[-1] / max_error,
                math.log(weight_sum / num_rows),
            )
        )
    return trees, votes


def _weights_and_targets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    return np.exp(block.score), block.totals


def _compute_loss_stats(tree: Tree, block: Block) -> np.ndarray:
    weights = np.exp(block.score)
    errors = np.abs(tree.predict(block.bins) - block.totals)
    return np.array(
        [errors.max(), len(errors), weights.sum(), (weights * errors).sum()]
    )


def _merge_loss_stats(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.append(max(first[0], second[0]), first[1:] + second[1:])


def _update_log_weights(
    tree: Tree, slope: float, level: float, block: Block
) -> np.ndarray:
    return block.score + slope * np.abs(tree.predict(block.bins) - block.totals) - level


def _weighted_median(
    trees: list[Tree], votes: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    predictions = np.column_stack([tree.predict(columns) for tree in trees])
    order = predictions.argsort(axis=1)
    row_idx = np.arange(len(predictions))
    return predictions[
        row_idx,
        order[row_idx, (votes[order].cumsum(axis=1) >= votes.sum() / 2).argmax(axis=1)],
    ]

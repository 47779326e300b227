"""Unoptimized reference implementations of the models, used to compute expected results."""

import numpy as np


def rmse(predicted, actual) -> float:
    return float(np.sqrt(np.mean((np.asarray(predicted) - np.asarray(actual)) ** 2)))


def standardized(train, rows) -> np.ndarray:
    train = np.asarray(train, float)
    return (np.asarray(rows, float) - train.mean(axis=0)) / np.where(
        train.std(axis=0) > 0, train.std(axis=0), 1
    )


def ridge_predictions(x, y, x_test, penalty: float = 1.0) -> np.ndarray:
    centred = x - x.mean(axis=0)
    y = np.asarray(y, float)
    weights = np.linalg.solve(
        centred.T @ centred + penalty * np.eye(x.shape[1]), centred.T @ (y - y.mean())
    )
    return y.mean() + (x_test - x.mean(axis=0)) @ weights


def fit_elastic_net(x, y, alpha: float, l1_ratio: float) -> np.ndarray:
    """Fit elastic net weights by coordinate descent on standardized inputs."""
    weights = np.zeros(x.shape[1])
    residual = np.asarray(y - y.mean(), float)
    for _ in range(150):
        for index, values in enumerate(x.T):
            residual += values * weights[index]
            covariance = values @ residual / len(x)
            soft_thresholded = np.sign(covariance) * max(
                abs(covariance) - alpha * l1_ratio, 0
            )
            weights[index] = soft_thresholded / (
                values @ values / len(x) + alpha * (1 - l1_ratio)
            )
            residual -= values * weights[index]
    return weights


def tree_predictions(x, y, weights, depth: int, min_leaf: int = 1) -> np.ndarray:
    """Return in-sample predictions from a regression tree fitted by exhaustive split search."""

    def weighted_sse(mask: np.ndarray) -> float:
        return (
            weights[mask] @ (y[mask] - np.average(y[mask], weights=weights[mask])) ** 2
        )

    masks = [column <= threshold for column in x.T for threshold in np.unique(column)]
    masks = [mask for mask in masks if min_leaf <= mask.sum() <= len(y) - min_leaf]
    predicted = np.full(len(y), np.average(y, weights=weights))
    if depth and masks:
        best_mask = min(
            masks, key=lambda mask: weighted_sse(mask) + weighted_sse(~mask)
        )
        for mask in (best_mask, ~best_mask):
            predicted[mask] = tree_predictions(
                x[mask], y[mask], weights[mask], depth - 1, min_leaf
            )
    return predicted


def weighted_median(predictions: np.ndarray, weights) -> list[float]:
    """Return each column's lowest prediction whose cumulative weight is at least half the total row weight."""
    weights = np.asarray(weights)
    return [
        min(x for x in column if weights[column <= x].sum() >= weights.sum() / 2)
        for column in predictions.T
    ]


def best_first_boosting_predictions(
    x, y, rounds: int, max_leaves: int, min_leaf: int, learning_rate: float = 0.05
) -> np.ndarray:
    """Return in-sample predictions from gradient boosting with best-first (leaf-wise) tree growth."""

    def get_thresholds(column: np.ndarray) -> np.ndarray:
        values = np.unique(column)
        return (
            values
            if len(values) <= 255
            else np.sort(column)[-(-np.arange(1, 255) * len(column) // 255) - 1]
        )

    def find_best_split(leaf: np.ndarray) -> tuple[float, np.ndarray]:
        n_left = masks @ leaf
        sum_left = masks @ (leaf * (y - predicted))
        residuals = (y - predicted)[leaf]
        n_right = len(residuals) - n_left
        sum_right = residuals.sum() - sum_left
        gain = (
            sum_left**2 / np.maximum(n_left, 1)
            + sum_right**2 / np.maximum(n_right, 1)
            - residuals.sum() ** 2 / len(residuals)
        )
        gain *= np.minimum(n_left, n_right) >= min_leaf
        return gain.max(), masks[gain.argmax()] > 0

    y = np.asarray(y, float)
    masks = np.array(
        [column <= threshold for column in x.T for threshold in get_thresholds(column)],
        float,
    )
    predicted = np.full(len(y), y.mean())
    for _ in range(rounds):
        leaves = [np.ones(len(y), bool)]
        while len(leaves) < max_leaves:
            index, (gain, left_mask) = max(
                enumerate(map(find_best_split, leaves)), key=lambda item: item[1][0]
            )
            if gain <= 0:
                break
            leaves[index : index + 1] = (
                leaves[index] & left_mask,
                leaves[index] & ~left_mask,
            )
        for leaf in leaves:
            predicted[leaf] += learning_rate * (y - predicted)[leaf].mean()
    return predicted


def elastic_net_predictions(x, y, x_test, alpha: float, l1_ratio: float) -> np.ndarray:
    """Predict with an elastic net fitted by ADMM (ridge and soft-thresholding steps); the intercept is unpenalized."""
    centred = x - x.mean(axis=0)
    y = np.asarray(y, float)
    rho = np.sqrt(alpha)
    _, singular_values, basis = np.linalg.svd(
        centred / np.sqrt(len(x)), full_matrices=False
    )
    cov_xy, (weights, dual) = centred.T @ y / len(x), np.zeros((2, x.shape[1]))
    for _ in range(1500):
        rhs = cov_xy + rho * (weights - dual)
        dual += (
            rhs
            - (basis @ rhs * singular_values**2 / (singular_values**2 + rho)) @ basis
        ) / rho
        weights = np.sign(dual) * np.maximum(rho * abs(dual) - alpha * l1_ratio, 0)
        weights /= rho + alpha * (1 - l1_ratio)
        dual -= weights
    return y.mean() + (x_test - x.mean(axis=0)) @ weights

"""Ridge and elastic net regression. Spark aggregates the games into moments, leaving only a small system to solve."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkline.functions.tiers import NUM_FOLDS, fold_boundaries
from rinkline.models import TARGET
from rinkline.models.moments import Moments, compute_moments_by_part
from rinkline.models.splits import LeagueSplit, select_model_eligible_meetings
from rinkline.operators.skew import lookup
from rinkline.sources.schemas import PAIR_KEY

# Hyperparameter grid for the elastic net.
ALPHAS = (0.01, 0.1, 1.0)
L1_RATIOS = (0.3, 0.5, 0.7)

# Candidate step sizes as fractions of a full Newton step, starting with 0.
_LINE_SEARCH_STEPS = np.append(0, 0.5 ** np.arange(30))[:, None]


@dataclass(frozen=True)
class LinearModel:
    """Linear model with `weights` on features standardized by the training `moments` and an unpenalized intercept."""

    moments: Moments
    weights: np.ndarray

    @property
    def intercept(self) -> np.ndarray:
        """The prediction when every feature is at its mean."""
        return self.moments.means[..., -1]

    @property
    def coefficients(self) -> np.ndarray:
        """The coefficients on the original feature scale: the intercept, then one slope per feature."""
        slopes = self.weights / self.moments.scales
        raw_intercept = self.intercept - (slopes * self.moments.means[..., :-1]).sum(-1)
        return np.concatenate([raw_intercept[..., None], slopes], axis=-1)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return predictions for a feature matrix."""
        coefficients = self.coefficients
        return coefficients[0] + features @ coefficients[1:]

    def expression(self, feature_cols: Sequence[str]) -> Column:
        """Return the prediction as a column expression."""
        terms = zip(self.coefficients.tolist(), ["1", *feature_cols], strict=True)
        return F.expr(
            " + ".join(f"({coefficient!r}D) * {name}" for coefficient, name in terms)
        )


def fit_ridge_from_moments(moments: Moments, penalty: float = 1.0) -> LinearModel:
    """Minimize the sum of squared errors plus `penalty` times the sum of squared weights."""
    feature_cov, target_cov = moments.standardized()
    regularization = (
        penalty / moments.count[..., None, None] * np.eye(feature_cov.shape[-1])
    )
    return LinearModel(
        moments,
        np.linalg.solve(feature_cov + regularization, target_cov[..., None])[..., 0],
    )


def fit_elastic_net(
    moments: Moments, alpha: float = 0.1, l1_ratio: float = 0.5
) -> LinearModel:
    """Minimize half the mean squared error plus a mix of L1 and L2 penalties."""
    return LinearModel(
        moments,
        solve_elastic_net_weights(
            *moments.standardized(), alpha * l1_ratio, alpha * (1 - l1_ratio)
        ),
    )


def solve_elastic_net_weights(
    feature_cov: np.ndarray, target_cov: np.ndarray, l1: float, l2: float
) -> np.ndarray:
    """Return the weights `w` that minimize `MSE / 2 + l1 * sum(abs(w)) + l2 * sum(w**2) / 2`.

    The dual problem is smooth and piecewise quadratic, so Newton's method reaches the exact minimum once it identifies
    the signs of the weights (Li, Sun and Toh, 2018). Collinear features do not slow convergence.
    """
    if l2 <= 0:
        raise ValueError("The squared weights need a positive penalty.")
    if not l1:
        return np.linalg.solve(feature_cov + l2 * np.eye(len(feature_cov)), target_cov)
    iterate = np.zeros(len(feature_cov))
    neg_grad = target_cov
    while True:
        signs = np.sign(neg_grad) * (np.abs(neg_grad) > l1)
        weights = np.zeros(len(iterate))
        (active,) = signs.nonzero()
        active_cov = feature_cov[active]
        weights[active] = np.linalg.solve(
            active_cov[:, active] + l2 * np.eye(len(active_cov)),
            (target_cov - l1 * signs)[active],
        )
        new_neg_grad = target_cov - weights[active] @ active_cov
        neg_grads = neg_grad + _LINE_SEARCH_STEPS * (new_neg_grad - neg_grad)
        candidates = iterate + _LINE_SEARCH_STEPS * (weights - iterate)
        dual = (
            np.vecdot(candidates, target_cov - neg_grads)
            + np.square(np.maximum(np.abs(neg_grads) - l1, 0)).sum(axis=1) / l2
        )
        if (
            np.sign(new_neg_grad) * (np.abs(new_neg_grad) > l1) == signs
        ).all() or not dual.min() < dual[0]:
            return weights
        iterate = candidates[dual.argmin()]
        neg_grad = neg_grads[dual.argmin()]


@dataclass(frozen=True)
class GridSearchResult:
    """The mean absolute error per (alpha, l1_ratio), the best parameters, and the model refit on all training games."""

    errors: dict[tuple[float, float], float]
    best: tuple[float, float]
    model: LinearModel


def search_elastic_net(
    split: LeagueSplit, feature_cols: Sequence[str]
) -> GridSearchResult | None:
    """Grid search with expanding-window cross-validation: one pass for all fold moments and one for all errors."""
    if split.train_games <= NUM_FOLDS:
        return None
    boundary_filters = split.timeline.among_first(
        *fold_boundaries(split.train_games)[:-1]
    )
    train_df = split.train.withColumn(
        "fold", sum((~is_before).cast("int") for is_before in boundary_filters)
    )
    moments_by_fold = compute_moments_by_part(train_df, feature_cols, F.col("fold"))
    *train_moments, total_moments = accumulate(
        moments_by_fold[fold] for fold in range(NUM_FOLDS + 1)
    )

    param_grid = list(product(ALPHAS, L1_RATIOS))
    coefficients = np.array(
        [
            [
                fit_elastic_net(moments, *params).coefficients
                for moments in train_moments
            ]
            for params in param_grid
        ]
    )

    def build_mae_expr(fold_coefficients: np.ndarray) -> Column:
        terms = (
            f"array({', '.join(f'{value!r}D' for value in values)})[fold - 1] * {name}"
            for values, name in zip(
                fold_coefficients.T.tolist(), ["1", *feature_cols], strict=True
            )
        )
        return F.expr(f"avg(abs({' + '.join(terms)} - {TARGET}))")

    # Validation folds are the same size, so the mean over all validation games equals the mean across folds.
    errors = dict(
        zip(
            param_grid,
            train_df.where("fold > 0").agg(*map(build_mae_expr, coefficients)).first(),
            strict=True,
        )
    )
    best_params = min(param_grid, key=errors.get)
    return GridSearchResult(
        errors, best_params, fit_elastic_net(total_moments, *best_params)
    )


def predict_pair_ridge(
    played_df: DataFrame, feature_cols: Sequence[str], penalty: float = 1.0
) -> DataFrame:
    """Fit a ridge regression for each team pair and predict its test games.

    Moments are plain sums, so long histories are aggregated across tasks. The linear systems are solved in batches.
    """
    meetings_df = select_model_eligible_meetings(
        played_df.fillna(0, list(feature_cols)), *feature_cols
    )
    terms = ["1", *feature_cols, TARGET]
    row_idx, col_idx = np.triu_indices(len(terms))

    @F.pandas_udf("array<double>")
    def solve_ridge(upper_triangles: pd.Series) -> pd.Series:
        sums = np.empty((len(upper_triangles), len(terms), len(terms)))
        sums[:, row_idx, col_idx] = sums[:, col_idx, row_idx] = np.stack(
            upper_triangles
        )
        return pd.Series(
            list(fit_ridge_from_moments(Moments(sums), penalty).coefficients)
        )

    sums_sql = ", ".join(
        f"sum(double({terms[i]}) * {terms[j]})"
        for i, j in zip(row_idx, col_idx, strict=True)
    )
    moments_df = (
        meetings_df.where("NOT is_test")
        .groupBy(*PAIR_KEY)
        .agg(F.expr(f"array({sums_sql}) AS triangle"))
    )
    models_df = moments_df.select(
        *PAIR_KEY, solve_ridge("triangle").alias("coefficients")
    )
    prediction_sql = " + ".join(
        f"coefficients[{index}] * {term}" for index, term in enumerate(terms[:-1])
    )
    test_df = lookup(meetings_df.where("is_test"), models_df, PAIR_KEY, "inner")
    return test_df.selectExpr(
        "game_id", *PAIR_KEY, TARGET, f"{prediction_sql} AS prediction"
    )

"""ARMA forecasts for team pairs with short histories.

Coefficients are estimated with the two-stage regression of Hannan and Rissanen (1982). Order selection uses the
exact Gaussian likelihood, whose covariance matrix is reused to compute the forecasts.
"""

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkline.models import TARGET
from rinkline.session import get_compute_partition_count
from rinkline.sources.schemas import PAIR_KEY

MAX_ORDER = 3
_NUM_FREQUENCIES = 1024
# A fit is considered stationary and invertible only if no root's modulus exceeds this threshold.
_MAX_ROOT_MODULUS = 0.98


def arma_forecasts(meetings_df: DataFrame) -> DataFrame:
    """Forecast test games for 'small' pairs from `select_trainable_meetings`. The tier bounds the series length."""

    @F.pandas_udf("p int, q int, forecasts array<double>")
    def fit_arma(training_totals: pd.Series, steps: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(best_arma, training_totals, steps), columns=["p", "q", "forecasts"]
        )

    series_df = (
        meetings_df.where("tier = 'small'")
        .groupBy(*PAIR_KEY, "train_games")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "game_id", TARGET))).alias(
                "games"
            )
        )
        .selectExpr(
            *PAIR_KEY,
            f"slice(games.{TARGET}, 1, train_games) AS totals",
            "slice(games, train_games + 1, size(games)) AS tested",
        )
        .repartition(get_compute_partition_count(meetings_df.sparkSession), *PAIR_KEY)
    )
    fits_df = series_df.select(
        *PAIR_KEY, fit_arma("totals", F.size("tested")).alias("fit"), "tested"
    )
    return fits_df.selectExpr(
        *PAIR_KEY, "fit.p", "fit.q", "posexplode(arrays_zip(tested, fit.forecasts))"
    ).selectExpr(
        "col.tested.game_id",
        *PAIR_KEY,
        "pos + 1 AS step",
        f"col.tested.{TARGET}",
        "p",
        "q",
        "col.forecasts AS forecast",
    )


def best_arma(totals: np.ndarray, steps: int) -> tuple[int, int, np.ndarray]:
    """Return p, q and the next `steps` forecasts of the lowest-AIC model, breaking ties by smaller p, then q."""
    mean = np.mean(totals)
    series = totals - mean
    best_fit = (0, 0, np.full(steps, mean))
    best_aic = np.inf
    if not series.any():
        return best_fit
    long_ar_lags = _lag_matrix(series, len(series) // 3)
    residuals = series - long_ar_lags @ np.linalg.lstsq(long_ar_lags, series)[0]
    ar_lags = _lag_matrix(series, MAX_ORDER)
    ma_lags = _lag_matrix(residuals, MAX_ORDER)
    for p, q in product(range(MAX_ORDER + 1), repeat=2):
        coefficients, _, rank, _ = np.linalg.lstsq(
            np.hstack([ar_lags[:, :p], ma_lags[:, :q]]), series
        )
        ar, ma = np.append(1, -coefficients[:p]), np.append(1, coefficients[p:])
        if rank < p + q or any(
            np.abs(np.roots(poly)).max(initial=0) > _MAX_ROOT_MODULUS
            for poly in (ar, ma)
        ):
            continue
        deviance, forecast = _deviance_and_forecast(series, ar, ma, steps)
        if (aic := deviance + 2 * (p + q)) < best_aic:
            best_fit = (p, q, mean + forecast if p or q else best_fit[2])
            best_aic = aic
    return best_fit


def _lag_matrix(series: np.ndarray, num_lags: int) -> np.ndarray:
    lag_idx = np.arange(len(series))[:, None] - np.arange(1, num_lags + 1)
    return np.where(lag_idx >= 0, series[np.maximum(lag_idx, 0)], 0.0)


def _deviance_and_forecast(
    series: np.ndarray, ar: np.ndarray, ma: np.ndarray, steps: int
) -> tuple[float, np.ndarray]:
    num_obs = len(series)
    autocovariance = np.fft.irfft(
        np.abs(np.fft.rfft(ma, _NUM_FREQUENCIES) / np.fft.rfft(ar, _NUM_FREQUENCIES))
        ** 2
    )
    covariance = autocovariance[
        np.abs(np.arange(num_obs + steps)[:, None] - np.arange(num_obs))
    ]
    weights = np.linalg.solve(covariance[:num_obs], series)
    deviance = (
        num_obs * np.log(series @ weights / num_obs)
        + np.linalg.slogdet(covariance[:num_obs])[1]
    )
    return deviance, covariance[num_obs:] @ weights

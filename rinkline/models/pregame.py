"""A single ridge regression across all leagues, using only features available before a game."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkline.functions.numeric import nearest_integer
from rinkline.models import MIN_STDDEV, TARGET
from rinkline.models.moments import compute_moments
from rinkline.operators.feature_tables import PREGAME_NUMERIC_COLUMNS


def predict_pregame_totals(
    train_df: DataFrame, games: DataFrame, penalty: float = 1.0
) -> DataFrame:
    """Add `prediction` and `predicted_goals` to `games`, or return an empty DataFrame if there is no training data.

    The features are the standardized numeric columns and the one-hot encoded tournament stage. For a first meeting,
    `prior_trend` is imputed with the mean total; other missing values are filled with 0.
    """
    mean_total, stages = train_df.agg(
        F.avg(TARGET), F.sort_array(F.collect_set("tournament_stage"))
    ).first()
    features = {
        name: F.zeroifnull(name).cast("double") for name in PREGAME_NUMERIC_COLUMNS
    }
    features["prior_trend"] = F.when(
        F.col("prior_meetings") > 0, F.col("prior_trend")
    ).otherwise(mean_total)
    features |= {
        f"is_{stage}": (F.col("tournament_stage") == stage).cast("double")
        for stage in stages
    }
    games = games.withColumn(
        "prediction",
        _fit_prediction_column(train_df, features, penalty) if stages else F.lit(0.0),
    )
    return games.filter(F.lit(bool(stages))).withColumn(
        "predicted_goals", nearest_integer(F.col("prediction"))
    )


def _fit_prediction_column(
    train_df: DataFrame, features: dict[str, Column], penalty: float
) -> Column:
    moments = compute_moments(train_df.withColumns(features), list(features))
    # Scaling a raw slope's penalty by the feature's variance is equivalent to penalizing its standardized weight.
    covariance = moments.covariance
    penalty_factors = np.ones(len(features))
    variances = np.diagonal(covariance)[: len(PREGAME_NUMERIC_COLUMNS)]
    penalty_factors[: len(variances)] = np.where(
        variances < MIN_STDDEV**2, 1, variances
    )
    slopes = np.linalg.solve(
        covariance[:-1, :-1] + np.diag(penalty * penalty_factors / moments.count),
        covariance[:-1, -1],
    )
    intercept = F.lit(float(moments.means[-1] - slopes @ moments.means[:-1]))
    return sum(
        (
            slope * value
            for slope, value in zip(slopes.tolist(), features.values(), strict=True)
        ),
        intercept,
    )

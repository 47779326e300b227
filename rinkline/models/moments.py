"""Sufficient statistics (sums of cross products) for fitting linear models on any number of rows."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkline.models import TARGET

# A variance this small relative to the mean square is rounding noise, so the column is treated as constant.
_CONSTANT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """The Gram matrix of (1, features..., target). Any leading axes are batch dimensions."""

    sums: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.sums + other.sums)

    @property
    def count(self) -> np.ndarray:
        """The number of rows."""
        return self.sums[..., 0, 0]

    @property
    def means(self) -> np.ndarray:
        """The feature means, followed by the target mean."""
        return self.sums[..., 0, 1:] / self.count[..., None]

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance matrix of the features and target; exactly 0 for constant columns."""
        count = self.count[..., None, None]
        totals = self.sums[..., 0, 1:]
        products = self.sums[..., 1:, 1:]
        centred = (
            count * products - totals[..., :, None] * totals[..., None, :]
        ) / count
        has_variance = np.linalg.diagonal(
            centred
        ) > _CONSTANT_TOLERANCE * np.linalg.diagonal(products)
        return (
            centred / count * (has_variance[..., :, None] & has_variance[..., None, :])
        )

    @property
    def scales(self) -> np.ndarray:
        """The scale factor of each feature: its population standard deviation, or 1 if it is constant."""
        stddevs = np.sqrt(np.linalg.diagonal(self.covariance)[..., :-1])
        return np.where(stddevs > 0, stddevs, 1.0)

    def standardized(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the covariance matrix of the standardized features and their covariances with the target."""
        covariance, scales = self.covariance, self.scales
        feature_cov = covariance[..., :-1, :-1] / (
            scales[..., :, None] * scales[..., None, :]
        )
        return feature_cov, covariance[..., :-1, -1] / scales


def compute_moments_by_part(
    df: DataFrame, feature_cols: Sequence[str], group_key: Column, target: str = TARGET
) -> dict[int, Moments]:
    """Compute moments per value of a low-cardinality integer `group_key`, treating missing values as 0.

    Runs in a single pass, with partial aggregation in each partition.
    """
    dim = len(feature_cols) + 2

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        for batch in batches:
            group_ids, *columns = (
                column.fill_null(0).to_numpy() for column in batch.columns
            )
            values = np.nan_to_num([np.ones(len(batch)), *columns])
            for group_id in np.unique(group_ids):
                group_values = values[:, group_ids == group_id]
                sums[int(group_id)] += group_values @ group_values.T
        for group_id, products in sums.items():
            yield pa.record_batch({"part": [group_id], "products": [products.ravel()]})

    entries = (
        df.select(
            group_key.alias("part"), *feature_cols, F.expr(target).alias("target")
        )
        .mapInArrow(aggregate_partition, "part bigint, products array<double>")
        .selectExpr("part", "posexplode(products) AS (cell, product)")
        .groupBy("part", "cell")
        .sum("product")
        .collect()
    )
    sums = defaultdict(lambda: np.zeros((dim, dim)))
    for group_id, flat_idx, total in entries:
        sums[group_id].flat[flat_idx] = total
    return {group_id: Moments(products) for group_id, products in sums.items()}


def compute_moments(
    df: DataFrame, feature_cols: Sequence[str], target: str = TARGET
) -> Moments | None:
    """Compute moments over all rows, or return None if `df` is empty."""
    return compute_moments_by_part(df, feature_cols, F.lit(0), target).get(0)

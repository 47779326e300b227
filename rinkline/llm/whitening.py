"""PCA whitening of embeddings: project onto the top principal components and scale each to unit variance.

Spark computes the covariance matrix in two passes; the second centres the vectors before multiplying them.
Only that matrix is collected to the driver, and only the components are broadcast back to the executors.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from rinkline.llm.batches import limit_arrow_batch_size
from rinkline.llm.eigen import leading_eigenpairs
from rinkline.llm.vectors import is_finite

# Limits both the covariance matrix on the driver and the broadcast components to 128 MB.
MAX_DIMENSIONS = 4096
# Components with a lower explained variance ratio are rounding noise, which whitening would only amplify.
MIN_EXPLAINED_VARIANCE = 1e-11


@dataclass(frozen=True)
class Spread:
    """Summary statistics of a vector column: `count`, `sums` and population `covariance`. Integer sums are exact.

    The mean is `origin + remainder`. Storing the terms separately preserves precision for vectors far from zero.
    """

    count: int
    sums: list[int] | list[float]
    origin: np.ndarray
    remainder: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Spread":
        """Compute statistics over the finite vectors in `column` with the most common length (the longest on ties)."""
        limit_arrow_batch_size(df.sparkSession)
        vectors_df = df.select(F.col(column).alias("vector")).filter(
            is_finite("vector") & (F.size("vector") > 0)
        )
        dim_counts_df = vectors_df.groupBy(F.size("vector").alias("width")).count()
        count, dim = dim_counts_df.agg(F.max(F.struct("count", "width"))).first()[
            0
        ] or (0, 0)
        if not count:
            return cls(0, [], np.zeros(0), np.zeros(0), np.zeros((0, 0)))
        if dim > MAX_DIMENSIONS:
            raise ValueError(
                f"The vectors have {dim} dimensions; at most {MAX_DIMENSIONS} can be whitened."
            )
        vectors_df = vectors_df.filter(F.size("vector") == dim)
        sums = _column_sums(vectors_df)
        origin = np.array([total / count for total in sums])
        moments = _centred_gram_matrix(vectors_df, origin) / count
        if not np.isfinite(moments).all():
            raise ValueError(
                "The vectors' squares exceed the range of double precision; scale them down."
            )
        return cls(
            count,
            sums,
            origin,
            moments[0],
            moments[1:] - np.outer(moments[0], moments[0]),
        )

    def scaled_deviation(self, vector: Column | str) -> Column:
        """Return the exact squared norm of `count * vector - sums` for an integer vector, or null on long overflow."""
        quotients, remainders = (
            [divmod(total, self.count)[i] for total in self.sums] for i in (0, 1)
        )
        offsets = F.zip_with(
            vector, F.lit(quotients).cast("array<long>"), F.try_subtract
        )
        diffs = F.zip_with(
            offsets,
            F.lit(remainders).cast("array<long>"),
            lambda offset, remainder: F.try_subtract(
                F.try_multiply(offset, F.lit(self.count)), remainder
            ),
        )
        return F.aggregate(
            diffs,
            F.lit(0).cast("long"),
            lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
        )


@dataclass(frozen=True)
class Whitening:
    """PCA whitening model: the top `eigenvalues` of `spread`, descending, with unit-norm `components` as columns."""

    spread: Spread
    eigenvalues: np.ndarray
    components: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, num_components: int, column: str = "embedding"
    ) -> "Whitening":
        """Fit up to `num_components` principal components on all rows, without deduplicating vectors.

        Vectors are excluded if they are null or empty, contain null or non-finite values, or differ from the most
        common length. Zero-variance directions are dropped, so an empty table or a single vector yields no
        components. Components with equal eigenvalues are orthogonal.
        """
        stats = Spread.of(df, column)
        eigenvalues, eigenvectors = leading_eigenpairs(stats.covariance, num_components)
        has_variance = eigenvalues > MIN_EXPLAINED_VARIANCE * stats.covariance.trace()
        return cls(stats, eigenvalues[has_variance], eigenvectors[:, has_variance])

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.eigenvalues / self.spread.covariance.trace()

    def whitened(self, spark: SparkSession, vector: Column | str) -> Column:
        """Return the whitened vector, or null for a vector that `fit` would exclude."""
        limit_arrow_batch_size(spark)
        dim, num_components = self.components.shape
        params = (
            self.spread.origin,
            self.spread.remainder,
            self.components / np.sqrt(self.eigenvalues),
        )
        broadcast_params = spark.sparkContext.broadcast(params)

        def project(vectors: pa.Array) -> pa.Array:
            origin, remainder, projection = broadcast_params.value
            values = (
                vectors.flatten()
                .to_numpy()
                .reshape(len(vectors) - vectors.null_count, dim)
            )
            offsets = num_components * np.append(
                0, vectors.is_valid().to_numpy(zero_copy_only=False).cumsum()
            )
            coordinates = ((values - origin - remainder) @ projection).ravel()
            return pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), coordinates, mask=vectors.is_null()
            )

        vector = F.col(vector) if isinstance(vector, str) else vector
        return F.arrow_udf(project, "array<double>")(
            F.when(self._takes(vector), vector.cast("array<double>"))
        )

    def identity_error(self, df: DataFrame, column: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity, or 0 if empty."""
        if not len(self.eigenvalues) or not (
            count := df.filter(self._takes(column)).count()
        ):
            return 0.0
        whitened_df = df.select(self.whitened(df.sparkSession, column).alias("vector"))
        moments = (
            _centred_gram_matrix(whitened_df, np.zeros(len(self.eigenvalues))) / count
        )
        return float(
            np.abs(
                moments[1:] - np.outer(moments[0], moments[0]) - np.eye(len(moments[0]))
            ).max()
        )

    def _takes(self, vector: Column | str) -> Column:
        return is_finite(vector) & (F.size(vector) == len(self.components))


def _column_sums(vectors_df: DataFrame) -> list[int] | list[float]:
    is_integral = isinstance(
        vectors_df.schema["vector"].dataType.elementType, IntegralType
    )
    sql_type, python_type = (
        ("decimal(38, 0)", int) if is_integral else ("double", float)
    )
    sums_df = (
        vectors_df.select(F.posexplode("vector"))
        .groupBy("pos")
        .agg(F.sum(F.col("col").cast(sql_type)))
    )
    return [python_type(total) for _, total in sorted(sums_df.collect())]


def _centred_gram_matrix(vectors_df: DataFrame, origin: np.ndarray) -> np.ndarray:
    """Centre the vectors on `origin` and return their column sums (row 0) stacked on their Gram matrix."""
    dim = len(origin)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((dim + 1, dim))
        for batch in batches:
            centred = batch["vector"].flatten().to_numpy().reshape(-1, dim) - origin
            sums[0] += centred.sum(axis=0)
            sums[1:] += centred.T @ centred
        yield pa.record_batch({"line": np.arange(dim + 1), "sums": list(sums)})

    partials_df = vectors_df.mapInArrow(
        aggregate_partition, "line long, sums array<double>"
    ).repartition("line")
    entries_df = (
        partials_df.select("line", F.posexplode("sums"))
        .groupBy("line", "pos")
        .agg(F.sum("col").alias("total"))
    )
    matrix_df = entries_df.groupBy("line").agg(
        F.expr("sort_array(collect_list(struct(pos, total))).total AS totals")
    )
    return (
        matrix_df.toArrow()
        .sort_by("line")["totals"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, dim)
    )

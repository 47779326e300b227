"""Helpers for embedding columns in Spark DataFrames and Arrow batches."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkline.llm.batches import limit_arrow_batch_size


def deduplicate_vectors(df: DataFrame, id_column: str, **columns: Column) -> DataFrame:
    """Return one row per non-null `id` with the given columns, keeping the maximum row (by struct ordering)."""
    limit_arrow_batch_size(df.sparkSession)
    row_struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    keyed_df = df.select(
        F.col(id_column).cast("long").alias("id"), row_struct.alias("row")
    ).filter("id IS NOT NULL")
    return keyed_df.groupBy("id").agg(F.max("row").alias("row")).select("id", "row.*")


def is_finite(vector: Column | str) -> Column:
    """Return whether a vector is non-null and all of its components are finite."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), F.lit(False)
    )


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector, zero-padded to `dim` columns."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), dim), values.dtype)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix


def l2_normalize(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Scale vectors to unit L2 norm in double precision without overflow. Vectors must be non-zero."""
    matrix = to_padded_matrix(vectors, dim).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

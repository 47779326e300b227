"""Helpers for converting between Spark's Arrow batches and NumPy arrays within a task."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def pack_columns(columns: Sequence[str], element_type: str = "double") -> Column:
    """Pack columns or SQL expressions into one array column to keep query plans small with many features."""
    return F.expr(
        f"array({', '.join(f'cast({name} AS {element_type})' for name in columns)})"
    )


def to_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of `pack_columns` arrays to a matrix with one row per record."""
    combined = (
        arrays.combine_chunks() if isinstance(arrays, pa.ChunkedArray) else arrays
    )
    return combined.flatten().to_numpy(zero_copy_only=False).reshape(len(combined), -1)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Merge batches into tables of at least `min_rows` rows (except the last) to amortize per-call overhead."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_rows := num_rows + len(batch)) >= min_rows:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer).combine_chunks()


def append_columns(
    table: pa.Table, **columns: np.ndarray | pa.ChunkedArray
) -> pa.Table:
    """Append `columns` to `table`, converting NaN in NumPy arrays to null."""
    for name, values in columns.items():
        is_numpy = isinstance(values, np.ndarray)
        table = table.append_column(
            name, pa.array(values, from_pandas=True) if is_numpy else values
        )
    return table

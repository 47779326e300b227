"""Helpers for converting text and list columns between Spark and NumPy in size-bounded Arrow batches."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

# Parquet options for tables with multi-megabyte rows. By default, Parquet only checks sizes every 100 rows.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.enable.dictionary": "false",
}


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to `BATCH_BYTES`, unless the session already configures a limit."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def sanitize_text(column: str) -> Column:
    """Make a text column safe for Python by replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_text_columns(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select `doc_id` and sanitized `text` for Python workers, and limit the Arrow batch size."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(offsets: np.ndarray, data: np.ndarray | bytes) -> pa.BinaryArray:
    """Build an Arrow binary array by splitting `data` at `offsets`, without copying `data`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_offsets_and_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and concatenated bytes of `strings`. This is the inverse of `binary_array`."""
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def chunk_ranges(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield (start, end) row ranges whose sizes sum to at most `max_size`. An oversized row gets its own range."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield start, end
        start = end


def split_batches_by_rows(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `max_rows` rows."""
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split `select_text_columns` batches into slices of up to about `max_bytes` of text, keeping each text intact."""
    for batch in batches:
        for start, end in chunk_ranges(
            np.diff(to_offsets_and_bytes(batch["text"])[0]), max_bytes
        ):
            yield batch.slice(start, end - start)


def to_little_endian_bytes(ids: Column | str) -> Column:
    """Serialize an array of token ids as little-endian uint32 values, the format used for checksums."""

    def pack(id_lists: pa.Array) -> pa.Array:
        return binary_array(
            4 * lengths_to_offsets(id_lists.value_lengths().to_numpy()),
            id_lists.flatten().to_numpy().astype("<u4"),
        )

    return F.arrow_udf(pack, "binary")(ids)

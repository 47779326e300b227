"""Byte-level BPE tokenization that encodes each distinct word in the corpus only once.

1. Texts are split into pre-tokens ("words") and dictionary-encoded per block of documents: each block stores its
   distinct words and the dictionary index at each position.
2. Words are shuffled into hash buckets, which co-locates a word's copies from all blocks so BPE runs on it only once.
3. The token ids are joined back to the blocks, and documents are reassembled by position.

Words are deduplicated within each block before the shuffle, so frequent words do not create hot keys. The words of
each (block, bucket) pair are shuffled as a single compressed row, one element of the `parcels` column. Positions make
up most of the data and are never shuffled: they are staged in a table bucketed by block.
"""

from array import array
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkline.llm.batches import (
    LARGE_ROW_PARQUET_OPTIONS,
    binary_array,
    limit_arrow_batch_size,
    list_array,
    lengths_to_offsets,
    to_offsets_and_bytes,
    chunk_ranges,
    select_text_columns,
    split_batches_by_bytes,
)
from rinkline.llm.patterns import PinnedPattern
from rinkline.llm.vocabulary import Vocabulary, bpe_encode_word
from rinkline.session import get_compute_partition_count
from rinkline.sources.storage import MAX_TABLE_BUCKETS, stage_bucketed

BLOCK_SCHEMA = (
    "doc_ids array<long>, n_words array<int>, positions binary, buckets binary, "
    "parcels array<struct<bucket: int, lengths: binary, letters: binary>>"
)
WORD_BUCKET_TYPE = pa.struct(
    [("bucket", pa.int32()), ("lengths", pa.binary()), ("letters", pa.binary())]
)
WORDS_PER_BATCH = 1 << 18


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    round_trip: bool = False,
    block_bytes: int = 6 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each row's full text and return `doc_id` and token `ids`. Special tokens are treated as plain text.

    Null or empty text produces no ids. Duplicate rows and rows with a null id are encoded normally, and empty input
    gives empty output. Each task caches the distinct words of one bucket at a time, with four buckets per shuffle
    partition.

    With `round_trip`, the ids are also decoded as in `decode`, without starting a second Python worker per task.
    """
    spark = docs.sparkSession
    n_partitions = min(get_compute_partition_count(spark), MAX_TABLE_BUCKETS)
    pattern = PinnedPattern(vocabulary.pattern, vocabulary.disputed)
    build_blocks = partial(_explode_blocks, pattern, block_bytes, 4 * n_partitions)
    blocks = select_text_columns(docs, id_column, text_column).mapInArrow(
        build_blocks, BLOCK_SCHEMA
    )
    # Materialize the blocks so their ids stay stable across task retries.
    blocks = blocks.withColumn("block", F.monotonically_increasing_id())
    blocks = stage_bucketed(
        blocks, "blocks", "block", n_partitions, LARGE_ROW_PARQUET_OPTIONS
    )

    word_buckets = blocks.selectExpr("block", "inline(parcels)").repartition(
        n_partitions, "bucket"
    )
    encoded = word_buckets.sortWithinPartitions("bucket").mapInArrow(
        partial(_encode_distinct, spark.sparkContext.broadcast(vocabulary.ranks)),
        "block long, bucket int, lengths binary, ids binary",
    )
    sorted_buckets = F.sort_array(
        F.collect_list(F.struct("bucket", "lengths", "ids"))
    ).alias("parcels")
    encoded_by_block = (
        encoded.repartition(n_partitions, "block").groupBy("block").agg(sorted_buckets)
    )
    joined = blocks.drop("parcels").join(
        encoded_by_block.hint("merge"), "block", "left"
    )
    if not round_trip:
        return joined.mapInArrow(_reassemble, "doc_id long, ids array<int>")
    round_trip_fn = partial(
        _reassemble_and_decode, _broadcast_token_table(spark, vocabulary)
    )
    return joined.mapInArrow(
        round_trip_fn, "doc_id long, ids array<int>, decoded binary"
    )


def decode(
    docs: DataFrame, vocabulary: Vocabulary, ids_column: str = "ids"
) -> DataFrame:
    """Decode each row's token ids to bytes in a `decoded` column, replacing any existing column of that name.

    A null or empty array decodes to empty bytes. If any id is null or out of vocabulary, `decoded` is null. The
    id-to-bytes table is broadcast and hash-joined to whole Arrow columns, which avoids exploding tokens into rows.
    """
    limit_arrow_batch_size(docs.sparkSession)
    tokens = _broadcast_token_table(docs.sparkSession, vocabulary)

    def decode_batch(ids: pa.Array) -> pa.Array:
        return _decode_tokens(ids, tokens.value)

    return docs.withColumn(
        "decoded",
        F.arrow_udf(decode_batch, "binary")(F.col(ids_column).cast("array<int>")),
    )


def _broadcast_token_table(spark: SparkSession, vocabulary: Vocabulary) -> Broadcast:
    ids = pa.array(vocabulary.ranks.values(), pa.int32())
    return spark.sparkContext.broadcast(
        pa.record_batch({"id": ids, "bytes": list(vocabulary.ranks)})
    )


def _compress_ints(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers. Grouping bytes by significance makes small values compress better."""
    return zstandard.compress(
        values.astype("<u4").view(np.uint8).reshape(-1, 4).T.copy(), 1
    )


def _decompress_ints(packed: bytes) -> np.ndarray:
    return (
        np.stack(
            np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1), axis=1
        )
        .view("<i4")
        .ravel()
    )


def _explode_blocks(
    pattern: PinnedPattern,
    block_bytes: int,
    n_buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Arrow's default allocator would retain a block's memory for the lifetime of the worker.
    pa.set_memory_pool(pa.system_memory_pool())
    doc_ids, words, buffered_bytes = [], [], 0
    for batch in split_batches_by_bytes(batches, block_bytes // 64):
        doc_ids += batch["doc_id"].to_pylist()
        words.append(
            pa.array(
                [pattern.findall(text) for text in batch["text"].to_pylist()],
                pa.list_(pa.string()),
            )
        )
        buffered_bytes += batch.nbytes
        if buffered_bytes >= block_bytes:
            yield _block(doc_ids, words, n_buckets)
            doc_ids, words, buffered_bytes = [], [], 0
    if doc_ids:
        yield _block(doc_ids, words, n_buckets)


def _block(
    doc_ids: list[int], words: list[pa.ListArray], n_buckets: int
) -> pa.RecordBatch:
    """Build one `BLOCK_SCHEMA` row. Words are indexed by descending frequency to keep most `positions` values small."""
    dict_encoded = pa.concat_arrays(
        [chunk.flatten() for chunk in words]
    ).dictionary_encode()
    indices = dict_encoded.indices.to_numpy()
    distinct_words = dict_encoded.dictionary.cast(pa.binary())
    hashes = map(xxhash.xxh32_intdigest, distinct_words.to_numpy(zero_copy_only=False))
    buckets = np.fromiter(hashes, np.int64, len(distinct_words)) % n_buckets
    frequency_order = np.lexsort((buckets, -np.bincount(indices)))
    buckets = buckets[frequency_order]

    offsets, word_bytes = to_offsets_and_bytes(
        distinct_words.take(frequency_order[np.argsort(buckets, kind="stable")])
    )
    word_buckets = [
        (
            bucket,
            _compress_ints(np.diff(offsets[start : end + 1])),
            zstandard.compress(word_bytes[offsets[start] : offsets[end]]),
        )
        for bucket, (start, end) in enumerate(
            pairwise(lengths_to_offsets(np.bincount(buckets)))
        )
        if start < end
    ]
    return pa.record_batch(
        {
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "n_words": [np.concatenate([chunk.value_lengths() for chunk in words])],
            "positions": [
                _compress_ints(np.argsort(frequency_order).astype(np.uint32)[indices])
            ],
            "buckets": [_compress_ints(buckets)],
            "parcels": pa.array([word_buckets], pa.list_(WORD_BUCKET_TYPE)),
        }
    )


def _encode_distinct(
    ranks: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each row of compressed words to compressed token ids, caching per bucket. Expects rows sorted by bucket."""
    current_bucket, cache, token_ranks = None, {}, ranks.value
    for batch in batches:
        lengths, ids = [], []
        for row in batch.to_pylist():
            if row["bucket"] != current_bucket:
                current_bucket, cache = row["bucket"], {}
            words = binary_array(
                lengths_to_offsets(_decompress_ints(row["lengths"])),
                zstandard.decompress(row["letters"]),
            )
            words = words.to_numpy(zero_copy_only=False)
            for word in set(words).difference(cache):
                cache[word] = array("I", bpe_encode_word(word, token_ranks)).tobytes()
            encoded_words = [cache[word] for word in words]
            lengths.append(
                _compress_ints(np.fromiter(map(len, encoded_words), np.uint32) // 4)
            )
            ids.append(
                _compress_ints(np.frombuffer(b"".join(encoded_words), np.uint32))
            )
        yield pa.record_batch(
            {
                "block": batch["block"],
                "bucket": batch["bucket"],
                "lengths": lengths,
                "ids": ids,
            }
        )


def _reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in (row for batch in batches for row in batch.to_pylist()):
        lengths, ids = (
            np.concatenate(
                [
                    np.zeros(0, np.int32),
                    *(
                        _decompress_ints(bucket[field])
                        for bucket in block["parcels"] or ()
                    ),
                ]
            )
            for field in ("lengths", "ids")
        )
        inverse_bucket_order = np.argsort(
            np.argsort(_decompress_ints(block["buckets"]), kind="stable")
        )
        ids_by_word = list_array(lengths_to_offsets(lengths), ids).take(
            inverse_bucket_order
        )
        positions = _decompress_ints(block["positions"])
        doc_offsets = lengths_to_offsets(block["n_words"])
        for start, end in chunk_ranges(block["n_words"], WORDS_PER_BATCH):
            encoded_words = ids_by_word.take(
                positions[doc_offsets[start] : doc_offsets[end]]
            )
            offsets = encoded_words.offsets.to_numpy()[
                doc_offsets[start : end + 1] - doc_offsets[start]
            ]
            doc_ids = pa.array(block["doc_ids"][start:end], pa.int64())
            yield pa.record_batch(
                {"doc_id": doc_ids, "ids": list_array(offsets, encoded_words.values)}
            )


def _reassemble_and_decode(
    tokens: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _reassemble(batches):
        yield batch.append_column("decoded", _decode_tokens(batch["ids"], tokens.value))


def _decode_tokens(ids: pa.ListArray, tokens: pa.RecordBatch) -> pa.BinaryArray:
    token_bytes = tokens["bytes"].take(pc.index_in(ids.flatten(), tokens["id"]))
    row_offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    byte_offsets, data = to_offsets_and_bytes(token_bytes)
    rows = np.arange(len(ids))
    invalid_rows = (
        np.searchsorted(row_offsets, np.flatnonzero(token_bytes.is_null()), "right") - 1
    )
    return binary_array(byte_offsets[row_offsets], data).take(
        pa.array(rows, mask=np.isin(rows, invalid_rows))
    )

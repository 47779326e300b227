"""A binary store of token IDs that compresses each document independently with a shared dictionary.

A store is a directory containing:

- `dictionary.zstd`: a Zstandard dictionary trained on serialized token ID arrays, so that even short documents
  compress well.
- `<shard>.bin`: one Zstandard frame per document. Token IDs are little-endian, two bytes if all fit and four otherwise.
- `<shard>.idx`: a header (`HEADER_FORMAT`) with the dictionary's SHA-256, followed by one entry (`INDEX_ENTRY_DTYPE`)
  per document, sorted by document ID.
- `manifest`: a Parquet table with one row per shard. It is written last, so an incomplete store cannot be read.
"""

import hashlib
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinkline.llm.batches import (
    BATCH_BYTES,
    binary_array,
    list_array,
    lengths_to_offsets,
    chunk_ranges,
    select_text_columns,
    split_batches_by_bytes,
)
from rinkline.llm.files import new_file, open_file, qualify_path
from rinkline.llm.selecting import deterministic_sample, split_by_bloom_filter
from rinkline.llm.tokenizing import encode_texts, load_tokenizer
from rinkline.session import get_compute_partition_count
from rinkline.sources.storage import matching_paths, stage

MAGIC = b"TOKIDX01"
# Magic bytes, bytes per token ID, and the dictionary's SHA-256 digest.
HEADER_FORMAT = "<8sQ32s"
INDEX_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("offset", "<i8"), ("size", "<u4"), ("n_tokens", "<u4")]
)
SHARD_SCHEMA = "shard string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, n_bytes long"
DOCUMENT_SCHEMA_TEMPLATE = "doc_id long, start long, n_tokens long, ids {}"
IDS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class CompressionConfig:
    """Compression and shard size settings.

    Dictionary training samples `sample_documents` documents and uses those that are at most `short_bytes` long.
    """

    dictionary_bytes: int = 112 << 10
    sample_documents: int = 2000
    short_bytes: int = 4096
    level: int = 3
    shard_bytes: int = 256 << 20


def write_tokens(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    compression: CompressionConfig = CompressionConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text in full, append `end_id`, write a new store sorted by document ID, and return its manifest.

    Null or empty text is stored as just `end_id`. Rows with a null ID are dropped. Rows with duplicate IDs are all
    stored, sorted by text. Empty input produces an empty store.
    """
    spark, folder = docs_df.sparkSession, qualify_path(folder)
    if matching_paths(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a token store.")
    texts_df = select_text_columns(docs_df, id_column, text_column).filter(
        "doc_id IS NOT NULL"
    )
    tokenizer = load_tokenizer(tokenizer_path)
    width = 2 if max(len(tokenizer["token_bytes"]) - 1, end_id) < 1 << 16 else 4
    serialize = partial(
        _tokenize_and_serialize, spark.sparkContext.broadcast(tokenizer), end_id, width
    )

    short_texts_df = texts_df.withColumn(
        "text", F.when(F.octet_length("text") <= compression.short_bytes, F.col("text"))
    )
    sample_df = deterministic_sample(
        short_texts_df, "doc_id", compression.sample_documents, seed=0
    ).dropna()
    samples = (
        sample_df.mapInArrow(serialize, "doc_id long, ids binary")
        .toArrow()["ids"]
        .to_pylist()
    )
    with new_file(f"{folder}/dictionary.zstd") as stream:
        stream.write(_train_dictionary(samples, compression))

    sorted_df = texts_df.repartitionByRange(
        get_compute_partition_count(spark), "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    shards_df = sorted_df.mapInArrow(
        lambda batches: _write_shards(folder, width, compression, serialize(batches)),
        SHARD_SCHEMA,
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    stage(shards_df, "shards").withColumn("start", start_offset).write.parquet(
        f"{folder}/manifest"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard with its document ID range, its sizes, and its global token offset as `start`."""
    return spark.read.schema(f"{SHARD_SCHEMA}, start long").parquet(
        f"{qualify_path(folder)}/manifest"
    )


def read_tokens(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    """Read all stored documents as `doc_id`, `start` (the global token offset), `n_tokens` and `ids`.

    `ids` is an array or, if `packed` is true, a binary value of little-endian unsigned 32-bit integers.
    """
    shards_df = read_manifest(spark, folder).repartition(
        get_compute_partition_count(spark)
    )
    schema = DOCUMENT_SCHEMA_TEMPLATE.format("binary" if packed else "array<int>")
    return shards_df.mapInArrow(
        partial(_read_shards, qualify_path(folder), packed), schema
    )


def fetch_tokens(
    requested_df: DataFrame, folder: str, max_broadcast_shards: int = 500_000
) -> DataFrame:
    """Like `read_tokens`, but only for the `doc_id` values in `requested_df`. Unknown and null IDs are ignored.

    The manifest is broadcast (about 70 bytes per shard) so that only the requested frames are read. Falls back to a
    full scan if the store has more than `max_broadcast_shards` shards.
    """
    spark = requested_df.sparkSession
    manifest_df = read_manifest(requested_df.sparkSession, folder)
    doc_ids_df = requested_df.select(F.col("doc_id").cast("long")).dropna().distinct()
    if manifest_df.count() > max_broadcast_shards:
        candidates_df, _ = split_by_bloom_filter(
            read_tokens(spark, folder), doc_ids_df, ["doc_id"]
        )
        return candidates_df.join(doc_ids_df, "doc_id", "left_semi")
    shards_bc = spark.sparkContext.broadcast(manifest_df.orderBy("shard").toArrow())
    return doc_ids_df.orderBy("doc_id").mapInArrow(
        partial(_fetch_documents, qualify_path(folder), shards_bc),
        DOCUMENT_SCHEMA_TEMPLATE.format("array<int>"),
    )


def _tokenize_and_serialize(
    tokenizer: Broadcast, end_id: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    eos_bytes = end_id.to_bytes(width, "little")
    for batch in split_batches_by_bytes(batches, BATCH_BYTES):
        serialized_ids = [
            ids.astype(f"<u{width}").tobytes() + eos_bytes
            for ids in encode_texts(batch["text"], tokenizer.value)
        ]
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": serialized_ids})


def _train_dictionary(samples: list[bytes], compression: CompressionConfig) -> bytes:
    try:
        size = compression.dictionary_bytes
        level = compression.level
        return zstandard.train_dictionary(
            size, samples, k=256, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data. Zstandard accepts any bytes as a dictionary, so fall back to the raw samples.
        return b"".join(samples)[: compression.dictionary_bytes]


def _load_dictionary(folder: str) -> tuple[zstandard.ZstdCompressionDict, bytes]:
    with open_file(f"{folder}/dictionary.zstd") as stream:
        content = stream.read()
    return zstandard.ZstdCompressionDict(content), hashlib.sha256(content).digest()


def _write_shards(
    folder: str,
    width: int,
    compression: CompressionConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    dictionary, digest = _load_dictionary(folder)
    compressor = zstandard.ZstdCompressor(
        compression.level, dictionary, write_checksum=True, write_dict_id=False
    )
    documents = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for shard_number, first_doc in enumerate(documents):
        shard = f"shard-{TaskContext.get().partitionId():07d}-{shard_number:05d}"
        entries = []
        offset = 0
        with new_file(f"{folder}/{shard}.bin") as data_file:
            for doc_id, ids in chain([first_doc], documents):
                size = data_file.write(compressor.compress(ids))
                entries.append((doc_id, offset, size, len(ids) // width))
                offset += size
                if offset >= compression.shard_bytes:
                    break
        index = np.array(entries, INDEX_ENTRY_DTYPE)
        with new_file(f"{folder}/{shard}.idx") as stream:
            stream.write(
                struct.pack(HEADER_FORMAT, MAGIC, width, digest) + index.tobytes()
            )
        shard_stats = {
            "n_docs": [len(index)],
            "n_tokens": [int(index["n_tokens"].sum())],
            "n_bytes": [offset],
        }
        yield pa.record_batch(
            {
                "shard": [shard],
                "first_doc_id": [first_doc[0]],
                "last_doc_id": [entries[-1][0]],
                **shard_stats,
            }
        )


def _read_shards(
    folder: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_pylist():
            yield from _read_shard(folder, shard, packed=packed)


def _fetch_documents(
    folder: str, shards: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_doc_ids, last_doc_ids = (
        shards.value[name].to_numpy() for name in ("first_doc_id", "last_doc_id")
    )
    for batch in batches:
        requested_ids = batch["doc_id"].to_numpy()
        shard_mask = np.searchsorted(requested_ids, first_doc_ids) < np.searchsorted(
            requested_ids, last_doc_ids, "right"
        )
        for shard in shards.value.filter(shard_mask).to_pylist():
            yield from _read_shard(folder, shard, requested_ids)


def _read_shard(
    folder: str,
    shard: dict,
    requested_ids: np.ndarray | None = None,
    packed: bool = False,
) -> Iterator[pa.RecordBatch]:
    dictionary, digest = _load_dictionary(folder)
    with open_file(f"{folder}/{shard['shard']}.idx") as stream:
        magic, width, stored_digest = struct.unpack(
            HEADER_FORMAT, stream.read(struct.calcsize(HEADER_FORMAT))
        )
        index = np.frombuffer(stream.read(), INDEX_ENTRY_DTYPE)
    if (magic, stored_digest, len(index)) != (MAGIC, digest, shard["n_docs"]):
        raise ValueError(
            f"{shard['shard']} does not belong to the dictionary and manifest in {folder}."
        )
    starts = shard["start"] + lengths_to_offsets(index["n_tokens"])[:-1]
    if requested_ids is not None:
        is_requested = np.isin(index["doc_id"], requested_ids)
        index = index[is_requested]
        starts = starts[is_requested]

    decompress = zstandard.ZstdDecompressor(dictionary).decompress
    with open_file(f"{folder}/{shard['shard']}.bin") as stream:
        for chunk_start, chunk_end in chunk_ranges(index["n_tokens"], IDS_PER_BATCH):
            entries = index[chunk_start:chunk_end]
            byte_ranges = entries[["size", "offset"]].tolist()
            frames = (
                (
                    stream.read(size)
                    if requested_ids is None
                    else stream.raw.read_at(size, offset)
                )
                for size, offset in byte_ranges
            )
            ids = np.frombuffer(b"".join(map(decompress, frames)), f"<u{width}").astype(
                "<i4"
            )
            offsets = lengths_to_offsets(entries["n_tokens"])
            yield pa.record_batch(
                {
                    "doc_id": entries["doc_id"],
                    "start": starts[chunk_start:chunk_end],
                    "n_tokens": entries["n_tokens"].astype(np.int64),
                    "ids": (
                        binary_array(4 * offsets, ids)
                        if packed
                        else list_array(offsets, ids)
                    ),
                }
            )

"""A deduplicating writer and a splittable reader for web archives (WARC 1.1) with one gzip member per record.

The reader needs no index. Each task scans its byte range for the gzip magic number, validates each candidate offset by
decoding a record there, and reads every record that starts within the range, even if it ends beyond it.
"""

import base64
import datetime as dt
import gzip
import hashlib
import io
import string
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rinkline.llm.batches import BATCH_BYTES, limit_arrow_batch_size, sanitize_text
from rinkline.llm.files import draft_file, open_file, commit_file, qualify_path
from rinkline.llm.selecting import split_by_bloom_filter
from rinkline.operators.skew import with_salted_group_aggregates
from rinkline.session import get_compute_partition_count
from rinkline.sources.storage import (
    exists,
    matching_paths,
    stage,
    write_marker,
    write_table,
)

# Location of the manifest of staged files, relative to the output folder.
STAGING_DIR = "_publishing/drafts"
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
# Standard WARC profile URI for a revisit record whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Maximum size of a stored (uncompressed) DEFLATE block.
STORED_BLOCK_BYTES = 65_535
CHUNK_BYTES = 8192
ARCHIVE_SCHEMA = "path string, n_records long"
RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: dt.datetime | None = None,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write `pages` (`page_id`, `url`, `html`) as WARC files in a new folder. Return each file's `path` and `n_records`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id is written as a
    response record and the others as revisit records. The id is stored in the `Page-ID` header. Null HTML becomes an
    empty payload, a missing URL becomes `about:blank`, and invalid URL characters are percent-encoded. Rows with a null
    id are dropped, and rows with the same id and payload are written once. Each page is a single record regardless of
    size, and empty input produces no archives.

    Different attempts of a task may split its pages into files differently. Tasks therefore write hidden staging files,
    and only those from attempts that Spark accepted are committed. If the job fails during the commit, call
    `finish_warc` to complete it.
    """
    spark = pages.sparkSession
    folder = qualify_path(folder)
    if matching_paths(spark, f"{folder}/*.warc.gz") or exists(
        spark, f"{folder}/_SUCCESS"
    ):
        raise FileExistsError(f"{folder} already holds archives.")
    limit_arrow_batch_size(spark)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select(
        F.col("page_id").cast("long"),
        sanitize_text("url").alias("url"),
        payload.alias("payload"),
    )
    pages = pages.where("page_id IS NOT NULL").selectExpr(
        "*", "sha1(payload) AS digest", "length(payload) AS size"
    )
    date = (
        (captured_at or dt.datetime.now(dt.UTC))
        .astimezone(dt.UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = _mark_revisits(pages, min_revisit_bytes)
    manifest = records.mapInArrow(
        partial(_write_files, folder, date, file_bytes),
        f"draft string, {ARCHIVE_SCHEMA}",
    )
    write_table(manifest, folder, STAGING_DIR)
    return finish_warc(spark, folder)


def finish_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Commit the files that `write_warc` staged in `folder`. Idempotent, so it can resume a partial commit."""
    folder = qualify_path(folder)
    if not exists(spark, f"{folder}/{STAGING_DIR}/_SUCCESS"):
        raise FileNotFoundError(
            f"Not all archives of {folder} were drafted; write them again."
        )
    manifest = spark.read.parquet(f"{folder}/{STAGING_DIR}").repartition(
        get_compute_partition_count(spark), "path"
    )
    committed_files = stage(
        manifest.mapInArrow(_publish_files, ARCHIVE_SCHEMA), "archives"
    )
    write_marker(spark, f"{folder}/_SUCCESS")
    return committed_files


def read_warc(spark: SparkSession, path: str, split_bytes: int = 8 << 20) -> DataFrame:
    """Read the records of all `.warc.gz` files at `path` in independent splits of `split_bytes`.

    Returns the file's `path`, the gzip member's `offset` and `length`, `record_type`, `headers` keyed by lowercase name,
    the `payload` without HTTP headers, and its `payload_digest` (base32-encoded SHA-1). The result does not depend on
    the split size. Archives nested in a payload are not unpacked. To prevent silent data loss, a corrupt file fails the
    job with its path and offset, and a partially committed folder is rejected.
    """
    for staging_path in matching_paths(spark, f"{qualify_path(path)}/{STAGING_DIR}"):
        if not exists(spark, staging_path.removesuffix(STAGING_DIR) + "_SUCCESS"):
            raise FileNotFoundError(
                f"Some archives of {path} are not published yet; see finish_warc."
            )
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(qualify_path(path))
    )
    split_starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = files.where("length > 0").select(
        "path", F.col("length").alias("size"), F.explode(split_starts).alias("start")
    )
    splits = splits.withColumn("end", F.least(F.col("start") + split_bytes, "size"))
    return splits.repartition(get_compute_partition_count(spark)).mapInArrow(
        _read_ranges, from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_archived_pages(records: DataFrame) -> DataFrame:
    """Return page metadata from the output of `read_warc`, resolving each revisit record to its response record.

    Returns `page_id`, the resolved payload's `payload_bytes` and `payload_digest`, `record_type`, `refers_to` (the
    response's page id, for revisits only) and `url`. Columns taken from the response are null if it is missing.
    """
    captures = records.where("record_type IN ('response', 'revisit')").selectExpr(
        "try_cast(headers['page-id'] AS long) AS page_id",
        "headers['warc-target-uri'] AS url",
        "headers['warc-record-id'] AS record_id",
        "coalesce(headers['warc-refers-to'], headers['warc-record-id'], concat(path, '@', offset)) AS response_id",
        "record_type",
        "cast(length(payload) AS long) AS payload_bytes",
        "payload_digest",
    )
    response = F.when(
        F.col("record_type") == "response",
        F.struct("page_id", "payload_bytes", "payload_digest"),
    )
    resolved = with_salted_group_aggregates(
        stage(captures, "captures"),
        ["response_id"],
        "record_id",
        response=F.min(response),
    )
    return resolved.selectExpr(
        "page_id",
        "response.payload_bytes",
        "response.payload_digest",
        "record_type",
        "if(record_type = 'revisit', response.page_id, NULL) AS refers_to",
        "url",
    )


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Set the `original` column for revisits. Duplicates are found by digest to avoid shuffling unique payloads."""
    keys = ["page_id", "digest"]
    digests = pages.groupBy(*keys, "size").agg(
        F.min("url").alias("url"), F.count("*").alias("repeats")
    )
    grouped = with_salted_group_aggregates(
        stage(digests, "digests"),
        ["digest"],
        "page_id",
        first=F.min(F.struct("page_id", "url")),
    )
    is_revisit = (F.col("page_id") != F.col("first.page_id")) & (
        F.col("size") >= min_revisit_bytes
    )
    original = F.when(is_revisit, F.col("first")).alias("original")
    duplicates = stage(
        grouped.where(is_revisit | (F.col("repeats") > 1)).select(*keys, original),
        "repeated",
    )
    candidates, unique_pages = split_by_bloom_filter(pages, duplicates, ["page_id"])
    candidates = candidates.groupBy(*keys, "size").agg(
        F.min("url").alias("url"), F.first("payload").alias("payload")
    )
    return candidates.join(duplicates, keys, "left").unionByName(
        unique_pages, allowMissingColumns=True
    )


def _write_files(
    folder: str, date: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    for file_index, first_page in enumerate(pages):
        filename = (
            f"pages-{TaskContext.get().partitionId():07d}-{file_index:05d}.warc.gz"
        )
        n_records = 0
        headers = {"WARC-Filename": filename, "Content-Type": "application/warc-fields"}
        with draft_file(folder) as (staged_file, stream):
            stream.write(
                _encode_member(
                    "warcinfo",
                    f"{folder}/{filename}",
                    date,
                    headers,
                    b"format: WARC File Format 1.1\r\n",
                )
            )
            for page in chain([first_page], pages):
                stream.write(_encode_page(page, date))
                n_records += 1
                if stream.tell() >= file_bytes:
                    break
        yield pa.record_batch(
            {
                "draft": [staged_file],
                "path": [f"{folder}/{filename}"],
                "n_records": [n_records],
            }
        )


def _publish_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            commit_file(file["draft"], file["path"])
        yield batch.drop_columns("draft")


def _encode_page(page: dict, date: str) -> bytes:
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % page["size"]
    )
    record_key = f"{page['page_id']}:{page['digest']}"
    headers = {
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if (original := page["original"]) is None:
        return _encode_member(
            "response", record_key, date, headers, http_headers + page["payload"]
        )
    headers |= {
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(f"{original['page_id']}:{page['digest']}", date),
        "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return _encode_member("revisit", record_key, date, headers, http_headers)


def _encode_member(
    kind: str, record_key: str, date: str, headers: dict, block: bytes
) -> bytes:
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": _record_id(record_key, date),
        "WARC-Date": date,
        **headers,
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return gzip.compress(
        "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE,
        compresslevel=5,
        mtime=0,
    )


def _record_id(record_key: str, date: str) -> str:
    """Return a deterministic record id, so a revisit can reference a response written by any task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{record_key}').urn}>"


def _encode_uri(url: str) -> str:
    return quote(url, safe=string.punctuation) or "about:blank"


@dataclass(frozen=True)
class _GzipMember:
    """A decoded record and the end offset of its gzip member."""

    headers: dict[str, str]
    block: bytes
    end: int


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for record in (
        record
        for batch in batches
        for row in batch.to_pylist()
        for record in _read_range(**row)
    ):
        records.append(record)
        buffered_bytes += record["length"] + len(record["payload"])
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
            records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def _read_range(path: str, size: int, start: int, end: int) -> Iterator[dict]:
    with open_file(path) as stream:
        valid_offsets = (
            pos
            for pos in _find_magic_offsets(stream, start, end)
            if _find_chain_break(stream, pos, size) is None
        )
        offset = next(valid_offsets, None) if start else 0
        if offset is None:
            return
        while offset < end and (member := _decode_member(stream, offset)):
            is_http = member.headers.get("content-type", "").startswith(
                "application/http"
            )
            payload = member.block.partition(BLANK_LINE)[2] if is_http else member.block
            yield {
                "path": path,
                "offset": offset,
                "length": member.end - offset,
                "record_type": member.headers.get("warc-type"),
                "headers": member.headers,
                "payload": payload,
                "payload_digest": base64.b32encode(
                    hashlib.sha1(payload).digest()
                ).decode(),
            }
            offset = member.end
        # The next split would silently skip records just before corrupt data, so use the same lookahead here to catch it.
        if (corrupt_offset := _find_chain_break(stream, offset, size)) is not None:
            raise ValueError(f"{path} has no valid record at byte {corrupt_offset}.")


def _find_magic_offsets(
    stream: io.BufferedReader, start: int, end: int
) -> Iterator[int]:
    """Yield each offset in [`start`, `end`) at which the gzip magic number begins."""
    for chunk_start in range(start, end, CHUNK_BYTES):
        stream.seek(chunk_start)
        chunk = stream.read(min(CHUNK_BYTES, end - chunk_start) + len(GZIP_MAGIC) - 1)
        pos = -1
        while (pos := chunk.find(GZIP_MAGIC, pos + 1)) >= 0:
            yield chunk_start + pos


def _find_chain_break(stream: io.BufferedReader, offset: int, size: int) -> int | None:
    """Return the offset of the first invalid record within `STORED_BLOCK_BYTES` of `offset`, or None.

    An archive nested in a payload may be stored verbatim, so its gzip members look valid. However, that sequence of
    members ends with the stored DEFLATE block, whereas top-level members are contiguous to the end of the file.
    """
    limit = min(offset + STORED_BLOCK_BYTES + 1, size)
    while offset < limit:
        if (member := _decode_member(stream, offset)) is None:
            return offset
        offset = member.end
    return None


def _decode_member(stream: io.BufferedReader, offset: int) -> _GzipMember | None:
    """Decode the record at `offset`. Return None if it is truncated or has an invalid checksum, headers or length."""
    stream.seek(offset)
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    content = bytearray()
    try:
        while (
            not decompressor.eof
            and b"WARC/".startswith(content[:5])
            and (chunk := stream.read(CHUNK_BYTES))
        ):
            content += decompressor.decompress(chunk)
    except zlib.error:
        return None
    raw_headers, _, body = bytes(content).partition(BLANK_LINE)
    version, *lines = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = headers.get("content-length", "")
    if (
        decompressor.eof
        and version.startswith("WARC/")
        and length.isdecimal()
        and body[int(length) :] == BLANK_LINE
    ):
        return _GzipMember(
            headers, body[: int(length)], stream.tell() - len(decompressor.unused_data)
        )
    return None

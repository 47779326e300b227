import base64
import gzip
import hashlib
import random

import pytest

from rinkline.llm import warc
from rinkline.llm.files import commit_file
from rinkline.llm.warc import resolve_archived_pages, finish_warc, read_warc, write_warc
from tests.llm.made_up import EDGE_CASE_TEXTS, collect_sorted, table, words

# All pages and archives in this module are synthetic test data.
PAGES_SCHEMA = "page_id long, url string, html string"


def get_warc_metadata(pages: dict, min_revisit_bytes=0):
    first_id_by_payload, rows = {}, []
    for page_id, html in sorted(pages.items()):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= min_revisit_bytes
            else page_id
        )
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        rows.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        )
    return rows


def build_gzip_member(payload: bytes, level: int = 6) -> bytes:
    header = (
        b"WARC/1.0\r\nwarc-type: resource\r\nX-Note: two\r\n lines\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    return gzip.compress(header + payload + b"\r\n\r\n", level)


@pytest.mark.parametrize("min_bytes", [0, 10])
def test_pages_round_trip_with_revisit_records(spark, tmp_path, min_bytes):
    rng = random.Random(1)
    html_bodies = [
        *EDGE_CASE_TEXTS * 2,
        *["<p>common</p>"] * 60,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        " ".join(words(rng, 60_000)),
    ]
    pages = dict(
        zip(rng.sample(range(-9, 999), len(html_bodies)), html_bodies, strict=True)
    )
    urls = [
        None,
        "http://example.org/é x\r\nWARC-Type: evil",
        "http://example.org/a?b=%20",
    ]
    rows = [(page_id, urls[page_id % 3], html) for page_id, html in pages.items()]
    archive_dir = str(tmp_path / "an archive")
    pages_df = table(spark, [*rows, *rows[::5], (None, None, "no id")], PAGES_SCHEMA)
    assert (
        write_warc(
            pages_df, archive_dir, min_revisit_bytes=min_bytes, file_bytes=5000
        ).count()
        > 4
    )
    actual = collect_sorted(
        resolve_archived_pages(read_warc(spark, archive_dir, split_bytes=1500))
    )
    assert [row[:5] for row in actual] == get_warc_metadata(pages, min_bytes)
    expected_urls = [
        "about:blank",
        "http://example.org/%C3%A9%20x%0D%0AWARC-Type:%20evil",
        urls[2],
    ]
    assert all(row[5] == expected_urls[row[0] % 3] for row in actual)
    with pytest.raises(FileExistsError):
        write_warc(pages_df, archive_dir)


@pytest.mark.parametrize("split_bytes", [7, 4096, 1 << 30])
def test_reads_each_record_exactly_once_for_any_split_size(
    spark, tmp_path, split_bytes
):
    rng = random.Random(2)
    nested_archive = b"".join(build_gzip_member(rng.randbytes(2000)) for _ in range(40))
    payloads = [
        b"first",
        b"\x1f\x8b\x08" * 50,
        build_gzip_member(b"nested"),
        b"",
        nested_archive,
        rng.randbytes(9000),
        build_gzip_member(b"last"),
    ]
    members = [build_gzip_member(payload, level=0) for payload in payloads]
    (tmp_path / "nested.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "empty.warc.gz").write_bytes(b"")
    records_df = read_warc(spark, str(tmp_path), split_bytes)
    lengths = list(map(len, members))
    expected = [
        (sum(lengths[:i]), lengths[i], payload, "two lines")
        for i, payload in enumerate(payloads)
    ]
    assert (
        collect_sorted(
            records_df.selectExpr("offset", "length", "payload", "headers['x-note']")
        )
        == expected
    )


@pytest.mark.parametrize("split_bytes", [100, 1 << 30])
def test_corrupt_record_raises_with_byte_offset(spark, tmp_path, split_bytes):
    valid_records = build_gzip_member(b"whole") * 20
    # Truncate one record to simulate corruption.
    (tmp_path / "cut.warc.gz").write_bytes(
        valid_records + build_gzip_member(b"cut short")[:-9] + valid_records
    )
    with pytest.raises(
        Exception, match=f"no valid record at byte {len(valid_records)}"
    ):
        read_warc(spark, str(tmp_path), split_bytes).count()


def test_partially_published_archive_is_rejected_until_finished(
    spark, tmp_path, monkeypatch
):
    pages = {page_id: f"<p>{page_id}</p>" for page_id in range(30)}
    archive_dir = str(tmp_path)
    with monkeypatch.context() as patch:
        patch.setattr(
            warc,
            "finish_warc",
            lambda *_: spark.read.parquet(f"{archive_dir}/{warc.STAGING_DIR}"),
        )
        staged_file = write_warc(
            table(
                spark,
                [(page_id, None, html) for page_id, html in pages.items()],
                PAGES_SCHEMA,
            ),
            archive_dir,
        ).first()
    commit_file(staged_file.draft, staged_file.path)
    with pytest.raises(FileNotFoundError, match="not published"):
        read_warc(spark, archive_dir)
    assert finish_warc(spark, archive_dir).count() > 1
    assert [
        row[:5]
        for row in collect_sorted(resolve_archived_pages(read_warc(spark, archive_dir)))
    ] == get_warc_metadata(pages)

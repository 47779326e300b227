"""Check that results remain correct when tasks fail partway through and are retried."""

import os
import random

import pytest
from pyspark import TaskContext

from rinkline.llm import bpe, token_store, warc
from rinkline.llm.files import new_file
from rinkline.llm.queries import EOS_ID, TOKENIZER_FILE
from rinkline.llm.vocabulary import resolve_tokenizer_path
from tests.llm import test_token_store, test_warc
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    build_tiktoken_encoding,
    collect_sorted,
    table,
    words,
)

# Synthetic texts built from random words; the last twenty duplicate the first twenty.
TEXTS = {
    doc_id: " ".join(words(random.Random(doc_id % 100), 60)) for doc_id in range(120)
}
PAGES = [
    (page_id, f"http://example.org/{page_id}", text) for page_id, text in TEXTS.items()
]


@pytest.fixture
def kill_first_attempts(monkeypatch, tmp_path_factory):
    """Patch task functions to kill the worker, without cleanup, after the first batch of each first attempt."""
    crash_marker_dir = tmp_path_factory.mktemp("deaths")

    def patch(module, function_name):
        original_function = getattr(module, function_name)

        def crash_on_first_attempt(*args):
            for batch in original_function(*args):
                if not TaskContext.get().attemptNumber():
                    (crash_marker_dir / str(os.getpid())).touch()
                    os._exit(1)
                yield batch

        monkeypatch.setattr(module, function_name, crash_on_first_attempt)

    yield patch
    assert any(crash_marker_dir.iterdir())


def test_archives_contain_each_page_exactly_once_after_retries(
    spark, tmp_path, kill_first_attempts
):
    kill_first_attempts(warc, "_write_files")
    kill_first_attempts(warc, "_publish_files")
    warc.write_warc(
        table(spark, PAGES, "page_id long, url string, html string"),
        str(tmp_path),
        file_bytes=4000,
    )
    actual = collect_sorted(
        warc.resolve_archived_pages(warc.read_warc(spark, str(tmp_path)))
    )
    assert [row[:5] for row in actual] == test_warc.get_warc_metadata(TEXTS)


def test_files_from_failed_attempts_are_not_published(spark, tmp_path, monkeypatch):
    original_write_files = warc._write_files

    def write_small_files_and_crash_once(output_dir, date, file_bytes, batches):
        is_first_attempt = not TaskContext.get().attemptNumber()
        yield from original_write_files(
            output_dir, date, 1 if is_first_attempt else file_bytes, batches
        )
        if is_first_attempt:
            os._exit(1)

    monkeypatch.setattr(warc, "_write_files", write_small_files_and_crash_once)
    files_df = warc.write_warc(
        table(spark, PAGES, "page_id long, url string, html string"), str(tmp_path)
    )
    assert [path for path, _ in collect_sorted(files_df)] == sorted(
        map(str, tmp_path.glob("*.warc.gz"))
    )
    assert warc.resolve_archived_pages(
        warc.read_warc(spark, str(tmp_path))
    ).count() == len(PAGES)


def test_token_store_contains_each_document_exactly_once_after_retries(
    spark, tmp_path, kill_first_attempts
):
    kill_first_attempts(token_store, "_write_shards")
    docs_df = table(spark, TEXTS.items(), DOCUMENTS_SCHEMA)
    small_shard_config = token_store.CompressionConfig(shard_bytes=1000)
    token_store.write_tokens(
        docs_df,
        str(tmp_path),
        resolve_tokenizer_path(TOKENIZER_FILE),
        EOS_ID,
        small_shard_config,
    )
    assert collect_sorted(
        token_store.read_tokens(spark, str(tmp_path))
    ) == test_token_store.read_stored_rows(TEXTS.items(), EOS_ID)


def test_bpe_reassembles_blocks_after_retries(spark, vocabulary, kill_first_attempts):
    kill_first_attempts(bpe, "_explode_blocks")
    kill_first_attempts(bpe, "_encode_distinct")
    encoded_df = bpe.encode(
        table(spark, TEXTS.items(), DOCUMENTS_SCHEMA), vocabulary, block_bytes=4000
    )
    reference_encode = build_tiktoken_encoding(vocabulary).encode_ordinary
    assert collect_sorted(encoded_df) == [
        (doc_id, reference_encode(text)) for doc_id, text in TEXTS.items()
    ]


def test_failed_write_preserves_existing_file_and_leaves_no_temp_files(tmp_path):
    (tmp_path / "file").write_bytes(b"earlier")
    with pytest.raises(ZeroDivisionError), new_file(str(tmp_path / "file")) as stream:
        stream.write(b"half")
        raise ZeroDivisionError
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"earlier"]

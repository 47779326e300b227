import random

import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from rinkline.llm.queries import TOKENIZER_FILE
from rinkline.llm.token_store import (
    CompressionConfig,
    fetch_tokens,
    read_tokens,
    write_tokens,
)
from rinkline.llm.tokenizing import encode_texts, load_tokenizer
from rinkline.llm.vocabulary import resolve_tokenizer_path
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted,
    table,
    words,
)


def read_stored_rows(rows, eos_id):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
    offset = 0
    expected_rows = []
    for doc_id, text in sorted((doc_id, text or "") for doc_id, text in rows):
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, eos_id]
        expected_rows.append((doc_id, offset, len(token_ids), token_ids))
        offset += len(token_ids)
    return expected_rows


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILE, True), ("word_bpe_49k.json", False)]
)
def test_encoding_matches_tokenizers_library(name, by_word):
    rng = random.Random(1)
    path = resolve_tokenizer_path(name)
    loaded_tokenizer = load_tokenizer(path)
    reference_tokenizer = Tokenizer.from_file(path)
    fragments = [*"ab é\n\t'.7語\u00a0\u2003\u0085à  ", "'s", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(2000)),
    ]
    assert loaded_tokenizer["by_word"] == by_word
    for batch in (texts, texts[::-1], [""]):
        actual = [
            token_ids.tolist()
            for token_ids in encode_texts(pa.array(batch), loaded_tokenizer)
        ]
        assert actual == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in batch
        ]


def test_round_trip_and_random_access_across_shards(spark, tmp_path):
    rng = random.Random(2)
    phrases = [" ".join(words(rng, 6)) for _ in range(40)]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(words(rng, 40_000)),
        *(". ".join(rng.sample(phrases, 4)) for _ in range(600)),
    ]
    rows = [
        *zip(rng.sample(range(-50, 5000), len(texts)), texts, strict=True),
        (6000, "b"),
        (6000, "a"),
        (6000, "a"),
    ]
    store_dir = str(tmp_path / "a store")
    config = CompressionConfig(dictionary_bytes=8192, shard_bytes=3000)
    docs_df = table(spark, [*rows, (None, "no id")], DOCUMENTS_SCHEMA)
    manifest = write_tokens(
        docs_df, store_dir, resolve_tokenizer_path(TOKENIZER_FILE), 2, config
    ).toPandas()
    expected = read_stored_rows(rows, 2)
    assert len(manifest) > 6
    assert collect_sorted(read_tokens(spark, store_dir)) == expected

    bytes_without_dictionary = sum(
        len(zstandard.compress(b"".join(i.to_bytes(2, "little") for i in row[3])))
        for row in expected
    )
    assert manifest.n_bytes.sum() < 0.85 * bytes_without_dictionary
    requested_ids = [row[0] for row in rows[::40]] + [6000, 6000, 7777, None]
    fetched_df = fetch_tokens(
        table(spark, zip(requested_ids), "doc_id long"), store_dir
    )
    assert collect_sorted(fetched_df) == [
        row for row in expected if row[0] in requested_ids
    ]
    scanned_df = fetch_tokens(
        table(spark, zip(requested_ids), "doc_id long"),
        store_dir,
        max_broadcast_shards=2,
    )
    assert collect_sorted(scanned_df) == collect_sorted(fetched_df)
    with pytest.raises(FileExistsError):
        write_tokens(docs_df, store_dir, resolve_tokenizer_path(TOKENIZER_FILE), 2)


def test_supports_ids_above_uint16_and_rejects_mismatched_dictionary(spark, tmp_path):
    rows = [(1, "too little to train on")]
    write_tokens(
        table(spark, rows, DOCUMENTS_SCHEMA),
        str(tmp_path),
        resolve_tokenizer_path(TOKENIZER_FILE),
        70_000,
    )
    assert collect_sorted(read_tokens(spark, str(tmp_path))) == read_stored_rows(
        rows, 70_000
    )
    # Overwrite the compression dictionary so it no longer matches the store.
    (tmp_path / "dictionary.zstd").write_bytes(b"another dictionary")
    with pytest.raises(Exception, match="does not belong"):
        read_tokens(spark, str(tmp_path)).count()

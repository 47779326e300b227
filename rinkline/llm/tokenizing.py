"""Batch text encoding with a Hugging Face `tokenizers` tokenizer file."""

import json
import os
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from rinkline.llm.batches import binary_array, lengths_to_offsets, to_offsets_and_bytes
from rinkline.llm.files import open_file, qualify_path

MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_BYTES = 48
WORDS_PER_CALL = 64


def load_tokenizer(path: str) -> dict:
    """Load the tokenizer state for `encode_texts` as a broadcastable dict.

    Each worker reuses its copy across tasks, so the word cache persists between them.
    """
    with open_file(qualify_path(path)) as stream:
        config_json = stream.read().decode()
    tokenizer = Tokenizer.from_str(config_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    vocab = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocab.values()) + 1, np.int64)
    token_lengths[list(vocab.values())] = [len(token) for token in vocab]
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        token_lengths[token_id] = len(added_token.content.encode())
    encode_by_word = _splits_before_spaces(json.loads(config_json))
    return {
        "tokenizer": tokenizer,
        "token_bytes": token_lengths,
        "by_word": encode_by_word,
        "known": {},
    }


def encode_texts(texts: pa.Array, state: dict) -> list[np.ndarray]:
    """Return the untruncated token ids of each text, matching the library's output with `add_special_tokens=False`.

    Byte-level tokenizers never merge across word boundaries, so for those each distinct word in the batch is encoded
    only once, which is several times faster.
    """
    # Disable the library's parallelism because Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if not state["by_word"]:
        return [
            np.array(_encode_text(state["tokenizer"], text), np.uint32)
            for text in texts.to_pylist()
        ]
    text_offsets, data = to_offsets_and_bytes(texts)
    boundaries = _find_word_boundaries(text_offsets, data)
    words = binary_array(boundaries, data).dictionary_encode()
    unique_words = words.dictionary.to_numpy(zero_copy_only=False)
    cache = state["known"]
    cached_ids = list(map(cache.get, unique_words))
    new_ids = _encode_words(
        [
            word
            for word, ids in zip(unique_words, cached_ids, strict=True)
            if ids is None
        ],
        state,
    )
    cacheable = (
        entry for entry in new_ids.items() if len(entry[0]) <= MAX_CACHED_WORD_BYTES
    )
    cache.update(islice(cacheable, MAX_CACHED_WORDS - len(cache)))
    word_ids = pa.array(
        [
            ids or new_ids[word]
            for word, ids in zip(unique_words, cached_ids, strict=True)
        ],
        pa.binary(),
    )
    offsets, ids = to_offsets_and_bytes(word_ids.take(words.indices))
    return [
        ids[start:end].view(np.uint32)
        for start, end in pairwise(offsets[np.searchsorted(boundaries, text_offsets)])
    ]


def _splits_before_spaces(config: dict) -> bool:
    """Return whether tokens cover exactly the input bytes and always split at the start of whitespace."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "end_of_word_suffix",
                    "continuing_subword_prefix",
                ),
            )
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config.get("added_tokens", ())
        )
    )


def _find_word_boundaries(text_offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return byte offsets that are guaranteed to be token boundaries.

    These are the start and end of each text, each space or newline after a visible one- or two-byte character, and
    each period or comma between a lowercase ASCII letter and such a space or newline.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] > 0xC2) & (data[:-1] < 0xE0)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    is_lowercase = (data >= ord("a")) & (data <= ord("z"))
    is_boundary[1:-1] |= (
        is_lowercase[:-1]
        & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
        & is_boundary[2:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _encode_words(words: list[bytes], state: dict) -> dict[bytes, bytes]:
    """Map each word to its token ids as bytes, batching words whose boundaries survive concatenation."""
    batchable, standalone = [], []
    for word in words:
        (
            batchable
            if word[0] in b" \n" and not word.decode()[-1].isspace()
            else standalone
        ).append(word)
    chunks = [
        b"".join(batchable[i : i + WORDS_PER_CALL])
        for i in range(0, len(batchable), WORDS_PER_CALL)
    ] + standalone
    ids = np.fromiter(
        chain.from_iterable(
            _encode_text(state["tokenizer"], chunk.decode()) for chunk in chunks
        ),
        np.uint32,
    )
    words = batchable + standalone
    id_offsets = np.searchsorted(
        lengths_to_offsets(state["token_bytes"][ids]),
        lengths_to_offsets(list(map(len, words))),
    )
    return dict(
        zip(
            words,
            binary_array(4 * id_offsets, ids).to_numpy(zero_copy_only=False),
            strict=True,
        )
    )


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

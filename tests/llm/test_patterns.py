"""Check that Unicode character classification matches tiktoken."""

import sys
from itertools import batched

import tiktoken

from rinkline.llm.patterns import PinnedPattern
from rinkline.llm.token_counts import LONG_LEAF_THRESHOLD, _LeafTokenCounter
from tests.llm.made_up import build_tiktoken_encoding

CHARACTERS = [
    chr(code) for code in range(1, sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
]


def test_splitting_matches_tiktoken_for_every_character_next_to_letter_digit_contraction_and_space(
    vocabulary,
):
    pattern = PinnedPattern(vocabulary.pattern, vocabulary.disputed)
    reference_encoding = build_tiktoken_encoding(vocabulary)
    presplit_encoding = tiktoken.Encoding(
        "as split",
        pat_str=r"[^\x00]+",
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    for batch in batched(CHARACTERS, 512):
        text = "".join(f"a{character}'s {character}1" for character in batch)
        assert presplit_encoding.encode_ordinary(
            "\x00".join(pattern.findall(text))
        ) == reference_encoding.encode_ordinary(text)


def test_token_counts_match_tiktoken_for_every_character_at_leaf_end(vocabulary):
    counter = _LeafTokenCounter(vocabulary, 1)
    reference_encoding = build_tiktoken_encoding(vocabulary)
    texts = ["'s".join(batch) + "'s" for batch in batched(CHARACTERS, 512)]
    for text in (*texts, "!" * LONG_LEAF_THRESHOLD + "\u088f's"):
        assert sum(token_count for _, token_count in counter.leaves(text)) == len(
            reference_encoding.encode_ordinary(text)
        )

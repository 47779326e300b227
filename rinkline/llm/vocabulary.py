"""Byte-level BPE vocabularies and BPE encoding of individual pre-tokens."""

import base64
import os
from dataclasses import dataclass, field
from heapq import heapify, heappop, heappush

from rinkline.llm.files import open_file, qualify_path
from rinkline.llm.patterns import disputed_characters

# Pre-tokenization regex used by GPT-2 and related models.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Positions where SPLIT_PATTERN always ends a pre-token, regardless of context beyond the two adjacent characters.
SAFE_BOUNDARY_PATTERN = r"(?<=\S)(?=\s)|(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})"
MAX_VOCAB_SIZE = 1 << 20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR.")
    return f"{qualify_path(folder)}/{name}"


@dataclass(frozen=True)
class Vocabulary:
    """Maps tokens to ranks, which are also their ids. Limited to `MAX_VOCAB_SIZE` tokens so it can be broadcast."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN
    firm_boundary: str = SAFE_BOUNDARY_PATTERN
    disputed: dict[str, str] = field(default_factory=disputed_characters)

    def __post_init__(self) -> None:
        if len(self.ranks) > MAX_VOCAB_SIZE or len(set(self.ranks.values())) < len(
            self.ranks
        ):
            raise ValueError(
                f"A vocabulary has at most {MAX_VOCAB_SIZE} tokens, each with a rank of its own."
            )
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte."
            )

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Read a rank file with one base64-encoded token and its rank per line."""
        with open_file(qualify_path(path)) as lines:
            entries = [line.split() for line in lines if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})


def bpe_encode_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a pre-token to token ids by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties.

    A heap of candidate merges keeps the runtime near-linear even for very long words.
    """
    if word in ranks:
        return [ranks[word]]
    n_bytes, get_rank = len(word), ranks.get
    # Doubly linked list of symbols, indexed by start offset: each symbol's end (0 once merged) and its predecessor's start.
    ends = [*range(1, n_bytes + 1), 0]
    prev_starts = list(range(-1, n_bytes))
    merge_heap = [
        (rank, i, i + 2)
        for i in range(n_bytes - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapify(merge_heap)
    while merge_heap:
        _, start, end = heappop(merge_heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if end < n_bytes and (rank := get_rank(word[start : ends[end]])) is not None:
            heappush(merge_heap, (rank, start, ends[end]))
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heappush(merge_heap, (rank, prev_starts[start], end))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]

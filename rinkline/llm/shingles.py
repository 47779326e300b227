"""Word shingling, MinHash LSH banding and exact Jaccard similarity for a bounded batch of texts."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rinkline.llm.batches import lengths_to_offsets

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Shingles that occur in more than this many texts are counted by matrix multiplication instead of pair by pair.
RARE_SHINGLE_THRESHOLD = 8
MATRIX_COLUMNS = 2048


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Two sets are candidates if all `rows` MinHash values match in at least one of `bands` bands."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that finds a pair at `threshold` with probability at least `recall`."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}."
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with the given Jaccard similarity becomes a candidate."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def hashes(self, sets: list[np.ndarray], seed: int) -> np.ndarray:
        """Return one row of band hashes per set. Each band is hashed differently, so a hash also identifies its band."""
        factors = (
            np.random.default_rng(seed).integers(
                1 << 64, size=(2, self.bands * self.rows), dtype=np.uint64
            )
            | 1
        )
        values = (np.concatenate(sets) >> 32).astype(np.uint32)
        starts = lengths_to_offsets([len(shingles) for shingles in sets])[:-1]
        signatures = np.stack(
            [
                np.minimum.reduceat(values * factor, starts)
                for factor in factors[0].astype(np.uint32)
            ],
            1,
        )
        return (
            (signatures * factors[1])
            .reshape(len(sets), self.bands, self.rows)
            .sum(axis=2)
            .view(np.int64)
        )


def shingle_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `ngram_size` lowercased words as sorted 64-bit hashes.

    Words are split on whitespace. A text with fewer than `ngram_size` words produces a single shingle.
    """
    word_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    lengths = word_lists.value_lengths().to_numpy()
    words = word_lists.flatten().dictionary_encode()
    unique_words = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )[words.indices.to_numpy()]
    offsets = lengths_to_offsets(lengths)
    padded_hashes = np.pad(word_hashes, (0, ngram_size))
    remaining_words = np.repeat(offsets[1:], lengths) - np.arange(len(word_hashes))
    ngram_hashes = np.zeros_like(word_hashes)
    for i in range(ngram_size):
        ngram_hashes = (
            ngram_hashes
            + padded_hashes[i : i + len(word_hashes)] * (remaining_words > i)
        ) * HASH_MULTIPLIER
        ngram_hashes ^= ngram_hashes >> 29
    sorted_shingles = (
        np.sort(ngram_hashes[start : max(end - ngram_size, start) + 1])
        for start, end in pairwise(offsets.tolist())
    )
    return [
        shingles[np.append(True, shingles[1:] != shingles[:-1])]
        for shingles in sorted_shingles
    ]


def pairwise_jaccard(sets: list[np.ndarray]) -> np.ndarray:
    """Compute the exact Jaccard matrix for a bounded number of sets using an inverted index. The diagonal is zero."""
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    shingles = np.concatenate(sets)
    sort_order = np.argsort(shingles)
    shingles = shingles[sort_order]
    set_ids = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[sort_order]
    doc_freqs = np.diff(
        np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1], [True]]))
    )
    intersections = np.zeros((len(sets), len(sets)))

    is_rare = np.repeat(
        (doc_freqs > 1) & (doc_freqs <= RARE_SHINGLE_THRESHOLD), doc_freqs
    )
    rare_shingles = shingles[is_rare]
    rare_set_ids = set_ids[is_rare]
    for lag in range(1, min(RARE_SHINGLE_THRESHOLD, len(sets))):
        is_match = rare_shingles[lag:] == rare_shingles[:-lag]
        np.add.at(
            intersections.ravel(),
            rare_set_ids[lag:][is_match] * len(sets) + rare_set_ids[:-lag][is_match],
            1.0,
        )
    intersections = intersections + intersections.T

    common_set_ids = set_ids[np.repeat(doc_freqs > RARE_SHINGLE_THRESHOLD, doc_freqs)]
    common_freqs = doc_freqs[doc_freqs > RARE_SHINGLE_THRESHOLD]
    offsets = lengths_to_offsets(common_freqs)
    for block_start in range(0, len(common_freqs), MATRIX_COLUMNS):
        block_freqs = common_freqs[block_start : block_start + MATRIX_COLUMNS]
        incidence = np.zeros((len(sets), len(block_freqs)), np.float32)
        row_indices = common_set_ids[
            offsets[block_start] : offsets[block_start + len(block_freqs)]
        ]
        incidence[row_indices, np.repeat(np.arange(len(block_freqs)), block_freqs)] = 1
        intersections += incidence @ incidence.T

    np.fill_diagonal(intersections, 0)
    return intersections / (sizes[:, None] + sizes - intersections)

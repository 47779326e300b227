"""Pre-tokenization regex patterns that classify every character the same way as tiktoken.

The `regex` package and tiktoken each bundle their own Unicode tables, which differ on recently added characters.
"""

import re
import sys
from collections.abc import Mapping

import numpy as np
import regex
import tiktoken

# Maps each character class used in pre-tokenization patterns to its negation.
NEGATED_CLASSES = {r"\p{L}": r"\P{L}", r"\p{N}": r"\P{N}", r"\s": r"\S"}

_disputed: dict[str, str] = {}


def disputed_characters() -> dict[str, str]:
    """Return the regex ranges of characters that only one library matches, per class in `NEGATED_CLASSES`.

    Classes on which the libraries agree are omitted. tiktoken drops any text its pattern does not match, so encoding
    every character with a class as the pattern reveals the members of that class.
    """
    if not _disputed:
        all_chars = (
            np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
        )
        byte_ranks = {bytes([byte]): byte for byte in range(256)}
        ranges_by_class = {}
        for char_class in NEGATED_CLASSES:
            probe = tiktoken.Encoding(
                "probe",
                pat_str=char_class,
                mergeable_ranks=byte_ranks,
                special_tokens={},
            )
            matches = probe.decode(probe.encode_ordinary(all_chars)), "".join(
                regex.findall(f"{char_class}+", all_chars)
            )
            code_points = np.setxor1d(
                *(np.frombuffer(text.encode("utf-32-le"), "<u4") for text in matches),
                True,
            )
            runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
            ranges_by_class[char_class] = "".join(
                rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs if len(run)
            )
        _disputed.update(ranges_by_class)
    return {char_class: ranges for char_class, ranges in _disputed.items() if ranges}


class PinnedPattern:
    """A regex whose character classes are corrected to match tiktoken, using the ranges from `disputed_characters`.

    The corrected classes are slow to match, so text that contains none of those characters uses the original pattern.
    """

    def __init__(self, pattern: str, disputed_ranges: Mapping[str, str]) -> None:
        corrected = {
            char_class: f"[{char_class}~~[{ranges}]]"
            for char_class, ranges in disputed_ranges.items()
        }
        corrected |= {
            NEGATED_CLASSES[char_class]: f"[^{char_set}]"
            for char_class, char_set in corrected.items()
        }
        pinned_pattern = re.sub(
            r"\\[pP]\{\w+}|\\.",
            lambda match: corrected.get(match[0], match[0]),
            pattern,
        )
        self._plain = regex.compile(pattern)
        self._pinned = regex.compile(pinned_pattern, regex.VERSION1)
        min_code_point = min(
            (ranges.partition("-")[0] for ranges in disputed_ranges.values()),
            default="",
        )
        disputed_pattern = (
            rf"[{min_code_point}-\U0010ffff](?<=[{''.join(disputed_ranges.values())}])"
        )
        self._disputed = re.compile(disputed_pattern if disputed_ranges else r"\A(?!)")

    def findall(self, text: str) -> list[str]:
        """Return all matches in `text`."""
        return (self._pinned if self._disputed.search(text) else self._plain).findall(
            text, concurrent=False
        )

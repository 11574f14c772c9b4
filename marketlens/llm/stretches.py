"""Text normalization and word n-gram sampling for matching passages regardless of their position."""

import re
import unicodedata
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import xxhash

from marketlens.llm.arrays import find_minimizers

_WORD_AND_SPACE = re.compile(r"\S++\s*+")


def normalize_text(text: str) -> str:
    """Apply NFKC normalization and case folding to ``text``, then collapse and trim whitespace."""
    return " ".join(_nfkc_casefold(text).split())


def _nfkc_casefold(text: str) -> str:
    return unicodedata.normalize("NFKC", text).casefold()


class WordsWithOffsets:
    """The words of a text and their starting character offsets."""

    def __init__(self, text: str):
        lengths = np.fromiter(map(len, _WORD_AND_SPACE.findall(text)), np.int64)
        self._words = text.split()
        self._starts = (
            len(text) - lengths.sum() + np.cumsum(lengths) - lengths
        ).tolist()

    def stretches(self, size: int) -> Iterator[tuple[int, int, bytes]]:
        """Yield the start offset, end offset and normalized text of each minimizer n-gram of ``size`` words.

        At least one of any ``size`` consecutive n-grams is selected.
        """
        if len(self._words) < size:
            return
        normalized = _nfkc_casefold("\n".join(self._words)).encode().split(b"\n")
        prefix_sums = np.cumulative_sum(
            np.fromiter(map(zlib.crc32, normalized), np.uint64), include_initial=True
        )
        for first in dict.fromkeys(
            find_minimizers(
                prefix_sums[size:] - prefix_sums[:-size],
                min(size, len(prefix_sums) - size),
            ).tolist()
        ):
            yield self._starts[first], self._end(first + size - 1), b" ".join(
                normalized[first : first + size]
            )

    def outwards(self, offset: int, forwards: bool) -> Iterator[tuple[bytes, int]]:
        """Scan from character ``offset``, yielding each word's digest and its end (forwards) or start (backwards)."""
        next_index = bisect_left(self._starts, offset)
        for index in (
            range(next_index, len(self._words))
            if forwards
            else reversed(range(next_index))
        ):
            digest = xxhash.xxh3_64_digest(_nfkc_casefold(self._words[index]).encode())
            yield digest, self._end(index) if forwards else self._starts[index]

    def _end(self, index: int) -> int:
        return self._starts[index] + len(self._words[index])

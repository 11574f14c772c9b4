"""Apply BPE merges to each word's adjacent symbol pairs in priority order: highest score first, then leftmost.

A symbol is a piece id. An out-of-vocabulary character is encoded as ``SINGLE_CHAR_OFFSET`` plus its code point.
"""

from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd

from marketlens.llm.arrays import find_run_starts

SINGLE_CHAR_OFFSET = 1 << 24

_SHORT_WORD = 40
_NUM_CODE_POINTS = 0x110000


class BpeMerger:
    """Merge table of all symbol pairs that form a vocabulary piece. ``pieces`` maps each piece to its id and score."""

    def __init__(self, pieces: dict[str, tuple[int, float]]):
        def to_symbol(text: str) -> int:
            return pieces[text][0] if text in pieces else SINGLE_CHAR_OFFSET + ord(text)

        ranks = {
            score: rank
            for rank, score in enumerate(
                sorted({s for _, s in pieces.values()}, reverse=True)
            )
        }
        self._merges = {
            to_symbol(piece[:split]) << 32
            | to_symbol(piece[split:]): (ranks[score], piece_id)
            for piece, (piece_id, score) in pieces.items()
            for split in range(1, len(piece))
            if all(
                len(part) == 1 or part in pieces
                for part in (piece[:split], piece[split:])
            )
        }
        self._pairs = pd.Index(list(self._merges), np.int64)
        self._ranks, self._merged = (
            np.array(list(self._merges.values()), np.int64).reshape(-1, 2).T
        )
        self._symbols = SINGLE_CHAR_OFFSET + np.arange(_NUM_CODE_POINTS)
        for character in (piece for piece in pieces if len(piece) == 1):
            self._symbols[ord(character)] = to_symbol(character)

    def merge(self, words: list[str]) -> list[list[int]]:
        """Return the symbols of each word after applying all possible merges."""
        short_results = iter(
            self._merge_in_step([word for word in words if len(word) <= _SHORT_WORD])
        )
        return [
            (
                next(short_results)
                if len(word) <= _SHORT_WORD
                else self._merge_by_heap(word)
            )
            for word in words
        ]

    def _characters(self, text: str) -> np.ndarray:
        return self._symbols[np.frombuffer(text.encode("utf-32-le"), "<u4")]

    def _merge_in_step(self, words: list[str]) -> list[list[int]]:
        """Merge a batch of short words, applying every word's highest-priority merge in each vectorised step."""
        symbols = self._characters("".join(words))
        word_ids = np.repeat(
            np.arange(len(words)), np.fromiter(map(len, words), np.int64)
        )
        active = np.arange(len(symbols))
        while len(active):
            active_symbols = symbols[active]
            active_words = word_ids[active]
            merge_idx = self._pairs.get_indexer(
                active_symbols[:-1] << 32 | active_symbols[1:]
            )
            candidates = np.flatnonzero(
                (merge_idx >= 0) & (active_words[:-1] == active_words[1:])
            )
            best = (
                np.minimum.reduceat(
                    self._ranks[merge_idx[candidates]] << 32 | candidates,
                    find_run_starts(active_words[candidates]),
                )
                & 0xFFFFFFFF
            )
            symbols[active[best]], symbols[active[best + 1]] = (
                self._merged[merge_idx[best]],
                -1,
            )
            active = active[
                (symbols[active] >= 0)
                & np.isin(active_words, active_words[best], kind="table")
            ]
        remaining = symbols[symbols >= 0].tolist()
        offsets = np.searchsorted(word_ids[symbols >= 0], np.arange(len(words) + 1))
        return [remaining[start:end] for start, end in pairwise(offsets.tolist())]

    def _merge_by_heap(self, word: str) -> list[int]:
        """Merge one word of any length using a priority queue. Stale entries are skipped when popped."""
        symbols = [*self._characters(word).tolist(), -1]
        heap = []
        next_pos = list(range(1, len(word) + 1))
        prev_pos = list(range(-1, len(word)))

        def get_pair(position: int) -> int:
            return symbols[position] << 32 | symbols[next_pos[position]]

        def push_candidate(position: int) -> None:
            if (pair := get_pair(position)) in self._merges:
                heappush(heap, (self._merges[pair][0], position, pair))

        for pos in range(len(word)):
            push_candidate(pos)
        while heap:
            _, pos, queued_pair = heappop(heap)
            if get_pair(pos) == queued_pair:
                symbols[pos], symbols[next_pos[pos]] = self._merges[queued_pair][1], -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [symbol for symbol in symbols if symbol >= 0]

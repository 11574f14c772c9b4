"""Concatenate documents into byte-array chunks, and compute anchors that co-locate equal substrings across chunks.

A window's anchor is the shorter substring that starts at its minimizer, so equal windows have equal anchors, and
adjacent windows usually share an anchor.
"""

import numpy as np
import pyarrow as pa

from marketlens.llm.arrays import (
    find_minimizers,
    mix_hash,
    concat_ranges,
    find_run_starts,
    sliding_words64,
)

_SENTINEL_ID = np.iinfo(np.int64).max
_WINDOWS_PER_BATCH = 1 << 15


def count_anchor_positions(window_size: int) -> int:
    """Return the number of possible anchor positions in a window, which is also the maximum windows per anchor."""
    return window_size // 2 + 1


class Chunk:
    """Rows of ``chunk``, ``id`` and ``data``, concatenated in an order that is deterministic across tasks."""

    def __init__(self, docs: pa.Table):
        docs = docs.sort_by([("id", "ascending"), ("data", "ascending")])
        texts = docs["data"].to_pylist()
        self.number = docs["chunk"][0].as_py()
        self.ids = docs["id"]
        self.borders = np.cumsum([0, *map(len, texts)])
        self.data = np.frombuffer(b"".join(texts), np.uint8)

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.borders, positions, side="right") - 1

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the id of the document at each position. Null ids map to a sentinel that sorts last."""
        return self.ids.fill_null(_SENTINEL_ID).to_numpy()[self.document_at(positions)]

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return a 64-bit hash of the ``length`` bytes at each start offset. ``length`` must be at least 8."""
        words = sliding_words64(self.data, "<u8", padding=0)
        state = 0
        for offset in (*range(0, length - 8, 8), length - 8):
            state = mix_hash(state, words[starts + offset])
        return state

    def substrings(
        self, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> np.ndarray:
        """Return one row per substring, zero-padded to ``width`` bytes."""
        padded = np.concatenate([self.data, np.zeros(width, np.uint8)])
        return np.lib.stride_tricks.sliding_window_view(padded, width)[starts] * (
            np.arange(width) < lengths[:, None]
        )

    def anchored_runs(
        self, window_size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, window count and anchor hash of each run of windows that share an anchor.

        Every window that lies within one document belongs to exactly one run.
        """
        n_positions = count_anchor_positions(window_size)
        words = sliding_words64(self.data, "<u8", padding=n_positions)
        anchors = np.empty(len(self.data), np.int32)
        for start in range(0, len(anchors), _WINDOWS_PER_BATCH):
            stop = min(start + _WINDOWS_PER_BATCH, len(anchors))
            anchors[start:stop] = start + find_minimizers(
                words[start : stop + n_positions - 1], n_positions
            )
        tail_lengths = np.minimum(np.diff(self.borders), window_size - 1)
        anchors[concat_ranges(self.borders[1:] - tail_lengths, tail_lengths)] = -1
        starts = find_run_starts(anchors)
        counts = np.diff(starts, append=len(anchors))
        is_valid = anchors[starts] >= 0
        return (
            starts[is_valid],
            counts[is_valid],
            self.hashes(anchors[starts[is_valid]], window_size - n_positions + 1),
        )

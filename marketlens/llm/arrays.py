"""NumPy helpers for the work inside a task."""

import numpy as np

# 2 ** 64 divided by the golden ratio, the usual multiplier for hashing.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ..., start + count - 1`` for each start in turn."""
    counts = counts.astype(np.int64)
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The index at which each run of equal values begins."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def sliding_words64(data: np.ndarray, dtype: str, padding: int) -> np.ndarray:
    """The 8-byte integer that starts at each byte of ``data``, and at each of ``padding`` zero bytes after it."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, dtype, padded, strides=1)


def mix_hash(state: np.ndarray | int, values: np.ndarray) -> np.ndarray:
    """One step of a 64-bit hash: ``state`` after taking in the unsigned ``values``."""
    state = (state ^ values) * GOLDEN_RATIO
    return state ^ (state >> 32)


def find_minimizers(values: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` unsigned 64-bit values, the index of the first whose hash is least.

    See Schleimer, Wilkerson and Aiken, "Winnowing", 2003. The choice depends on the window alone, so equal windows
    choose alike, and neighbouring windows mostly choose the same index.
    """
    keys = values * GOLDEN_RATIO & _HIGH_32_BITS_MASK | np.arange(
        len(values), dtype=np.uint64
    )
    reach = 1
    while step := min(reach, width - reach):
        keys = np.minimum(keys[:-step], keys[step:])
        reach = reach + step
    return keys.astype(np.int32)


class DisjointSets:
    """Connectivity among ``size`` nodes. Any number of links is reduced to at most one per node."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while (apart := self.root[left] != self.root[right]).any():
            left = self.root[left[apart]]
            right = self.root[right[apart]]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(shortened := self.root[self.root], self.root):
                self.root = shortened

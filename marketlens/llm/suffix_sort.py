"""Blockwise suffix sorting with a difference cover, for the text of one shard.

See Kärkkäinen, "Fast BWT in Small Space by Blockwise Suffix Sorting", 2007. Suffixes whose position modulo ``PERIOD``
lies in ``COVER`` form a sample that is ranked up front. For any two positions, a common shift of less than ``PERIOD``
bytes moves both into the sample. Two suffixes that share a prefix of that length can therefore be ordered by two sample
ranks, however long their common prefix is, so the suffix array can be built one bucket at a time without holding all
of it in memory.
"""

from collections.abc import Iterator

import numpy as np

from marketlens.llm.arrays import sliding_words64

# Every residue modulo the period is the difference of two members of the cover.
PERIOD = 31
COVER = (0, 1, 3, 8, 12, 18)

_COVER_INDEX = np.searchsorted(COVER, np.arange(PERIOD))
_REACHES_COVER = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, COVER
)
_COMMON_SHIFT = np.argmax(_REACHES_COVER[:, None] & _REACHES_COVER[None, :], axis=2)
_SAMPLES_PER_SPLITTER = 64


class SuffixSorter:
    """Sorts arbitrary subsets of a text's suffixes."""

    def __init__(self, text: np.ndarray):
        n_periods = len(text) // PERIOD + 2
        self._words = sliding_words64(text, ">u8", padding=4 * PERIOD)
        sample = self._sort_prefixes(
            np.add.outer(PERIOD * np.arange(n_periods), COVER).ravel()
        )
        size, step = n_periods * len(COVER), len(COVER)
        while len(sample.tied):
            # Prefix doubling: a sampled position shifted by whole periods is also sampled. Shorter suffixes sort first.
            successors = sample.items + step
            sample.refine(
                np.where(
                    successors < size,
                    size + sample.ranks()[successors % size],
                    size - 1 - sample.items,
                )
            )
            step *= 2
        self._sample_ranks = sample.ranks()

    def buckets(
        self, positions: np.ndarray, bucket_size: int = 1 << 16
    ) -> Iterator[np.ndarray]:
        """Yield buckets of indices into ``positions``, in suffix order. Equal 8-byte prefixes share a bucket."""
        prefixes = self._words[positions].astype(np.uint64)
        sample = np.sort(prefixes[:: max(1, bucket_size // _SAMPLES_PER_SPLITTER)])
        splitters = np.unique(sample[_SAMPLES_PER_SPLITTER::_SAMPLES_PER_SPLITTER])
        bucket_ids = np.searchsorted(splitters, prefixes).astype(
            np.min_scalar_type(len(splitters))
        )
        for bucket in range(len(splitters) + 1):
            if len(members := np.flatnonzero(bucket_ids == bucket)):
                yield members[self._sort_bucket(positions[members])]

    def agree(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Return whether each pair of suffixes shares a prefix of ``length`` bytes. ``length`` must be at least 8."""
        matches = np.arange(len(left))
        for offset in (length - 8, *range(0, length - 8, 8)):
            matches = matches[
                self._words[left[matches] + offset]
                == self._words[right[matches] + offset]
            ]
        return np.bincount(matches, minlength=len(left)).astype(bool)

    def _sort_bucket(self, positions: np.ndarray) -> np.ndarray:
        """Sort by a prefix covering one period, then break remaining ties with a vectorized quicksort on sample ranks."""
        ordering = self._sort_prefixes(positions)
        while len(ordering.tied):
            suffixes = positions[ordering.items]
            pivots = positions[ordering.pivots()]
            shift = _COMMON_SHIFT[suffixes % PERIOD, pivots % PERIOD]
            ordering.refine(
                1 + np.sign(self._rank(suffixes + shift) - self._rank(pivots + shift))
            )
        return ordering.order

    def _sort_prefixes(self, positions: np.ndarray) -> "_Ordering":
        ordering = _Ordering(self._words[positions].astype(np.uint64))
        for depth in range(8, PERIOD, 4):
            ordering.refine(
                (self._words[positions[ordering.items] + depth] >> 32).astype(np.int64)
            )
        return ordering

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        return self._sample_ranks[
            positions // PERIOD * len(COVER) + _COVER_INDEX[positions % PERIOD]
        ]


class _Ordering:
    """A sort order refined one key at a time. ``tied`` holds the positions in ``order`` with unresolved ties."""

    def __init__(self, keys: np.ndarray):
        self.order = np.argsort(keys)
        keys = keys[self.order]
        self._opens_group = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        self.tied = np.flatnonzero(~(self._opens_group[:-1] & self._opens_group[1:]))

    @property
    def items(self) -> np.ndarray:
        """The items that are still tied."""
        return self.order[self.tied]

    def pivots(self) -> np.ndarray:
        """Return the pivot for each of ``items``: the middle item of its tie group."""
        starts = np.flatnonzero(self._opens_group[self.tied])
        sizes = np.diff(starts, append=len(self.tied))
        return np.repeat(self.items[starts + sizes // 2], sizes)

    def ranks(self) -> np.ndarray:
        ranks = np.empty(len(self.order), np.int64)
        ranks[self.order] = np.cumsum(self._opens_group[:-1])
        return ranks

    def refine(self, keys: np.ndarray) -> None:
        """Sort each tie group by ``keys``, which holds one additional 32-bit sort key for each of ``items``."""
        keys = np.cumsum(self._opens_group[self.tied]) << 32 | keys
        key_order = np.argsort(keys)
        self.order[self.tied], keys = self.items[key_order], keys[key_order]
        self._opens_group[self.tied[1:]] = keys[1:] != keys[:-1]
        self.tied = self.tied[
            ~(self._opens_group[self.tied] & self._opens_group[self.tied + 1])
        ]

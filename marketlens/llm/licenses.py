"""Detect licence notices: retrieve candidate templates with MinHash LSH over windows, then verify exact containment.

See Broder, "On the Resemblance and Containment of Documents", 1997. A notice is a tiny part of its document, so their
Jaccard similarity is uninformative. Texts are therefore split into overlapping windows of about the notice's size. The
similarity between a notice and a window containing it has a lower bound, which determines the number of bands. No
shuffle is needed: the index holds only the templates and is serialised with the tasks.
"""

import math
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_sort

from marketlens.llm.arrays import mix_hash, concat_ranges
from marketlens.llm.batches import make_batch_udf
from marketlens.llm.documents import text_bytes
from marketlens.llm.license_notices import NOTICES
from marketlens.llm.words import WORD_PATTERN, words

_MATCHES_SCHEMA = (
    "array<struct<license: string, containment: double, start: long, end: long>>"
)
_FILTER_SLOTS = 1 << 16


def scan_licenses(
    docs: DataFrame,
    text_column: str = "text",
    notices: Sequence[tuple[str, str]] = NOTICES,
    shingle_words: int = 5,
    min_containment: float = 0.8,
    miss_chance: float = 1e-4,
    band_rows: int = 2,
) -> DataFrame:
    """Annotate each row with its sorted, distinct ``licenses`` and the supporting ``matches`` in text order.

    ``notices`` are (licence, notice text) pairs. A passage matches if it contains at least ``min_containment`` of a
    notice's shingles, ignoring case and punctuation; a notice shorter than a shingle must appear in full. A match no
    longer than the notice is missed with probability at most ``miss_chance``. Each match has a ``containment`` score
    and ``start`` and ``end`` character offsets. Overlapping matches are resolved by highest containment, then longest
    notice, then order in ``notices``.

    Rows are scanned independently, so ids and duplicates have no effect. Null and empty texts get two empty arrays.
    Existing columns with the two output names are replaced, and empty input returns no rows.
    """
    scanner = NoticeScanner(
        notices, shingle_words, min_containment, miss_chance, band_rows
    )
    scanned = docs.withColumn(
        "matches",
        make_batch_udf(scanner.scan, _MATCHES_SCHEMA)(text_bytes(text_column)),
    )
    return scanned.withColumn("licenses", array_sort(array_distinct("matches.license")))


def compute_num_bands(similarity: float, band_rows: int, miss_chance: float) -> int:
    """Return the minimum band count for a false-negative rate of at most ``miss_chance`` at this Jaccard similarity."""
    return (
        1
        if similarity >= 1
        else math.ceil(math.log(miss_chance) / math.log1p(-(similarity**band_rows)))
    )


class _Template(NamedTuple):
    number: int
    license: str
    words: list[str]
    shingles: set[tuple[str, ...]]
    needed: int


class _Match(NamedTuple):
    containment: float
    template: _Template
    first_word: int
    last_word: int


class NoticeScanner:
    """Match texts against notice templates, indexed in groups of similar length that each use their own window size."""

    def __init__(
        self,
        notices: Sequence[tuple[str, str]],
        shingle_words: int,
        min_containment: float,
        miss_chance: float,
        band_rows: int,
    ):
        template_groups = defaultdict(list)
        for notice_idx, (license_id, notice_text) in enumerate(notices):
            if not (tokens := words(notice_text)):
                raise ValueError(f"A notice of {license_id} has no words.")
            width = min(shingle_words, len(tokens))
            shingles = set(_iter_shingles(tokens, width))
            stride = 1 << (len(tokens) - width).bit_length()
            min_shingles = math.ceil(round(min_containment * len(shingles), 9))
            template_groups[width, stride].append(
                _Template(notice_idx, license_id, tokens, shingles, min_shingles)
            )
        self._indexes = [
            _BandIndex(group, *shape, band_rows, miss_chance)
            for shape, group in template_groups.items()
        ]

    def scan(self, data: list[bytes]) -> list[list[tuple[str, float, int, int]]]:
        texts = [text.decode(errors="replace") for text in data]
        doc_tokens = [words(text) for text in texts]
        hashed_words = _HashedWords.of(doc_tokens)
        matches = [[] for _ in texts]
        for index in self._indexes:
            for doc_idx, start, template in index.candidates(hashed_words):
                matches[doc_idx] += index.verify(doc_tokens[doc_idx], start, template)
        return [
            _select_best_matches(text, doc_matches)
            for text, doc_matches in zip(texts, matches)
        ]


class _HashedWords(NamedTuple):
    """Concatenated word hashes for a batch of texts, with the word count of each text."""

    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, doc_tokens: list[list[str]]) -> "_HashedWords":
        hashes = np.fromiter(
            map(zlib.crc32, map(str.encode, chain.from_iterable(doc_tokens))), np.uint64
        )
        return cls(hashes, np.array([len(tokens) for tokens in doc_tokens]))


class _BandIndex:
    """MinHash LSH index of templates with at most ``stride`` shingles of ``width`` words.

    Windows are two strides long and start at every stride, so any passage of a template's length lies within one.
    """

    def __init__(
        self,
        templates: list[_Template],
        width: int,
        stride: int,
        band_rows: int,
        miss_chance: float,
    ):
        self._templates = templates
        self._width = width
        self._stride = stride
        min_similarity = min(
            t.needed / (2 * stride + len(t.shingles) - t.needed) for t in templates
        )
        shape = compute_num_bands(min_similarity, band_rows, miss_chance), band_rows
        self._multipliers = (
            np.random.default_rng(0).integers(1 << 32, size=shape, dtype=np.uint32) | 1
        )
        blocks, first_blocks, _, _ = self._windows(
            _HashedWords.of([t.words for t in templates])
        )
        self._keys = np.array([keys[first_blocks] for keys in self._band_keys(blocks)])

    def candidates(
        self, hashed_words: _HashedWords
    ) -> Iterator[tuple[int, int, _Template]]:
        """Yield (document index, start word, template) for each window that collides with a template in any band."""
        blocks, first_blocks, doc_idx, starts = self._windows(hashed_words)
        is_window = np.bincount(first_blocks, minlength=blocks.shape[1]).astype(bool)
        collisions = set()
        for keys, template_keys in zip(self._band_keys(blocks), self._keys):
            prefilter = np.zeros(_FILTER_SLOTS, bool)
            prefilter[template_keys % _FILTER_SLOTS] = True
            probes = np.flatnonzero(prefilter.take(keys.astype(np.uint16)))
            probes = probes[is_window[probes]]
            probe_idx, template_idx = np.nonzero(keys[probes, None] == template_keys)
            collisions.update(zip(probes[probe_idx].tolist(), template_idx.tolist()))
        return (
            (doc_idx[block], starts[block], self._templates[template_idx])
            for block, template_idx in sorted(collisions)
        )

    def verify(
        self, tokens: list[str], start: int, template: _Template
    ) -> list[_Match]:
        """Return the match of ``template`` in the window at word ``start``, if it passes an exact containment check."""
        window = _iter_shingles(
            tokens[start : start + 2 * self._stride + self._width - 1], self._width
        )
        positions = {
            shingle: pos
            for pos, shingle in enumerate(window, start)
            if shingle in template.shingles
        }
        if len(positions) < template.needed:
            return []
        first = min(positions.values())
        last = max(positions.values()) + self._width - 1
        return [_Match(len(positions) / len(template.shingles), template, first, last)]

    def _windows(
        self, hashed_words: _HashedWords
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return shingle hashes (one column per stride), window start columns, and each column's document and offset.

        Texts are padded to at least two columns by repeating their last shingle, which does not affect the MinHash.
        """
        shingle_hashes = 0
        for offset in range(self._width):
            shingle_hashes = mix_hash(
                shingle_hashes, np.roll(hashed_words.hashes, -offset)
            )
        n_shingles = hashed_words.counts - self._width + 1
        n_blocks = np.where(
            n_shingles > 0, np.maximum(-(-n_shingles // self._stride), 2), 0
        )
        doc_idx = np.repeat(np.arange(len(n_shingles)), n_blocks)
        starts = self._stride * concat_ranges(0, n_blocks)
        positions = np.minimum(
            np.add.outer(np.arange(self._stride), starts), n_shingles[doc_idx] - 1
        )
        blocks = shingle_hashes.astype(np.uint32)[
            positions + (np.cumsum(hashed_words.counts) - hashed_words.counts)[doc_idx]
        ]
        return blocks, np.flatnonzero(doc_idx[1:] == doc_idx[:-1]), doc_idx, starts

    def _band_keys(self, blocks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each band's keys, one per pair of adjacent columns."""
        permuted = np.empty_like(blocks)
        for band in self._multipliers:
            key = 0
            for multiplier in band:
                min_hashes = np.multiply(blocks, multiplier, out=permuted).min(axis=0)
                key = key * multiplier + np.minimum(min_hashes[:-1], min_hashes[1:])
            yield key


def _iter_shingles(tokens: list[str], width: int) -> Iterator[tuple[str, ...]]:
    return zip(*(tokens[offset:] for offset in range(width)))


def _select_best_matches(
    text: str, matches: list[_Match]
) -> list[tuple[str, float, int, int]]:
    """Greedily select the best non-overlapping matches and return them with character offsets."""
    covered, selected = set(), []
    for match in sorted(
        matches,
        key=lambda m: (-m.containment, -len(m.template.words), m.template.number),
    ):
        if covered.isdisjoint(
            word_range := range(match.first_word, match.last_word + 1)
        ):
            covered.update(word_range)
            selected.append(match)
    spans = [word.span() for word in WORD_PATTERN.finditer(text)] if selected else []
    selected.sort(key=lambda m: m.first_word)
    return [
        (
            m.template.license,
            m.containment,
            spans[m.first_word][0],
            spans[m.last_word][1],
        )
        for m in selected
    ]

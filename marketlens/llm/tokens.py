"""Compact binary encoding of token ids, and shared utilities for the tokenization operators.

A sequence of ids is stored as little-endian unsigned 32-bit integers, the layout that training jobs memory-map.
``numpy.frombuffer(ids, TOKEN_DTYPE)`` reads it without copying.
"""

import hashlib
import os
import struct
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

TOKEN_DTYPE = np.dtype("<u4")

_MAX_VOCABULARY_BYTES = 64 << 20
WORD_CACHE_SIZE = 1 << 20
_MAX_CACHED_WORD_LENGTH = 40


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def get_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{name}"


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer file. Compared by digest, so a worker can cheaply check whether it is already loaded."""

    digest: bytes
    file: Broadcast = field(compare=False)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Broadcast a tokenizer file so that it only needs to exist on the driver. URIs are read through Spark."""
    if "://" in path:
        content = spark.read.format("binaryFile").load(path).first()["content"]
    else:
        with open(path, "rb") as file:
            content = file.read(_MAX_VOCABULARY_BYTES + 1)
    if len(content) > _MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{path} has over {_MAX_VOCABULARY_BYTES} bytes, which is too much for a vocabulary."
        )
    return Vocabulary(
        hashlib.sha256(content).digest(), spark.sparkContext.broadcast(bytes(content))
    )


class WordCache:
    """Caches each word's packed token ids on first use. Most words in a corpus repeat, so this avoids most encoding."""

    def __init__(
        self,
        encode_words: Callable[[list], Iterable[list[int]]],
        capacity: int = WORD_CACHE_SIZE,
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._known: dict[str | bytes, bytes] = {}

    def __len__(self) -> int:
        return len(self._known)

    def encode(self, texts: Iterable[list[str] | list[bytes]]) -> list[bytes]:
        """Return the packed token ids for each list of words. All cache misses are encoded in a single batch."""
        sequences, misses = [], []
        for words in texts:
            sequences.append(sequence := list(map(self._known.get, words)))
            misses += [
                (sequence, index, words[index])
                for index, ids in enumerate(sequence)
                if ids is None
            ]
        new_words = list({word for _, _, word in misses})
        new_entries = dict(zip(new_words, map(packed, self._encode_words(new_words))))
        for sequence, index, word in misses:
            sequence[index] = new_entries[word]
        self._known.update(
            entry
            for entry in new_entries.items()
            if len(entry[0]) <= _MAX_CACHED_WORD_LENGTH
        )
        if len(self._known) > self._capacity:
            # Frequent words tend to be cached early, so evict the newest entries first.
            for _ in range(len(self._known) - self._capacity * 3 // 4):
                self._known.popitem()
        return list(map(b"".join, sequences))

"""Encode text with a ``tokenizers`` definition, using a per-word cache whenever that cannot change the token ids."""

import os
import re
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import product

from tokenizers import Tokenizer

from marketlens.llm.tokens import WORD_CACHE_SIZE, Vocabulary, WordCache, packed

_PUNCTUATION_AFTER_LETTER = re.compile(rb"[.,](?<=[a-z].)")

# UTF-8 lead bytes of the combining accents. Some compose with a lowercase letter but not with its uppercase form.
_COMBINING_MARK_LEAD_BYTES = [b"\xcc", b"\xcd"]

_PROBE_TEXTS = [
    b"".join(parts)
    for parts in product(
        [b"Word", b"12", b"?!"],
        b" |\t|\n|\v|\f|\r|  |.|,".split(b"|"),
        [b"a", b"3", b"'s"],
    )
]


@lru_cache(maxsize=1)
def text_encoder(
    vocabulary: Vocabulary, cached_words: int = WORD_CACHE_SIZE
) -> Callable[[bytes], bytes]:
    """Return a function that encodes UTF-8 text as packed token ids, without special tokens.

    The word cache is shared by all tasks on a worker. Text is only pre-split with ``_split_normalized_words`` if the
    tokenizer ignores case and whitespace and separates letters from periods and commas. Other tokenizers receive the
    full text.
    """
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(vocabulary.file.value)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[bytes]) -> list[list[int]]:
        decoded = [text.decode(errors="replace") for text in texts]
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
        ]

    added_tokens = [
        token.content.encode().lower()
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    split = partial(
        _split_normalized_words, delicate=[*_COMBINING_MARK_LEAD_BYTES, *added_tokens]
    )
    cache = WordCache(encode, cached_words)
    is_split_safe = all(
        _pre_tokenize(tokenizer, split(probe)) == _pre_tokenize(tokenizer, [probe])
        for probe in _PROBE_TEXTS
    )
    if is_split_safe and all(token.split() == [token] for token in added_tokens):
        return lambda text: cache.encode([split(text)])[0]
    return lambda text: packed(encode([text])[0])


def _split_normalized_words(text: bytes, delicate: list[bytes]) -> list[bytes]:
    """Split text into words, lowercasing and detaching trailing periods and commas to improve the cache hit rate.

    Text that contains any of the byte sequences in ``delicate`` is unsafe to normalize and is only split on whitespace.
    """
    lowered = text.lower()
    if any(substring in lowered for substring in delicate):
        return text.split()
    return _PUNCTUATION_AFTER_LETTER.sub(rb" \g<0>", lowered).split()


def _pre_tokenize(tokenizer: Tokenizer, texts: list[bytes]) -> list[str]:
    """Normalize and pre-tokenize the texts, returning the pieces that the tokenizer's model would receive, in order."""
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    normalized = [normalize(text.decode()) for text in texts]
    if tokenizer.pre_tokenizer is None:
        return normalized
    return [
        piece
        for text in normalized
        for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
    ]

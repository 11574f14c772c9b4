"""SentencePiece encoding and decoding for byte pair encoding (BPE) vocabularies.

See Kudo and Richardson, "SentencePiece", 2018. A text is first split into characters. Adjacent symbol pairs that form a
vocabulary piece are prioritised by that piece's score, and the best pair is merged until none remain. Every encoded
batch is validated against the ``sentencepiece`` library, which also handles normalisation and decoding.
"""

import re
from collections import Counter
from functools import lru_cache
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from sentencepiece import SentencePieceProcessor

from marketlens.llm.agenda import SINGLE_CHAR_OFFSET, BpeMerger
from marketlens.llm.arrays import DisjointSets
from marketlens.llm.batches import make_batch_udf
from marketlens.llm.documents import temp_column_name, text_bytes
from marketlens.llm.tokens import (
    TOKEN_DTYPE,
    Vocabulary,
    WordCache,
    packed,
    broadcast_vocabulary,
)

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


def encode_texts(
    docs: DataFrame, model_path: str, text_column: str = "text"
) -> DataFrame:
    """Add an ``ids`` column with each text's packed token ids, wrapped in BOS and EOS tokens.

    Rows are encoded independently, so document ids and duplicates have no effect. A null or empty text yields only BOS
    and EOS, and pairs with equal scores merge left to right. An existing ``ids`` column is overwritten, and empty input
    returns no rows. The job fails if any encoding differs from the library's, as it will for a non-BPE model.
    """
    model = broadcast_vocabulary(docs.sparkSession, model_path)
    encode_udf = make_batch_udf(lambda texts: load_model(model).encode(texts), "binary")
    return docs.withColumn("ids", encode_udf(text_bytes(text_column)))


def decode_ids(df: DataFrame, model_path: str, ids_column: str = "ids") -> DataFrame:
    """Decode each row's packed token ids into a ``decoded`` text column. Null ids decode to an empty string."""
    model = broadcast_vocabulary(df.sparkSession, model_path)
    decode_udf = make_batch_udf(
        lambda sequences: load_model(model).decode(sequences), "string"
    )
    return df.withColumn("decoded", decode_udf(coalesce(ids_column, lit(b""))))


def encode_and_decode(
    docs: DataFrame, model_path: str, text_column: str = "text"
) -> DataFrame:
    """Run the equivalent of ``encode_texts`` followed by ``decode_ids`` in a single Python UDF."""
    model = broadcast_vocabulary(docs.sparkSession, model_path)
    result_column = temp_column_name()

    def encode_decode_batch(texts: list[bytes]) -> zip:
        tokenizer = load_model(model)
        sequences = tokenizer.encode(texts)
        return zip(sequences, tokenizer.decode(sequences))

    with_results = docs.withColumn(
        result_column,
        make_batch_udf(encode_decode_batch, "ids binary, decoded string")(
            text_bytes(text_column)
        ),
    )
    return with_results.withColumns(
        {name: col(result_column)[name] for name in ("ids", "decoded")}
    ).drop(result_column)


class SentencePieceModel:
    """A batch encoder and decoder loaded from a serialized SentencePiece model."""

    def __init__(self, model: bytes):
        processor = self._library = SentencePieceProcessor(model_proto=model)
        special_token_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        regular_ids = [
            token_id
            for token_id in range(len(processor))
            if not any(check(token_id) for check in special_token_checks)
        ]
        pieces = {
            processor.id_to_piece(token_id): (token_id, processor.get_score(token_id))
            for token_id in regular_ids
        }
        self._merger = BpeMerger(pieces)
        self._byte_ids = [
            token_id
            for token_id in range(len(processor))
            if processor.is_byte(token_id)
        ]
        self._begin = packed([processor.bos_id()])
        self._end = packed([processor.eos_id()])
        self._word_pattern = _word_pattern(list(pieces))
        self._words = WordCache(self._word_ids)

    def encode(self, data: list[bytes]) -> list[bytes]:
        texts = [text.decode(errors="replace") for text in data]
        words = (
            self._word_pattern.findall(self._library.normalize(text)) for text in texts
        )
        sequences = [self._begin + ids + self._end for ids in self._words.encode(words)]
        expected = self._library.encode_as_numpy(
            texts, add_bos=True, add_eos=True, num_threads=1
        )
        for text, actual_ids, expected_ids in zip(texts, sequences, expected):
            if actual_ids != expected_ids.astype(TOKEN_DTYPE).tobytes():
                raise ValueError(
                    f"Merging by score disagrees with the sentencepiece library on {text[:80]!r}."
                )
        return sequences

    def decode(self, sequences: list[bytes]) -> list[str]:
        return [
            (
                self._library.decode(np.frombuffer(ids, TOKEN_DTYPE).astype(np.int32))
                if ids
                else ""
            )
            for ids in sequences
        ]

    def _word_ids(self, words: list[str]) -> list[list[int]]:
        merged = self._merger.merge(words)
        return [
            symbols if max(symbols) < SINGLE_CHAR_OFFSET else self._spelled_out(symbols)
            for symbols in merged
        ]

    def _spelled_out(self, symbols: list[int]) -> list[int]:
        """Apply byte fallback to out-of-vocabulary characters, or emit one UNK id per run if there are no byte pieces."""
        ids = []
        for symbol in symbols:
            if symbol < SINGLE_CHAR_OFFSET:
                ids.append(symbol)
            elif self._byte_ids:
                ids += [
                    self._byte_ids[byte]
                    for byte in chr(symbol - SINGLE_CHAR_OFFSET).encode()
                ]
            elif ids[-1:] != [self._library.unk_id()]:
                ids.append(self._library.unk_id())
        return ids


@lru_cache(maxsize=1)
def load_model(model: Vocabulary) -> SentencePieceModel:
    """Load and cache the model on a worker, so all of its tasks share the same word cache."""
    return SentencePieceModel(model.file.value)


def _word_pattern(pieces: list[str]) -> re.Pattern:
    """Build a pre-tokenization regex that splits normalised text into words that can be merged independently.

    It splits only at boundaries that no piece can span: before spaces, and between the main alphabet and characters
    that share no piece with it.
    """
    stripped_pieces = [
        stripped for piece in pieces if (stripped := piece.lstrip(SPACE_MARKER))
    ]
    if any(SPACE_MARKER in stripped for stripped in stripped_pieces):
        return re.compile("(?s).+")
    char_groups = DisjointSets(ord(max(map(max, stripped_pieces))) + 1)
    char_groups.join(
        *np.array(
            [
                [ord(a), ord(b)]
                for stripped in stripped_pieces
                for a, b in pairwise(stripped)
            ],
            int,
        )
        .reshape(-1, 2)
        .T
    )
    [(main_root, _)] = Counter(
        char_groups.root[[ord(stripped[0]) for stripped in stripped_pieces]].tolist()
    ).most_common(1)
    alphabet = re.escape(
        "".join(map(chr, np.flatnonzero(char_groups.root == main_root)))
    )
    return re.compile(
        f"{SPACE_MARKER}*+(?:[{alphabet}]++|[^{SPACE_MARKER}{alphabet}]++)|{SPACE_MARKER}++"
    )

"""Preprocess raw documents for training: toxicity filtering, document and line deduplication, and sequence packing.

Each stage takes ``(spark, docs, data_dir)`` and consumes the full output of the previous stage. All but the last
preserve the input columns. See the individual operators for how nulls, duplicate rows and empty tables are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, struct, when

from marketlens.llm import queries
from marketlens.llm.exact_dedup import drop_exact_duplicates
from marketlens.llm.line_dedup import deduplicate_text_units
from marketlens.llm.packing import tokenize_and_split, pack_pieces
from marketlens.llm.simhash import drop_near_duplicates
from marketlens.llm.tables import DOCUMENTS
from marketlens.llm.tokens import get_vocabulary_path
from marketlens.llm.toxicity import drop_toxic
from marketlens.session import create_session, materialize
from marketlens.sources.folder import read_table

# All stages share the same workers, so the tokenizer cache is smaller than in a standalone packing job.
WORD_CACHE_SIZE = 1 << 18


def filter_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``data_dir``. Null text is scored as empty."""
    return drop_toxic(docs, queries.train_toxicity_model(spark, data_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id per cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, radius=queries.MAX_HAMMING_DISTANCE
    )


def cut_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove previously seen lines and recompute ``n_chars`` for modified rows. Rows that become empty are kept."""
    metadata = struct("*").withField("text", lit(""))
    deduplicated = deduplicate_text_units(
        docs.select("doc_id", "text", metadata.alias("row"))
    )
    n_chars = when(col("n_removed") > 0, length("text").cast("long")).otherwise(
        col("row.n_chars")
    )
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return deduplicated.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its token ids, checksum and sequence position."""
    vocabulary_path = get_vocabulary_path(queries.PACKING_TOKENIZER)
    chunks = tokenize_and_split(
        docs, vocabulary_path, queries.EOS_TOKEN_ID, cached_words=WORD_CACHE_SIZE
    )
    packed = pack_pieces(chunks).withColumn("ids_crc32", crc32("ids"))
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", filter_toxic),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_lines),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the pieces")
    args = parser.parse_args()
    run(create_session("corpus-pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

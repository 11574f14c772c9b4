"""Queries that run each operator with production settings on a full table in a folder of ``<table>.parquet`` files."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    format_string,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    substring_index,
    when,
)

from marketlens.llm import packing
from marketlens.llm.embedding_dedup import mark_embedding_duplicates
from marketlens.llm.exact_dedup import mark_exact_duplicates
from marketlens.llm.licenses import scan_licenses
from marketlens.llm.line_dedup import deduplicate_text_units
from marketlens.llm.sentence_pieces import encode_and_decode
from marketlens.llm.simhash import mark_near_duplicates
from marketlens.llm.suffix_dedup import deduplicate_passages
from marketlens.llm.tables import DOCUMENTS, LABELS, PAGES
from marketlens.llm.tokens import TOKEN_DTYPE, get_vocabulary_path
from marketlens.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from marketlens.llm.warc_reader import read_warc
from marketlens.llm.warc_writer import (
    PAGE_ID_HEADER,
    REFERS_TO_PAGE_ID_HEADER,
    write_warc,
)
from marketlens.session import create_work_folder, spread
from marketlens.sources.folder import read_table

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
PACKING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"

# The pages have no capture timestamp. A fixed one keeps the archives reproducible.
CAPTURED_AT = datetime(2024, 4, 15)

EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER equal_texts AS keep_id,
       count(*) OVER equal_texts AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER equal_texts AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW equal_texts AS (PARTITION BY coalesce(text, ''))
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id,
           payload_bytes >= 100 AND page_id IS DISTINCT FROM first_id AS revisits
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisits THEN first_id END AS refers_to
FROM payloads
"""


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur earlier in the corpus from each document, and report the removed spans."""
    return deduplicate_text_units(_read_documents(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning each piece's training sequence, offset and token id checksum."""
    pieces = packing.tokenize_and_split(
        _read_documents(spark, data_dir),
        get_vocabulary_path(PACKING_TOKENIZER),
        EOS_TOKEN_ID,
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and the matching passages."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id", "licenses", "matches"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's number of near-duplicates with the same label, and its connected component.

    The table is read with its stored schema, since embeddings may be single or double precision.
    """
    marked = mark_embedding_duplicates(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
    )
    return marked.select("vec_id", "n_links", "component_id", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats an earlier one, with a digest of what is left."""
    return deduplicate_passages(read_table(spark, data_dir, DOCUMENTS)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return each record's metadata.

    For response records, length and digest are computed from the payload. Revisit records have no payload, so both
    values come from their headers, which describe the original payload.
    """
    archive_dir = f"{create_work_folder(spark)}/archives"
    write_warc(read_table(spark, data_dir, PAGES), archive_dir, CAPTURED_AT)
    headers = col("headers")
    is_revisit = col("record_type") == "revisit"
    declared_length = regexp_extract(
        col("http_head").cast("string"), r"Content-Length: (\d+)", 1
    ).cast("long")
    declared_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    return read_warc(spark, archive_dir).select(
        headers[PAGE_ID_HEADER.lower()].cast("long").alias("page_id"),
        when(is_revisit, declared_length)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(sha2("payload", 256))
        .alias("payload_digest"),
        "record_type",
        headers[REFERS_TO_PAGE_ID_HEADER.lower()].cast("long").alias("refers_to"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its connected component of near-duplicates."""
    marked = mark_near_duplicates(
        _read_documents(spark, data_dir),
        shingle_words=SHINGLE_WORDS,
        radius=MAX_HAMMING_DISTANCE,
    )
    return marked.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
        "kept",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    return encode_and_decode(
        _read_documents(spark, data_dir), get_vocabulary_path(SENTENCEPIECE_MODEL)
    ).select(
        "doc_id",
        expr(f"length(ids) div {TOKEN_DTYPE.itemsize}").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def held_out() -> Column:
    """Return a predicate for the holdout set, the third of documents whose labels are excluded from training."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents in ``data_dir``, excluding the holdout set."""
    return fit_toxicity(
        read_table(spark, data_dir, DOCUMENTS),
        read_table(spark, data_dir, LABELS).filter(~held_out()),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    scored = score_toxicity(
        _read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id of the document retained from it."""
    hashed = _read_documents(spark, data_dir).withColumn(
        "text_sha256", sha2(coalesce("text", lit("")), 256)
    )
    return mark_exact_duplicates(hashed).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )

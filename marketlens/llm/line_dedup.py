"""Substring deduplication by hashing lines or paragraphs.

Text units are normalised, hashed and grouped by digest across the corpus, and only the first occurrence of each is
kept. Only digests and offsets are grouped. The texts are shuffled once, to be joined with their duplicate spans.

Line hashing misses a passage pasted into the middle of a line, because that line gets a different digest. So word
chunks (``stretch`` units) are hashed too. Chunk boundaries are content-defined, so every copy of a passage yields the
same chunks. A passage rarely ends on a chunk boundary, so each duplicate span is then extended for as long as its words
match the earlier occurrence.
"""

import re
import struct
from functools import partial
from itertools import islice, pairwise
from typing import NamedTuple

import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    dense_rank,
    expr,
    inline_outer,
    isnotnull,
    lag,
    sort_array,
    when,
)

from marketlens.llm.batches import make_row_udf, flat_map_rows
from marketlens.llm.documents import (
    left_join_results,
    document_key,
    temp_column_name,
    text_bytes,
)
from marketlens.llm.naming import HOT_KEY_THRESHOLD, find_hot_keys
from marketlens.llm.stretches import WordsWithOffsets, normalize_text
from marketlens.operators.groups import join_salted
from marketlens.session import materialize

# Patterns that terminate a unit. Blank lines belong to the preceding unit.
UNIT_DELIMITERS = {
    "line": re.compile(r"\n(?:[^\S\n]*+\n)*+"),
    "paragraph": re.compile(r"\n(?:[^\S\n]*+\n)++"),
}

_HOT_KEY_SAMPLE_FRACTION = 0.05
_UNIT_SCHEMA = "stretch boolean, phrase boolean, start int, end int, high long, low int"
_DIGEST_COLUMNS = ["high", "low"]
_DIGEST_STRUCT = struct.Struct("<qi")
_SPANS_SCHEMA = "array<struct<start: int, end: int, first_id: long, first_start: int>>"
_MARGINS_SCHEMA = "array<struct<source_at: int, forwards: boolean, margin: array<struct<digest: binary, edge: int>>>>"


class _Span(NamedTuple):
    start: int
    end: int
    first_id: int | None
    first_start: int


def deduplicate_text_units(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    unit: str = "line",
    min_chars: int = 50,
    stretch_words: int | None = 25,
    rank: Column | None = None,
    boilerplate_documents: int = 5,
) -> DataFrame:
    """Remove duplicate lines or paragraphs, and duplicate word chunks, from each text, keeping the first occurrence.

    Units are compared after ``normalize_text``. Occurrences are ordered by ``rank`` if given, then by id (nulls last
    in both), then by position, so duplicates within a document are removed too. Blank units are never removed.

    A multi-word line or paragraph that appears in at least ``boilerplate_documents`` documents is boilerplate, and its
    later copies are removed regardless of length. Rarer lines and single words recur by chance, so they are removed
    only if they reach ``min_chars`` characters together with adjacent duplicates; 0 removes them all.

    Any duplicate passage of at least twice ``stretch_words`` words is removed in full, wherever it appears. The one
    exception is when an even earlier text contains only part of it: fewer than ``stretch_words`` words may then remain
    at either end. If ``stretch_words`` is None, only whole lines or paragraphs are compared.

    ``removed`` lists each removed span's ``start`` and ``end`` character offsets in the original text, and where its
    first unit first occurred (``first_id``, ``first_start``). ``n_removed`` is the number of characters removed. Input
    columns with these two names are overwritten.

    No rows are dropped. A text with nothing to remove is unchanged, even if null; a fully removed text becomes empty.
    Rows with the same id and text count as one document and get the same result. Different texts with the same id are
    ordered by hash. Empty input returns no rows.
    """
    key = document_key(id_column, text_column)
    temp_column = temp_column_name()
    lookup_column = temp_column_name()
    priority = {} if rank is None else {"unranked": rank.isNull(), "rank": rank}
    passthrough_columns = [
        value.alias(name) for name, value in {**priority, "key": key}.items()
    ]
    hash_units = partial(
        _hash_units, ends=UNIT_DELIMITERS[unit], stretch_words=stretch_words
    )
    units = materialize(
        flat_map_rows(
            docs, text_bytes(text_column), passthrough_columns, hash_units, _UNIT_SCHEMA
        )
    )
    runs = materialize(
        _merge_adjacent_units(
            _find_duplicate_units(
                units, [*priority, "key", "start", "end"], boilerplate_documents
            )
        )
    )

    # Repartition the texts separately from the other columns, so margin extraction and span removal share one shuffle.
    texts = docs.select(key.alias("key"), text_bytes(text_column).alias("data"))
    texts = texts.repartition("key").dropDuplicates(["key"])
    texts_with_runs = texts.join(
        _collect_duplicate_runs(runs, texts, stretch_words), "key", "left"
    )
    metadata = docs.withColumn(temp_column, key).withColumn(
        text_column, isnotnull(text_column)
    )
    joined = left_join_results(
        metadata,
        col(temp_column),
        texts_with_runs.select("key", F.struct("data", "repeats").alias(lookup_column)),
    )

    remove_spans_udf = make_row_udf(
        partial(_remove_spans, min_chars=min_chars),
        f"text string, n_removed long, removed {_SPANS_SCHEMA}",
    )
    data = col(lookup_column)["data"]
    repeats = col(lookup_column)["repeats"]
    result = col(temp_column)
    output_columns = {
        text_column: when(
            col(text_column), coalesce(result["text"], data.cast("string"))
        ),
        "n_removed": result["n_removed"],
        "removed": result["removed"],
    }
    cleaned = joined.withColumn(
        temp_column, remove_spans_udf(when(repeats.isNotNull(), data), repeats)
    )
    return cleaned.withColumns(output_columns).drop(temp_column, lookup_column)


def _hash_units(
    data: bytes, ends: re.Pattern, stretch_words: int | None
) -> list[tuple[bool, bool, int, int, int, int]]:
    """Return the type flags, start, end and 96-bit digest of each non-blank unit.

    ``stretch`` marks a word chunk, which uses a different hash seed so it never matches a line. ``phrase`` marks a line
    or paragraph of more than one word.
    """
    text = data.decode(errors="replace")
    boundaries = [0, *(match.end() for match in ends.finditer(text)), len(text)]
    delimited_units = (
        (start, end, normalize_text(text[start:end]).encode())
        for start, end in pairwise(boundaries)
    )
    chunks = WordsWithOffsets(text).stretches(stretch_words) if stretch_words else ()
    return [
        (
            is_chunk,
            not is_chunk and b" " in normalized,
            start,
            end,
            *_hash_unit(normalized, is_chunk),
        )
        for is_chunk, units in [(False, delimited_units), (True, chunks)]
        for start, end, normalized in units
        if normalized
    ]


def _hash_unit(normalized: bytes, is_chunk: bool) -> tuple[int, int]:
    return _DIGEST_STRUCT.unpack_from(xxhash.xxh3_128_digest(normalized, is_chunk))


def _find_duplicate_units(
    units: DataFrame, order_by: list[str], boilerplate_documents: int
) -> DataFrame:
    """Return units that also occur earlier by ``order_by``, with the ``earliest`` occurrence and a ``boilerplate`` flag.

    One shuffle finds each digest's first occurrence and document count. For hot keys, both are pre-aggregated and
    broadcast so the rows can be salted across all tasks. Hot keys are detected from a sample, since the choice affects
    only load balancing.
    """
    first_occurrence = F.min(F.struct(*order_by))
    hot_keys = find_hot_keys(
        units.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0),
        "low",
        round(HOT_KEY_THRESHOLD * _HOT_KEY_SAMPLE_FRACTION),
    )
    aggregates = first_occurrence.alias("known"), count_distinct("key").alias(
        "known_documents"
    )
    hot_key_stats = (
        units.join(hot_keys, "low").groupBy(_DIGEST_COLUMNS).agg(*aggregates)
    )
    salt = when(col("known").isNotNull(), F.hash("key", "start"))
    salted = units.join(broadcast(hot_key_stats), _DIGEST_COLUMNS, "left").withColumn(
        "share", salt
    )

    digest_window = Window.partitionBy(*_DIGEST_COLUMNS, "share")
    ranked = salted.withColumn(
        "document", dense_rank().over(digest_window.orderBy("key"))
    )
    document_count = coalesce("known_documents", F.max("document").over(digest_window))
    is_boilerplate = col("phrase") & (document_count >= boilerplate_documents)
    annotated = ranked.withColumns(
        {
            "earliest": coalesce("known", first_occurrence.over(digest_window)),
            "boilerplate": is_boilerplate,
        }
    )
    return annotated.filter("key <> earliest.key OR start <> earliest.start")


def _merge_adjacent_units(duplicates: DataFrame) -> DataFrame:
    """Merge each document's adjacent or overlapping units of the same type into runs.

    ``head`` and ``tail`` hold a run's start and end offsets and the location where each first occurred.
    """
    document_window = Window.partitionBy("key", "stretch", "boilerplate").orderBy(
        "start"
    )
    is_run_start = col("start") > lag("end", default=-1).over(document_window)
    with_run_ids = duplicates.withColumn("opens", is_run_start).withColumn(
        "run", count_if("opens").over(document_window)
    )
    return with_run_ids.groupBy("key", "stretch", "boilerplate", "run").agg(
        expr(
            "min(struct(start AS at, earliest.key AS source, earliest.start AS source_at)) AS head"
        ),
        expr(
            "max(struct(end AS at, earliest.key AS source, earliest.end AS source_at)) AS tail"
        ),
    )


def _collect_duplicate_runs(
    runs: DataFrame, texts: DataFrame, stretch_words: int | None
) -> DataFrame:
    """Collect each document's runs, adding a zero-length span with the source's ``margin`` at each end of a chunk run.

    A margin holds the context words next to the passage in the source document. It is extracted once, however many
    documents repeat the passage, and attached with a salted join.
    """
    spans = runs.selectExpr("key", "boilerplate", "head.*", "tail.at AS end")
    endpoints = runs.filter("stretch").selectExpr(
        "key", "stack(2, false, head, true, tail) AS (forwards, place)"
    )
    endpoints = endpoints.selectExpr("key", "forwards", "place.*", "place.at AS end")

    positions = collect_set(F.struct("source_at", "forwards")).alias("places")
    sources = texts.join(
        endpoints.groupBy(col("source").alias("key")).agg(positions), "key"
    )
    extract_margins_udf = make_row_udf(
        partial(_extract_margins, size=stretch_words), _MARGINS_SCHEMA
    )
    margins = sources.select(
        col("key").alias("source"), inline_outer(extract_margins_udf("data", "places"))
    )
    endpoints = join_salted(
        endpoints, margins, ["source", "source_at", "forwards"], spread_by="key"
    )

    duplicate_struct = expr(
        "struct(at, end, source.id AS source_id, source_at, forwards, margin, boilerplate)"
    )
    combined = spans.unionByName(endpoints, allowMissingColumns=True)
    return combined.groupBy("key").agg(
        sort_array(collect_list(duplicate_struct)).alias("repeats")
    )


def _extract_margins(data: bytes, places: list[dict], size: int) -> list[dict]:
    """Return each position in ``places`` with a ``margin`` of up to ``size`` context words in its direction."""
    words = WordsWithOffsets(data.decode(errors="replace"))
    contexts = (
        words.outwards(position["source_at"], position["forwards"])
        for position in places
    )
    return [
        {**position, "margin": list(islice(context, size))}
        for position, context in zip(places, contexts)
    ]


def _extend_span(words: WordsWithOffsets, repeat: dict) -> _Span:
    """Extend a duplicate span over the adjacent words that match the source's margin."""
    span = _Span(repeat["at"], repeat["end"], repeat["source_id"], repeat["source_at"])
    for source_word, (digest, boundary) in zip(
        repeat["margin"] or [], words.outwards(repeat["at"], repeat["forwards"])
    ):
        if digest != source_word["digest"]:
            break
        span = (
            span._replace(end=boundary)
            if repeat["forwards"]
            else span._replace(start=boundary, first_start=source_word["edge"])
        )
    return span


def _merged(spans: list[_Span]) -> list[_Span]:
    """Sort spans by start offset and merge those that are adjacent or overlap."""
    runs = []
    for span in sorted(spans, key=lambda span: span.start):
        if runs and span.start <= runs[-1].end:
            runs[-1] = runs[-1]._replace(end=max(runs[-1].end, span.end))
        else:
            runs.append(span)
    return runs


def _remove_spans(
    data: bytes | None, repeats: list[dict] | None, min_chars: int
) -> tuple[str | None, int, list[_Span]]:
    """Return the deduplicated text (None if unchanged), the number of characters removed and the removed spans."""
    if repeats is None:
        return None, 0, []
    text = data.decode(errors="replace")
    spans = list(map(partial(_extend_span, WordsWithOffsets(text)), repeats))
    long_runs = [
        run
        for run in _merged(spans)
        if len(normalize_text(text[run.start : run.end])) >= min_chars
    ]
    removed_spans = _merged(
        long_runs
        + [span for span, repeat in zip(spans, repeats) if repeat["boilerplate"]]
    )
    if not removed_spans:
        return None, 0, []
    retained_ranges = zip(
        [0, *(span.end for span in removed_spans)],
        [*(span.start for span in removed_spans), len(text)],
    )
    remaining = "".join(text[start:end] for start, end in retained_ranges)
    return remaining, len(text) - len(remaining), removed_spans

"""Write pages as WARC 1.1 archives (ISO 28500), deduplicating identical payloads.

Records are built with SQL expressions and written by Spark's text writer, whose commit protocol handles executor loss.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    when,
)

from marketlens.llm.documents import left_join_results, document_key
from marketlens.operators.groups import with_group_aggregate
from marketlens.session import materialize

# Extension headers for a record's page id and, in revisit records, the original page's id.
PAGE_ID_HEADER = "Page-ID"
REFERS_TO_PAGE_ID_HEADER = "Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CRLF = "\r\n"


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_revisit_bytes: int = 100,
    broadcast_rows: int = 250_000,
) -> None:
    """Write one record per row to a new ``output_dir``, with the UTF-8 HTML as its payload. ``captured_at`` is in UTC.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest id gets a response record, and the others
    get revisit records that reference it and have no payload. Null ids sort last and omit the id header. Rows with the
    same id and HTML share a record type and record id. Null HTML is treated as empty, a null URL becomes
    ``about:blank``, and line breaks and spaces in URLs are percent-encoded. Other columns are ignored, and empty input
    produces no records.

    Only digests are aggregated. Pages are not shuffled unless the number of revisits exceeds ``broadcast_rows``.
    """
    html = coalesce(html_column, lit(""))
    captures = pages.select(col(id_column).cast("long"), url_column, html).toDF(
        "id", "url", "html"
    )
    captures = captures.withColumns(
        {"digest": sha2("html", 256), "size": octet_length("html")}
    )
    join_key = document_key("id", "html")

    digests = materialize(
        captures.filter(col("size") >= min_revisit_bytes).select(
            join_key.alias("key"), "digest"
        )
    )
    with_original_id = with_group_aggregate(
        digests, ["digest"], "original", F.min, "key.id", spread_by="key"
    )
    revisits = materialize(
        with_original_id.filter("NOT key.id <=> original")
        .select("key", "original")
        .distinct()
    )
    if revisits.count() <= broadcast_rows:
        revisits = broadcast(revisits)
    left_join_results(captures, join_key, revisits).select(
        _format_record(captured_at)
    ).write.text(output_dir, "none", lineSep=2 * _CRLF)


def _format_record(captured_at: datetime) -> Column:
    """Serialize a WARC record, excluding its two trailing CRLFs."""
    is_revisit = col("original").isNotNull()
    http_head = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": col("size")},
    )
    url = coalesce("url", lit("about:blank"))
    for character in "\r\n ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("id"),
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original")),
        PAGE_ID_HEADER: col("id"),
        REFERS_TO_PAGE_ID_HEADER: col("original"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(http_head)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    return concat(
        _format_headers("WARC/1.1", headers),
        http_head,
        when(is_revisit, "").otherwise(col("html")),
    )


def _format_headers(start_line: str, headers: dict[str, Column | str]) -> Column:
    """Format a header section: the start line, one line per non-null header, and a blank line."""
    lines = [
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in headers.items()
    ]
    return concat_ws(_CRLF, lit(start_line), *lines, lit(_CRLF))


def _record_id(id_column: str) -> Column:
    """Build a name-based UUID from the page id and digest, so a revisit can reference its response without a lookup."""
    md5_hex = md5(concat_ws(":", col(id_column).cast("string"), "digest"))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )

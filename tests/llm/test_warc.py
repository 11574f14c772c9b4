"""Test WARC round trips and reading files with records embedded in payloads. All pages are synthetic."""

import gzip
import hashlib
from datetime import datetime
from itertools import accumulate
from pathlib import Path

import pytest

from marketlens.llm import queries
from marketlens.llm.tables import PAGES
from marketlens.llm.warc_reader import read_warc
from marketlens.llm.warc_writer import write_warc
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, with_conflicting_columns

WHEN = datetime(2024, 1, 2, 3, 4, 5)


def make_warc_record(block: bytes) -> bytes:
    header = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nNote: one\r\n two\r\ncontent-length: %d"
        % len(block)
    )
    return b"%s\r\n\r\n%s\r\n\r\n" % (header, block)


# A nested archive, a nested record ending at the same offset as its outer record, and truncated or oversized records.
FALSE_BOUNDARY_PAYLOADS = [
    make_warc_record(b"inner") * 30,
    make_warc_record(b"ends with its host")[:-4],
    b"WARC/1.1\r\n" * 50,
    b"WARC/1.1\r\nContent-Length: 99999999999999999999999\r\n\r\n",
    b"",
]


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.archived_pages(spark, sample_dir).toArrow()
    assert_matches_sql(result, queries.ARCHIVED_PAGES_SQL, Path(sample_dir))


def test_query_matches_reference_sql_on_edge_case_pages(spark, tmp_path):
    boundary_rows = list(
        enumerate(
            [
                "x" * 99,
                "x" * 99,
                "é" * 50,
                "é" * 50,
                *(payload.decode() for payload in FALSE_BOUNDARY_PAYLOADS * 2),
            ]
        )
    )
    urls = [
        None,
        "",
        "http://example.com/a b\r\nContent-Length: 0\r\n\r\n",
        "http://example.com/" + "é" * 100_000,
    ]
    rows = [
        (page_id, urls[n % 4], html)
        for n, (page_id, html) in enumerate(EDGE_CASE_ROWS + boundary_rows)
    ]
    spark.createDataFrame(rows, PAGES.schema).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert_matches_sql(
        queries.archived_pages(spark, str(tmp_path)).toArrow(),
        queries.ARCHIVED_PAGES_SQL,
        tmp_path,
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_revisit_has_no_payload_and_references_original_response(
    spark, tmp_path, broadcast_rows
):
    html = "<p>é</p>" * 20
    output_dir = str(tmp_path / "100% of the archives")
    pages_df = spark.createDataFrame(
        [(2, None, html), (1, "http://example.com/a b", html)], PAGES.schema
    )
    write_warc(
        with_conflicting_columns(pages_df),
        output_dir,
        WHEN,
        broadcast_rows=broadcast_rows,
    )
    response, revisit = read_warc(spark, output_dir).sort("record_type").collect()
    assert (response.target_uri, response.payload) == (
        "http://example.com/a%20b",
        html.encode(),
    )
    assert (revisit.target_uri, revisit.payload) == ("about:blank", b"")
    assert revisit.headers["warc-refers-to"] == response.record_id
    assert (
        revisit.headers["warc-payload-digest"]
        == f"sha256:{hashlib.sha256(html.encode()).hexdigest()}"
    )
    assert (
        revisit.headers["warc-date"] == "2024-01-02T03:04:05Z"
        and revisit.record_id != response.record_id
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    write_warc(PAGES.empty(spark), str(tmp_path / "archives"), WHEN)
    assert read_warc(spark, str(tmp_path / "archives")).collect() == []


@pytest.mark.parametrize("split_bytes", [37, 1000, 1 << 20])
def test_reader_ignores_records_embedded_in_payloads(spark, tmp_path, split_bytes):
    blocks = [*FALSE_BOUNDARY_PAYLOADS, gzip.compress(make_warc_record(b"inner"))] * 3
    expected = []
    for name, encode in [
        ("plain.warc", bytes),
        ("stored.warc.gz", lambda data: gzip.compress(data, compresslevel=0)),
    ]:
        members = [encode(make_warc_record(block)) for block in blocks]
        (tmp_path / name).write_bytes(b"".join(members))
        expected += [
            (name, offset, "one two", block)
            for offset, block in zip(accumulate(map(len, members), initial=0), blocks)
        ]
    records_df = read_warc(spark, str(tmp_path), split_bytes)
    assert_same_rows(
        records_df.selectExpr(
            "substring_index(path, '/', -1)", "offset", "headers.note", "payload"
        ),
        expected,
    )


@pytest.mark.parametrize("n_records", [2, 3, 4, 6])
def test_reads_all_records_with_one_record_per_split(spark, tmp_path, n_records):
    (tmp_path / "even.warc").write_bytes(make_warc_record(b"same") * n_records)
    assert (
        read_warc(
            spark, str(tmp_path), split_bytes=len(make_warc_record(b"same"))
        ).count()
        == n_records
    )


def test_truncated_archive_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record(b"whole") + make_warc_record(FALSE_BOUNDARY_PAYLOADS[0])[:-10]
    )
    assert [
        row.payload
        for row in read_warc(spark, str(tmp_path), 1000, strict=False).collect()
    ] == [b"whole"]
    with pytest.raises(
        Exception, match=f"no whole record at byte {len(make_warc_record(b'whole'))}"
    ):
        read_warc(spark, str(tmp_path), 1000).collect()

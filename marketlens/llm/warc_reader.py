"""Read WARC archives in parallel byte-range splits, validating record boundaries by reachability.

A task that starts mid-file can scan for a record's magic bytes, but those bytes can also occur inside a payload, which
may even contain a nested archive. Each record's length gives the offset of the next record, so a candidate is a real
record only if it is reachable from the start of the file by following that chain.

1. Scan each split for candidate records and follow their successors to compute each candidate's exit offset.
2. Use pointer jumping over the exit offsets to find the candidates reachable from offset 0, in O(log splits) steps.
3. Read each split from its first validated record offset.
"""

import io
import re
import zlib
from collections.abc import Iterator
from itertools import batched
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlens.llm.batches import distribute_package
from marketlens.session import materialize

RECORD_SCHEMA = (
    "path string, offset long, record_type string, record_id string, target_uri string, "
    "headers map<string, string>, http_head binary, payload binary"
)

_CANDIDATE_SCHEMA = "path string, size long, offset long, exit long"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d\d?\r\n")
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_MAX_MAGIC_BYTES = 11
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 18
_INFLATE_BYTES = 1 << 13
_SPLITS_PER_TASK = 8
_ROWS_PER_BATCH = 256


class _Record(NamedTuple):
    headers: dict[str, str]
    block: bytes
    successor: int


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = 8 << 20, strict: bool = True
) -> DataFrame:
    """Read the archives at ``path`` (a file, directory or glob) into one ``RECORD_SCHEMA`` row per record.

    Files ending in ``.gz`` must contain one gzip member per record. Keys in ``headers`` are lowercased. HTTP blocks are
    split into ``http_head`` and ``payload``; other blocks go entirely into ``payload``. Empty files produce no rows.

    The job fails on a malformed or truncated record, e.g. from an incomplete download. With ``strict=False``, the
    records before it are returned instead. Tasks open the files through ``pyarrow.fs``.
    """
    distribute_package(spark)
    files = (
        spark.read.format("binaryFile").load(path).selectExpr("path", "length AS size")
    )
    archives = files.where("size > 0").withColumn(
        "n_splits", ceil(col("size") / split_bytes)
    )
    n_splits, max_file_splits = archives.agg(
        F.sum("n_splits"), F.max("n_splits")
    ).first()
    if not n_splits:
        return spark.createDataFrame([], RECORD_SCHEMA)
    n_partitions = min(
        n_splits,
        max(spark.sparkContext.defaultParallelism, n_splits // _SPLITS_PER_TASK),
    )

    splits = archives.selectExpr(
        "path", "size", f"explode(sequence(0, size - 1, {split_bytes:d})) AS start"
    )
    candidates = materialize(
        _map_splits(
            splits.repartition(n_partitions), _scan, _CANDIDATE_SCHEMA, split_bytes
        )
    )
    # The record chain enters each split at most once. The last exit offset is EOF, so it is not needed.
    exit_offsets = (
        _find_reachable_candidates(candidates, max_file_splits - 1)
        .where("exit < size")
        .selectExpr("path", "size", "exit AS start")
    )
    start_offsets = archives.selectExpr("path", "size", "0L AS start").unionByName(
        exit_offsets
    )
    return _map_splits(
        start_offsets.repartition(n_partitions),
        _read_records,
        RECORD_SCHEMA,
        split_bytes,
        strict,
    )


def _find_reachable_candidates(candidates: DataFrame, min_nodes: int) -> DataFrame:
    """Return at least the first ``min_nodes`` candidates on the chain of exit offsets from each file's start."""
    targets = candidates.selectExpr(
        "path", "explode(array(0, exit)) AS offset"
    ).distinct()
    nodes = candidates.join(targets, ["path", "offset"], "left_semi")
    nodes = nodes.withColumns({"target": col("exit"), "reached": col("offset") == 0})
    for _ in range(max(min_nodes - 1, 0).bit_length()):
        reached_targets = (
            nodes.where("reached")
            .selectExpr("path", "target AS offset", "true AS arrived")
            .distinct()
        )
        next_hops = nodes.selectExpr("path", "offset AS target", "target AS doubled")
        joined = nodes.join(reached_targets, ["path", "offset"], "left").join(
            next_hops, ["path", "target"], "left"
        )
        updates = {
            "target": coalesce("doubled", "offset"),
            "reached": coalesce("arrived", "reached"),
        }
        nodes = materialize(joined.withColumns(updates).drop("arrived", "doubled"))
    return nodes.where("reached")


def _map_splits(
    splits: DataFrame, func, schema: str, split_bytes: int, *args
) -> DataFrame:
    """Return the rows produced by ``func(archive, start, end, *args)`` from each ``start`` to the end of its split."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            end = min(split["size"], (split["start"] // split_bytes + 1) * split_bytes)
            with _open_file(split["path"]) as stream:
                archive = _Archive(split["path"], split["size"], stream)
                for rows in batched(
                    func(archive, split["start"], end, *args), _ROWS_PER_BATCH
                ):
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return splits.mapInArrow(process_batches, schema)


def _scan(archive: "_Archive", start: int, end: int) -> list[tuple]:
    """Return each candidate record in a split with its ``exit``, the last offset reached via the split's candidates."""
    parsed = (
        (offset, archive.record_at(offset, with_block=False))
        for offset in archive.magic_offsets(start, end)
    )
    candidates = {offset: record.successor for offset, record in parsed if record}
    offsets = np.array(list(candidates), np.int64)
    successors = np.array(list(candidates.values()), np.int64)
    pointers = np.where(
        np.isin(successors, offsets),
        np.searchsorted(offsets, successors),
        np.arange(len(offsets)),
    )
    while not np.array_equal(next_pointers := pointers[pointers], pointers):
        pointers = next_pointers
    return [
        (archive.path, archive.size, *edge)
        for edge in zip(candidates, successors[pointers].tolist())
    ]


def _read_records(
    archive: "_Archive", offset: int, end: int, strict: bool
) -> Iterator[tuple]:
    while offset < end and (record := archive.record_at(offset, True)):
        headers = record.headers
        http_head = None
        payload = record.block
        if headers.get("content-type", "").startswith("application/http"):
            http_head, _, payload = payload.partition(_BLANK_LINE)
        header_values = map(
            headers.get, ("warc-type", "warc-record-id", "warc-target-uri")
        )
        yield archive.path, offset, *header_values, headers, http_head, payload
        offset = record.successor
    if strict and offset < end:
        raise ValueError(f"{archive.path} has no whole record at byte {offset}.")


class _Archive(NamedTuple):
    path: str
    size: int
    stream: BinaryIO

    @property
    def compressed(self) -> bool:
        return self.path.endswith(".gz")

    def magic_offsets(self, start: int, end: int) -> list[int]:
        self.stream.seek(start)
        magic = _GZIP_MAGIC if self.compressed else _VERSION_LINE
        matches = magic.finditer(self.stream.read(end - start + _MAX_MAGIC_BYTES))
        return [
            start + match.start() for match in matches if start + match.start() < end
        ]

    def record_at(self, offset: int, with_block: bool) -> _Record | None:
        """Parse the record at ``offset``, or return None if no well-formed record starts there."""
        self.stream.seek(offset)
        if not self.compressed:
            return _parse_record(self.stream, self.size, with_block)
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        buffer = bytearray()
        try:
            while not decompressor.eof and (chunk := self.stream.read(_INFLATE_BYTES)):
                buffer += decompressor.decompress(chunk)
        except zlib.error:
            return None
        record = (
            _parse_record(io.BytesIO(buffer), len(buffer), with_block)
            if decompressor.eof
            else None
        )
        return record and record._replace(
            successor=self.stream.tell() - len(decompressor.unused_data)
        )


def _parse_record(stream: BinaryIO, size: int, with_block: bool) -> _Record | None:
    if not _VERSION_LINE.fullmatch(stream.readline(_MAX_MAGIC_BYTES)):
        return None
    headers, name = {}, None
    while (line := stream.readline().decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            headers[name] += f" {line.strip()}"
        elif ":" in line:
            name, value = line.split(":", 1)
            headers[name := name.lower()] = value.strip()
        else:
            return None
    length = headers.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length) or stream.tell() + int(length) > size:
        return None
    block_end = stream.tell() + int(length)
    block = stream.read(int(length)) if with_block else b""
    stream.seek(block_end)
    return (
        _Record(headers, block, stream.tell())
        if stream.read(len(_BLANK_LINE)) == _BLANK_LINE
        else None
    )


def _open_file(path: str) -> BinaryIO:
    """Open a file path as reported by Spark. Only the scheme and host are parsed as a URI; the rest is literal."""
    scheme, host, file_path = re.fullmatch(
        r"(?s)([^:/]+):(?://([^/]*))?(/.*)", path
    ).groups("")
    filesystem, root = pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{host}/"
    )
    return io.BufferedReader(
        filesystem.open_input_file(root.rstrip("/") + file_path), _READ_BYTES
    )

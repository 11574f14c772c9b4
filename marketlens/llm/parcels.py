"""Batch many small records into a few shuffle rows: one compressed message per (sender, receiver) pair."""

import numpy as np
import pyarrow as pa

from marketlens.llm.arrays import find_run_starts

MESSAGE_SCHEMA = "sender long, receiver long, count long, records binary"


def serialize_messages(
    sender: int, receivers: np.ndarray, records: np.ndarray
) -> pa.Table:
    """Serialize records into one compressed message per receiver, preserving record order within each message."""
    order = np.argsort(receivers, kind="stable")
    starts = find_run_starts(receivers[order])
    codec = pa.Codec("zstd")
    counts = np.diff(starts, append=len(order))
    payloads = [
        codec.compress(records[order[start : start + n]].tobytes(), asbytes=True)
        for start, n in zip(starts, counts)
    ]
    columns = [
        np.full(len(starts), sender),
        receivers[order[starts]].astype(np.int64),
        counts,
    ]
    return pa.table(
        [*columns, pa.array(payloads, pa.binary())],
        ["sender", "receiver", "count", "records"],
    )


def deserialize_messages(
    messages: pa.Table, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize messages into parallel (senders, records) arrays, ordered by sender and then by send order."""
    messages, codec = messages.sort_by("sender"), pa.Codec("zstd")
    counts = messages["count"].to_numpy()
    record_size = np.dtype(dtype).itemsize
    buffers = (
        codec.decompress(payload, n * record_size)
        for payload, n in zip(messages["records"].to_pylist(), counts)
    )
    return np.repeat(messages["sender"].to_numpy(), counts), np.frombuffer(
        b"".join(buffers), dtype
    )

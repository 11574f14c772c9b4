"""Arithmetic on UTC timestamps stored as ``TIMESTAMP_NTZ``.

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` are avoided because they convert through the session time zone
and return incorrect results in the daylight saving gap.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr

POLL_INTERVAL_MINUTES = 30

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to a naive UTC datetime. Naive inputs are assumed to be UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Return ``dt`` as a ``TIMESTAMP_NTZ`` literal. ``lit`` would interpret it in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{as_utc(dt).isoformat()}'")


def from_epoch_millis(millis: str) -> Column:
    """Convert Unix epoch milliseconds to a UTC timestamp."""
    return expr(f"timestampadd(MILLISECOND, {millis}, {_EPOCH})")


def period_start(timestamp: str, minutes: int) -> Column:
    """Truncate ``timestamp`` to the start of its period. ``minutes`` must divide a day evenly."""
    offset_minutes = (
        f"(hour({timestamp}) * 60 + minute({timestamp})) div {minutes} * {minutes}"
    )
    return expr(
        f"timestampadd(MINUTE, {offset_minutes}, CAST(to_date({timestamp}) AS timestamp_ntz))"
    )


def poll_start(timestamp: str = "extracted_at") -> Column:
    """Truncate a load timestamp to the start of its 30-minute polling interval."""
    return period_start(timestamp, POLL_INTERVAL_MINUTES)


def period_number(timestamp: str, interval: timedelta) -> Column:
    """Return the number of full intervals since the epoch. ``interval`` must be a whole number of seconds."""
    return expr(
        f"CAST({timestamp} - {_EPOCH} AS bigint) div {interval // timedelta(seconds=1)}"
    )

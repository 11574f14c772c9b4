"""Display formatting for reports. Output matches Python's float format specifications, and nulls are preserved."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    format_number,
    lit,
    substring_index,
    to_date,
    translate,
    when,
)

_UNIT_DIVISORS = {"B": 1e9, "T": 1e12}


def _format_fixed_point(value: Column, decimals: int) -> Column:
    return translate(format_number(value, decimals), ",", "")


def format_usd(column: str) -> Column:
    """Format a USD amount, e.g. ``$1,234.50``."""
    return concat(lit("$"), format_number(col(column).cast("double"), 2))


def format_usd_compact(column: str, unit: str, decimals: int) -> Column:
    """Format a USD amount in billions or trillions, e.g. ``$1136.6B`` or ``$2.41T``."""
    return concat(
        lit("$"),
        _format_fixed_point(
            col(column).cast("double") / _UNIT_DIVISORS[unit], decimals
        ),
        lit(unit),
    )


def format_percent(column: str, decimals: int) -> Column:
    """Format a percentage, e.g. ``3.10%`` or ``-0.52%``."""
    return concat(_format_fixed_point(col(column).cast("double"), decimals), lit("%"))


def format_signed_percent(column: str, decimals: int) -> Column:
    """Format a percentage with an explicit sign, e.g. ``+0.00%`` or ``-0.52%``."""
    return concat(
        when(col(column) >= 0, "+").otherwise(""), format_percent(column, decimals)
    )


def format_date(column: str) -> Column:
    """Format a date, e.g. ``2023-12-31``."""
    return to_date(column).cast("string")


def format_datetime(column: str) -> Column:
    """Format a timestamp, e.g. ``2023-12-31 23:14``. Unlike ``date_format``, the cast ignores the session time zone."""
    return substring_index(col(column).cast("string"), ":", 2)

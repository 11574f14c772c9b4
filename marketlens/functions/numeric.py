"""Monetary arithmetic on decimal SQL expressions. Results are doubles with exact half-away-from-zero rounding."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Conservative bound on the relative error accumulated over a short sequence of double operations.
_DOUBLE_TOLERANCE = 1e-15


def round_decimal(value: str, decimals: int) -> Column:
    """Round a decimal to ``decimals`` places and cast it to double."""
    return expr(f"double(round({value}, {decimals:d}))")


def _divide_and_round(
    numerator: str, denominator: str, decimals: int, shift: int
) -> Column:
    """Return the quotient times ``10 ** shift``, rounded to ``decimals`` places, or null for a zero denominator.

    Decimal division is much slower than double division, so it is used only when the double result is too close to a
    rounding tie to round reliably.
    """
    scaled = f"(try_divide(double({numerator}), double({denominator})) * 1e{decimals + shift})"
    is_safe_to_round = (
        f"abs({scaled} - rint({scaled})) < 0.5 - abs({scaled}) * {_DOUBLE_TOLERANCE}"
    )
    # Adding zero normalizes -0.0 to 0.0.
    fast_path = f"rint({scaled}) / 1e{decimals} + 0"
    exact_path = f"double(round(try_divide({numerator}, {denominator}), {decimals + shift}) * {10**shift})"
    return expr(f"if({is_safe_to_round}, {fast_path}, {exact_path})")


def ratio(numerator: str, denominator: str, decimals: int) -> Column:
    """Return the rounded quotient, or null for a zero denominator."""
    return _divide_and_round(numerator, denominator, decimals, shift=0)


def percent(part: str, total: str, decimals: int) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return _divide_and_round(part, total, decimals, shift=2)


def percent_change(new: str, old: str, decimals: int) -> Column:
    """Return the percentage change from ``old`` to ``new``, or null if ``old`` is zero."""
    return percent(f"({new}) - ({old})", old, decimals)


def round_stddev(stddev: str, magnitude: str, decimals: int) -> Column:
    """Round a standard deviation computed in double precision over values near ``magnitude``.

    A result that is an exact rounding tie, such as that of 1.000, 1.005 and 1.010, can come out slightly too low.
    Adding the floating-point error bound makes it round up as a decimal would.
    """
    adjusted = f"{stddev} + ({stddev} + abs({magnitude})) * {_DOUBLE_TOLERANCE}"
    return expr(f"rint(({adjusted}) * 1e{decimals:d}) / 1e{decimals:d}")


def to_price_units(price: str) -> Column:
    """Convert a price to an integer-valued double in its smallest unit, 1e-12 dollars.

    Integers convert exactly, unlike fractions such as 1.1, so equal price ratios produce equal doubles.
    """
    return expr(f"double(CAST({price} * 1000000000000 AS decimal(22,0)))")

"""Number parsing, rounding and exact aggregation expressions.

Spark runs with ANSI mode on, where a bad cast raises; every parse here is
guarded by a pattern so invalid text becomes null instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec
from pyspark.sql.types import DecimalType

# A plain dot-decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent. NaN, Infinity, '1d' and '1,5' fail.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Scales used for exact sums: money and shares carry few decimals, NAV per
# share carries up to twelve.
MONEY_SCALE = 4
NAV_SCALE = 12


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters a plain number may contain; anything else (NaN, Infinity, '1d',
# hexadecimal, thousands separators) rules the text out before casting.
PLAIN_NUMBER_CHARS = "0123456789+-.eE"


def _number_or_null(t: Column) -> Column:
    """Cast already-trimmed text made only of number characters; malformed text is null.

    Equivalent to matching ``PLAIN_NUMBER_PATTERN`` and casting, but a
    character check is cheaper than a regular expression, and ``try_cast``
    rejects what remains (``1.2.3``, ``+-1``, ``e5``, '').
    """
    return F.when(F.translate(t, PLAIN_NUMBER_CHARS, "") == "", t.try_cast("double"))


def plain_number(c: Column | str) -> Column:
    """Trimmed plain dot-decimal text as a double; anything else is null.

    ``1e3`` is 1000.0; ``1,5``, ``NaN``, ``1d`` and blanks are null.
    """
    return _number_or_null(F.trim(_col(c)))


def comma_decimal(c: Column | str) -> Column:
    """Brazilian-style number text as a double.

    Trimmed; if it contains a comma, dots are thousands separators and are
    removed, and the comma becomes the decimal point (one ``translate`` does
    both). ``1.234,56`` is 1234.56, ``1.234`` is 1.234, ``1,234.56`` is
    1.23456; blank or junk is null.
    """
    t = F.trim(_col(c))
    return _number_or_null(F.when(t.contains(","), F.translate(t, ",.", ".")).otherwise(t))


def round_half_even(c: Column | str, n: int) -> Column:
    """Round to ``n`` decimals, halves to even, applied to x times 10^n.

    Adding 0.0 turns a negative zero into zero.
    """
    scale = float(10**n)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def truncate_to_long(c: Column | str) -> Column:
    """Truncate a double toward zero into a long; out-of-range values are null."""
    return _col(c).try_cast("long")


def safe_percent(value: Column | str, total: Column | str) -> Column:
    """``value / total * 100``, dividing first; 0 when the total is 0 or null."""
    return F.coalesce(F.try_divide(_col(value), _col(total)), F.lit(0.0)) * F.lit(100.0)


def exact_sum(c: Column | str, scale: int = MONEY_SCALE, over: WindowSpec | None = None) -> Column:
    """Sum of a double column that doesn't depend on the order of its rows, or its sum over a window.

    Values are summed in decimal with ``scale`` places. What a value has beyond
    those places, or beyond the range of the type, is summed apart as a double
    and added, so no digit is lost and no value fails. Null when every input is
    null.
    """
    parts = partial_sums(c, scale)
    return joined_sum(*[part.over(over) for part in parts]) if over else joined_sum(*parts)


def partial_sums(c: Column | str, scale: int = MONEY_SCALE) -> tuple[Column, Column]:
    """The decimal and the double sum that :func:`exact_sum` joins, for totals that are stored and added up later."""
    value = _col(c)
    # 28 digits leave room for the sum of 10 billion values in 38.
    exact = value.try_cast(DecimalType(28, scale))
    return F.sum(exact), F.sum(value - F.coalesce(exact.cast("double"), F.lit(0.0)))


def joined_sum(exact: Column, rest: Column) -> Column:
    return F.coalesce(exact.cast("double"), F.lit(0.0)) + rest


def exact_difference(a: Column | str, b: Column | str, scale: int = MONEY_SCALE) -> Column:
    """``a`` less ``b``, subtracted in decimal as in :func:`exact_sum`; null if either is null."""

    def parts(c: Column | str) -> tuple[Column, Column]:
        exact = F.coalesce(_col(c).try_cast(DecimalType(28, scale)), F.lit(0).cast(DecimalType(28, scale)))
        return exact, _col(c) - exact.cast("double")

    (exact_a, rest_a), (exact_b, rest_b) = parts(a), parts(b)
    return (exact_a - exact_b).cast("double") + (rest_a - rest_b)

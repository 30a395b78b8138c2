"""Price and coordinate parsing, pounds conversion and exact means.

Prices arrive as text in pence.  ``'0'`` (exactly that text) is the feed's
"not sold" sentinel; any other text is trimmed and read as an exact decimal.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.schemas import MEAN_TYPE, POUNDS_TYPE, PRICE_TYPE

# A decimal number with optional sign and at most one dot, surrounded by optional
# white space; group 1 is the number without the white space.
NUMBER_TEXT = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$"

MISSING_PRICE = "0"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(c: Column | str) -> Column:
    """True when the text, trimmed of white space, is a decimal number."""
    return _col(c).rlike(NUMBER_TEXT)


def failed_number_text(c: Column | str, sentinel: str | None = None) -> Column:
    """True for a non-NULL value that is neither the sentinel nor a number."""
    c = _col(c)
    bad = c.isNotNull() & ~is_number_text(c)
    if sentinel is not None:
        bad = bad & (c != F.lit(sentinel))
    return bad


def _number(c: Column, target: str, strict: bool, name: str) -> Column:
    # One regular-expression match per value: the captured number, or '' when
    # the text is not a number.
    text = F.regexp_extract(c, NUMBER_TEXT, 1)
    is_number = text != F.lit("")
    if strict:
        return F.when(c.isNull(), F.lit(None).cast(target)).when(is_number, text.cast(target)).otherwise(
            F.raise_error(F.concat(F.lit(f"not a number in {name}: '"), c, F.lit("'"))).cast(target)
        )
    return F.when(is_number, text.try_cast(target))


def price_from_text(
    c: Column | str,
    strict: bool = False,
    numeric_zero: bool = False,
    name: str = "price",
) -> Column:
    """Text in pence to ``decimal(12,4)``.

    NULL or exactly ``'0'`` gives NULL; other text is trimmed and read exactly.
    Text that is not a number gives NULL, or fails the query when ``strict``.
    With ``numeric_zero`` every value equal to zero, however written, is NULL.
    """
    c = _col(c)
    value = _number(c, "decimal(12,4)", strict, name)
    out = F.when(c.isNull() | (c == F.lit(MISSING_PRICE)), F.lit(None).cast(PRICE_TYPE)).otherwise(value)
    if numeric_zero:
        out = F.when(out == F.lit(0), F.lit(None).cast(PRICE_TYPE)).otherwise(out)
    return out.cast(PRICE_TYPE)


def coordinate_from_text(c: Column | str, strict: bool = False, name: str = "coordinate") -> Column:
    """Coordinate text to double; no sentinel, non-numbers NULL (or an error when strict)."""
    return _number(_col(c), "double", strict, name).cast("double")


def pence_to_pounds(c: Column | str) -> Column:
    """Pence to pounds, two places, halves away from zero."""
    return (_col(c) / F.lit(100)).cast(POUNDS_TYPE)


def out_of_range(c: Column | str, low: float = 100, high: float = 250) -> Column:
    """True strictly outside ``[low, high]``; the bounds and NULL give False."""
    c = _col(c)
    return F.when(c < F.lit(low), True).when(c > F.lit(high), True).otherwise(False)


def _round_div_half_away(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded to an integer, halves away from zero.

    Works on exact integers (``decimal(38,0)`` numerator, positive bigint
    denominator), so no intermediate rounding can move a value across a half.
    """
    magnitude = F.abs(numerator)
    den = denominator.cast("decimal(38,0)")
    quotient = (magnitude - magnitude % den) / den
    remainder = magnitude % den
    rounded = quotient.cast("decimal(38,0)") + F.when(remainder * 2 >= den, 1).otherwise(0)
    return F.when(numerator < 0, -rounded).otherwise(rounded)


def _sum_in_units(sum_col: Column, scale: int) -> Column:
    """An exact decimal sum scaled to an integer count of ``10**-scale`` units."""
    return (sum_col * F.lit(10**scale)).cast("decimal(38,0)")


def exact_mean(sum_col: Column, count_col: Column, price_scale: int = 4) -> Column:
    """Mean ``sum / count`` as ``decimal(16,8)``, rounded once, halves away from zero.

    ``sum_col`` is an exact decimal sum of values with ``price_scale`` decimals.
    NULL when the count is zero.
    """
    units = _sum_in_units(sum_col, price_scale) * F.lit(10 ** (8 - price_scale))
    rounded = _round_div_half_away(units, count_col)
    # decimal(28,0) x decimal(9,8) fits decimal(38,8), so the scaling is exact.
    value = (rounded.cast("decimal(28,0)") * F.lit(Decimal("0.00000001"))).cast(MEAN_TYPE)
    return F.when(count_col > 0, value)


def exact_mean_pounds(sum_col: Column, count_col: Column, price_scale: int = 4) -> Column:
    """Mean in pence divided by 100 as ``decimal(10,2)``, rounded once, halves away from zero."""
    units = _sum_in_units(sum_col, price_scale)
    den = count_col * F.lit(10 ** (price_scale))
    rounded = _round_div_half_away(units, den)
    value = (rounded.cast("decimal(28,0)") * F.lit(Decimal("0.01"))).cast(POUNDS_TYPE)
    return F.when(count_col > 0, value)

"""Display text of prices and scores, rounded on the exact binary value.

Rounding the exact binary value means 3.05, stored as 3.0499999999999998,
becomes 3.0, while an exact binary tie such as 0.25 goes away from zero to
0.3. Neither ``round`` nor ``format_number`` does this: both round the
shortest decimal text of the double. Here the product ``|x| * 10^n`` is
computed exactly as the unevaluated sum ``p + e`` of two doubles (Dekker's
error-free product, built from plain double arithmetic), so the comparison
of its fraction with one half is exact. Everything stays a built-in
expression inside generated code. The result is exact while
``|x| * 10^n`` stays below 2^52 (about 4.5e14 for one decimal); larger
values print the nearest double of the product, which is already whole.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLIT = 134217729.0  # 2^27 + 1, Veltkamp's splitting constant for doubles
_EXACT_INTEGERS = 2.0**52  # from here on every double is an integer


def _split(a: Column) -> tuple[Column, Column]:
    c = a * F.lit(_SPLIT)
    high = c - (c - a)
    return high, a - high


def _rounded_units(x: Column, decimals: int) -> Column:
    """``|x| * 10^decimals`` rounded half away from zero, exactly, as a whole double."""
    scale = float(10**decimals)
    a = F.abs(x)
    p = a * F.lit(scale)
    ah, al = _split(a)
    sh, sl = _split(F.lit(scale))
    err = ((ah * sh - p) + ah * sl + al * sh) + al * sl
    k = F.floor(p).cast("double")
    above_half = ((p - k) - F.lit(0.5)) + err >= 0
    return F.when(p >= F.lit(_EXACT_INTEGERS), p).otherwise(k + F.when(above_half, 1.0).otherwise(0.0))


def _units_text(units: Column, decimals: int) -> Column:
    """Text of ``units / 10^decimals`` for a whole, non-negative ``units``.

    Whole part and zero-padded fraction come from long arithmetic, which is
    much cheaper than decimal casts; only values beyond the long range take
    the decimal path.
    """
    if decimals == 0:
        return units.cast("decimal(38,0)").cast("string")
    whole = units.cast("long")
    scale = F.lit(10**decimals)
    fast = F.concat((whole / scale).cast("long").cast("string"), F.lit("."), F.lpad(F.pmod(whole, scale).cast("string"), decimals, "0"))
    slow = (units.cast("decimal(38,0)") / F.lit(10**decimals)).cast(f"decimal(38,{decimals})").cast("string")
    return F.when(units < F.lit(2.0**62), fast).otherwise(slow)


def fixed(x: Column, decimals: int) -> Column:
    """``x`` as text with ``decimals`` places, like ``Number.toFixed``; NULL stays NULL.

    A negative value keeps its minus sign even when it rounds to zero
    (-0.04 gives ``-0.0``).
    """
    body = _units_text(_rounded_units(x, decimals), decimals)
    return F.when(x.isNull(), None).when(x < 0, F.concat(F.lit("-"), body)).otherwise(body)


def rounded(x: Column, decimals: int) -> Column:
    """``x`` rounded on its exact binary value, exact ties away from zero, as a double."""
    magnitude = _rounded_units(x, decimals) / F.lit(float(10**decimals))
    return F.when(x < 0, -magnitude).otherwise(magnitude)


def trim_point_zero(text: Column) -> Column:
    """Drop a trailing ``.0``: ``3.0`` becomes ``3``."""
    return F.regexp_replace(text, r"\.0$", "")


def signed_percent(r: Column) -> Column:
    """Map label of a rounded score: sign by value (none for zero), magnitude without ``.0``, then ``%``."""
    sign = F.when(r < 0, "-").when(r > 0, "+").otherwise("")
    return F.concat(sign, trim_point_zero(fixed(F.abs(r), 1)), F.lit("%"))


def money_text(x: Column, placeholder: str = "-") -> Column:
    """Two-decimal price text; NULL or 0 prints the placeholder."""
    return F.when(x.isNull() | (x == 0), placeholder).otherwise(fixed(x, 2))


def gap_text(gap: Column, placeholder: str = "-") -> Column:
    """Signed one-decimal gap text; the sign follows the raw value, so -0.04 prints ``-0.0``."""
    magnitude = fixed(F.abs(gap), 1)
    return (
        F.when(gap.isNull(), placeholder)
        .when(gap == 0, "0.0")
        .when(gap < 0, F.concat(F.lit("-"), magnitude))
        .otherwise(F.concat(F.lit("+"), magnitude))
    )


def text_or_placeholder(text: Column, placeholder: str = "-") -> Column:
    """The text itself, or the placeholder when it is NULL or empty."""
    return F.when(text.isNull() | (text == ""), placeholder).otherwise(text)

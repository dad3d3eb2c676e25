"""Decimal rounding of doubles on their exact binary value, as native expressions.

Spark's ``round`` and ``bround`` first turn a double into its shortest
decimal text, so 2.675 (stored as 2.67499999...) rounds to 2.68.  Reports
here round the exact binary value instead.  ``x * 10 ** digits`` is split
into its rounded double product and the exact error of that product
(Dekker's two-product with a Veltkamp split, plain double arithmetic), which
tells exactly which side of a half the value lies on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = float(2**27 + 1)


def _split(a: Column) -> tuple[Column, Column]:
    c = a * F.lit(_SPLITTER)
    high = c - (c - a)
    return high, a - high


def _split_const(b: float) -> tuple[float, float]:
    c = b * _SPLITTER
    high = c - (c - b)
    return high, b - high


def round_exact(col: Column, digits: int, half_even: bool) -> Column:
    """Round a double to ``digits`` decimals by its exact value.

    Ties (values exactly halfway in binary, such as 0.25 to one decimal) go
    to the even digit when ``half_even``, else away from zero.  Null stays
    null; the result is the double nearest the rounded decimal.
    """
    scale = float(10**digits)
    x = F.abs(col)
    product = x * F.lit(scale)
    x_hi, x_lo = _split(x)
    s_hi, s_lo = _split_const(scale)
    error = (((x_hi * F.lit(s_hi) - product) + x_hi * F.lit(s_lo)) + x_lo * F.lit(s_hi)) + x_lo * F.lit(s_lo)
    whole = F.floor(product).cast("double")
    frac = product - whole
    is_even = (whole % 2) == 0
    tie_up = F.lit(False) if half_even else F.lit(True)
    up = (
        F.when(frac > 0.5, True)
        .when(frac < 0.5, False)
        .when(error > 0, True)
        .when(error < 0, False)
        .otherwise(F.when(is_even, tie_up).otherwise(F.lit(True)) if half_even else tie_up)
    )
    magnitude = (whole + F.when(up, 1.0).otherwise(0.0)) / F.lit(scale)
    return F.when(col.isNull(), F.lit(None).cast("double")).otherwise(F.signum(col) * magnitude + F.lit(0.0))

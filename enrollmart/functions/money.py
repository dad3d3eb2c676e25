"""Money arithmetic: cent rounding and the projected dropout loss."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(12,2)"
# decimal(12,2) holds values below this in absolute value.
MONEY_LIMIT = 10_000_000_000
# Factors held as literals; later ones are computed.
_LITERAL_TERMS = 60


def round_cents(col: Column) -> Column:
    """x * 100 rounded to the nearest integer, ties to even, divided by 100 (doubles)."""
    return F.rint(col * 100.0) / 100.0


def to_money(col: Column) -> Column:
    """Double to decimal(12,2); null when the rounded value does not fit."""
    return col.try_cast(MONEY_TYPE)


def growth_factors(rate: tuple[int, int], terms: int) -> list[float]:
    """The doubles nearest to rate ** i for i = 1 .. terms (rate as an exact fraction)."""
    exact = Fraction(*rate)
    return [float(exact**i) for i in range(1, terms + 1)]


def projected_loss(fee: Column, semester: Column, dropped: Column, horizon: int, rate: tuple[int, int]) -> Column:
    """Sum over the remaining terms of fee * rate ** i, added in order, as a double.

    Zero when the row is no dropout or no term remains.  Any number of terms
    is added; the fold ends where the factor itself leaves the range of a
    double, since the sum is infinite from there on.
    """
    factors = growth_factors(rate, _LITERAL_TERMS)
    growth = rate[0] / rate[1]
    last = math.ceil(710 / math.log(growth)) if growth > 1 else 1_000_000
    remaining = F.lit(horizon).cast("long") - semester
    powers = F.array(*[F.lit(p) for p in factors])
    fold = F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.least(remaining, F.lit(last)), F.lit(1)).cast("int")),
        F.lit(0.0),
        lambda acc, i: acc + fee * F.coalesce(F.get(powers, i - 1), F.pow(F.lit(growth), i)),
    )
    return F.when(~dropped | (remaining <= 0), F.lit(0.0)).otherwise(fold)

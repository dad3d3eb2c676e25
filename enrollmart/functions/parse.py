"""Typing of raw spreadsheet text, as native expressions.

ANSI mode is on in Spark 4, so a plain cast of junk text raises.  Each parser
first checks the exact accepted shape with a regex and only then casts, so
junk becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import NA_TOKENS

# A plain decimal number: optional sign, digits, optional fraction, surrounding blanks.
_NUMBER = r"\A[ \t]*[+-]?[0-9]+(\.[0-9]+)?[ \t]*\z"
# An ISO day, optionally followed by a time of day.
_DAY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
_INT_LIMIT = 2**31


def null_na_tokens(col: Column) -> Column:
    """Null when the cell is exactly one of the NA spellings (case matters)."""
    return F.when(~col.isin(*NA_TOKENS), col)


def parse_double(col: Column) -> Column:
    """Plain decimal text as a double, else null ('4,2', '4.500.000', 'veinte')."""
    return F.when(col.rlike(_NUMBER), F.btrim(col, F.lit(" \t")).cast("double"))


def parse_int(col: Column) -> Column:
    """Plain decimal text truncated toward zero, else null ('20.0' gives 20)."""
    value = parse_double(col)
    return F.when(F.abs(value) < _INT_LIMIT, value.cast("int"))


def parse_day(col: Column) -> Column:
    """'YYYY-MM-DD' naming a real day, with an optional ' HH:MM:SS', as a date."""
    return F.when(col.rlike(_DAY), F.substring(col, 1, 10).try_cast("date"))


def parse_flag(col: Column) -> Column:
    """True only for 'true' in any case and '1'; everything else, null included, is false."""
    return F.coalesce(F.lower(col).isin("true", "1"), F.lit(False))

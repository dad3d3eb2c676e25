"""Integer date keys (yyyyMMdd), the form the warehouse stores dates in."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import DATE_KEY_SENTINEL


def date_key(col: Column) -> Column:
    """A date as the integer year * 10000 + month * 100 + day."""
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


def is_calendar_key(col: Column) -> Column:
    """True when an integer key is the yyyyMMdd of a real calendar day.

    Null for a null key.  Arithmetic checks the shape first, so ``make_date``
    only sees valid months and never raises under ANSI mode.
    """
    year = F.floor(col / 10000)
    month = F.floor(col / 100) % 100
    day = col % 100
    shape_ok = (col >= 10000101) & (col <= 99991231) & month.between(1, 12) & (day >= 1)
    last_day = F.dayofmonth(F.last_day(F.make_date(year.cast("int"), month.cast("int"), F.lit(1))))
    return F.when(col.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.when(shape_ok, day <= last_day).otherwise(F.lit(False))
    )


def is_date_key(col: Column) -> Column:
    """A real calendar day's key, or the 'no such date' sentinel."""
    return (col == DATE_KEY_SENTINEL) | is_calendar_key(col)


def date_key_text(col: Column) -> Column:
    """yyyyMMdd key as 'YYYY-MM-DD' text."""
    year = F.floor(col / 10000).cast("int")
    month = (F.floor(col / 100) % 100).cast("int")
    day = (col % 100).cast("int")
    return F.concat_ws(
        "-",
        F.lpad(year.cast("string"), 4, "0"),
        F.lpad(month.cast("string"), 2, "0"),
        F.lpad(day.cast("string"), 2, "0"),
    )

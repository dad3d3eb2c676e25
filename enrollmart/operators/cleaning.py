"""Cleaning operators: each takes a DataFrame and column names and returns a DataFrame.

All of them are projections or predicates over built-in expressions, so they
stay in whole-stage generated code; the two that look at other rows
(history imputation and deduplication) use a window and a hash aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import parse, text
from ..schema import (
    DATE_SENTINEL,
    DECIMAL_SENTINEL,
    INT_SENTINEL,
    NA_TOKENS,
    TEXT_SENTINEL,
)
from . import windows


def _replace(df: DataFrame, exprs: dict) -> DataFrame:
    return df.withColumns(exprs) if exprs else df


def null_na_tokens(df: DataFrame, columns: Sequence[str], tokens: Sequence[str] = NA_TOKENS) -> DataFrame:
    """Null every cell that is exactly one of ``tokens``."""
    return _replace(df, {c: F.when(~F.col(c).isin(*tokens), F.col(c)) for c in columns})


def repair_phone(df: DataFrame, column: str = "phone") -> DataFrame:
    """Drop one trailing '.0' left by float rendering, then treat 'nan' as missing.

    Does nothing when the column is absent.
    """
    if column not in df.columns:
        return df
    stripped = F.regexp_replace(F.col(column), r"\.0\z", "")
    return df.withColumn(column, F.when(stripped != "nan", stripped))


def null_out_of_range(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Blank values outside [low, high]; the row stays."""
    return df.withColumn(column, F.when(F.col(column).between(low, high), F.col(column)))


def null_non_positive(df: DataFrame, column: str) -> DataFrame:
    """Blank values of zero or less; the row stays."""
    return df.withColumn(column, F.when(F.col(column) > 0, F.col(column)))


def impute_from_history(
    df: DataFrame,
    key: str,
    order: str,
    columns: Sequence[str],
    hot_rows: int | None = windows.HOT_ROWS,
    chunk_rows: int = windows.CHUNK_ROWS,
) -> DataFrame:
    """Forward then backward fill ``columns`` within each ``key`` group in ``order``."""
    return windows.fill_from_history(df, key, order, columns, hot_rows, chunk_rows)


def completeness_score(df: DataFrame, columns: Sequence[str], out: str = "score") -> DataFrame:
    """Number of non-null cells among ``columns``."""
    filled = [F.col(c).isNotNull().cast("int") for c in columns]
    total = filled[0]
    for f in filled[1:]:
        total = total + f
    return df.withColumn(out, total.cast("int"))


def dedup_most_complete(df: DataFrame, keys: Sequence[str], score: str, order: str) -> DataFrame:
    """Keep one row per ``keys`` group: highest ``score``, then smallest ``order``.

    A hash aggregate of ``max(struct(score, -order, row))``: partial
    aggregation collapses repeated keys on the map side, so a hot key costs
    one row per map partition in the shuffle, not all its rows.  Null keys
    form their own group.
    """
    others = [c for c in df.columns if c not in keys]
    best = F.max(F.struct(F.col(score).alias("_s"), (-F.col(order)).alias("_o"), *[F.col(c) for c in others])).alias("_best")
    kept = df.groupBy(*keys).agg(best)
    return kept.select(*[F.col(k) for k in keys], *[F.col("_best")[c].alias(c) for c in others]).select(*df.columns)


def normalize_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim, lower-case, fold accents and delete punctuation in ``columns``."""
    return _replace(df, {c: text.normalize_text(F.col(c)) for c in columns})


def normalize_address(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """As :func:`normalize_text` but keep punctuation."""
    return _replace(df, {c: text.normalize_address(F.col(c)) for c in columns if c in df.columns})


def fill_date_sentinel(df: DataFrame, columns: Sequence[str], sentinel=DATE_SENTINEL) -> DataFrame:
    """Missing dates become the 'no such date' sentinel (a date, never a timestamp)."""
    return _replace(df, {c: F.coalesce(F.col(c), F.lit(sentinel)) for c in columns})


def fill_text_sentinel(df: DataFrame, columns: Sequence[str], sentinel: str = TEXT_SENTINEL) -> DataFrame:
    """Null or exactly empty text becomes ``sentinel``; whitespace-only text stays."""
    return _replace(df, {c: F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit(sentinel)) for c in columns})


def coerce_integers(df: DataFrame, columns: Sequence[str], sentinel: int = INT_SENTINEL) -> DataFrame:
    """Whole numbers, with ``sentinel`` for anything missing."""
    return _replace(df, {c: F.coalesce(F.col(c).cast("int"), F.lit(sentinel)) for c in columns})


def coerce_decimals(df: DataFrame, columns: Sequence[str], sentinel: float = DECIMAL_SENTINEL) -> DataFrame:
    """Doubles, with ``sentinel`` for anything missing or NaN."""
    return _replace(
        df, {c: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")), F.lit(sentinel)) for c in columns}
    )


def parse_boolean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Only 'true' (any case) and '1' are true; everything else is false."""
    return _replace(df, {c: parse.parse_flag(F.col(c)) for c in columns})

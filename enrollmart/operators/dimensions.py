"""Dimensional modeling: lookups, dates, terms, versioned students and key resolution.

Small lookups are joined by broadcast only after their row count is
checked; anything larger is left to a shuffle join, which adaptive query
execution can still turn into a broadcast at run time from measured sizes.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import date_key
from ..functions.money import MONEY_TYPE, to_money
from ..schema import DATE_COLUMNS, DECIMAL_SENTINEL, LOOKUPS, PROFILE_COLUMNS, date_key_of
from .keys import dense_label_key, ordered_key

# Largest lookup broadcast to every task; above it the join shuffles.
BROADCAST_ROWS = 100_000
UNKNOWN_KEY = 0


_SIZE_CHECKS: dict[tuple[str, int, int], bool] = {}


def is_small(lookup: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """Whether ``lookup`` has at most ``max_rows`` rows, counted once per distinct plan and session."""
    key = (lookup.sparkSession.sparkContext.applicationId, lookup.semanticHash(), max_rows)
    if key not in _SIZE_CHECKS:
        _SIZE_CHECKS[key] = lookup.limit(max_rows + 1).count() <= max_rows
    return _SIZE_CHECKS[key]


def join_lookup(df: DataFrame, lookup: DataFrame, on, how: str = "left", max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``lookup`` by broadcast when it has at most ``max_rows`` rows, else by shuffle.

    The broadcast side's size is checked, not assumed: a lookup that has
    grown past the limit is joined with a shuffle instead.
    """
    return df.join(F.broadcast(lookup) if is_small(lookup, max_rows) else lookup, on, how)


# ---------------------------------------------------------------- lookups


def lookup_dimensions(df: DataFrame, lookups: Sequence[tuple[str, str]], numeric: Sequence[str] = ("stratum",)) -> DataFrame:
    """(dimension, label_key, label): distinct non-null values per dimension, sorted, keyed from 1.

    Text sorts by code point; dimensions in ``numeric`` sort by their integer
    value and carry it as decimal text.  One row per label, so the numbering
    window holds only labels.
    """
    # One scan: every row becomes one (dimension, label) cell per lookup, then one distinct.
    cells = []
    for dimension, column in lookups:
        value = F.col(column)
        order = value.cast("long") if dimension in numeric else F.lit(None).cast("long")
        cells.append(
            F.struct(F.lit(dimension).alias("dimension"), value.cast("string").alias("label"), order.alias("_num"))
        )
    union = df.select(F.inline(F.array(*cells))).where(F.col("label").isNotNull())
    distinct = union.distinct()
    keyed = dense_label_key(distinct.withColumn("_ord", F.struct("_num", "label")), "_ord", "label_key", ["dimension"])
    return keyed.select("dimension", "label_key", "label")


def lookup_table(lookups: DataFrame, dimension: str, key: str, label: str) -> DataFrame:
    """One dimension's rows as its own table, (key, label)."""
    return lookups.where(F.col("dimension") == dimension).select(
        F.col("label_key").alias(key), F.col("label").alias(label)
    )


def resolve_label_keys(
    df: DataFrame,
    lookups: dict[str, DataFrame],
    columns: dict[str, tuple[str, str, str]],
) -> DataFrame:
    """Add a key per column by exact label equality; no member gives 0.

    ``columns`` maps a source column to (key column, lookup name, lookup label
    column); ``lookups`` holds the lookup tables by name.
    """
    out = df
    for column, (key, name, label) in columns.items():
        table = lookups[name]
        table_key = [c for c in table.columns if c != label][0]
        right = table.select(F.col(label).alias(f"_lbl_{key}"), F.col(table_key).alias(key))
        out = join_lookup(out, right, out[column].cast("string") == right[f"_lbl_{key}"]).drop(f"_lbl_{key}")
        out = out.withColumn(key, F.coalesce(F.col(key), F.lit(UNKNOWN_KEY)).cast("long"))
    return out


# ---------------------------------------------------------------- dates


def with_date_keys(df: DataFrame, columns: Sequence[str] = DATE_COLUMNS) -> DataFrame:
    """Add ``<column>_key`` = yyyyMMdd for each date column."""
    return df.withColumns({f"{c}_key": date_key(F.col(c)) for c in columns})


def date_dimension(df: DataFrame, columns: Sequence[str] = DATE_COLUMNS) -> DataFrame:
    """Every date observed in any of ``columns``, with year, month and day."""
    dates = df.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("d")).where(F.col("d").isNotNull()).distinct()
    return dates.select(
        date_key(F.col("d")).alias("date_key"),
        F.year("d").alias("year"),
        F.month("d").alias("month"),
        F.dayofmonth("d").alias("day"),
    )


# ---------------------------------------------------------------- terms


def term_dimension(df: DataFrame, semester: str, fee: str, first_order: Sequence[str]) -> DataFrame:
    """Distinct (semester, fee) pairs keyed 1, 2, ... by the position of their first row.

    ``first_order`` lists the columns whose order defines "first"; the
    minimum is found with a hash aggregate (partial on the map side), and
    only the distinct pairs are sorted.
    """
    first = F.min(F.struct(*[F.col(c) for c in first_order])).alias("_first")
    pairs = df.groupBy(semester, fee).agg(first)
    keyed = ordered_key(pairs, [F.col(f"_first.{c}") for c in first_order], "term_key")
    return keyed.select("term_key", semester, fee)


def term_table(terms: DataFrame, process_date: _dt.date) -> DataFrame:
    """The term dimension as loaded: fee as decimal(12,2), always active, run-date audit keys.

    The column is required, so a fee too large for it counts as a missing one.
    """
    fee = F.coalesce(to_money(F.col("fee")), F.lit(DECIMAL_SENTINEL).cast(MONEY_TYPE))
    return audit_columns(
        terms.select("term_key", F.col("semester").cast("int"), fee.alias("fee")),
        process_date,
        F.lit(True),
    ).select("term_key", "semester", "fee", "active", "created_key", "updated_key")


# ---------------------------------------------------------------- students


def resolve_student_version(df: DataFrame, versions: DataFrame, profile: Sequence[str]) -> DataFrame:
    """Each row's version key by null-safe equality on all profile columns."""
    right = versions.select("student_key", *[F.col(c).alias(f"_v_{c}") for c in profile])
    cond = None
    for c in profile:
        eq = df[c].eqNullSafe(right[f"_v_{c}"])
        cond = eq if cond is None else cond & eq
    joined = df.join(right, cond, "left")
    return joined.drop(*[f"_v_{c}" for c in profile])


# ---------------------------------------------------------------- audit


def audit_columns(df: DataFrame, process_date: _dt.date, active: Column | None) -> DataFrame:
    """Stamp created and updated keys with the run date; set ``active`` when given."""
    stamp = F.lit(date_key_of(process_date)).cast("int")
    out = df.withColumns({"created_key": stamp, "updated_key": stamp})
    if active is not None:
        out = out.withColumn("active", active)
    return out


def unknown_key_fill(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unresolved references become 0, the unknown member that no dimension holds."""
    return df.withColumns({k: F.coalesce(F.col(k), F.lit(UNKNOWN_KEY)).cast("long") for k in keys})


def lookup_specs() -> list[tuple[str, str]]:
    return [(dimension, column) for dimension, column, *_ in LOOKUPS]


PROFILE = PROFILE_COLUMNS

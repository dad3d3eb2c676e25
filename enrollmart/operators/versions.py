"""The versioned history of students: one version per distinct profile, and which of them is current."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import windows
from .dimensions import join_lookup

_FIRST = ["_first_semester", "_first_row"]


def student_versions(
    df: DataFrame, profile: Sequence[str], student: str, semester: str, order: str, hot: DataFrame, chunk_rows: int = windows.CHUNK_ROWS
) -> DataFrame:
    """One row per distinct profile, keyed by (student, first semester, first row), with its current flag.

    A version is a distinct profile, not a run: A, B, A gives two versions.
    The current one is the one introduced last.  All rows of a student are
    brought together once, in the order of the keys, for all three steps.
    Only the ``hot`` students, which :func:`windows.hot_groups` finds, are
    spread: their profiles are told apart before, and their largest keys
    are looked up after.
    """
    cells = df.select(*profile, F.col(semester).alias(_FIRST[0]), F.col(order).alias(_FIRST[1]))
    first = F.min(F.struct(*_FIRST)).alias("_first")

    def distinct(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        return rows.groupBy(*keys).agg(first).select(*keys, "_first.*")

    ordinary, often = (join_lookup(cells, hot.select(student), student, how) for how in ("left_anti", "left_semi"))
    rows = ordinary.select(*cells.columns).unionByName(distinct(often, profile))
    chunked = windows.in_chunks(rows, student, _FIRST, chunk_rows=chunk_rows, hot=hot)
    chunk = windows.chunk_keys(student, _FIRST)
    together = distinct(windows.deal_chunks(chunked, student, _FIRST, df.count()), [*chunk, *(c for c in profile if c != student)])
    following = F.lead(F.lit(True)).over(Window.partitionBy(*chunk).orderBy(*_FIRST))
    keyed = windows.number_chunks(together.withColumn("_last", following.isNull()), student, _FIRST, "student_key")
    newest = join_lookup(keyed, hot.select(student), student, "left_semi").groupBy(student).agg(F.max("student_key").alias("_newest"))
    active = F.coalesce(F.col("student_key") == F.col("_newest"), F.col("_last"))
    return join_lookup(keyed, newest, student).select(
        "student_key", *profile, F.col(_FIRST[0]).alias("first_semester"), active.alias("active")
    )

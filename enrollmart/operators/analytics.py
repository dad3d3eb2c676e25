"""Report building blocks: ranked counts and sums, shares, distinct-id rates, bands.

Every aggregate here reduces the data before any window runs: ranks and
shares are computed over the aggregated rows (one per label), never over
the input rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rounding import round_exact


def with_rank(df: DataFrame, order: Sequence[Column], out: str = "rank", group: Sequence[str] = ()) -> DataFrame:
    """Number rows 1, 2, ... in ``order`` (one row per label, so the window is small)."""
    window = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return df.withColumn(out, F.row_number().over(window).cast("int"))


def ranked_counts(df: DataFrame, label: str, out: str, by_count: bool = True, limit: int | None = None) -> DataFrame:
    """Rows per ``label``; ranked by count descending (ties by label) or by label ascending."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias(out))
    order = [F.col(out).desc(), F.col(label).asc()] if by_count else [F.col(label).asc()]
    ranked = with_rank(counts, order)
    if limit is not None:
        ranked = ranked.where(F.col("rank") <= limit)
    return ranked.select(label, out, "rank")


def ranked_sums(df: DataFrame, label: str, value: str, out: str) -> DataFrame:
    """Sum of ``value`` per ``label`` as a double, largest first, ties by label.

    Exact in cents, but for values too large for that, which are added as doubles.
    """
    cents = F.col(value).try_cast("decimal(28,2)")
    beyond = F.sum(F.when(cents.isNull(), F.col(value).cast("double")))
    total = F.coalesce(F.sum(cents).cast("double"), F.lit(0.0)) + F.coalesce(beyond, F.lit(0.0))
    sums = df.groupBy(label).agg(F.when(F.count(value) > 0, total).alias(out))
    return with_rank(sums, [F.col(out).desc(), F.col(label).asc()]).select(label, out, "rank")


def shares(counts: DataFrame, count: str, out: str, digits: int, half_even: bool, total: Column | None = None) -> DataFrame:
    """Percent of the total per row, rounded on the exact binary value.

    ``total`` defaults to the sum of ``count`` over all rows (a window over
    the aggregated rows only).
    """
    denominator = total if total is not None else F.sum(count).over(Window.partitionBy())
    percent = (F.col(count).cast("double") / denominator.cast("double")) * F.lit(100.0)
    return counts.withColumn(out, round_exact(percent, digits, half_even))


def distinct_rate(df: DataFrame, group: Sequence[str], entity: str, flag: Column) -> DataFrame:
    """Distinct entities per group, distinct flagged entities, and their percent.

    Aggregates per (group, entity) first, so a repeated entity collapses on
    the map side and no distinct-aggregate expansion is needed.
    """
    per_entity = df.groupBy(*group, entity).agg(F.max(flag.cast("int")).alias("_flag"))
    per_group = per_entity.groupBy(*group).agg(
        F.count(F.lit(1)).alias("students"),
        F.sum("_flag").cast("long").alias("dropouts"),
    )
    return per_group.withColumn(
        "rate", F.lit(100.0) * F.col("dropouts").cast("double") / F.col("students").cast("double")
    )


def band(value: Column, edges: Sequence[tuple[str, float, float]]) -> Column:
    """The label of the left-open, right-closed band (low, high] holding ``value``, else null."""
    expr = None
    for label, low, high in edges:
        cond = (value > low) & (value <= high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr

"""Ordered per-group scans that stay balanced when one group is huge.

A placeholder id typed for unknown students can hold a large share of all
rows.  A window partitioned by student would put that whole group in one
task.  These operators first find the hot groups (more rows than
``hot_rows``; there are at most rows / hot_rows of them) and split each
into chunks of consecutive rows.  The list of hot groups is checkpointed
and broadcast only when its counted size is under the lookup bound;
beyond it the tagging join shuffles.
Within a chunk the scan is an ordinary window; across chunks a summary per
(group, chunk) carries the state forward.  Cold groups form one chunk each,
so they cost a single window as usual.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .dimensions import join_lookup
from .keys import row_keys

HOT_ROWS = 200_000
CHUNK_ROWS = 200_000
# About how many rows a task sorts when a table is dealt out by group; they fit in its memory.
TASK_ROWS = 200_000
# Sums in this type are the same in any grouping of the rows. Larger values count as the largest one,
# which is beyond any amount that a warehouse column holds.
EXACT = "decimal(28,6)"
LARGEST = 1e15
_HOT = "_hot"
_CHUNK = "_chunk"


def hot_groups(df: DataFrame, keys: Sequence[str], hot_rows: int) -> DataFrame:
    """Key values holding more than ``hot_rows`` rows (at most rows / hot_rows of them)."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > hot_rows)
        .select(*keys, F.lit(True).alias(_HOT))
    )


def split_hot(df: DataFrame, key: str, hot_rows: int) -> tuple[DataFrame, DataFrame | None]:
    """``df`` without its hot groups, and the rows of these (None when there are none).

    The first part can be dealt out by ``key`` alone, so that steps within a group share one shuffle.
    """
    ensure_checkpoint_dir(df.sparkSession)
    hot = hot_groups(df, [key], hot_rows).select(key).checkpoint(eager=True)
    rest, found = df, None
    if not hot.isEmpty():
        rest, found = (join_lookup(df, hot, key, how).select(*df.columns) for how in ("left_anti", "left_semi"))
    tasks = df.count() // TASK_ROWS
    if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        rest = rest.repartition(tasks, key)
    return rest, found


def _tag_chunks(df: DataFrame, keys: Sequence[str], chunk: Column, hot_rows: int, hot: DataFrame | None = None) -> DataFrame:
    if hot is None:
        ensure_checkpoint_dir(df.sparkSession)
        hot = hot_groups(df, keys, hot_rows).checkpoint(eager=True)
    tagged = join_lookup(df, hot, list(keys), "left")
    return tagged.withColumn(_HOT, F.coalesce(F.col(_HOT), F.lit(False))).withColumn(
        _CHUNK, F.when(F.col(_HOT), chunk).otherwise(F.lit(0)).cast("long")
    )


def chunk_keys(key: str, order: Sequence[str]) -> list[str]:
    """The columns that name a chunk of rows, after :func:`in_chunks`; their order agrees with ``key`` and ``order``."""
    return [key, _HOT, *[f"_lead_{c}" for c in order[:-1]], _CHUNK]


def in_chunks(
    df: DataFrame, key: str, order: Sequence[str], hot_rows: int = HOT_ROWS, chunk_rows: int = CHUNK_ROWS, hot: DataFrame | None = None
) -> DataFrame:
    """Name each row's chunk: one for an ordinary group; hot ones are cut on the leading order columns and ranges of the last.

    ``hot`` passes on what :func:`hot_groups` has found for these groups.
    """
    *lead, last = order
    tagged = _tag_chunks(df, [key], F.floor(F.col(last) / chunk_rows), hot_rows, hot)
    # Wrapped in a struct, a null order value still gives a non-null join key.
    return tagged.select("*", *[F.when(F.col(_HOT), F.struct(F.col(c).alias("v"))).alias(f"_lead_{c}") for c in lead])


def deal_chunks(chunked: DataFrame, key: str, order: Sequence[str], rows: int) -> DataFrame:
    """Deal the rows of :func:`in_chunks` out by ranges, each chunk whole in one partition.

    Windows and groups within a chunk then need no shuffle of their own, and
    :func:`number_chunks` only has to count. ``rows`` is about how many rows
    there are, so that a task's share fits its memory.
    """
    partitions = max(int(chunked.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows // TASK_ROWS)
    return chunked.repartitionByRange(partitions, *chunk_keys(key, order))


def number_chunks(dealt: DataFrame, key: str, order: Sequence[str], number: str) -> DataFrame:
    """Number the rows of :func:`deal_chunks` 1, 2, ... by ``key`` and ``order``."""
    return row_keys(dealt.sortWithinPartitions(*chunk_keys(key, order), *order), number, as_files=True)


def fill_from_history(
    df: DataFrame,
    key: str,
    order: str,
    columns: Sequence[str],
    hot_rows: int | None = HOT_ROWS,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Fill nulls in ``columns`` within each ``key`` group, following ``order``.

    A null takes the nearest earlier non-null value of its group; with none,
    the nearest later one (which, since everything earlier is null, is the
    group's first non-null value).  All-null stays null.  ``order`` must be
    a unique integer column; chunks of hot groups are ranges of it.  Without
    ``hot_rows`` no group is taken for hot.
    """
    def filled(rows: DataFrame, parts: Sequence[str], later: Column) -> DataFrame:
        """Nulls filled from earlier rows of the same part and, where ``later`` holds, from its later rows."""
        within = Window.partitionBy(*parts).orderBy(order)
        running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        whole = within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        values = {
            c: F.coalesce(F.last(c, ignorenulls=True).over(running), F.when(later, F.first(c, ignorenulls=True).over(whole)))
            for c in columns
        }
        return rows.select(*[values[c].alias(c) if c in values else F.col(c) for c in rows.columns])

    if hot_rows is None:
        return filled(df, [key], F.lit(True))
    tagged = _tag_chunks(df, [key], F.floor(F.col(order) / chunk_rows), hot_rows)
    local = filled(tagged, [key, _HOT, _CHUNK], ~F.col(_HOT))
    # Hot groups only: the last and first non-null value of each chunk.
    summary = (
        tagged.where(F.col(_HOT))
        .groupBy(key, _HOT, _CHUNK)
        .agg(
            *[F.max(F.when(F.col(c).isNotNull(), F.struct(F.col(order), F.col(c)))).alias(f"_last_{c}") for c in columns],
            *[F.min(F.when(F.col(c).isNotNull(), F.struct(F.col(order), F.col(c)))).alias(f"_head_{c}") for c in columns],
        )
    )
    across = Window.partitionBy(key).orderBy(_CHUNK)
    carried = summary.select(
        key,
        _HOT,
        _CHUNK,
        *[
            F.coalesce(
                F.last(F.col(f"_last_{c}")[c], ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1)),
                F.first(F.col(f"_head_{c}")[c], ignorenulls=True)
                .over(across.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
            ).alias(f"_carried_{c}")
            for c in columns
        ],
    ).checkpoint(eager=True)
    # Null keys are never tagged hot, so they have no summary row to miss.
    joined = join_lookup(local, carried, [key, _HOT, _CHUNK])
    return joined.select(*[F.coalesce(F.col(c), F.col(f"_carried_{c}")).alias(c) if c in columns else F.col(c) for c in df.columns])


def reset_running_sum(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: Column,
    keep: Column,
    out: str,
    hot_rows: int = HOT_ROWS,
    chunk_rows: int = CHUNK_ROWS,
    number: str | None = None,
) -> DataFrame:
    """Running sum of ``value`` per ``key`` in ``order`` that restarts at 0 where ``keep`` is false.

    A row where ``keep`` is false gets 0 and starts a new run; a row where it
    is true gets the previous row's total plus its own value.  The sum is
    exact to six decimals, so it does not depend on how a group is split, and
    comes back as a double.  Values beyond ``LARGEST`` count as that.
    ``order`` ends with a unique integer column; hot groups are chunked on the
    leading order columns and ranges of the last.

    Within a chunk every window runs on its own rows.  A small summary per
    hot chunk (whether it resets, and the total of the run it leaves open)
    gives each chunk the total carried into its first run.  With ``number``,
    ``df`` comes from :func:`deal_chunks` and its rows are numbered as well.
    """
    last = order[-1]
    parts = chunk_keys(key, order)
    chunked = df if number else in_chunks(df, key, order, hot_rows, chunk_rows)
    capped = F.greatest(F.least(value.cast("double"), F.lit(LARGEST)), F.lit(-LARGEST))
    tagged = chunked.withColumn("_value", capped.cast(EXACT)).withColumn("_keep", F.coalesce(keep, F.lit(False)))
    zero = F.lit(0).cast(EXACT)
    kept_value = F.when(F.col("_keep"), F.col("_value")).otherwise(zero)
    within = Window.partitionBy(*parts).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = tagged.withColumn("_local_run", F.sum(F.when(~F.col("_keep"), 1).otherwise(0)).over(within))
    in_run = Window.partitionBy(*parts, "_local_run").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = local.withColumn("_local_total", F.sum(kept_value).over(in_run))
    if number:
        local = number_chunks(local.drop("_value"), key, order, number)
    # Hot chunks only: does the chunk reset, and the total of the run open at its end.
    summary = (
        local.where(F.col(_HOT))
        .groupBy(*parts)
        .agg(
            F.max("_local_run").alias("_resets"),
            F.max(F.struct(F.col(last).alias("o"), F.col("_local_total").alias("t")))["t"].alias("_tail"),
        )
    )
    across = Window.partitionBy(key).orderBy(*parts[2:])
    # Chunks since the latest resetting one form one open run; its total so far, then shifted by one chunk.
    segment = summary.withColumn(
        "_segment", F.sum(F.when(F.col("_resets") > 0, 1).otherwise(0)).over(across.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    open_run = segment.withColumn(
        "_open",
        F.sum("_tail").over(
            Window.partitionBy(key, "_segment").orderBy(*parts[2:])
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    ensure_checkpoint_dir(df.sparkSession)
    carried = open_run.select(*parts, F.lag("_open", 1).over(across).alias("_carry")).checkpoint(eager=True)
    totals = join_lookup(local, carried, parts)
    carry = F.when(F.col("_local_run") == 0, F.coalesce(F.col("_carry"), zero)).otherwise(zero)
    total = (carry + F.col("_local_total")).cast("double")
    return totals.withColumn(out, F.when(F.col("_keep"), total).otherwise(F.lit(0.0))).select(*df.columns, *filter(None, [number]), out)

"""Gapless surrogate keys in a given order, computed without a single-task sort.

A global ``row_number()`` moves every row into one task.  Instead the rows
are range-partitioned on the order columns and sorted within partitions;
each row's position inside its partition comes from
``monotonically_increasing_id`` (the partition index sits in its upper bits),
and a per-partition offset comes from the counts of the earlier partitions.
The range boundaries are sampled, so the partitioned rows are checkpointed
once and both the counts and the keys are read from that one copy.  A hot
value of the first order column does not matter: the range partitioner
splits it on the later order columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, scratch_dir

_PART = "_key_part"
_LOCAL = "_key_local"


def ordered_key(
    df: DataFrame,
    order: Sequence[Column | str],
    key: str,
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``key`` numbering the rows start, start + 1, ... in ``order``.

    ``order`` must be a total order (end it with a unique column) for the
    keys to be reproducible.  The result is checkpointed, so its lineage is
    cut and later actions do not re-run the sort.
    """
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return row_keys(df.repartitionByRange(partitions, *order_cols).sortWithinPartitions(*order_cols), key, start)


def row_keys(df: DataFrame, key: str, start: int = 1, as_files: bool = False) -> DataFrame:
    """Add ``key`` numbering the rows start, start + 1, ... in the order of their partitions.

    The rows are checkpointed with their places, so the keys hold however often they are read.
    With ``as_files`` they are written as Parquet files instead, which take a fraction of the
    space but do not keep the partitions.
    """
    placed = df.withColumn(_PART, F.spark_partition_id()).withColumn(
        _LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33)
    )
    if as_files:
        path = scratch_dir(df.sparkSession, "numbered")
        placed.write.parquet(path)
        placed = df.sparkSession.read.parquet(path)
    else:
        ensure_checkpoint_dir(df.sparkSession)
        placed = placed.checkpoint(eager=True)
    # One row per partition, so the offsets are bounded by the partition count.
    counts = placed.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        _PART,
        F.coalesce(
            F.sum("_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    keyed = placed.join(F.broadcast(offsets), _PART).withColumn(
        key, (F.col("_offset") + F.col(_LOCAL) + F.lit(start)).cast("long")
    )
    return keyed.drop(_PART, _LOCAL, "_offset")


def dense_label_key(df: DataFrame, label: Column | str, key: str, group: Sequence[str] = ()) -> DataFrame:
    """Number the distinct rows of a small lookup 1, 2, ... in ``label`` order within ``group``.

    For tables that are already reduced to one row per label; the window
    partitions by ``group`` (a handful of dimensions), never by data rows.
    """
    label_col = F.col(label) if isinstance(label, str) else label
    window = Window.partitionBy(*group).orderBy(label_col) if group else Window.orderBy(label_col)
    return df.withColumn(key, F.row_number().over(window).cast("long"))

"""Partition sizing for scans that arrive in too few pieces."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin the rows over the cluster's cores when the scan yields fewer partitions.

    A single unsplittable file (one Parquet row group, one workbook) would
    otherwise put every row of the CPU-heavy parsing stage into one task.
    A large input already has at least that many scan partitions and keeps
    them, paying no shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)

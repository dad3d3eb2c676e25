"""Bounded samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def about(df: DataFrame, rows: int, key: str, seed: int = 7) -> DataFrame:
    """All rows if there are at most ``rows``, else about that many, chosen by a hash of ``key`` so that reruns agree."""
    share = rows / max(rows, df.count())
    return df if share == 1 else df.where(F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 30)) < int(share * (1 << 30)))

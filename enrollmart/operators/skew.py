"""Joining rows to one row per key when a few keys hold much of the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more than one part in HOT of all rows is served by broadcast; there are fewer than HOT such keys.
HOT = 20_000


def join_members(rows: DataFrame, members: DataFrame, keys: Sequence[str], hot: int = HOT) -> DataFrame:
    """Left join of ``rows`` to ``members``, which has each value of ``keys`` once.

    Rows of hot keys meet their member by broadcast, where they lie; only the
    others are shuffled. Null keys match nothing and are not shuffled either.
    ``rows`` is read several times, so pass a written or checkpointed table.
    """
    keys = list(keys)
    whole = F.lit(True)
    for key in keys:
        whole &= F.col(key).isNotNull()
    keyed = rows.where(whole)
    counts = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    frequent = counts.where(F.col("_rows") * hot > rows.count()).select(*keys)
    frequent_members = F.broadcast(frequent.join(members, keys, "left"))
    near = keyed.join(frequent_members, keys)
    far = keyed.join(F.broadcast(frequent), keys, "left_anti").join(members, keys, "left")
    return near.unionByName(far).unionByName(rows.where(~whole), allowMissingColumns=True)

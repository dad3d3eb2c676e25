"""Dealing rows to shards of near equal bytes, with groups of rows that have to stay together.

Karmarkar-Karp differencing starts from one partial partition for each group
and keeps combining the two with the largest spread, the fullest shard of one
with the emptiest of the other.  Differences shrink far below the size of any
group, which filling the emptiest shard again and again does not reach.

The few groups that hold a notable part of all bytes are differenced first, in
one place.  The others are dealt to buckets that each fit one task; every
bucket starts from its share of what the large groups left uneven, so together
they level it.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.keys import ordered_key
from .workspace import Workspace

# Groups with more than one part in LARGE of all bytes are differenced together; there are fewer than LARGE.
LARGE = 4_096
# Groups with more than one part in HOT of all rows get their shard by broadcast; there are fewer than HOT.
HOT = 20_000
BUCKET_GROUPS = 50_000
KEYS = ["_key", "_check"]


def differenced(sizes: Sequence[int], held: Sequence[int]) -> list[int]:
    """The shard of each size, for shards that already hold the bytes ``held``."""
    empty = [(0, None)] * (len(held) - 1)
    # A partial partition: (size, content) of each shard, fullest first. Content -1 - i marks shard i itself.
    start = sorted(((size, -1 - shard) for shard, size in enumerate(held)), key=itemgetter(0), reverse=True)
    partials = [(-size, i, [(size, i), *empty]) for i, size in enumerate(sizes)]
    partials.append((start[-1][0] - start[0][0], len(sizes), start))
    heapq.heapify(partials)
    while len(partials) > 1:
        _, number, wide = heapq.heappop(partials)
        other = partials[0][2]
        both = [
            (a + b, x if y is None else y if x is None else (x, y)) for (a, x), (b, y) in zip(wide, reversed(other))
        ]
        both.sort(key=itemgetter(0), reverse=True)
        heapq.heapreplace(partials, (both[-1][0] - both[0][0], number, both))
    shards = [0] * len(sizes)
    for _, content in partials[0][2]:
        inside, shard, open_parts = [], 0, [content]
        while open_parts:
            part = open_parts.pop()
            if isinstance(part, tuple):
                open_parts.extend(part)
            elif part < 0:
                shard = -1 - part
            else:
                inside.append(part)
        for item in inside:
            shards[item] = shard
    return shards


def _levelled(groups: DataFrame, shards: int) -> DataFrame:
    """The shard of each group, from its (keys, bytes, rows)."""
    spark = groups.sparkSession
    total, count = groups.agg(F.sum("bytes"), F.count("*")).first()
    is_large = F.col("bytes") * LARGE > F.lit(total or 0)
    large = groups.where(is_large).orderBy(F.desc("bytes"), *KEYS).collect()
    placed = differenced([g["bytes"] for g in large], [0] * shards)
    held = [0] * shards
    for group, shard in zip(large, placed):
        held[shard] += group["bytes"]
    rest = max(1, (total or 0) - sum(held))

    def deal(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by([("bytes", "descending"), *((k, "ascending") for k in KEYS)])
        sizes = bucket["bytes"].to_pylist()
        share = sum(sizes)
        found = pa.array(differenced(sizes, [h * share // rest for h in held]), pa.int32())
        return bucket.select([*KEYS, "rows"]).append_column("shard", found)

    schema = "_key long, _check long, rows long, shard int"
    bucket = F.pmod("_key", F.lit(-(-count // BUCKET_GROUPS) or 1))
    small = groups.where(~is_large).withColumn("bucket", bucket).groupBy("bucket").applyInArrow(deal, schema)
    return small.union(spark.createDataFrame([(g["_key"], g["_check"], g["rows"], s) for g, s in zip(large, placed)], schema))


def balanced_shards(rows: DataFrame, size: Column, group: Sequence[Column], shards: int = 8) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the place in the shard, gapless from 0.

    Rows that agree in all ``group`` values share a shard, nulls included.
    ``size`` is a row's weight, a long that is not negative; null counts as 0.
    The order within a shard is shuffled by the rows' content, so a rerun gives
    the same shards and, but for equal rows, the same slots. Columns named
    ``shard`` or ``slot`` are replaced. The rows are written twice on the way:
    pass the columns that are needed, and join long texts to the result.
    """
    work = Workspace(rows.sparkSession, "shards")
    row = F.struct(*(F.col(f"`{c.replace('`', '``')}`") for c in rows.columns if c not in ("shard", "slot")))
    keyed = work.write(
        rows.select(
            row.alias("row"),
            F.coalesce(size.cast("long"), F.lit(0)).alias("bytes"),
            F.xxhash64(*group).alias("_key"),
            F.xxhash64(F.lit("check"), *group).alias("_check"),
        )
    )
    groups = work.write(keyed.groupBy(*KEYS).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows")))
    placed = work.write(_levelled(groups, shards))
    all_rows = placed.agg(F.sum("rows")).first()[0] or 0
    is_hot = F.col("rows") * HOT > all_rows
    hot, cold = F.broadcast(placed.where(is_hot).drop("rows")), placed.where(~is_hot).drop("rows")
    sharded = keyed.join(hot, KEYS).unionByName(keyed.join(hot, KEYS, "left_anti").join(cold, KEYS))
    numbered = ordered_key(
        sharded.select("row", "shard", F.xxhash64("row").alias("_mix"), "_key"), ["shard", "_mix", "_key"], "_place", start=0
    )
    sizes = placed.groupBy("shard").agg(F.sum("rows").alias("_rows"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("shard", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))  # one row a shard
    return numbered.join(F.broadcast(first), "shard").select("row.*", "shard", (F.col("_place") - F.col("_first")).alias("slot"))

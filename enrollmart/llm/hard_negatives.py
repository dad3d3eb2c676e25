"""Hard negatives: rows of another label that score nearly as high for an anchor as its positives.

Vectors are whole numbers, so every score is exact.  The scores of several
candidates come from one multiplication (Kronecker's substitution): with a
bias that makes all entries non-negative, the entries of two or more
candidates share one wide number, each in its own field of bits.  Multiplied
by an anchor's entry and summed, the fields hold the candidates' biased
scores, and taking the biases off leaves the exact products.

All rows are dealt to blocks that fit a task.  The anchors are a stated part of
the rows; they pass every block in small groups, so neither side is ever
gathered whole.  One pass finds each anchor's positives, a second one the
negatives within reach of each positive.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .vectors import matrix, whole_entries
from .workspace import Workspace, parts_for, shuffle_partitions

SCALE = 256
BLOCK_ROWS = 200_000
# So many candidates and anchors are scored at once, which bounds the memory for scores.
SLICE_ROWS, ANCHOR_ROWS = 10_000, 256
# A double holds whole numbers of this many bits exactly, and multiplies fastest.
DOUBLE_BITS = 53
# Stands for a positive that an anchor lacks: no score is within reach of it.
NO_POSITIVE = -(1 << 56)


class PackedCandidates:
    """Candidate vectors packed for exact products; no entry, of an anchor either, exceeds ``bound`` in size."""

    def __init__(self, vectors: np.ndarray, bound: int) -> None:
        vectors = vectors.astype(np.int64)
        self.rows, self.bound, dimension = len(vectors), bound, vectors.shape[1]
        self.width = max(1, (dimension * (2 * bound) ** 2).bit_length())
        # Fields too wide for a double go to Python's integers, which have any width.
        self.fields, kind = (DOUBLE_BITS // self.width, float) if self.width <= DOUBLE_BITS else (16, object)
        biased = np.zeros((-(-self.rows // self.fields) * self.fields, dimension), np.int64)
        biased[: self.rows] = vectors + bound
        self.packed = sum(biased[field :: self.fields].astype(kind) * (1 << self.width * field) for field in range(self.fields))
        self.biases = bound * (vectors.sum(axis=1) + dimension * bound)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """The inner product of every anchor (row) with every candidate (column)."""
        anchors = anchors.astype(np.int64)
        products = (anchors + self.bound).astype(self.packed.dtype) @ self.packed.T
        products = products if products.dtype == object else products.astype(np.int64)
        fields = [(products >> self.width * field) & ((1 << self.width) - 1) for field in range(self.fields)]
        biased = np.stack(fields, axis=2).reshape(len(anchors), -1)[:, : self.rows].astype(np.int64)
        return biased - self.biases - self.bound * anchors.sum(axis=1)[:, None]


def _leading(anchor: np.ndarray, most: int) -> np.ndarray:
    """Marks the first ``most`` entries of each anchor in a list that is sorted by anchor."""
    new = np.r_[True, anchor[1:] != anchor[:-1]] if len(anchor) else np.zeros(0, bool)
    start = np.maximum.accumulate(np.where(new, np.arange(len(anchor)), 0))
    return np.arange(len(anchor)) - start < most


def _ranked(scores: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The wanted scores as (anchor, candidate, score), by anchor, highest first, ties in candidate order."""
    anchor, candidate = np.nonzero(wanted)
    score = scores[anchor, candidate]
    order = np.lexsort((candidate, -score, anchor))
    return anchor[order], candidate[order], score[order]


def _meetings(rows: DataFrame, anchors: DataFrame, blocks: int, bound: int, choose: Callable) -> DataFrame:
    """(anchor_id, positive, id, score): what ``choose`` picks from every anchor's scores, one slice of rows at a time.

    ``rows`` has (id, label, x) and ``anchors`` also ``reach``, a list of
    scores. ``choose`` gets the scores, the anchors' and the candidates'
    columns, and yields (number of the positive, anchors, candidates, scores).
    """
    dealt = rows.select(
        F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.lit(False).alias("anchor"), "id", "label", "x", F.array().cast("array<long>").alias("reach")
    )
    passing = anchors.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), F.lit(True).alias("anchor"), "id", "label", "x", "reach"
    )
    # A block's rows come first, in the order of their ids, then the anchors that pass it.
    both = (
        dealt.union(passing)
        .repartition(max(shuffle_partitions(rows.sparkSession), blocks), "block")
        .sortWithinPartitions("block", "anchor", "id")
    )

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, dict[str, np.ndarray]]]:
        for batch in batches:
            kind = batch.column("block").to_numpy() * 2 + batch.column("anchor").to_numpy(zero_copy_only=False)
            cuts = [*np.flatnonzero(np.r_[True, kind[1:] != kind[:-1]]), len(kind)] if len(kind) else []
            for start, end in zip(cuts, cuts[1:]):
                most = ANCHOR_ROWS if kind[start] % 2 else SLICE_ROWS
                for at in range(start, end, most):
                    part = batch.slice(at, min(most, end - at))
                    columns = {name: part.column(name).to_numpy() for name in ("id", "label")}
                    yield kind[start] // 2, bool(kind[start] % 2), columns | {name: matrix(part.column(name)) for name in ("x", "reach")}

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, slices = None, []
        for block, is_anchor, part in stretches(batches):
            if block != now:
                now, slices = block, []
            if not is_anchor:
                slices.append((PackedCandidates(part.pop("x"), bound), part))
                continue
            for packed, candidates in slices:
                for positive, anchor, candidate, score in choose(packed.scores(part["x"]), part, candidates):
                    found = [part["id"][anchor], np.full(len(anchor), positive), candidates["id"][candidate], score]
                    yield pa.RecordBatch.from_arrays([pa.array(f) for f in found], ["anchor_id", "positive", "id", "score"])

    return both.mapInArrow(meet, "anchor_id long, positive long, id long, score long")


def _best(found: DataFrame, group: list[str], most: int) -> DataFrame:
    """The ``most`` highest scores of each group with their ``rank``, ties to the smaller id."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine(
    rows: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    positives: int = 5, negatives: int = 5, least_percent: int = 80, most_percent: int = 100,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that ``anchors`` marks.

    An anchor's positives are the ``positives`` other rows of its label with
    the highest scores. For each, the result has the ``negatives`` best rows of
    other labels whose score is between ``least_percent`` and ``most_percent``
    of the positive's. Ties go to the smaller id. Ids are whole numbers.

    Rows without an id, a label or a usable vector take no part, nor do vectors
    of another length than most. Of rows that share an id one counts, the same
    in every run. Other columns are ignored.
    """
    spark = rows.sparkSession
    work = Workspace(spark, "negatives")
    entries = whole_entries(F.col(vector_col), SCALE).cast("array<int>")
    usable = rows.select(
        F.col(id_col).cast("long").alias("id"),
        F.when(F.col(label_col).isNotNull(), F.xxhash64(label_col)).alias("label"),
        entries.alias("x"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"),
    ).where("id is not null and label is not null and x is not null")
    usable = work.write(usable.groupBy("id").agg(F.min(F.struct("label", "x", "anchor")).alias("row")).select("id", "row.*"))
    largest = F.max(F.greatest(F.array_max("x"), -F.array_min("x")))
    lengths = usable.groupBy(F.size("x").alias("length")).agg(F.count("*").alias("rows"), largest.alias("bound"))
    length, count, bound = lengths.orderBy(F.desc("rows"), F.desc("length")).first() or (0, 0, 0)
    usable = usable.where(F.size("x") == length)
    blocks = parts_for(spark, count, BLOCK_ROWS)
    asking, candidates = usable.where("anchor").drop("anchor"), usable.drop("anchor")

    def same_label(scores: np.ndarray, asked: dict, others: dict):
        wanted = (asked["label"][:, None] == others["label"]) & (asked["id"][:, None] != others["id"])
        if scores.shape[1] > positives:  # nothing below an anchor's last place within these rows can be among its best
            last = np.partition(np.where(wanted, scores, NO_POSITIVE), -positives, axis=1)[:, -positives]
            wanted &= scores >= last[:, None]
        anchor, candidate, score = _ranked(scores, wanted)
        first = _leading(anchor, positives)
        yield 0, anchor[first], candidate[first], score[first]

    near = _meetings(candidates, asking.withColumn("reach", F.array().cast("array<long>")), blocks, bound, same_label)
    near = work.write(_best(near, ["anchor_id"], positives).select("anchor_id", "rank", "id", "score"))
    reach = near.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("rank", "score"))).alias("scores"))
    numbers = range(1, positives + 1)
    reach = reach.select("anchor_id", F.array(*(F.coalesce(F.col("scores")[i], F.lit(NO_POSITIVE)) for i in numbers)).alias("reach"))

    def other_label(scores: np.ndarray, asked: dict, others: dict):
        # Whole percents on both sides, so that no rounding decides.
        high = asked["reach"] * most_percent // 100
        low = -(-asked["reach"] * least_percent // 100)
        low[low > high] = -NO_POSITIVE  # an empty range must not widen the search
        apart = asked["label"][:, None] != others["label"]
        anchor, candidate, score = _ranked(scores, apart & (scores >= low.min(axis=1)[:, None]) & (scores <= high.max(axis=1)[:, None]))
        for positive in range(positives):
            fits = np.flatnonzero((score >= low[anchor, positive]) & (score <= high[anchor, positive]))
            fits = fits[_leading(anchor[fits], negatives)]
            yield positive + 1, anchor[fits], candidate[fits], score[fits]

    asking = asking.join(reach, asking["id"] == reach["anchor_id"]).drop("anchor_id")
    hard = _best(_meetings(candidates, asking, blocks, bound, other_label), ["anchor_id", "positive"], negatives)
    known = near.select("anchor_id", F.col("rank").alias("positive"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(known, ["anchor_id", "positive"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )

"""Removal of long passages that occur more than once in a corpus, down to the byte.

A window is a run of ``WINDOW`` bytes of one text.  The work is a suffix
array that is cut into independent parts:

1. Every window names an anchor: the ``GRAM`` bytes in it with the smallest
   hash, leftmost on ties. Equal windows name equal anchors, at the same
   distance from their start, so about one position in eighty is an anchor.
2. Anchors whose bytes occur at one place only are dropped. The others come
   back with their surroundings, dealt out by the anchor's hash.
3. In each part the suffixes that start at anchors are sorted, and so are the
   reversed prefixes that end there. The common prefixes of neighbours in
   both orders tell which windows are equal. Among equal windows, in text
   order, a window with a smaller one before it has an earlier match: its
   longest previous factor reaches the window's length.

A text that occurs as a whole more than once is compared once; its rows are
told apart afterwards by their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import fingerprints as fp
from .workspace import Workspace, by_part, dealt, packed, packed_schema, parts_for

WINDOW = 200
GRAM = 32
SPAN = WINDOW - GRAM + 1  # places an anchor can take in a window
PIECE = 1 << 20
PART_ANCHORS = 20_000
_LOW = np.uint64((1 << 24) - 1)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` values in a row, from running minima of blocks in both directions."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def anchors(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Arrays (hash, row, position, nearest, farthest) of the anchors of all windows, in pieces.

    ``position`` counts from the start of ``data``; the windows that chose an
    anchor start from ``nearest`` to ``farthest`` bytes before it.
    """
    for lo in range(0, len(data) - WINDOW + 1, PIECE):
        part = data[lo : lo + PIECE + WINDOW - 1]
        up, down = fp._POWERS.upto(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(fp._VALUES[False][part] * up[:-1], dtype=np.uint64, out=total[1:])
        grams = fp.mix((total[GRAM:] - total[:-GRAM]) * down[: len(part) - GRAM + 1])
        place = np.arange(len(grams), dtype=np.uint64)
        chosen = (_sliding_min((grams & ~_LOW) | place, SPAN) & _LOW).astype(np.int64)
        starts = np.arange(lo, lo + len(chosen))
        row = np.searchsorted(offsets, starts, "right") - 1
        inside = starts + WINDOW <= offsets[row + 1]
        starts, row, chosen = starts[inside], row[inside], chosen[inside]
        if not len(starts):
            continue
        first = np.flatnonzero(np.r_[True, (chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1])])
        last = np.r_[first[1:], len(starts)] - 1
        at = chosen[first]
        yield grams[at], row[first], at + lo, at + lo - starts[last], at + lo - starts[first]


def _fresh_rows(ids: list[int], seen: set[int]) -> np.ndarray:
    """Marks the rows whose text this task has not met before."""
    fresh = np.zeros(len(ids), bool)
    for i, key in enumerate(ids):
        if key not in seen:
            seen.add(key)
            fresh[i] = True
    return fresh


def _dealt_anchors(parts: int):
    def run(batches):
        seen: set[int] = set()
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            fresh = _fresh_rows(ids.tolist(), seen)
            data, offsets = fp.text_bytes(batch.column(1))
            found = []
            for grams, row, at, _, _ in anchors(data, offsets):
                keep = fresh[row]
                found.append((grams[keep], ids[row[keep]], (at - offsets[row])[keep]))
            if found:
                grams, owner, at = (np.concatenate(x) for x in zip(*found))
                yield packed(grams % np.uint64(parts), [grams, owner, at])

    return run


def _shared_anchors(parts: int):
    """Places of the anchors that occur at two places or more, packed by text."""

    def work(columns):
        gram, owner, at = columns
        order = np.lexsort((at, owner, gram))
        gram, owner, at = gram[order], owner[order], at[order]
        fresh = np.r_[True, (gram[1:] != gram[:-1]) | (owner[1:] != owner[:-1]) | (at[1:] != at[:-1])]
        gram, owner, at = gram[fresh], owner[fresh], at[fresh]
        same = gram[1:] == gram[:-1]
        keep = np.r_[False, same] | np.r_[same, False]
        if keep.any():
            yield packed(owner[keep].view(np.uint64) % np.uint64(parts), [owner[keep], at[keep]])

    return by_part(["u8", "i8", "i8"], work)


def _per_text(columns: int):
    """One row for each text, with its entries as the bytes of one array each."""

    def work(arrays):
        owner, *rest = arrays
        order = np.argsort(owner, kind="stable")
        owner = owner[order]
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        ends = np.r_[starts[1:], len(owner)]
        rest = [x[order] for x in rest]
        yield pa.RecordBatch.from_arrays(
            [pa.array(owner[starts])]
            + [pa.array([x[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()) for x in rest],
            ["text_key", *(f"c{i}" for i in range(len(rest)))],
        )

    return by_part(["i8"] * (columns + 1), work)


def _surroundings(parts: int):
    """The bytes around every shared anchor, as far as its windows reach and zero beyond."""
    reach = np.arange(-(SPAN - 1), WINDOW)

    def run(batches):
        seen: set[int] = set()
        for batch in batches:
            ids = batch.column(0).to_numpy()
            fresh = _fresh_rows(ids.tolist(), seen)
            data, offsets = fp.text_bytes(batch.column(1))
            wanted = [np.frombuffer(x, np.int64) + offsets[i] for i, x in enumerate(batch.column(2).to_pylist())]
            wanted = np.unique(np.concatenate(wanted)) if wanted else np.zeros(0, np.int64)
            for grams, row, at, near, far in anchors(data, offsets):
                keep = fresh[row] & np.isin(at, wanted, assume_unique=True)
                grams, row, at, near, far = (x[keep] for x in (grams, row, at, near, far))
                places = at[:, None] + reach
                around = data[np.clip(places, 0, len(data) - 1)]
                around[(reach < -far[:, None]) | (reach >= WINDOW - near[:, None])] = 0
                if len(at):
                    columns = [grams, ids[row], at - offsets[row], near, far, np.ascontiguousarray(around).view(f"V{len(reach)}").ravel()]
                    yield packed(grams % np.uint64(parts), columns)

    return run


def _common(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts the rows, and how many bytes each shares with the one before it."""
    width = rows.shape[1]
    order = np.argsort(np.ascontiguousarray(rows).view(f"S{width}").ravel(), kind="stable")
    differs = rows[order[1:]] != rows[order[:-1]]
    shared = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
    return order, np.r_[0, shared]


def equal_windows(around: np.ndarray, near: np.ndarray, far: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two tables (anchor, distance): the window is repeated, and it has an earlier match.

    The anchors must come in text order.
    """
    count = len(around)
    order, shared = _common(around[:, SPAN - 1 :])
    back_order, back_shared = _common(around[:, SPAN - 2 :: -1])
    repeated, later = np.zeros((count, SPAN), bool), np.zeros((count, SPAN), bool)
    ahead, behind = np.empty(count, np.int64), np.empty(count, np.int64)
    for distance in range(SPAN):
        ahead[order] = np.cumsum(shared < WINDOW - distance)
        behind[back_order] = np.cumsum(back_shared < distance)
        here = np.flatnonzero((near <= distance) & (distance <= far))
        key = ahead[here] * (count + 1) + behind[here]
        by_key = np.argsort(key, kind="stable")
        same = key[by_key[1:]] == key[by_key[:-1]]
        later[here[by_key[1:][same]], distance] = True
        repeated[here[by_key[:-1][same]], distance] = True
    return repeated | later, later


def _runs(marks: np.ndarray, owner: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of marked windows as (text, first byte, end)."""
    edge = np.diff(np.pad(marks.astype(np.int8), ((0, 0), (1, 1))), axis=1)
    row, nearest = np.nonzero(edge == 1)
    farthest = np.nonzero(edge == -1)[1] - 1
    return owner[row], at[row] - farthest, at[row] - nearest + WINDOW


def _repeats(parts: int):
    width = SPAN - 1 + WINDOW

    def work(columns):
        gram, owner, at, near, far, around = columns
        order = np.lexsort((near, at, owner))
        owner, at, near, far = owner[order], at[order], near[order], far[order]
        around = around.view(np.uint8).reshape(-1, width)[order]
        fresh = np.r_[True, (owner[1:] != owner[:-1]) | (at[1:] != at[:-1]) | (near[1:] != near[:-1])]
        owner, at, near, far, around = (x[fresh] for x in (owner, at, near, far, around))
        repeated, later = equal_windows(around, near, far)
        found = [_runs(marks, owner, at) for marks in (repeated, later)]
        text, start, end = (np.concatenate(x) for x in zip(*found))
        kind = np.repeat([0, 1], [len(found[0][0]), len(found[1][0])])
        if len(text):
            yield packed(text.view(np.uint64) % np.uint64(parts), [text, start, end, kind])

    return by_part(["u8", "i8", "i8", "i8", "i8", f"V{width}"], work)


def merged(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Overlapping or touching stretches joined, as rows (start, end)."""
    if not len(start):
        return np.zeros((0, 2), np.int64)
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    cut = np.flatnonzero(np.r_[True, start[1:] > end[:-1]])
    return np.stack([start[cut], end[np.r_[cut[1:], len(start)] - 1]], axis=1)


def repeated_spans(docs: DataFrame, work: Workspace, text_col: str = "text") -> DataFrame:
    """(text_key, starts, ends, kinds): each text's stretches of repeated windows, as arrays of 8-byte integers.

    Kind 0 holds all repeated windows, kind 1 those with an earlier match.
    ``text_key`` is ``xxhash64`` of the text. Whole copies of a text do not
    count as matches here.
    """
    spark = docs.sparkSession
    texts = docs.where(F.octet_length(text_col) >= WINDOW).select(
        F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text")
    )
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = parts_for(spark, size // (SPAN // 2), PART_ANCHORS)
    shared = dealt(texts.mapInArrow(_dealt_anchors(parts), packed_schema(3)), parts).mapInArrow(
        _shared_anchors(parts), packed_schema(2)
    )
    places = dealt(shared, parts).mapInArrow(_per_text(1), "text_key long, c0 binary")
    around = texts.join(places, "text_key").select("text_key", "text", "c0")
    repeats = dealt(around.mapInArrow(_surroundings(parts), packed_schema(6)), parts).mapInArrow(
        _repeats(parts), packed_schema(4)
    )
    return work.write(dealt(repeats, parts).mapInArrow(_per_text(3), "text_key long, c0 binary, c1 binary, c2 binary"))


def _whole_copies(rows: DataFrame) -> DataFrame:
    """(text_key, first) of every text that several rows have: the smallest of their ids, nulls last, and how many rows have that id."""
    same = rows.where(F.octet_length("text") >= WINDOW).groupBy("text_key", "doc_id").agg(F.count("*").alias("equal"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), "equal"))
    return same.groupBy("text_key").agg(first.alias("first"), F.sum("equal").alias("count")).where("count > 1").drop("count")


def _later_copies(marked: DataFrame, copies: DataFrame) -> DataFrame:
    """``marked`` with ``whole``: true on all rows of a text but one, that with the smallest id."""
    first = F.coalesce(F.col("first.id").eqNullSafe(F.col("doc_id")), F.lit(False))
    found = marked.withColumn("whole", F.col("first").isNotNull() & ~first)
    if copies.where("first.equal > 1").isEmpty():
        return found
    # Rows with the same id and text cannot be told apart, so one of them is taken and counted out again.
    alike = F.coalesce(first & (F.col("first.equal") > 1), F.lit(False))
    taken = found.where(alike).dropDuplicates(["text_key"])
    counted = F.explode(F.transform(F.sequence(F.lit(1), F.col("first.equal")), lambda k: k > 1))
    return found.where(~alike).unionByName(taken.withColumn("whole", counted))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_first: bool = True) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row; ``kept`` is what is left of the text's bytes.

    With ``keep_first`` the first place of a repeated window stays; texts are
    in the order of their keys, and of whole copies of at least a window only
    the row with the smallest id keeps what the text keeps. Without it each
    byte of every repeated window goes, and so do all whole copies.
    Null and empty texts stay empty. Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "repeats")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).withColumn(
        "text_key", F.xxhash64("text")
    )
    spans = repeated_spans(rows, work)
    if keep_first:
        copies = work.write(_whole_copies(rows))
        marked = _later_copies(rows.join(spans.join(copies, "text_key", "full_outer"), "text_key", "left"), copies)
    else:
        copies = rows.where(F.octet_length("text") >= WINDOW).groupBy("text_key").count().where("count > 1")
        marked = rows.join(spans.join(copies, "text_key", "full_outer"), "text_key", "left").withColumn("whole", F.col("count").isNotNull())
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            ids, texts, whole, *found = (batch.column(i) for i in range(6))
            out = []
            for text, copied, start, end, kind in zip(texts.to_pylist(), whole.to_pylist(), *(x.to_pylist() for x in found)):
                text = (text or "").encode()
                if copied:
                    gone = np.array([[0, len(text)]])
                elif start is None:
                    gone = np.zeros((0, 2), np.int64)
                else:
                    start, end, kind = (np.frombuffer(x, np.int64) for x in (start, end, kind))
                    chosen = kind == int(keep_first)
                    gone = merged(start[chosen], end[chosen])
                edges = [0, *gone.ravel().tolist(), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((len(text), len(text) - len(kept), len(gone), kept))
            columns = list(zip(*out)) or [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [ids, *(pa.array(x, kind) for x, kind in zip(columns, kinds))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return marked.select("doc_id", "text", "whole", "c0", "c1", "c2").mapInArrow(
        run, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary"
    )

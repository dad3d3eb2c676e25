"""Benchmark items that training documents contain, also when they were edited.

Runs of four words from the items are the seeds: all rare ones, and the rarest
of every stretch of an item, so that each part of it leads to the item however
many items share that part.  A document that shares a seed is aligned with the
item around that place by the Smith-Waterman method over words, which allows
for replaced, missing and added words.

Benchmarks are small next to a corpus, but nothing here relies on it: items
are sent to the tasks in slices of bounded size, and each slice reads the
documents once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import fingerprints as fp
from .workspace import Workspace

#: A copy with at most every fifth word replaced keeps a run of this length, however the edits are spread.
SEED_WORDS = 4
#: Shorter items are common wording and match nothing.
LEAST_WORDS = 5
#: A seed that more items share than this may be common wording and is kept only where its stretch has no rarer one.
RARE_ITEMS = 3
#: Seeds in a stretch. Every run of this many seeds keeps its rarest, so any 11 words of an item lead to it.
STRETCH = 8
#: Alignment score (a word in common counts 1, an edit -1) for each word of the item: 80 % of its words at least.
LEAST_SCORE = 0.6
SLICE_BYTES = 32 << 20


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """The best local alignment's score and where it ends in the passage."""
    best, end = 0, 0
    along = np.arange(len(passage) + 1)
    above = np.zeros(len(passage) + 1, np.int64)
    for word in item:
        row = np.zeros_like(above)
        row[1:] = np.maximum(0, above[:-1] + np.where(passage == word, 1, -1))
        row = np.maximum(row, above - 1)
        row = np.maximum.accumulate(row + along) - along  # words added to the passage
        if row.max() > best:
            best, end = int(row.max()), int(row.argmax())
        above = row
    return best, end


def telling(counts: np.ndarray) -> np.ndarray:
    """Marks the seeds of an item that are kept, from the number of items that hold each."""
    keep = counts <= RARE_ITEMS
    if keep.all():
        return keep
    width = min(STRETCH, len(counts))
    stretches = np.lib.stride_tricks.sliding_window_view(counts, width)
    at, within = np.nonzero(stretches == stretches.min(axis=1, keepdims=True))
    keep[at + within] = True
    return keep


class Items:
    """One slice of the benchmark: word fingerprints of each item and the seeds that lead to it.

    ``shared`` holds the seeds that several items of the whole benchmark have,
    in ascending order, and ``holders`` the number of those items.
    """

    def __init__(self, texts: list[str | None], shared: np.ndarray, holders: np.ndarray) -> None:
        words, first = fp.word_hashes(*fp.text_bytes(pa.array(texts, pa.string())))
        self.words = [words[a:b] for a, b in zip(first[:-1], first[1:])]
        grams = [fp.ngram_hashes(w if len(w) >= LEAST_WORDS else w[:0], SEED_WORDS) for w in self.words]
        seeds = np.concatenate([np.zeros(0, np.uint64), *grams])
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(g)) for g in grams)])
        counts = np.ones(len(seeds), np.int64)
        if len(shared):
            near = np.minimum(np.searchsorted(shared, seeds), len(shared) - 1)
            counts = np.where(shared[near] == seeds, holders[near], 1)
        cuts = np.cumsum([0, *map(len, grams)])
        kept = np.concatenate([np.zeros(0, bool), *(telling(counts[a:b]) for a, b in zip(cuts[:-1], cuts[1:]))])
        order = np.argsort(seeds[kept], kind="stable")
        self.seeds, self.item, self.place = seeds[kept][order], item[kept][order], place[kept][order].astype(np.int64)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.seeds & np.uint64((1 << 20) - 1)).astype(np.int64)] = True

    def matches(self, words: np.ndarray, grams: np.ndarray) -> list[tuple[int, int, int, float]]:
        """(item, first word, words, score for each word of the item) of every place in a document that holds an item."""
        at = np.flatnonzero(self.maybe[(grams & np.uint64((1 << 20) - 1)).astype(np.int64)])
        low, high = (np.searchsorted(self.seeds, grams[at], side) for side in ("left", "right"))
        hits = {
            (int(self.item[k]), int(a) - int(self.place[k]))
            for a, i, j in zip(at[high > low], low[high > low], high[high > low])
            for k in range(i, j)
        }
        found, done = [], {}
        for item, start in sorted(hits):
            own = self.words[item]
            if start < done.get(item, -(1 << 62)):
                continue
            slack = len(own) // 4 + 1
            lo, hi = max(0, start - slack), start + len(own) + slack
            if np.isin(own, words[lo:hi]).sum() < LEAST_SCORE * len(own):
                continue  # Too few words in common for the score, whatever their order.
            score, end = align(own, words[lo:hi])
            if score >= LEAST_SCORE * len(own):
                found.append((item, max(lo, lo + end - len(own)), min(end, len(own)), score / len(own)))
                done[item] = lo + end
        return found


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(slice, seed) for the distinct seeds of every item."""
    for batch in batches:
        words, first = fp.word_hashes(*fp.text_bytes(batch.column(1)))
        seeds = [np.unique(fp.ngram_hashes(words[a:b], SEED_WORDS)) for a, b in zip(first[:-1], first[1:])]
        slices = np.repeat(batch.column(0).to_numpy(), [len(x) for x in seeds])
        yield pa.RecordBatch.from_arrays([pa.array(slices), pa.array(np.concatenate([np.zeros(0, np.uint64), *seeds]).view(np.int64))], ["slice", "seed"])


def _slices(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[tuple[pa.Array, Items]]:
    """The benchmark's items with their ids, in slices of about ``SLICE_BYTES`` of text at most."""
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(text_col).alias("text")).where(F.octet_length("text") > 0)
    count = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SLICE_BYTES)
    if not count:
        return
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(count))
    seeds = items.select(part.alias("slice"), "text").mapInArrow(_item_seeds, "slice long, seed long")
    held = seeds.groupBy("seed").agg(F.count("*").alias("holders"), F.collect_set("slice").alias("slices")).where("holders > 1")
    held = Workspace(benchmark.sparkSession, "benchmark").write(held)
    for k in range(count):
        table = items.where(part == k).toArrow()
        known = held.where(F.array_contains("slices", F.lit(k).cast("long"))).select("seed", "holders").toArrow()
        shared, holders = known.column(0).to_numpy().view(np.uint64), known.column(1).to_numpy()
        order = np.argsort(shared)
        yield table.column("item_id").combine_chunks(), Items(table.column("text").to_pylist(), shared[order], holders[order])


def _matches(column: pa.Array, known: Items) -> list[tuple[int, int, int, int, float]]:
    """(row, item, first word, words, similarity) of every match in a column of texts."""
    words, first = fp.word_hashes(*fp.text_bytes(column))
    found = []
    for row, (lo, hi) in enumerate(zip(first[:-1], first[1:])):
        own = words[lo:hi]
        found += [(row, *match) for match in known.matches(own, fp.ngram_hashes(own, SEED_WORDS))]
    return found


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, similarity) for every place where a document holds an item.

    Case does not matter. Items of fewer than five words, null and empty
    texts match nothing. Repeated items and documents are reported each.
    Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_types = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    schema = f"doc_id {id_types[0]}, item_id {id_types[1]}, first_word long, n_words long, similarity double"

    def among(ids: pa.Array, known: Items):
        def run(batches):
            for batch in batches:
                found = _matches(batch.column(1), known)
                row, item, start, length, score = zip(*found) if found else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row, pa.int64())), ids.take(pa.array(item, pa.int64())), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(score, pa.float64())],
                    ["doc_id", "item_id", "first_word", "n_words", "similarity"],
                )

        return rows.mapInArrow(run, schema)

    found = [among(*part) for part in _slices(benchmark, item_col, item_text_col)]
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], schema)


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that hold an item; all columns stay as they are."""

    def clean(known: Items):
        def run(batches):
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[match[0] for match in _matches(batch.column(batch.schema.get_field_index(text_col)), known)]] = False
                yield batch.filter(pa.array(keep))

        return run

    for _, known in _slices(benchmark, item_col, item_text_col):
        docs = docs.mapInArrow(clean(known), docs.schema)
    return docs

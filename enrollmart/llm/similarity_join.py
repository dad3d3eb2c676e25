"""Documents that share at least four fifths of their word shingles, and the groups they form.

The join is exact and never lists the pairs of a group:

1. Documents with the same shingle set are one class from the start.
2. Under 80 % of a set's shingles in other classes means no partner. A fixed
   quarter of all shingle values, counted over all documents, settles this
   for most classes: those with more than a fifth of their set unshared there
   leave. The others deal out their whole sets by shingle value, and the same
   test on these is final.
3. The rest is ordered from rare to frequent. Two similar sets must share one
   of their first ``m - ceil(0.8 n) + 1`` shingles, so classes that share such
   a prefix shingle fall into the same candidate block.
4. Inside a block each class looks up its prefix. While many candidates
   remain and the next posting list is cheaper than verifying them, the prefix
   grows by one shingle and a candidate must share one more. Survivors are
   verified by their exact overlap. Classes that are already connected are not
   compared again, so a block returns at most one link for each class.

Blocks of more than ``BLOCK_CLASSES`` classes are split into chunks, and every
pair of chunks is one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import fingerprints as fp
from .components import connected_components
from .workspace import Workspace, by_part, dealt, packed, packed_schema, parts_for, row_key, shuffle_partitions

SHINGLE_WORDS = 5
PERCENT = 80
BLOCK_CLASSES = 3000
BLOCK_SHINGLES = 4_000_000
FLUSH_SHINGLES = 4_000_000
PART_SHINGLES = 1_000_000
#: Text keys that are sent to every task to spare the texts a shuffle, 8 bytes each; more of them are joined.
BROADCAST_KEYS = 4_000_000
#: Shingles with a value below this are counted first, a little over a quarter of all.
SAMPLED_BELOW = int(0.27 * (1 << 64))


def needed(size):
    """Shingles that a set of this size shares with any partner: ceil(PERCENT % of it)."""
    return -(-size * PERCENT // 100)


def set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit fingerprint of a shingle set."""
    total = np.add.reduce(fp.mix(shingles), dtype=np.uint64) + np.uint64(len(shingles))
    return int(fp.mix(np.array([total]))[0].astype(np.int64))


def _sets(batch: pa.RecordBatch, column: int):
    words, first = fp.word_hashes(*fp.text_bytes(batch.column(column)))
    return fp.shingle_sets(words, first, SHINGLE_WORDS)


def sampled(shingles: np.ndarray) -> np.ndarray:
    """The part of a sorted set that is counted first."""
    return shingles[: np.searchsorted(shingles, np.uint64(SAMPLED_BELOW))]


def shingle_classes(docs: DataFrame, id_type: str) -> DataFrame:
    """(doc_id, text_key, class_key, n_shingles, n_sampled) for each row; the class is null for a document without words."""

    def run(batches):
        for batch in batches:
            keys, sizes, early = [], [], []
            for shingles in _sets(batch, 2):
                keys.append(set_key(shingles) if len(shingles) else None)
                sizes.append(len(shingles))
                early.append(len(sampled(shingles)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(x, pa.int64()) for x in (keys, sizes, early))],
                ["doc_id", "text_key", "class_key", "n_shingles", "n_sampled"],
            )

    columns = f"doc_id {id_type}, text_key long, class_key long, n_shingles long, n_sampled long"
    return docs.select("doc_id", F.xxhash64("text"), "text").mapInArrow(run, columns)


def _dealt_shingles(parts: int, whole: bool):
    """(shingle, class) and, for whole sets, the set size, packed by shingle value; a class is sent once by each task."""

    def flush(sets, keys):
        sizes = np.array([len(s) for s in sets], np.int64)
        shingles = np.concatenate(sets)
        owners = np.repeat(np.array(keys, np.int64), sizes)
        columns = [shingles, owners, np.repeat(sizes, sizes).astype(np.int32)]
        return packed(shingles % np.uint64(parts), columns if whole else columns[:2])

    def run(batches):
        seen, sets, keys, held = set(), [], [], 0
        for batch in batches:
            for shingles in _sets(batch, 0):
                if not len(shingles) or (key := set_key(shingles)) in seen:
                    continue
                seen.add(key)
                shingles = shingles if whole else sampled(shingles)
                sets.append(shingles)
                keys.append(key)
                held += len(shingles)
                if held >= FLUSH_SHINGLES:
                    yield flush(sets, keys)
                    sets, keys, held = [], [], 0
        if sets:
            yield flush(sets, keys)

    return run


def _in_several(shingle: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entries whose shingle occurs in several classes, once each, and in how many."""
    order = np.lexsort((owner, shingle))
    ranked, held = shingle[order], owner[order]
    order = order[np.r_[True, (ranked[1:] != ranked[:-1]) | (held[1:] != held[:-1])]]
    ranked = shingle[order]
    starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
    found = np.diff(np.r_[starts, len(ranked)])
    found = np.repeat(found, found)
    return order[found > 1], found[found > 1].astype(np.uint32)


def _sampled_shared(parts: int):
    """How many of its sampled shingles each class shares, within one part, packed by class."""

    def work(columns):
        entries, _ = _in_several(*columns)
        if len(entries):
            owner, count = np.unique(columns[1][entries], return_counts=True)
            yield packed(owner.view(np.uint64) % np.uint64(parts), [owner, count.astype(np.int32)])

    return by_part(["u8", "i8"], work)


def _summed():
    """(class_key, n_shared) from the counts of all parts."""

    def work(columns):
        owner, group = np.unique(columns[0], return_inverse=True)
        shared = np.bincount(group, columns[1]).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(shared)], ["class_key", "n_shared"])

    return by_part(["i8", "i4"], work)


def _shared_shingles(parts: int):
    """From one part's entries those whose shingle occurs in several classes, packed by class."""

    def work(columns):
        shingle, owner, size = columns
        entries, found = _in_several(shingle, owner)
        if len(entries):
            owner = owner[entries]
            yield packed(owner.view(np.uint64) % np.uint64(parts), [owner, shingle[entries], size[entries], found])

    return by_part(["u8", "i8", "i4"], work)


def _candidate_classes():
    """Classes that keep enough shared shingles, with these in order from rare to frequent."""

    def work(columns):
        owner, shingle, size, found = columns
        order = np.lexsort((shingle, found, owner))
        owner, shingle, size = owner[order], shingle[order], size[order]
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        ends = np.r_[starts[1:], len(owner)]
        keep = ends - starts >= needed(size[starts].astype(np.int64))
        starts, ends = starts[keep], ends[keep]
        if len(starts):
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(owner[starts]),
                    pa.array(size[starts].astype(np.int64)),
                    pa.array([shingle[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                ],
                ["class_key", "size", "shingles"],
            )

    return by_part(["i8", "u8", "i4", "u4"], work)


def _prefixes(batches):
    """(shingle, class) for the shortest prefix in which every partner shows up."""
    for batch in batches:
        keys, sizes, sets = (batch.column(i).to_pylist() for i in range(3))
        sets = [np.frombuffer(s, np.int64)[: len(s) // 8 - needed(n) + 1] for n, s in zip(sizes, sets)]
        if sets:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(sets)), pa.array(np.repeat(np.array(keys), [len(s) for s in sets]))],
                ["shingle", "class_key"],
            )


def links_within(sizes: np.ndarray, sets: list[np.ndarray], chunk: np.ndarray) -> list[tuple[int, int]]:
    """A spanning set of the links between classes; with two chunks, of those across the chunks.

    ``sets`` hold the shared shingles in one common order from rare to frequent.
    """
    count = len(sets)
    lengths = np.array([len(s) for s in sets])
    begin = np.r_[0, np.cumsum(lengths)]
    value, posting = np.unique(np.concatenate(sets), return_inverse=True)
    by_value = np.argsort(posting, kind="stable")
    holder = np.repeat(np.arange(count), lengths)[by_value]
    at = np.r_[0, np.cumsum(np.bincount(posting, minlength=len(value)))]
    across = chunk.min() != chunk.max()
    root, links = np.arange(count), []

    def sharing(shingles):
        return np.bincount(np.concatenate([holder[at[p] : at[p + 1]] for p in shingles]), minlength=count)

    for i in range(count):
        own = posting[begin[i] : begin[i + 1]]
        size = int(sizes[i])
        length, least = len(own) - needed(size) + 1, 1
        shared = sharing(own[:length])
        open_ = (root != root[i]) & (100 * np.minimum(sizes, size) >= PERCENT * np.maximum(sizes, size))
        if across:
            open_ &= chunk != chunk[i]
        left = np.count_nonzero(open_ & (shared >= least))
        while left and length < len(own) and at[own[length] + 1] - at[own[length]] < left * (len(own) - length):
            shared[holder[at[own[length]] : at[own[length] + 1]]] += 1
            length, least = length + 1, least + 1
            left = np.count_nonzero(open_ & (shared >= least))
        if not left:
            continue
        maybe = open_ & (shared >= least)
        if length < len(own):
            shared = shared + sharing(own[length:])
        for j in np.flatnonzero(maybe & (100 * shared >= PERCENT * (size + sizes - shared))):
            if root[j] != root[i]:
                links.append((i, int(j)))
                root[root == root[j]] = root[i]
    return links


def _block_links(block):
    import pandas as pd

    block = block.drop_duplicates("class_key")
    keys = block["class_key"].to_numpy()
    sets = [np.frombuffer(s, np.int64) for s in block["shingles"]]
    found = links_within(block["size"].to_numpy(), sets, block["chunk"].to_numpy())
    return pd.DataFrame({"a": [keys[i] for i, _ in found], "b": [keys[j] for _, j in found]}, dtype="int64")


def _blocks(candidates: DataFrame, groups: DataFrame) -> DataFrame:
    """Candidate classes dealt to blocks; those of a large group once for each pair of chunks they are in."""
    sized = candidates.join(groups.withColumnRenamed("node", "class_key"), "class_key")
    chunks = F.ceil(
        F.greatest(F.count("*") / BLOCK_CLASSES, F.sum(F.octet_length("shingles")) / (8 * BLOCK_SHINGLES))
    )
    counts = sized.groupBy("component").agg(chunks.alias("chunks"))
    bins = 8 * shuffle_partitions(candidates.sparkSession)
    mine = F.pmod(F.xxhash64("class_key"), F.col("chunks"))
    return (
        sized.join(counts, "component")
        .withColumn("chunk", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
        .select(
            F.when(F.col("chunks") > 1, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(bins))).alias("block"),
            F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"),
            "chunk", "class_key", "size", "shingles",
        )
    )


def _with_shared_sample(rows: DataFrame, classes: DataFrame, wide: int) -> DataFrame:
    """(text_key, n_shingles) of one text for each class that the sampled shingles leave in."""
    parts = parts_for(rows.sparkSession, (classes.agg(F.sum("n_sampled")).first()[0] or 0), PART_SHINGLES)
    counts = dealt(rows.select("text").mapInArrow(_dealt_shingles(parts, whole=False), packed_schema(2)), parts)
    counts = dealt(counts.mapInArrow(_sampled_shared(wide), packed_schema(2)), wide)
    shared = counts.mapInArrow(_summed(), "class_key long, n_shared long")
    distinct = classes.where("n_shingles > 0").groupBy("class_key", "n_shingles", "n_sampled").agg(F.min("text_key").alias("text_key"))
    unshared = F.col("n_sampled") - F.coalesce("n_shared", F.lit(0))
    most = F.floor(F.col("n_shingles") * (100 - PERCENT) / 100)
    return distinct.join(shared, "class_key", "left").where(unshared <= most).select("text_key", "n_shingles")


def similarity_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str | Column = "text") -> DataFrame:
    """(doc_id, n_shingles, class_key, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links of at
    least 80 % similarity. Rows with the same id are separate documents. A row
    without words has no links and is its own component. Rows with a null id
    take part; they get the smallest id of their group, or null if it has none.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "similarity")
    text = F.col(text_col) if isinstance(text_col, str) else text_col
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    classes = work.write(shingle_classes(rows, rows.schema["doc_id"].dataType.simpleString()))
    wide = shuffle_partitions(spark)
    maybe = work.write(_with_shared_sample(rows, classes, wide))
    count, total = maybe.agg(F.count("*"), F.sum("n_shingles")).first()
    parts = parts_for(spark, total or 0, PART_SHINGLES)
    keys = maybe.select("text_key")
    keys = F.broadcast(keys) if count <= BROADCAST_KEYS else keys
    texts = rows.join(keys, F.xxhash64("text") == F.col("text_key"), "left_semi").select("text")
    shared = dealt(texts.mapInArrow(_dealt_shingles(parts, whole=True), packed_schema(3)), parts)
    shared = shared.mapInArrow(_shared_shingles(wide), packed_schema(4))
    candidates = work.write(
        dealt(shared, wide).mapInArrow(_candidate_classes(), "class_key long, size long, shingles binary")
    )
    prefixes = candidates.mapInArrow(_prefixes, "shingle long, class_key long")
    lowest = prefixes.groupBy("shingle").agg(F.min("class_key").alias("lowest"))
    groups = connected_components(prefixes.join(lowest, "shingle").select("class_key", "lowest"), work)
    links = _blocks(candidates, groups).groupBy("block", "low", "high").applyInPandas(_block_links, "a long, b long")
    linked = work.write(connected_components(links, work).withColumnRenamed("node", "class_key"))
    placed = classes.join(linked, "class_key", "left").withColumn("component", F.coalesce("component", "class_key"))
    smallest = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return placed.join(smallest, "component", "left").select(
        "doc_id",
        "n_shingles",
        "class_key",
        F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id"),
    )


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of similar documents: that with the smallest id.

    Rows without words belong to no group and stay. Rows that are equal in
    every column count as one document.
    """
    keyed = docs.select(row_key(docs, id_col).alias("_key"), F.struct("*").alias("_row"))
    groups = similarity_groups(keyed.select("_key", F.col(f"_row.{text_col}").alias("text")), "_key")
    rows = groups.groupBy("doc_id").agg(F.count("*").alias("equal"), (F.min("component_id") == F.col("doc_id")).alias("stays"))
    rows = Workspace(docs.sparkSession, "one-of-each").write(rows.where("not stays or equal > 1").withColumnRenamed("doc_id", "_key"))
    single = keyed.join(rows, "_key", "left_anti")
    repeated = keyed.join(rows.where("stays"), "_key", "left_semi").dropDuplicates(["_key"])
    return single.unionByName(repeated).select("_row.*")

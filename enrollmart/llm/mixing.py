"""Mixing sources to target weights with a low-discrepancy schedule.

The documents of each source are shuffled by a hash and laid end to end, as
one stream of words that may be passed up to ``MAX_PASSES`` times and is cut
into blocks of ``BLOCK_WORDS``.  Slot k of the mix takes the point
``frac(k * golden ratio)``; the source whose share of the line from 0 to 1
holds that point supplies its next block.  Any stretch of the mix therefore
has the target proportions, with no random clumps, and a rerun gives the
same mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.keys import ordered_key
from .workspace import Workspace, row_key

BLOCK_WORDS = 128
MAX_PASSES = 3
WEIGHTS = (1, 2, 3)
GROUP_ROWS = 4_000
GOLDEN = (math.sqrt(5) - 1) / 2


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def running_total(df: DataFrame, group: str, chunk: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of ``group``.

    ``chunk`` numbers stretches of the order that each fit one task, so a
    group of any size is summed in parallel: within chunks, then over chunks.
    """
    inside = Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    chunks = df.groupBy(group, chunk).agg(F.sum(value).alias("_sum"))
    above = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(group, chunk, F.coalesce(F.sum("_sum").over(above), F.lit(0)).alias("_before"))
    return (
        df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(chunks, [group, chunk])
        .withColumn(name, (F.col("_inside") + F.col("_before")).cast("long"))
        .drop("_inside", "_before")
    )


def target_shares(sources: DataFrame) -> DataFrame:
    """Add ``target`` to rows (weight, source_size): shares of all words by weight, each at most ``MAX_PASSES`` times its source."""
    cap = MAX_PASSES * F.col("source_size")
    total, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    rate, before = (total or 0) / (weights or 1), -1.0
    while rate > before:  # every pass caps at least one more source
        full = cap < F.col("weight") * F.lit(rate)
        capped, free = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        before, rate = rate, ((total or 0) - (capped or 0)) / free if free else rate
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(rate), cap.cast("double")))


def placed_documents(docs: DataFrame, work: Workspace, id_col: str, text_col: str, source_col: str) -> tuple[DataFrame, DataFrame]:
    """Documents with their place in their source's shuffled stream, and the sources with their targets."""
    sized = work.write(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
            F.pmod(F.xxhash64(F.lit(11), id_col, text_col), F.lit(1 << 31)).alias("shuffle"),
        )
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    sources = ordered_key(sources, [F.col("source").isNull(), "source"], "source_number", start=0)
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("source_number") % len(WEIGHTS) + 1).cast("int"))
    sources = work.write(target_shares(sources.withColumn("weight", weight)))
    chunks = F.ceil(F.col("rows") / GROUP_ROWS)
    named = sized.join(
        sources.select(F.col("source").alias("_source"), "source_number", "rows"), F.col("source").eqNullSafe(F.col("_source"))
    ).withColumn("chunk", F.floor(F.col("shuffle") * chunks / (1 << 31)))
    placed = running_total(named, "source_number", "chunk", ["shuffle", "doc_id", "size"], "size", "start")
    return work.write(placed.select("doc_id", "source_number", "size", "start")), sources


def schedule(sources: DataFrame) -> DataFrame:
    """(slot, source_number, block) for every slot of the mix; a source's blocks are numbered in slot order."""
    spark = sources.sparkSession
    shares = sources.select("source_number", F.round("target").cast("long").alias("share"), F.lit(0).alias("all"))
    shares = running_total(
        shares.withColumn("chunk", F.floor(F.col("source_number") / GROUP_ROWS)), "all", "chunk", ["source_number"], "share", "low"
    )
    total, count = sources.agg(F.sum(F.round("target").cast("long")), F.count("*")).first()
    total = total or 0
    cells = max(1024, 4 * count)
    width = max(1, -(-total // cells))
    lines = shares.where("share > 0").select(
        "source_number", "low", (F.col("low") + F.col("share")).alias("high"),
        F.explode(F.sequence(F.floor(F.col("low") / width), F.floor((F.col("low") + F.col("share") - 1) / width))).alias("cell"),
    )
    # Two factors keep the fraction exact to about 33 bits for a trillion slots.
    high, low = F.floor(F.col("id") / (1 << 20)), F.pmod("id", F.lit(1 << 20))
    point = F.pmod(high * math.fmod(GOLDEN * (1 << 20), 1) + low * GOLDEN, F.lit(1.0))
    slots = spark.range(-(-total // BLOCK_WORDS)).select(
        F.col("id").alias("slot"), F.least(F.floor(point * total), F.lit(total - 1)).alias("point")
    )
    slots = slots.withColumn("cell", F.floor(F.col("point") / width))
    chosen = slots.join(lines, "cell").where("point >= low and point < high").select("slot", "source_number", F.lit(1).alias("one"))
    chosen = chosen.withColumn("chunk", F.floor(F.col("slot") / GROUP_ROWS))
    return running_total(chosen, "source_number", "chunk", ["slot"], "one", "block").select("slot", "source_number", "block")


def mixed(placed: DataFrame, sources: DataFrame) -> DataFrame:
    """(slot, source_number, start, first_word, words): which words of which document each slot takes.

    ``start`` names the document by its place in the source's stream.
    """
    sizes = sources.select("source_number", "source_size", "target")
    passes = placed.where("size > 0").join(sizes, "source_number").withColumn(
        "at", F.explode(F.transform(F.sequence(F.lit(0), F.lit(MAX_PASSES - 1)), lambda k: k * F.col("source_size") + F.col("start")))
    )
    # No slot lies further than a few blocks beyond its source's target.
    passes = passes.where(F.col("at") < F.col("target") + 64 * BLOCK_WORDS)
    pieces = passes.withColumn(
        "block",
        F.explode(F.sequence(F.floor(F.col("at") / BLOCK_WORDS), F.floor((F.col("at") + F.col("size") - 1) / BLOCK_WORDS))),
    )
    first = F.greatest(F.col("block") * BLOCK_WORDS, F.col("at"))
    last = F.least((F.col("block") + 1) * BLOCK_WORDS, F.col("at") + F.col("size"))
    pieces = pieces.select("source_number", "block", "start", (first - F.col("at")).alias("first_word"), (last - first).alias("words"))
    return schedule(sources).join(pieces, ["source_number", "block"])


def taken_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row of ``docs``.

    ``taken`` counts the words that the mix takes from the row, repeats
    included. Rows without words take part with size 0. A null source is a
    source like others. Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "mix")
    placed, sources = placed_documents(docs, work, id_col, text_col, source_col)
    taken = mixed(placed, sources).groupBy("source_number", "start").agg(F.sum("words").alias("taken"))
    taken = taken.withColumn("has_words", F.lit(True))
    return (
        placed.withColumn("has_words", F.col("size") > 0)
        .join(taken, ["source_number", "start", "has_words"], "left")
        .join(sources.select("source_number", "source_size", "target"), "source_number")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that the mix takes words from, with ``mix_words``: how many, repeats included.

    Rows that are equal in every column share their words evenly.
    """
    keyed = docs.select(row_key(docs, id_col).alias("_key"), F.struct("*").alias("_row"))
    flat = keyed.select("_key", F.col(f"_row.{text_col}").alias("text"), F.col(f"_row.{source_col}").alias("source"))
    taken = taken_words(flat, "_key").groupBy(F.col("doc_id").alias("_key")).agg(F.ceil(F.avg("taken")).alias("mix_words"))
    return keyed.join(taken.where("mix_words > 0"), "_key").select("_row.*", "mix_words")

"""Token counts of the documents in flat token files.

Such a file is an array of token identifiers in which a separator ends each
document; it has no index.  Files are cut into blocks, every block finds its
separators with one vectorised comparison, and a running maximum over a
file's blocks tells where the document began that a block ends first.
"""

from __future__ import annotations

from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .workspace import shuffle_partitions

BLOCK_TOKENS = 1 << 20


def token_blocks(spark: SparkSession, path: str | list[str], width: int) -> DataFrame:
    """(file, block, tokens) for the token files at ``path``; ``width`` is the size of an identifier in bytes.

    Only the files' names and lengths are listed first. Each task then reads
    the byte ranges of its own blocks, so files may have any size, and one
    large file keeps the whole cluster busy. The store must be one that
    pyarrow reads.
    """
    size = BLOCK_TOKENS * width
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    last = F.floor((F.col("length") - 1) / size)
    blocks = files.select(F.col("path").alias("file"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))

    def run(batches):
        for batch in batches:
            for file, block in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                uri = quote(file, safe="/:@")
                store, name = fs.FileSystem.from_uri(uri if "://" in uri else uri.replace("file:", "file://", 1))
                with store.open_input_file(name) as data:
                    data.seek(block * size)
                    tokens = data.read(size)
                yield pa.RecordBatch.from_arrays([pa.array([file]), pa.array([block]), pa.array([tokens], pa.binary())], ["file", "block", "tokens"])

    return blocks.repartition(shuffle_partitions(spark), "file", "block").mapInArrow(run, "file string, block long, tokens binary")


def document_lengths(blocks: DataFrame, separator: int, width: int) -> DataFrame:
    """(file, document, first_token, n_tokens) for every document, numbered from 0 in each file.

    Separators are not counted. Two in a row hold an empty document. Tokens
    after the last separator are a document too; a file that ends in a
    separator has none there. Identifiers are unsigned and little-endian.
    """

    def run(batches):
        for batch in batches:
            ends, sizes = [], []
            for block, data in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                tokens = np.frombuffer(data, f"<u{width}")
                ends.append(np.flatnonzero(tokens == separator) + block * BLOCK_TOKENS)
                sizes.append(len(tokens) + block * BLOCK_TOKENS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(batch.column(1).to_pylist(), pa.int64()), pa.array(ends, pa.list_(pa.int64())), pa.array(sizes, pa.int64())],
                ["file", "block", "ends", "size"],
            )

    found = blocks.mapInArrow(run, "file string, block long, ends array<long>, size long")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    found = found.select(
        "file",
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.max(F.array_max("ends")).over(earlier) + 1, F.lit(0)).alias("begun"),
        "ends",
        F.when(F.lead("block").over(Window.partitionBy("file").orderBy("block")).isNull(), F.col("size")).alias("closing"),
    )
    # The last block also closes a document that no separator ends.
    open_ = F.col("closing") > F.greatest("begun", F.coalesce(F.array_max("ends") + 1, F.lit(0)))
    ends = F.when(open_, F.concat("ends", F.array("closing"))).otherwise(F.col("ends"))
    starts = F.concat(F.array("begun"), F.transform(ends, lambda e: e + 1))
    return (
        found.select("file", "before", F.posexplode(F.arrays_zip(F.slice(starts, 1, F.size(ends)).alias("start"), ends.alias("end"))).alias("at", "d"))
        .select("file", (F.col("before") + F.col("at")).alias("document"), F.col("d.start").alias("first_token"), (F.col("d.end") - F.col("d.start")).alias("n_tokens"))
        # Spark takes the list of files for the size of this table and would broadcast it; it has a row for each document.
        .hint("merge")
    )

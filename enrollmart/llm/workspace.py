"""Written tables in the cluster's shared folder, and packed rows for wide shuffles.

A job that needs a result more than once writes it here, so that a lost
executor costs one task and not the whole lineage.  ``drop`` removes only
tables that the same workspace has written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_dir


class Workspace:
    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self.spark, self.root, self._count = spark, scratch_dir(spark, purpose), 0
        self._written: dict[int, str] = {}

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once and return it as read back."""
        self._count += 1
        path = f"{self.root}/{self._count}"
        df.write.parquet(path)
        back = self.spark.read.schema(df.schema).parquet(path)
        self._written[id(back)] = path
        return back

    def drop(self, table: DataFrame) -> None:
        """Remove a table that ``write`` returned, once nothing will read it again."""
        path = self._written.pop(id(table), None)
        if path:
            jvm = self.spark.sparkContext._jvm
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def row_key(df: DataFrame, id_col: str) -> Column:
    """A key that orders rows by id, nulls last, and differs for rows that differ in any column."""
    return F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.xxhash64(*map(_quoted, df.columns)).alias("rest"))


def _quoted(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def parts_for(spark: SparkSession, rows: int, rows_per_part: int) -> int:
    """How many parts a packed shuffle deals its entries to: one for each task, or more to keep to ``rows_per_part``."""
    return max(shuffle_partitions(spark), -(-rows // rows_per_part))


def packed(part: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
    """One row for each part: the entries dealt to it, each column as the bytes of one array."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else np.zeros(0, np.int64)
    ends = np.r_[cuts[1:], len(part)] if len(part) else cuts
    arrays = [pa.array(part[cuts].astype(np.int64))]
    for column in columns:
        column = column[order]
        arrays.append(pa.array([column[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, ["part", *(f"c{i}" for i in range(len(columns)))])


def packed_schema(columns: int) -> str:
    return ", ".join(["part long", *(f"c{i} binary" for i in range(columns))])


def by_part(dtypes: list[str], work: Callable[[list[np.ndarray]], Iterator[pa.RecordBatch]]):
    """A mapInArrow function for rows sorted by part: calls ``work`` once with each part's unpacked arrays."""

    def unpack(rows: list[list[bytes]]) -> list[np.ndarray]:
        return [np.frombuffer(b"".join(row[i] for row in rows), kind) for i, kind in enumerate(dtypes)]

    def run(batches):
        now, rows = None, []
        for batch in batches:
            for part, *row in zip(*(batch.column(i).to_pylist() for i in range(len(dtypes) + 1))):
                if part != now and rows:
                    yield from work(unpack(rows))
                    rows = []
                now = part
                rows.append(row)
        if rows:
            yield from work(unpack(rows))

    return run


def dealt(df: DataFrame, parts: int) -> DataFrame:
    """Packed rows brought together: all rows of a part in one task, one part after the other."""
    return df.repartition(max(shuffle_partitions(df.sparkSession), parts // 4), "part").sortWithinPartitions("part")

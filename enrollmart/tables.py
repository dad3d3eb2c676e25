"""Reading a folder of Parquet tables, and the run-scoped intermediate tables.

Jobs take the folder that holds the tables (``<folder>/<name>.parquet``).
The typed and standardized tables are written once per session and state of
the folder, so new input files are seen by the next call.  They are kept
under the shared checkpoint folder and read back by every job that needs
them, so a dozen reports over the cleaned data do not each re-run the
cleaning stage.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators.partitioning import spread
from .plans import standardize as std
from .plans.star import Star
from .schema import STAR_TABLES
from .session import path_exists, scratch_dir

_LOCK = threading.RLock()
_WRITTEN: dict[tuple[str, str, str], str] = {}
_STARS: dict[tuple[str, str, str], Star] = {}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Whether the table exists, in any store that Spark can read."""
    return path_exists(spark, table_path(data_dir, name))


def _memo_key(spark: SparkSession, data_dir: str, what: str) -> tuple[str, str, str]:
    """Names a written table by session and by the files it was made from, with their sizes and times."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(data_dir)
    state = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return (spark.sparkContext.applicationId, f"{data_dir} {state[0]} {state[1]}", what)


def _materialized(spark: SparkSession, data_dir: str, what: str, build) -> DataFrame:
    key = _memo_key(spark, data_dir, what)
    with _LOCK:
        path = _WRITTEN.get(key)
        if path is None:
            path = scratch_dir(spark, what)
            build(path)
            _WRITTEN[key] = path
    return spark.read.parquet(path)


def typed_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """enrollment_raw after typing, with reject reasons, written once."""
    return _materialized(
        spark,
        data_dir,
        "typed",
        lambda path: std.type_raw_cells(spread(read_table(spark, data_dir, "enrollment_raw"))).write.mode("overwrite").parquet(path),
    )


def standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standardized table with lineage columns, written once."""
    def build(path: str) -> None:
        std.write_standardized(std.standardize_typed(typed_raw(spark, data_dir)), path)

    return _materialized(spark, data_dir, "standardized", build)


def forget(spark: SparkSession) -> None:
    """Drop this session's memo (the written folders stay until the run's scratch is cleared)."""
    app = spark.sparkContext.applicationId
    with _LOCK:
        for memo in (_WRITTEN, _STARS):
            for key in [k for k in memo if k[0] == app]:
                del memo[key]


def built_star(spark: SparkSession, data_dir: str) -> Star:
    """The star of this folder's enrollment_raw; each of its tables is built once per session, when first asked for."""
    key = _memo_key(spark, data_dir, "star")
    with _LOCK:
        if key not in _STARS:
            _STARS[key] = Star(standardized(spark, data_dir))
        return _STARS[key]


def given_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The loaded star in this folder: every warehouse table present as ``<name>.parquet``."""
    return {name: read_table(spark, data_dir, name) for name in STAR_TABLES if has_table(spark, data_dir, name)}


def materialize(spark: SparkSession, data_dir: str, what: str, build) -> DataFrame:
    """Write ``build()``'s DataFrame once per session and folder, and read it back."""
    return _materialized(spark, data_dir, what, lambda path: build().write.mode("overwrite").parquet(path))

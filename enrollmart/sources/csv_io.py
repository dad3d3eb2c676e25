"""Headered UTF-8 CSV: a scan that keeps every value as text and a sink that alters nothing.

Spark's CSV defaults trim whitespace on write and read an empty field as
null; both are turned off here so values survive a round trip exactly.
Quotes are doubled inside quoted fields.  Files are read with ``multiLine``
so quoted line breaks stay inside their field; such files are read whole,
one task per file, so the sink starts a new file every ``FILE_ROWS`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import NA_TOKENS

# A null marker no real cell holds, so that an empty field reads as ''.
_NO_NULL = "\u0000\u0001no-null\u0001\u0000"

FILE_ROWS = 250_000

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, file_rows: int = FILE_ROWS) -> None:
    """Write ``df`` as headered UTF-8 CSV under ``path``, replacing earlier output.

    Null becomes an empty field; a field holding the separator, a quote or a
    line break is quoted with quotes doubled; nothing else changes.
    """
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    text.write.mode("overwrite").options(**_COMMON, emptyValue='""', nullValue="", maxRecordsPerFile=file_rows).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read headered CSV with quote handling only: every field is its exact text, empty is ''."""
    reader = spark.read.options(**_COMMON, multiLine="true", nullValue=_NO_NULL, emptyValue="", inferSchema="false")
    df = reader.csv(path)
    if columns is not None:
        df = df.select(*columns)
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in df.columns])


def scan_csv(spark: SparkSession, path: str, na_tokens: Sequence[str] = NA_TOKENS) -> DataFrame:
    """Read headered CSV as text; a field exactly equal to an NA spelling is null."""
    df = read_csv_text(spark, path)
    return df.select(*[F.when(~F.col(c).isin(*na_tokens), F.col(c)).alias(c) for c in df.columns])

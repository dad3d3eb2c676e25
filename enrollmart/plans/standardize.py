"""The cleaning stage: raw spreadsheet text to one standardized row per (student, semester).

The steps run in a fixed order, because each one changes what the next one
sees: imputation follows file order and runs before text cleaning (so junk
such as '???' spreads), the completeness score is taken after the range
checks and imputation, and ids are normalized only after deduplication.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import parse
from ..operators import cleaning, windows
from ..schema import (
    ADDRESS_COL,
    AGE_HIGH,
    AGE_LOW,
    DATA_COLUMNS,
    DATE_COLUMNS,
    DOUBLE_COLUMNS,
    FILE_COL,
    INT_COLUMNS,
    LABEL_COLUMNS,
    ORDER_COL,
    SEMESTER_COL,
    STATIC_COLUMNS,
    STUDENT_COL,
    TEXT_COLUMNS,
)

REJECT_COL = "reject_reason"
MISSING_ID = "missing id"
BAD_DATE = "bad date"
# Lineage kept next to the standardized columns: the id before normalization
# and whether the semester was missing, which decide first-appearance order.
RAW_ID_COL = "raw_student_id"
SEMESTER_MISSING_COL = "semester_missing"

STANDARDIZED_SCHEMA = T.StructType(
    [T.StructField(ORDER_COL, T.LongType(), False)]
    + [
        T.StructField(
            c,
            T.IntegerType() if c in INT_COLUMNS
            else T.DoubleType() if c in DOUBLE_COLUMNS
            else T.DateType() if c in DATE_COLUMNS
            else T.StringType(),
            False,
        )
        for c in DATA_COLUMNS
    ]
)


@dataclass(frozen=True)
class SkewSettings:
    """Group size above which a student's history is split into chunks of rows; None splits none."""

    hot_rows: int | None = windows.HOT_ROWS
    chunk_rows: int = windows.CHUNK_ROWS


def type_raw_cells(raw: DataFrame) -> DataFrame:
    """Parse raw text into declared types once and tag rows to quarantine.

    NA spellings become null in every data column; numbers and dates that do
    not have the accepted shape become null.  ``reject_reason`` is
    'missing id' without a student id, else 'bad date' when a non-null date
    cell did not parse, else null.
    """
    cleaned = cleaning.null_na_tokens(raw, DATA_COLUMNS)
    parsers = {INT_COLUMNS: parse.parse_int, DOUBLE_COLUMNS: parse.parse_double, DATE_COLUMNS: parse.parse_day}
    typed = {c: parser(F.col(c)) for columns, parser in parsers.items() for c in columns}
    # Parsed once, next to the text that tells a malformed date from a missing one.
    parsed = cleaned.withColumns({f"_{c}": value for c, value in typed.items()})
    bad_date = F.lit(False)
    for c in DATE_COLUMNS:
        bad_date = bad_date | (F.col(c).isNotNull() & F.col(f"_{c}").isNull())
    reason = (
        F.when(F.col(STUDENT_COL).isNull(), F.lit(MISSING_ID))
        .when(bad_date, F.lit(BAD_DATE))
        .otherwise(F.lit(None).cast("string"))
    )
    cells = [F.col(f"_{c}").alias(c) if c in typed else F.col(c) for c in DATA_COLUMNS]
    return parsed.select(ORDER_COL, FILE_COL, *cells, reason.alias(REJECT_COL))


def kept_rows(typed: DataFrame) -> DataFrame:
    """Rows that pass typing, without the reject column."""
    return typed.where(F.col(REJECT_COL).isNull()).drop(REJECT_COL)


def rejected_rows(typed: DataFrame) -> DataFrame:
    """Rows quarantined by typing, with their reason."""
    return typed.where(F.col(REJECT_COL).isNotNull())


def range_checked(kept: DataFrame) -> DataFrame:
    """Phone repair, then the age range and positive-fee checks."""
    out = cleaning.repair_phone(kept, "phone")
    out = cleaning.null_out_of_range(out, "age", AGE_LOW, AGE_HIGH)
    return cleaning.null_non_positive(out, "fee")


def imputed(kept: DataFrame, skew: SkewSettings = SkewSettings()) -> DataFrame:
    """Static attributes filled from the student's other rows, in file order."""
    return cleaning.impute_from_history(
        range_checked(kept), STUDENT_COL, ORDER_COL, STATIC_COLUMNS, skew.hot_rows, skew.chunk_rows
    )


def scored(kept: DataFrame, skew: SkewSettings = SkewSettings()) -> DataFrame:
    """Imputed rows with their completeness score over the 24 data columns."""
    return cleaning.completeness_score(imputed(kept, skew), DATA_COLUMNS, "score")


def deduplicated(kept: DataFrame, skew: SkewSettings = SkewSettings()) -> DataFrame:
    """The most complete row per (raw id, semester); null semesters form one group.

    Imputation and deduplication both stay within a student, so the rows are
    shuffled once for the two.  Only students with very many rows are taken
    apart for the first and brought together again for the second.
    """
    def best(rows: DataFrame, hot_rows: int | None) -> DataFrame:
        filled = scored(rows, SkewSettings(hot_rows, skew.chunk_rows))
        return cleaning.dedup_most_complete(filled, [STUDENT_COL, SEMESTER_COL], "score", ORDER_COL)

    ordinary, hot = windows.split_hot(kept, STUDENT_COL, skew.hot_rows)
    out = best(ordinary, None)
    return out if hot is None else out.unionByName(best(hot, 0))


def finish(deduped: DataFrame) -> DataFrame:
    """Normalize text, then put sentinels in place of nulls, keeping the lineage columns."""
    out = deduped.withColumns(
        {RAW_ID_COL: F.col(STUDENT_COL), SEMESTER_MISSING_COL: F.col(SEMESTER_COL).isNull()}
    )
    out = cleaning.normalize_text(out, LABEL_COLUMNS)
    out = cleaning.normalize_address(out, [ADDRESS_COL])
    out = cleaning.fill_date_sentinel(out, DATE_COLUMNS)
    out = cleaning.fill_text_sentinel(out, TEXT_COLUMNS)
    out = cleaning.coerce_integers(out, INT_COLUMNS)
    out = cleaning.coerce_decimals(out, DOUBLE_COLUMNS)
    return out.select(ORDER_COL, *DATA_COLUMNS, RAW_ID_COL, SEMESTER_MISSING_COL)


def standardize_typed(typed: DataFrame, skew: SkewSettings = SkewSettings()) -> DataFrame:
    """Typed rows to standardized rows with lineage columns."""
    return finish(deduplicated(kept_rows(typed), skew))


def public_columns(standardized: DataFrame) -> DataFrame:
    """The standardized table's own columns, without lineage."""
    return standardized.select(ORDER_COL, *DATA_COLUMNS)


def write_standardized(standardized: DataFrame, path: str) -> None:
    """Write the standardized table as Parquet under its declared schema.

    The lineage columns are written next to it; casts make the declared
    types explicit.
    """
    exprs = [F.col(f.name).cast(f.dataType).alias(f.name) for f in STANDARDIZED_SCHEMA.fields]
    exprs += [F.col(RAW_ID_COL), F.col(SEMESTER_MISSING_COL)]
    standardized.select(*exprs).write.mode("overwrite").parquet(path)


def read_standardized(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)

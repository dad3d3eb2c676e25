"""Recovering the student behind a row whose id was never typed.

Clerks enter ``0`` when they don't know a student's id.  A person's name and
birth date often stand next to the real id elsewhere; when exactly one id
does, the row gets it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text
from ..operators.skew import join_members
from ..schema import ORDER_COL, STUDENT_COL
from ..session import ensure_checkpoint_dir

PLACEHOLDER = "0"
PERSON = ["_name", "birth_date"]


def recover_student_ids(typed: DataFrame) -> DataFrame:
    """(src_row, student_id, outcome) for every typed row, rejected ones included.

    outcome is 'given' for a known id, else 'recovered' when all rows with
    the same name and birth date and a known id agree on it, 'ambiguous' when
    they don't, and 'unmatched' without such a row, a name or a birth date.
    Names are compared without case, accents, punctuation or spacing.
    Recovered ids recover no further rows.
    """
    ensure_checkpoint_dir(typed.sparkSession)
    student = text.normalize_text(F.col(STUDENT_COL))
    name = F.regexp_replace(text.normalize_text(F.col("name")), f"[{text.WHITESPACE_CLASS}]", "")
    rows = typed.select(
        ORDER_COL,
        student.alias(STUDENT_COL),
        F.coalesce(~text.strip_unicode(student).isin("", PLACEHOLDER), F.lit(False)).alias("_known"),
        F.nullif(name, F.lit("")).alias("_name"),
        "birth_date",
    ).checkpoint()
    known = rows.where("_known and _name is not null and birth_date is not null")
    # One id behind a person shows as equal extremes, so no list of ids is gathered.
    people = known.groupBy(*PERSON).agg(F.min(STUDENT_COL).alias("_first"), F.max(STUDENT_COL).alias("_last"))
    asking = join_members(rows.where("not _known"), people, PERSON)
    outcome = F.when(F.col("_first").isNull(), "unmatched").when(F.col("_first") == F.col("_last"), "recovered").otherwise("ambiguous")
    answered = asking.withColumn("outcome", outcome).withColumn(
        STUDENT_COL, F.when(F.col("outcome") == "recovered", F.col("_first")).otherwise(F.col(STUDENT_COL))
    )
    given = rows.where("_known").withColumn("outcome", F.lit("given"))
    columns = [ORDER_COL, STUDENT_COL, "outcome"]
    return given.select(*columns).union(answered.select(*columns))

"""Repairing a damaged warehouse so that it passes the checks of a load.

Three kinds of damage are mended: rows that a restarted load wrote twice,
references that match no member (they go to the 'not defined' member), and rows
without a student or with impossible dates, which are set aside with a reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import is_date_key
from ..operators import windows
from ..operators.dimensions import join_lookup
from ..schema import FACT_SPEC, INT_SENTINEL, SPECS, STUDENT_SPEC, TEXT_SENTINEL

DATE_KEYS = [c.name for c in FACT_SPEC.columns if c.references == "dim_date"]
NO_STUDENT, BAD_DATE_KEY = "no such student", "impossible date"


@dataclass
class Repaired:
    fact: DataFrame        # the facts that stay, repaired
    set_aside: DataFrame   # the facts taken out, with their reason
    students: DataFrame    # the student dimension with repaired references
    report: DataFrame      # (what, rows): doubled facts, and repaired references of each column


def _undefined(star: dict[str, DataFrame], table: str) -> int | None:
    """The smallest key of a dimension's member for missing values."""
    dim, spec = star[table], SPECS[table]
    if table == "dim_term":
        missing = (F.col("semester") == INT_SENTINEL) & (F.col("fee") == 0)
    elif table == "dim_stratum":
        missing = F.col(spec.columns[1].name).isin(str(INT_SENTINEL), TEXT_SENTINEL)
    else:
        missing = F.col(spec.columns[1].name) == TEXT_SENTINEL
    return dim.where(missing).agg(F.min(spec.key)).first()[0]


def _with_valid_references(star: dict[str, DataFrame], rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """References that match nothing changed to the undefined member; ``_changed`` lists the columns changed in a row."""
    changed = []
    for column, table in columns.items():
        known = star[table].select(F.col(SPECS[table].key).alias(f"_known_{column}")).distinct()
        rows = join_lookup(rows, known, rows[column] == known[f"_known_{column}"])
        bad = F.col(f"_known_{column}").isNull()
        undefined = F.lit(_undefined(star, table)).cast("long")
        # A null that stays null for want of such a member is no repair.
        changed.append(F.when(bad & ~F.col(column).eqNullSafe(undefined), F.lit(column)))
        rows = rows.withColumn(f"_new_{column}", F.when(bad, undefined).otherwise(F.col(column)))
    rows = rows.withColumn("_changed", F.array_compact(F.array(*changed)))
    return rows.withColumns({c: F.col(f"_new_{c}") for c in columns}).drop(*(f"_{p}_{c}" for c in columns for p in ("new", "known")))


def repair_star(star: dict[str, DataFrame]) -> Repaired:
    """Mend the facts and the students' references of ``star``; repairing the result again changes nothing."""
    fact = star["fact_enrollment"]
    order = fact.columns
    # Equal facts have one student. Dealt out by student, in tasks of a fixed number of rows, they meet without another shuffle.
    tasks = max(fact.sparkSession.sparkContext.defaultParallelism, fact.count() // windows.TASK_ROWS)
    fact = fact.repartition(tasks, "student_key")
    students = star["dim_student"].select(F.col("student_key").alias("_student")).distinct()
    checked = fact.join(students, fact["student_key"] == students["_student"], "left")
    bad_date = F.lit(False)
    for column in DATE_KEYS:
        bad_date |= ~F.coalesce(is_date_key(F.col(column)), F.lit(True))
    reason = F.when(F.col("_student").isNull(), NO_STUDENT).when(bad_date, BAD_DATE_KEY)
    checked = checked.withColumn("reason", reason)
    members = {c.name: c.references for c in FACT_SPEC.columns if c.references in star and c.references not in ("dim_student", "dim_date")}
    sound = _with_valid_references(star, checked.where("reason is null"), members)
    values = [c for c in order if c != "fact_key"]
    kept = sound.groupBy(*values).agg(F.min("fact_key").alias("fact_key"), F.count(F.lit(1)).alias("_copies"))
    doubled = kept.agg(F.lit("doubled facts").alias("what"), F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("rows"))
    lookups = {c.name: c.references for c in STUDENT_SPEC.columns if c.references in star and c.references != "dim_date"}
    people = _with_valid_references(star, star["dim_student"], lookups)
    counts = [
        rows.select(F.explode("_changed").alias("column")).groupBy(F.concat(F.lit(f"{table}."), "column").alias("what")).agg(F.count(F.lit(1)).alias("rows"))
        for table, rows in (("fact_enrollment", sound), ("dim_student", people))
    ]
    return Repaired(
        kept.select(*order),
        checked.where("reason is not null").select(*order, "reason"),
        people.select(*star["dim_student"].columns),
        doubled.union(counts[0]).union(counts[1]),
    )

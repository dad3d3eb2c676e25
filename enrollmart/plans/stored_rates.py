"""Dropout rates for any dashboard filter, from a stored summary instead of the facts.

The summary holds two distinct-count sketches for each program, semester and
stratum: of the students, and of those who dropped out.  Sketches merge, so a
wider filter is the union of its cells, new facts are added by merging their
own summary, and a fact that is loaded twice changes nothing.  The summary's
size depends on the number of cells, never on the number of facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.dimensions import join_lookup
from .students import dropped_out

CELL = ["program", "semester", "stratum"]
# 2^14 registers: a standard error below 1 %, and exact counts for small sets.
SKETCH_BITS = 14


def summarize(star: dict[str, DataFrame]) -> DataFrame:
    """(program, semester, stratum, students, dropouts) with the last two as sketches, from the star's facts."""
    programs = star["dim_program"].select("program_key", F.col("name").alias("program"))
    terms = star["dim_term"].select("term_key", F.col("semester").cast("int").alias("semester"))
    strata = star["dim_stratum"].select("stratum_key", F.col("description").alias("stratum"))
    fact = star["fact_enrollment"].select("student_key", "program_key", "term_key", dropped_out(F.col("dropout_date_key")).alias("_dropped"))
    students = join_lookup(star["dim_student"].select("student_key", "id_number", "stratum_key"), strata, "stratum_key", "inner")
    rows = join_lookup(join_lookup(fact, programs, "program_key", "inner"), terms, "term_key", "inner").join(students, "student_key")
    return rows.groupBy(*CELL).agg(
        F.hll_sketch_agg("id_number", SKETCH_BITS).alias("students"),
        F.hll_sketch_agg(F.when(F.col("_dropped"), F.col("id_number")), SKETCH_BITS).alias("dropouts"),
    )


def merged(*summaries: DataFrame) -> DataFrame:
    """One summary of all the facts behind ``summaries``, which may overlap."""
    rows = summaries[0]
    for other in summaries[1:]:
        rows = rows.unionByName(other)
    return rows.groupBy(*CELL).agg(F.hll_union_agg("students").alias("students"), F.hll_union_agg("dropouts").alias("dropouts"))


def rates(summary: DataFrame) -> DataFrame:
    """(program, semester, stratum, students, dropouts, rate) for every filter that any fact passes; null means all."""
    unions = summary.cube(*CELL).agg(F.hll_union_agg("students").alias("students"), F.hll_union_agg("dropouts").alias("dropouts"))
    counted = unions.select(*CELL, F.hll_sketch_estimate("students").alias("students"), F.hll_sketch_estimate("dropouts").alias("dropouts"))
    return counted.withColumn("rate", F.lit(100.0) * F.col("dropouts") / F.col("students"))

"""Studies of dropout: the effect of funding, and an extract that outside researchers may have."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.dimensions import join_lookup
from ..schema import DATE_KEY_SENTINEL
from .reports import labelled_facts
from .students import dropped_out

# Attributes that describe a student in the extract, the last given up first.
DESCRIPTION = ("program", "gender", "stratum", "funding", "occupation", "city")
MIN_GROUP = 10
_ROWS_AT_ONCE = 10_000


def funding_effect(star: dict[str, DataFrame]) -> DataFrame:
    """Dropouts per funding against those expected from students of the same program, stratum and entry year.

    ``expected`` adds up, over the students with a funding, the share of their
    peers who dropped out; a ratio below 1 means fewer dropouts than among
    comparable students. Program, stratum and funding are those of the
    student's row with the highest semester.
    """
    programs = star["dim_program"].select("program_key", F.col("name").alias("program"))
    terms = star["dim_term"].select("term_key", "semester")
    strata = star["dim_stratum"].select("stratum_key", F.col("description").alias("stratum"))
    fundings = star["dim_funding"].select("funding_key", F.col("name").alias("funding"))
    versions = star["dim_student"].select("student_key", "id_number", "stratum_key", "funding_key")
    versions = join_lookup(join_lookup(versions, strata, "stratum_key", "inner"), fundings, "funding_key", "inner")
    began = F.when(F.col("studies_start_key") != DATE_KEY_SENTINEL, F.col("studies_start_key"))
    fact = star["fact_enrollment"].select(
        "fact_key", "student_key", "program_key", "term_key", began.alias("_began"), dropped_out(F.col("dropout_date_key")).alias("_dropped")
    )
    rows = join_lookup(join_lookup(fact, programs, "program_key", "inner"), terms, "term_key", "inner").join(versions, "student_key")
    people = rows.groupBy("id_number").agg(
        F.max(F.struct("semester", "fact_key", "program", "stratum", "funding")).alias("last"),
        F.floor(F.min("_began") / 10000).alias("entry_year"),
        F.max("_dropped").cast("int").alias("_dropped"),
    )
    cells = people.where("entry_year is not null").groupBy("last.program", "last.stratum", "entry_year", "last.funding").agg(
        F.count(F.lit(1)).alias("students"), F.sum("_dropped").alias("dropouts")
    )
    # One row per funding in each group of peers.
    peers = Window.partitionBy("program", "stratum", "entry_year")
    share = F.sum("dropouts").over(peers) / F.sum("students").over(peers)
    sums = cells.withColumn("_expected", F.col("students") * share).groupBy("funding").agg(
        F.sum("students").alias("students"), F.sum("dropouts").alias("dropouts"), F.sum("_expected").alias("expected")
    )
    return sums.withColumn("ratio", F.when(F.col("expected") > 0, F.col("dropouts") / F.col("expected")))


def anonymous_extract(star: dict[str, DataFrame], min_group: int = MIN_GROUP) -> DataFrame:
    """One row per student without identifying columns, each description shared by at least ``min_group`` students.

    Students whose full description is rarer lose their city, then also
    occupation, funding, stratum, gender and program, until enough others
    share what is left. Fewer than ``min_group`` students are withheld.
    """
    facts = labelled_facts(star).select("id_number", "semester", "fact_key", *DESCRIPTION, dropped_out(F.col("dropout_date_key")).alias("_dropped"))
    people = facts.groupBy("id_number").agg(
        F.max(F.struct("semester", "fact_key", *DESCRIPTION)).alias("last"), F.max("_dropped").alias("dropped_out")
    )
    # From here on rows are counts, so the passes never move students.
    kept = ["published", *DESCRIPTION, "semester", "dropped_out"]
    rows = people.select(F.lit(False).alias("published"), "last.*", "dropped_out").groupBy(*kept).agg(F.count(F.lit(1)).alias("n"))
    # A group holds one row per semester and outcome, however many students it has.
    group = Window.partitionBy("published", *DESCRIPTION)
    for given_up in (*reversed(DESCRIPTION), None):
        rows = rows.withColumn("_group", F.sum("n").over(group)).withColumn("published", F.col("published") | (F.col("_group") >= min_group))
        if given_up:
            rows = rows.withColumn(given_up, F.when(F.col("published"), F.col(given_up))).groupBy(*kept).agg(F.sum("n").alias("n"))
    # Counts back to rows, in blocks, so that no array grows with a group.
    blocks = rows.where("published").withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(_ROWS_AT_ONCE).cast("long"))))
    size = F.least(F.col("n") - F.col("_from"), F.lit(_ROWS_AT_ONCE)).cast("int")
    return blocks.withColumn("_row", F.explode(F.array_repeat(F.lit(1), size))).select(*DESCRIPTION, F.col("semester").cast("int").alias("semester"), "dropped_out")

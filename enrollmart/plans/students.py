"""Questions about students rather than rows: who left without a word, and who may return.

A student is an id number, whatever number of profile versions it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import money
from ..functions.dates import is_calendar_key
from ..operators.dimensions import join_lookup
from ..schema import DATE_KEY_SENTINEL, LOSS_HORIZON, LOSS_RATE

GRADUATED = "graduado"
IDLE_DAYS = 365


def day_of(key: Column) -> Column:
    """The date that a yyyyMMdd key names; null for null, the 'no such date' key and keys of no real day."""
    real = F.coalesce(is_calendar_key(key) & (key != DATE_KEY_SENTINEL), F.lit(False))
    parts = [F.floor(key / 10000).cast("int"), (F.floor(key / 100) % 100).cast("int"), (key % 100).cast("int")]
    return F.when(real, F.make_date(*parts))


def dropped_out(key: Column) -> Column:
    return key.isNotNull() & (key != DATE_KEY_SENTINEL)


def silent_leavers(star: dict[str, DataFrame], idle_days: int = IDLE_DAYS) -> DataFrame:
    """Students who stopped enrolling without a dropout date or a degree, with the revenue lost.

    Activity is measured against the newest term start of the data, not the
    clock. Semester and fee come from the student's last row; the loss is
    what a dropout there would have cost.
    """
    reasons = star["dim_reason"].select("reason_key", (F.col("kind") == GRADUATED).alias("_graduated"))
    fact = star["fact_enrollment"].select(
        "fact_key", "student_key", "program_key", "term_key", "reason_key",
        day_of(F.col("term_start_key")).alias("_start"), dropped_out(F.col("dropout_date_key")).alias("_dropped"),
    )
    rows = join_lookup(fact, reasons, "reason_key").join(star["dim_student"].select("student_key", "id_number"), "student_key")
    last = F.max(F.when(F.col("_start").isNotNull(), F.struct("_start", "fact_key", "program_key", "term_key"))).alias("last")
    left_otherwise = F.max(F.col("_dropped") | F.coalesce("_graduated", F.lit(False))).alias("_explained")
    people = rows.groupBy("id_number").agg(last, left_otherwise)
    # One value for the whole table, from one row per student.
    newest = people.agg(F.max("last._start")).first()[0]
    silent = people.where(~F.col("_explained") & (F.date_diff(F.lit(newest), F.col("last._start")) > idle_days)).select("id_number", "last.*")
    programs = star["dim_program"].select("program_key", F.col("name").alias("program"))
    terms = star["dim_term"].select("term_key", "semester", F.col("fee").cast("double").alias("_fee"))
    named = join_lookup(join_lookup(silent, programs, "program_key"), terms, "term_key")
    loss = money.projected_loss(F.col("_fee"), F.col("semester"), F.lit(True), LOSS_HORIZON, LOSS_RATE)
    return named.select(
        "id_number", F.col("_start").alias("last_term_start"), "program", "semester", F.when(F.col("_fee").isNotNull(), loss).alias("lost_revenue")
    )


def next_term_outlook(star: dict[str, DataFrame]) -> DataFrame:
    """Students of the current term to expect back, and the fees they bring, per program.

    The return rate of a program and semester comes from all earlier terms: the
    share of students with a row in the half-year after. A program without such
    a past takes the rate of the semester over all programs, else 0.
    """
    start = day_of(F.col("term_start_key"))
    half = (F.year(start) * 2 + F.when(F.month(start) > 6, 1).otherwise(0)).alias("term")
    fact = star["fact_enrollment"].select("fact_key", "student_key", "program_key", "term_key", half).where("term is not null")
    programs = star["dim_program"].select("program_key", F.col("name").alias("program"))
    terms = star["dim_term"].select("term_key", "semester", F.col("fee").cast("double").alias("fee"))
    rows = fact.join(star["dim_student"].select("student_key", "id_number"), "student_key")
    rows = join_lookup(join_lookup(rows, programs, "program_key", "inner"), terms, "term_key", "inner")
    last = F.max(F.struct("semester", "fact_key", "program", "fee")).alias("last")
    enrolled = rows.groupBy("id_number", "term").agg(last).select("id_number", "term", "last.semester", "last.program", "last.fee")
    following = enrolled.select("id_number", (F.col("term") - 1).alias("term"), F.lit(1).alias("_returned"))
    seen = enrolled.join(following, ["id_number", "term"], "left")
    current = F.lit(enrolled.agg(F.max("term")).first()[0])
    counts = seen.where(F.col("term") < current).groupBy("program", "semester").agg(
        F.count(F.lit(1)).alias("_before"), F.sum(F.coalesce("_returned", F.lit(0))).alias("_back")
    )
    overall = counts.groupBy("semester").agg((F.sum("_back") / F.sum("_before")).alias("_overall"))
    own = counts.select("program", "semester", (F.col("_back") / F.col("_before")).alias("_own"))
    now = enrolled.where(F.col("term") == current).groupBy("program", "semester").agg(F.count(F.lit(1)).alias("n"), F.sum("fee").alias("fees"))
    rate = F.coalesce("_own", "_overall", F.lit(0.0))
    rated = now.join(own, ["program", "semester"], "left").join(overall, "semester", "left").withColumn("rate", rate)
    price_step = LOSS_RATE[0] / LOSS_RATE[1]
    return rated.groupBy("program").agg(
        F.sum("n").alias("enrolled"),
        F.sum(F.col("n") * F.col("rate")).alias("expected_students"),
        F.sum(F.col("fees") * F.col("rate") * price_step).alias("expected_income"),
    )

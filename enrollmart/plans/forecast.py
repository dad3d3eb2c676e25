"""Forecasting which enrolled students will drop out within a year.

A row is a student in a half-year term, described by what was known then:
grades, failed courses, arrears, fee, progress and profile.  It counts as a dropout
when the student's dropout date falls within ``HORIZON_DAYS`` of the term's
start.  A logistic regression learns from the earlier terms; the terms after
them calibrate it, so that its risks are rates and follow recent years.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.dimensions import join_lookup
from ..schema import TEXT_SENTINEL
from ..session import ensure_checkpoint_dir
from .students import GRADUATED, day_of, dropped_out

HORIZON_DAYS = 365
# The last of the observed terms, by start, that calibrate the risks.
CALIBRATION_DAYS = 365
CATEGORIES = ["program", "shift", "stratum", "funding", "occupation", "gender", "failed_courses", "level"]
NUMBERS = ["gpa", "no_gpa", "in_arrears", "debt_terms", "age", "fee_log"]
LABELS = (
    ("dim_program", "program_key", "name", "program"), ("dim_shift", "shift_key", "kind", "shift"), ("dim_reason", "reason_key", "kind", "reason"),
    ("dim_stratum", "stratum_key", "description", "stratum"), ("dim_funding", "funding_key", "name", "funding"),
    ("dim_occupation", "occupation_key", "description", "occupation"), ("dim_gender", "gender_key", "name", "gender"),
)


def student_terms(star: dict[str, DataFrame], horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """One row per student and term start, with its features, and ``left``: a dropout within the horizon.

    ``left`` is null when the data ends before the horizon does. Terms that
    start after a student's dropout date are left out.
    """
    fact = star["fact_enrollment"].select(
        "fact_key", "student_key", "program_key", "term_key", "reason_key", "shift_key", "failed_courses", "gpa", "debt",
        day_of(F.col("term_start_key")).alias("start"),
        F.when(dropped_out(F.col("dropout_date_key")), day_of(F.col("dropout_date_key"))).alias("dropped"),
    )
    people = star["dim_student"].select("student_key", "id_number", "age", "gender_key", "stratum_key", "occupation_key", "funding_key")
    terms = star["dim_term"].select("term_key", "semester", F.col("fee").cast("double").alias("fee"))
    rows = join_lookup(fact.where("start is not null").join(people, "student_key"), terms, "term_key", "inner")
    for table, key, label, name in LABELS:
        rows = join_lookup(rows, star[table].select(key, F.col(label).alias(name)), key)
    kept = [c for c in rows.columns if not c.endswith("_key") and c not in ("id_number", "start", "semester", "dropped")]
    last = F.max(F.struct("semester", "fact_key", *kept)).alias("last")
    # The dropout date may stand on one row of the student or on all of them.
    leaving = rows.groupBy("id_number").agg(F.min("dropped").alias("dropped"))
    once = rows.groupBy("id_number", "start").agg(last).select("id_number", "start", "last.*").join(leaving, "id_number")
    newest = F.lit(rows.agg(F.max(F.greatest("start", "dropped"))).first()[0])
    days = F.date_diff("dropped", "start")
    left = F.when(F.date_diff(newest, F.col("start")) >= horizon_days, F.coalesce(days <= horizon_days, F.lit(False)).cast("double"))
    text = {c: F.coalesce(F.nullif(F.col(c).cast("string"), F.lit("")), F.lit(TEXT_SENTINEL)) for c in CATEGORIES if c != "level"}
    gpa, debt, fee = (F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in ("gpa", "debt", "fee"))
    return once.where(F.coalesce(days >= 0, F.lit(True))).withColumns(
        text
        | {
            "left": left,
            "level": F.least("semester", F.lit(12)).cast("string"),
            "gpa": gpa,
            "no_gpa": (gpa == 0).cast("double"),
            "in_arrears": (debt > 0).cast("double"),
            "debt_terms": F.when(fee > 0, F.least(debt / fee, F.lit(10.0))).otherwise(0.0),
            "age": F.greatest(F.coalesce(F.col("age"), F.lit(0)), F.lit(0)).cast("double"),
            "fee_log": F.log1p(fee),
        }
    )


@dataclass(frozen=True)
class RiskModel:
    features: PipelineModel
    slope: float
    offset: float

    def with_risk(self, rows: DataFrame) -> DataFrame:
        """``rows`` of :func:`student_terms` with ``risk``, the probability of a dropout within the horizon."""
        scored = self.features.transform(rows).withColumn("_score", vector_to_array("rawPrediction")[1])
        risk = 1 / (1 + F.exp(-(F.col("_score") * self.slope + self.offset)))
        return scored.withColumn("risk", risk).select(*rows.columns, "risk")


def fit_risk(rows: DataFrame, calibration_days: int = CALIBRATION_DAYS) -> RiskModel | None:
    """Learn from the rows of :func:`student_terms` whose outcome is known; None unless both outcomes occur on both sides of the split.

    The placeholder student stands for many people and teaches nothing.
    """
    known = rows.where("left is not null and id_number <> '0'")
    newest = known.agg(F.max("start")).first()[0]
    recent = F.date_diff(F.lit(newest), F.col("start")) < calibration_days
    sides = {r["recent"]: r["rate"] for r in known.groupBy(recent.alias("recent")).agg(F.avg("left").alias("rate")).collect()}
    if len(sides) < 2 or not all(0 < rate < 1 for rate in sides.values()):
        return None
    indexed, coded = [f"{c}_index" for c in CATEGORIES], [f"{c}_code" for c in CATEGORIES]
    steps = [
        StringIndexer(inputCols=CATEGORIES, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=coded, handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMBERS, *coded], outputCol="features"),
        LogisticRegression(labelCol="left", regParam=0.002, maxIter=60),
    ]
    features = Pipeline(stages=steps).fit(known.where(~recent))
    scored = features.transform(known.where(recent)).select("left", F.array(vector_to_array("rawPrediction")[1]).alias("score"))
    scored = VectorAssembler(inputCols=["one"], outputCol="features").transform(scored.select("left", F.col("score")[0].alias("one")))
    line = LogisticRegression(labelCol="left").fit(scored)
    return RiskModel(features, float(line.coefficients[0]), float(line.intercept))


def dropout_risk_forecast(star: dict[str, DataFrame]) -> DataFrame:
    """(id_number, program, semester, risk) for the students of the newest term who neither left nor graduated.

    ``risk`` is null when the data holds too little history to learn from.
    """
    ensure_checkpoint_dir(star["fact_enrollment"].sparkSession)
    rows = student_terms(star).checkpoint()  # the fit reads them many times
    model = fit_risk(rows)
    newest = rows.agg(F.max("start")).first()[0]
    # Campuses start a term within a few weeks of each other.
    current = F.date_diff(F.lit(newest), F.col("start")) < 90
    enrolled = rows.where(current & F.col("dropped").isNull() & ~F.col("reason").eqNullSafe(F.lit(GRADUATED)) & (F.col("id_number") != "0"))
    risk = model.with_risk(enrolled) if model else enrolled.withColumn("risk", F.lit(None).cast("double"))
    return risk.select("id_number", "program", F.col("semester").cast("int").alias("semester"), "risk")

"""Dashboard calls: filtered summary, KPIs with their verdicts, and filter choices.

Every call takes an optional program name and semester.  An empty or
missing program and a missing semester mean "no filter"; 0 and -1 are real
semester filters.  Filters are literals in the plan, so they reach the
dimension scans as pushed predicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import date_key_text, is_date_key
from ..functions.rounding import round_exact
from ..operators import analytics
from ..operators.dimensions import join_lookup
from ..schema import DATE_KEY_SENTINEL

RATE_TARGET = 15.0
LOSS_CEILING = 50_000_000.0
RISK_LIMIT = 20.0
CUMPLE, ALERTA = "CUMPLE", "ALERTA"


def _program_filter(program: str | None) -> bool:
    return program is not None and program != ""


def filtered_enrollments(star: dict[str, DataFrame], program: str | None = None, semester: int | None = None) -> DataFrame:
    """Fact rows of an optional program and semester: (fact_key, program, semester, ...measures)."""
    programs = star["dim_program"].select(F.col("program_key").alias("_pk"), F.col("name").alias("program"))
    terms = star["dim_term"].select(F.col("term_key").alias("_tk"), "semester")
    if _program_filter(program):
        programs = programs.where(F.col("program") == F.lit(program))
    if semester is not None:
        terms = terms.where(F.col("semester") == F.lit(int(semester)))
    fact = star["fact_enrollment"]
    joined = join_lookup(fact, programs, fact["program_key"] == programs["_pk"], "inner")
    joined = join_lookup(joined, terms, joined["term_key"] == terms["_tk"], "inner")
    return joined.drop("_pk", "_tk")


def summary_count(filtered: DataFrame) -> DataFrame:
    return filtered.agg(F.count(F.lit(1)).alias("total_servicios"))


def summary_loss(filtered: DataFrame) -> DataFrame:
    return filtered.agg(F.coalesce(F.sum("dropout_loss").cast("double"), F.lit(0.0)).alias("total_unidades"))


def summary_totals(filtered: DataFrame) -> DataFrame:
    """Count and loss in one aggregate."""
    return filtered.agg(
        F.count(F.lit(1)).alias("total_servicios"),
        F.coalesce(F.sum("dropout_loss").cast("double"), F.lit(0.0)).alias("total_unidades"),
    )


def _reason_counts(star: dict[str, DataFrame], filtered: DataFrame) -> DataFrame:
    """(matched, reason, count, total): one aggregate gives the per-reason counts and the call's total.

    The reason join is a left join, so rows whose reason resolves to nothing
    still count toward the total; the total is a window over the few
    aggregated rows only.
    """
    reasons = star["dim_reason"].select(F.col("reason_key").alias("_rk"), F.col("kind").alias("reason"))
    joined = join_lookup(filtered, reasons, filtered["reason_key"] == reasons["_rk"], "left")
    grouped = joined.groupBy(F.col("_rk").isNotNull().alias("_matched"), "reason").agg(F.count(F.lit(1)).alias("count"))
    return grouped.withColumn("_total", F.sum("count").over(Window.partitionBy()))


def summary_by_reason(star: dict[str, DataFrame], filtered: DataFrame) -> DataFrame:
    """Filtered rows per reason label; rows whose reason resolves to nothing are left out."""
    return _reason_counts(star, filtered).where(F.col("_matched")).select("reason", "count")


def summary_reason_share(star: dict[str, DataFrame], filtered: DataFrame) -> DataFrame:
    """Each reason's percent of all filtered rows (unresolved reasons included in the total), two decimals."""
    share = round_exact((F.col("count").cast("double") / F.col("_total").cast("double")) * F.lit(100.0), 2, half_even=False)
    return _reason_counts(star, filtered).where(F.col("_matched")).select("reason", "count", share.alias("share"))


def summary_by_reason_ranked(star: dict[str, DataFrame], filtered: DataFrame) -> DataFrame:
    by_reason = summary_by_reason(star, filtered).withColumn("reason", F.coalesce(F.col("reason"), F.lit("sin definir")))
    by_reason = by_reason.groupBy("reason").agg(F.sum("count").cast("long").alias("count"))
    return analytics.with_rank(by_reason, [F.col("count").desc(), F.col("reason").asc()]).select("reason", "count", "rank")


def dashboard_summary(star: dict[str, DataFrame], filtered: DataFrame) -> DataFrame:
    """Per reason: count and share, with the call-wide totals on every row.

    The one-row totals are left-joined to the per-reason rows on a constant,
    so with no reason row the result is a single row of totals.
    """
    totals = summary_totals(filtered).withColumn("_one", F.lit(1))
    shares = summary_reason_share(star, filtered).withColumn("_one", F.lit(1))
    joined = totals.join(F.broadcast(shares), "_one", "left")
    return joined.select(
        "reason",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "share",
        "total_servicios",
        "total_unidades",
    )


def enrollments_per_day(fact: DataFrame) -> DataFrame:
    """Fact rows per term start date as 'YYYY-MM-DD', in date order; invalid keys dropped."""
    keys = fact.select(F.col("term_start_key").alias("k")).where(F.col("k").isNotNull() & is_date_key(F.col("k")))
    counts = keys.groupBy("k").agg(F.count(F.lit(1)).alias("enrollments"))
    ranked = analytics.with_rank(counts, [F.col("k").asc()])
    return ranked.select(date_key_text(F.col("k")).alias("date_text"), "enrollments", "rank")


def _is_dropout() -> Column:
    return F.col("dropout_date_key").isNotNull() & (F.col("dropout_date_key") != F.lit(DATE_KEY_SENTINEL))


def _with_students(star: dict[str, DataFrame], filtered: DataFrame) -> DataFrame:
    students = star["dim_student"].select(F.col("student_key").alias("_sk"), "id_number", "stratum_key")
    return filtered.join(students, filtered["student_key"] == students["_sk"], "inner").drop("_sk")


def dropout_rate_by_semester(star: dict[str, DataFrame], filtered: DataFrame) -> DataFrame:
    """KPI 1: percent of distinct students (by id number) who dropped out, per semester."""
    rows = _with_students(star, filtered)
    rates = analytics.distinct_rate(rows, ["semester"], "id_number", _is_dropout())
    return rates.select(F.col("semester").cast("int"), "students", "dropouts", "rate").orderBy("semester")


def dropout_rate_by_program(star: dict[str, DataFrame], filtered: DataFrame) -> DataFrame:
    """Percent of distinct students (by id number) who dropped out, per program, highest rate first.

    A student enrolled in two programs counts once in each.  Ties are broken
    by program name.
    """
    rows = _with_students(star, filtered)
    rates = analytics.distinct_rate(rows, ["program"], "id_number", _is_dropout())
    ranked = analytics.with_rank(rates, [F.col("rate").desc(), F.col("program").asc()])
    return ranked.select("program", "students", "dropouts", "rate", "rank")


def approx_dropout_rate_by_semester(star: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """KPI 1 from HyperLogLog sketches: one partial sketch per semester and task, no per-id shuffle."""
    rows = _with_students(star, filtered_enrollments(star))
    est = rows.groupBy("semester").agg(
        F.approx_count_distinct("id_number", rsd).alias("students"),
        F.approx_count_distinct(F.when(_is_dropout(), F.col("id_number")), rsd).alias("dropouts"),
    )
    return est.select(
        F.col("semester").cast("int"),
        F.col("students").cast("long"),
        F.col("dropouts").cast("long"),
        (F.lit(100.0) * F.col("dropouts").cast("double") / F.col("students").cast("double")).alias("rate"),
    )


def risk_by_stratum(star: dict[str, DataFrame], filtered: DataFrame) -> DataFrame:
    """KPI 3: distinct students, dropouts and rate per stratum description."""
    rows = _with_students(star, filtered)
    strata = star["dim_stratum"].select(F.col("stratum_key").alias("_stk"), F.col("description").alias("stratum"))
    rows = join_lookup(rows, strata, rows["stratum_key"] == strata["_stk"], "inner")
    rates = analytics.distinct_rate(rows, ["stratum"], "id_number", _is_dropout())
    return rates.select("stratum", "students", "dropouts", "rate").orderBy("stratum")


def economic_impact(filtered: DataFrame) -> DataFrame:
    return filtered.agg(F.coalesce(F.sum("dropout_loss").cast("double"), F.lit(0.0)).alias("economic_impact"))


def dropout_rate_status(rates: DataFrame, target: float = RATE_TARGET) -> DataFrame:
    agg = rates.agg(
        F.count(F.lit(1)).alias("semesters"),
        F.count_if(F.col("rate") > target).cast("long").alias("semesters_above"),
        F.avg("rate").alias("mean_rate"),
    )
    verdict = F.when(F.col("mean_rate") <= target, F.lit(CUMPLE)).otherwise(F.lit(ALERTA))
    return agg.withColumn("verdict", verdict)


def economic_impact_status(impact: DataFrame, ceiling: float = LOSS_CEILING) -> DataFrame:
    loss = F.col("economic_impact")
    progress = round_exact(F.least((loss / F.lit(ceiling)) * F.lit(100.0), F.lit(100.0)), 1, half_even=False)
    return impact.select(
        loss.alias("loss"),
        progress.alias("progress"),
        F.when(loss <= ceiling, F.lit(CUMPLE)).otherwise(F.lit(ALERTA)).alias("verdict"),
    )


def risk_status(risk: DataFrame, limit: float = RISK_LIMIT) -> DataFrame:
    agg = risk.agg(F.max("rate").alias("max_rate"))
    verdict = F.when(F.col("max_rate").isNull() | (F.col("max_rate") <= limit), F.lit(CUMPLE)).otherwise(F.lit(ALERTA))
    return agg.withColumn("verdict", verdict)


def _kpi_items(star: dict[str, DataFrame], filtered: DataFrame) -> DataFrame:
    """(kpi, label, rate, loss): a row per semester, per stratum and for the loss, from one pass over the fact.

    Each fact row is joined to its student and stratum once and reduced to
    (semester, stratum, student).  The reduced rows then count toward every
    KPI that they belong to.
    """
    students = star["dim_student"].select(F.col("student_key").alias("_sk"), "id_number", "stratum_key")
    strata = star["dim_stratum"].select(F.col("stratum_key").alias("_stk"), F.col("description").alias("stratum"))
    students = join_lookup(students, strata, students["stratum_key"] == strata["_stk"], "left")
    # A repeated dimension key repeats the fact row, whose loss must still count once.
    copy = F.row_number().over(Window.partitionBy("_sk").orderBy("id_number", "stratum"))
    students = students.where(F.col("_sk").isNotNull()).withColumn("_copy", copy)
    rows = filtered.join(students, filtered["student_key"] == students["_sk"], "left")
    reduced = rows.groupBy(
        "semester", "stratum", "id_number", F.col("_sk").isNotNull().alias("_student"), F.col("_stk").isNotNull().alias("_stratum")
    ).agg(
        F.max(_is_dropout().cast("int")).alias("_dropout"),
        F.sum(F.when(F.coalesce("_copy", F.lit(1)) == 1, F.col("dropout_loss"))).alias("_loss"),
    )
    none = F.lit(None)

    def item(kpi: str, counts: Column, label: Column, entity: Column, loss: Column) -> Column:
        fields = (F.lit(kpi).alias("kpi"), label.cast("string").alias("label"), entity.alias("entity"), loss.alias("loss"))
        return F.when(counts, F.struct(*fields, F.col("_dropout").alias("dropout")))

    no_loss = none.cast(reduced.schema["_loss"].dataType)
    items = F.array(
        item("rate", F.col("_student"), F.col("semester"), F.col("id_number"), no_loss),
        item("risk", F.col("_student") & F.col("_stratum"), F.col("stratum"), F.col("id_number"), no_loss),
        item("impact", F.lit(True), none, none.cast("string"), F.col("_loss")),
    )
    per_entity = (
        reduced.select(F.explode(F.array_compact(items)).alias("item"))
        .groupBy("item.kpi", "item.label", "item.entity")
        .agg(F.max("item.dropout").alias("dropout"), F.sum("item.loss").alias("loss"))
    )
    rate = F.lit(100.0) * F.sum("dropout").cast("double") / F.count(F.lit(1)).cast("double")
    return per_entity.groupBy("kpi", "label").agg(rate.alias("rate"), F.sum("loss").cast("double").alias("loss"))


def dashboard_kpis(star: dict[str, DataFrame], program: str | None = None, semester: int | None = None) -> DataFrame:
    """All KPI items and verdicts as (kpi, label, value, verdict) rows.

    The items are one per semester level and stratum, few enough for one row
    that also holds the verdicts, so that nothing reads the fact twice.
    """
    items = _kpi_items(star, filtered_enrollments(star, program, semester))
    kpi, no_text, no_number = F.col("kpi"), F.lit(None).cast("string"), F.lit(None).cast("double")

    def row(name: Column, label: Column, value: Column, verdict: Column) -> Column:
        return F.struct(name.alias("kpi"), label.alias("label"), value.alias("value"), verdict.alias("verdict"))

    def met(condition: Column) -> Column:
        return F.when(condition, F.lit(CUMPLE)).otherwise(F.lit(ALERTA))

    totals = items.agg(
        F.collect_list(F.when(kpi != "impact", row(kpi, F.col("label"), F.col("rate"), no_text))).alias("items"),
        F.avg(F.when(kpi == "rate", F.col("rate"))).alias("mean_rate"),
        F.max(F.when(kpi == "risk", F.col("rate"))).alias("max_risk"),
        F.coalesce(F.sum("loss"), F.lit(0.0)).alias("impact"),
    )
    verdicts = F.array(
        row(F.lit("impact"), no_text, F.col("impact"), no_text),
        row(F.lit("rate_status"), no_text, no_number, met(F.col("mean_rate") <= RATE_TARGET)),
        row(F.lit("impact_status"), no_text, no_number, met(F.col("impact") <= LOSS_CEILING)),
        row(F.lit("risk_status"), no_text, no_number, met(F.col("max_risk").isNull() | (F.col("max_risk") <= RISK_LIMIT))),
    )
    return totals.select(F.explode(F.concat("items", verdicts)).alias("row")).select("row.*")


def filter_options(star: dict[str, DataFrame]) -> DataFrame:
    """Sorted distinct program names and semester levels, each list numbered from 1."""
    programs = star["dim_program"].select(F.col("name").alias("value")).where(F.col("value").isNotNull()).distinct()
    programs = analytics.with_rank(programs, [F.col("value").asc()], "position").select(
        F.lit("program").alias("kind"), "value", "position"
    )
    semesters = star["dim_term"].select(F.col("semester").alias("s")).where(F.col("s").isNotNull()).distinct()
    semesters = analytics.with_rank(semesters, [F.col("s").asc()], "position").select(
        F.lit("semester").alias("kind"), F.col("s").cast("string").alias("value"), "position"
    )
    return programs.unionByName(semesters)


def reason_class_counts(star: dict[str, DataFrame], pattern: str = "mixt", match_label: str = "Mixta", other_label: str = "Área") -> DataFrame:
    """Fact rows whose reason contains ``pattern`` (any case) against all others."""
    reasons = star["dim_reason"].select(F.col("reason_key").alias("_rk"), "kind")
    fact = star["fact_enrollment"].select("reason_key")
    joined = join_lookup(fact, reasons, fact["reason_key"] == reasons["_rk"], "inner")
    cls = F.when(F.lower(F.col("kind")).contains(F.lit(pattern.lower())), F.lit(match_label)).otherwise(F.lit(other_label))
    return joined.groupBy(cls.alias("class")).agg(F.count(F.lit(1)).alias("count"))

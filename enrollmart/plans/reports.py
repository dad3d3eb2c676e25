"""The batch dropout report: one star join, the dropout rows, and eleven breakdowns.

Counts are of fact rows, not students: a student whose dropout date sits on
several rows contributes each of them.  Ties in ranked reports are broken by
label so that results are reproducible.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators import analytics
from ..operators.dimensions import join_lookup
from ..schema import DATE_KEY_SENTINEL
from ..session import write_side_by_side

WIDE_COLUMNS = (
    "id_number", "age", "gender", "stratum", "city", "occupation", "funding",
    "program", "semester", "reason", "shift", "dropout_loss", "dropout_date_key",
)

PROFILE = ("gender", "stratum", "city", "occupation", "funding")

AGE_BANDS = (
    ("15-20", 15, 20),
    ("21-25", 20, 25),
    ("26-30", 25, 30),
    ("31-40", 30, 40),
    ("41+", 40, 100),
)

# Report name, label column, how it is ranked.
COUNT_REPORTS = (
    ("dropouts_by_city", "city", "count", 10),
    ("dropouts_by_gender", "gender", "label", None),
    ("dropouts_by_stratum", "stratum", "label", None),
    ("dropouts_by_semester", "semester", "label", None),
    ("dropouts_by_occupation", "occupation", "count", None),
    ("dropouts_by_funding", "funding", "count", None),
    ("dropouts_by_reason", "reason", "count", None),
    ("dropouts_by_shift", "shift", "label", None),
)


def _label(table: DataFrame, key: str, label: str, alias: str) -> DataFrame:
    return table.select(F.col(key).alias(f"_{alias}_key"), F.col(label).alias(alias))


def _labelled_students(star: dict[str, DataFrame]) -> DataFrame:
    """Student versions with the labels of gender, stratum, city, occupation and funding; unmatched ones are left out."""
    student = star["dim_student"].select(
        "student_key", "id_number", "age", "gender_key", "stratum_key", "city_key", "occupation_key", "funding_key"
    )
    for table, key, label, alias in (
        ("dim_gender", "gender_key", "name", "gender"),
        ("dim_stratum", "stratum_key", "description", "stratum"),
        ("dim_city", "city_key", "name", "city"),
        ("dim_occupation", "occupation_key", "description", "occupation"),
        ("dim_funding", "funding_key", "name", "funding"),
    ):
        dim = _label(star[table], key, label, alias)
        student = join_lookup(student, dim, student[key] == dim[f"_{alias}_key"], "inner")
    return student


def labelled_facts(star: dict[str, DataFrame]) -> DataFrame:
    """Each fact row, with its fact_key, joined to its stored student version and every dimension but dates.

    Inner joins, so a reference that matches nothing drops the row.  The
    lookups and terms are broadcast after a size check; the student
    dimension, which grows with the data, is a shuffle join.
    """
    fact = star["fact_enrollment"].select(
        "fact_key", "student_key", "program_key", "term_key", "reason_key", "shift_key", "dropout_loss", "dropout_date_key"
    )
    student = _labelled_students(star)
    wide = fact.join(student, "student_key", "inner")
    for table, key, label, alias in (
        ("dim_program", "program_key", "name", "program"),
        ("dim_reason", "reason_key", "kind", "reason"),
        ("dim_shift", "shift_key", "kind", "shift"),
        ("dim_term", "term_key", "semester", "semester"),
    ):
        dim = _label(star[table], key, label, alias)
        wide = join_lookup(wide, dim, wide[key] == dim[f"_{alias}_key"], "inner")
    return wide.select("fact_key", *WIDE_COLUMNS)


def enrollment_wide(star: dict[str, DataFrame]) -> DataFrame:
    """The report's master view: the labelled facts without their key."""
    return labelled_facts(star).select(*WIDE_COLUMNS)


def is_dropout_row(key_col: str = "dropout_date_key"):
    """Dropout rows of the master view: the date key is not the sentinel (null counts as dropout)."""
    return F.coalesce(F.col(key_col) != F.lit(DATE_KEY_SENTINEL), F.lit(True))


def dropout_rows(wide: DataFrame) -> DataFrame:
    return wide.where(is_dropout_row())


def loss_by_program(rows: DataFrame) -> DataFrame:
    return analytics.ranked_sums(rows, "program", "dropout_loss", "total_loss")


def _dropouts(star: dict[str, DataFrame]) -> DataFrame:
    """Dropout rows of the fact with the student's id_number and stratum_key and the term's semester."""
    fact = star["fact_enrollment"].where(F.col("dropout_date_key") != F.lit(DATE_KEY_SENTINEL))
    fact = fact.select("fact_key", "student_key", "term_key", "program_key", "reason_key", "dropout_date_key", "debt", "dropout_loss")
    students = star["dim_student"].select("student_key", "id_number", "stratum_key")
    terms = star["dim_term"].select("term_key", "semester")
    return fact.join(students, "student_key").join(terms, "term_key")


def _last_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """For each value of ``keys`` the row with the highest semester, ties to the largest fact_key."""
    others = [c for c in rows.columns if c not in (*keys, "semester", "fact_key")]
    last = rows.groupBy(*keys).agg(F.max(F.struct("semester", "fact_key", *others)).alias("last"))
    return last.select(*keys, "last.*")


def _debts(rows: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("dropouts"),
        F.count_if(F.col("debt") > 0).cast("long").alias("in_arrears"),
        F.coalesce(F.sum("debt"), F.lit(0)).cast("decimal(22,2)").alias("total_debt"),
        *more,
    )


def dropout_debt_by_program(star: dict[str, DataFrame]) -> DataFrame:
    """Arrears that dropouts left behind in each program, next to the projected loss; largest first, ties by program.

    The debt is a running total, so each student counts once per program, with the last dropout row there.
    """
    programs = star["dim_program"].select("program_key", F.col("name").alias("program"))
    rows = _last_rows(_dropouts(star).join(programs, "program_key"), ["id_number", "program"])
    loss = F.coalesce(F.sum("dropout_loss").cast("double"), F.lit(0.0)).alias("total_loss")
    sums = _debts(rows, ["program"], loss).withColumn("total_debt", F.col("total_debt").cast("double"))
    return analytics.with_rank(sums, [F.col("total_debt").desc(), F.col("program").asc()])


def debt_at_dropout(star: dict[str, DataFrame]) -> DataFrame:
    """Arrears that dropouts left behind, per program and stratum; each student counts once, where the last row stands."""
    programs = star["dim_program"].select("program_key", F.col("name").alias("program"))
    strata = star["dim_stratum"].select("stratum_key", F.col("description").alias("stratum"))
    rows = _dropouts(star).join(programs, "program_key").join(strata, "stratum_key")
    return _debts(_last_rows(rows, ["id_number"]), ["program", "stratum"])


def dropout_timing(star: dict[str, DataFrame]) -> DataFrame:
    """Dropouts per reason and semester level, to see when each cause strikes.

    A dropout date may stand on several rows of a student; the one with the highest semester tells when it happened.
    """
    reasons = star["dim_reason"].select("reason_key", F.col("kind").alias("reason"))
    rows = _last_rows(_dropouts(star).join(reasons, "reason_key"), ["id_number", "dropout_date_key"])
    return rows.groupBy("reason", "semester").agg(F.count(F.lit(1)).alias("dropouts"))


def cohort_retention(star: dict[str, DataFrame]) -> DataFrame:
    """Students of each studies-start year still enrolled at each semester level, and their percent of the cohort.

    A student has reached every level up to the highest one enrolled in, so
    one row per student is enough, and levels are spread only after counting.
    """
    fact = star["fact_enrollment"].select("student_key", "term_key", "studies_start_key")
    students = star["dim_student"].select("student_key", "id_number")
    terms = star["dim_term"].select("term_key", "semester").where("semester >= 1")
    start = F.when(F.col("studies_start_key") != DATE_KEY_SENTINEL, F.col("studies_start_key"))
    reached = fact.join(students, "student_key").join(terms, "term_key").groupBy("id_number").agg(
        F.floor(F.min(start) / 10000).cast("int").alias("cohort"), F.max("semester").alias("highest")
    )
    ended = reached.where("cohort is not null").groupBy("cohort", "highest").agg(F.count(F.lit(1)).alias("students"))
    levels = ended.select("cohort", F.explode(F.sequence(F.lit(1), F.col("highest").cast("int"))).alias("semester"), "students")
    curve = levels.groupBy("cohort", "semester").agg(F.sum("students").alias("students"))
    whole = F.max("students").over(Window.partitionBy("cohort"))
    return curve.withColumn("retention", F.lit(100.0) * F.col("students") / whole)


def risk_concentration(star: dict[str, DataFrame]) -> DataFrame:
    """Dropout rate of distinct students for every combination of two or three profile attributes.

    Attributes outside a combination are null.  Rows are reduced to one per
    student and profile before they are spread over the combinations.
    """
    dropped = F.col("dropout_date_key").isNotNull() & (F.col("dropout_date_key") != DATE_KEY_SENTINEL)
    fact = star["fact_enrollment"].select("student_key", dropped.cast("int").alias("dropped"))
    people = fact.join(_labelled_students(star), "student_key").groupBy("id_number", *PROFILE).agg(F.max("dropped").alias("dropped"))
    chosen = [names for size in (2, 3) for names in combinations(PROFILE, size)]
    cells = [
        F.struct(F.lit(i).alias("choice"), *((F.col(c) if c in names else F.lit(None).cast("string")).alias(c) for c in PROFILE))
        for i, names in enumerate(chosen)
    ]
    spread = people.select("id_number", "dropped", F.explode(F.array(*cells)).alias("cell")).select("id_number", "dropped", "cell.*")
    return analytics.distinct_rate(spread, ["choice", *PROFILE], "id_number", F.col("dropped") == 1).drop("choice")


def count_report(rows: DataFrame, label: str, how: str, limit: int | None) -> DataFrame:
    return analytics.ranked_counts(rows, label, "dropouts", by_count=(how == "count"), limit=limit)


def dropouts_by_age_band(rows: DataFrame) -> DataFrame:
    """Rows per left-open, right-closed age band; all five bands, empty ones as 0."""
    spark = rows.sparkSession
    bands = spark.createDataFrame(
        [(label, i + 1) for i, (label, _, _) in enumerate(AGE_BANDS)], "age_band string, rank int"
    )
    counts = (
        rows.select(analytics.band(F.col("age"), AGE_BANDS).alias("age_band"))
        .where(F.col("age_band").isNotNull())
        .groupBy("age_band")
        .agg(F.count(F.lit(1)).alias("dropouts"))
    )
    return (
        bands.join(F.broadcast(counts), "age_band", "left")
        .select("age_band", F.coalesce(F.col("dropouts"), F.lit(0)).cast("long").alias("dropouts"), "rank")
    )


def dropout_shares(rows: DataFrame) -> DataFrame:
    """Each gender's and shift's percent of all dropout rows, one decimal, ties to even."""
    parts = []
    for dimension in ("gender", "shift"):
        counts = rows.groupBy(F.col(dimension).alias("label")).agg(F.count(F.lit(1)).alias("dropouts"))
        parts.append(
            analytics.shares(counts, "dropouts", "percent", 1, half_even=True).select(
                F.lit(dimension).alias("dimension"), "label", "dropouts", "percent"
            )
        )
    return parts[0].unionByName(parts[1])


def all_reports(rows: DataFrame) -> dict[str, DataFrame]:
    """Every breakdown of the dropout rows, by report name."""
    reports = {"loss_by_program": loss_by_program(rows)}
    for name, label, how, limit in COUNT_REPORTS:
        reports[name] = count_report(rows, label, how, limit)
    reports["dropouts_by_age_band"] = dropouts_by_age_band(rows)
    shares = dropout_shares(rows)
    for dimension in ("gender", "shift"):
        reports[f"dropout_shares_{dimension}"] = shares.where(F.col("dimension") == dimension)
    return reports


def bundle_rows(reports: dict[str, DataFrame]) -> DataFrame:
    """All reports as (report, label, value, rank) rows."""
    parts = []
    for name, df in reports.items():
        if name.startswith("dropout_shares_"):
            ranked = analytics.with_rank(df, [F.col("label").asc()])
            part = ranked.select(
                F.lit(name).alias("report"), F.col("label").cast("string").alias("label"),
                F.col("percent").cast("double").alias("value"), F.col("rank").cast("int"),
            )
        else:
            label, value = df.columns[0], df.columns[1]
            part = df.select(
                F.lit(name).alias("report"), F.col(label).cast("string").alias("label"),
                F.col(value).cast("double").alias("value"), F.col("rank").cast("int"),
            )
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_reports(reports: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each report as its own Parquet dataset under ``out_dir``, replacing earlier output.

    Returns (report, rows_written), counted from the written datasets.
    """
    spark = next(iter(reports.values())).sparkSession
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in reports}
    write_side_by_side({paths[name]: df for name, df in reports.items()})
    counts = [(name, spark.read.parquet(path).count()) for name, path in paths.items()]
    return spark.createDataFrame(counts, "report string, rows_written bigint")

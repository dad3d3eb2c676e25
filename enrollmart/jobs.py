"""Runnable jobs: each takes a session and the folder of tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  Cleaning and
modeling jobs read ``enrollment_raw``; report, dashboard and check jobs
read the loaded star (``fact_enrollment``, ``dim_*``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import tables
from .session import scratch_dir, write_side_by_side
from .sources import csv_io, warehouse
from .operators import analytics, cleaning, constraints, dimensions, measures
from .plans import dashboard, etl, forecast, identities, redelivery, repair, reports, research, stored_rates, students
from .plans import standardize as std
from .plans.star import Star
from .schema import (
    DATE_COLUMNS,
    DATE_SENTINEL,
    DOUBLE_COLUMNS,
    INT_COLUMNS,
    LABEL_COLUMNS,
    LOSS_HORIZON,
    LOSS_RATE,
    ORDER_COL,
    STATIC_COLUMNS,
    TEXT_COLUMNS,
)


# ---------------------------------------------------------------- cleaning


def type_raw_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text typed once; rows without an id or with a malformed date are tagged for quarantine."""
    return tables.typed_raw(spark, data_dir)


def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    return std.kept_rows(tables.typed_raw(spark, data_dir))


def repair_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phones without the float rendering's trailing '.0'; 'nan' is missing."""
    return cleaning.repair_phone(_kept(spark, data_dir), "phone").select(ORDER_COL, "phone")


def null_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ages outside 14..60 blanked."""
    return cleaning.null_out_of_range(_kept(spark, data_dir), "age", 14, 60).select(ORDER_COL, "age")


def null_non_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fees of zero or less blanked."""
    return cleaning.null_non_positive(_kept(spark, data_dir), "fee").select(ORDER_COL, "fee")


def impute_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Static attributes filled from the student's other rows in file order."""
    return std.imputed(_kept(spark, data_dir)).select(ORDER_COL, *STATIC_COLUMNS)


def completeness_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled cells per row, after range checks and imputation."""
    return std.scored(_kept(spark, data_dir)).select(ORDER_COL, "score")


def dedup_most_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """The surviving row of each (raw id, semester) group."""
    return std.deduplicated(_kept(spark, data_dir)).select(ORDER_COL, "student_id", "semester", "score")


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and free-text cells in canonical form."""
    return cleaning.normalize_text(_kept(spark, data_dir), LABEL_COLUMNS).select(ORDER_COL, *LABEL_COLUMNS)


def normalize_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses in canonical form, punctuation kept."""
    return cleaning.normalize_address(_kept(spark, data_dir), ["address"]).select(ORDER_COL, "address")


def fill_date_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing dates as 3999-12-31."""
    return cleaning.fill_date_sentinel(_kept(spark, data_dir), DATE_COLUMNS).select(ORDER_COL, *DATE_COLUMNS)


def fill_text_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing or empty normalized text as 'sin definir'."""
    out = cleaning.normalize_text(_kept(spark, data_dir), LABEL_COLUMNS)
    out = cleaning.normalize_address(out, ["address"])
    return cleaning.fill_text_sentinel(out, TEXT_COLUMNS).select(ORDER_COL, *TEXT_COLUMNS)


def coerce_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age, stratum and semester as whole numbers, -1 when missing."""
    out = cleaning.null_out_of_range(_kept(spark, data_dir), "age", 14, 60)
    return cleaning.coerce_integers(out, INT_COLUMNS).select(ORDER_COL, *INT_COLUMNS)


def coerce_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """GPA and fee as doubles, 0.0 when missing."""
    out = cleaning.null_non_positive(_kept(spark, data_dir), "fee")
    return cleaning.coerce_decimals(out, DOUBLE_COLUMNS).select(ORDER_COL, "gpa", "fee")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole cleaning stage: one standardized row per kept (student, semester)."""
    return std.public_columns(tables.standardized(spark, data_dir))


def parse_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The arrears flag of each standardized row as a boolean."""
    return cleaning.parse_boolean(standardize(spark, data_dir), ["in_arrears"]).select(ORDER_COL, "in_arrears")


def recover_student_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The student id of every raw row, recovered by name and birth date where only a placeholder was typed."""
    return identities.recover_student_ids(tables.typed_raw(spark, data_dir))


# ---------------------------------------------------------------- measures


def _with_loss(standardized: DataFrame) -> DataFrame:
    return measures.projected_loss(
        standardized, "fee", "semester", "dropout_date", DATE_SENTINEL, LOSS_HORIZON, LOSS_RATE
    )


def projected_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue projected lost to each dropout row."""
    return _with_loss(standardize(spark, data_dir)).select(ORDER_COL, "dropout_loss")


def raw_loss_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Programs ranked by revenue lost to dropout, straight from the cleaned rows."""
    dropped = F.col("dropout_date") != F.lit(DATE_SENTINEL)
    loss = measures.projected_loss_double("fee", "semester", dropped, LOSS_HORIZON, LOSS_RATE)
    rows = standardize(spark, data_dir).where(dropped).withColumn("dropout_loss", loss)
    return analytics.ranked_sums(rows, "program", "dropout_loss", "total_loss")


# ---------------------------------------------------------------- modeling


def _star(spark: SparkSession, data_dir: str) -> Star:
    return tables.built_star(spark, data_dir)


def lookup_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight label lookups as (dimension, label_key, label)."""
    return _star(spark, data_dir)["lookups"]


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each standardized row's dates as yyyyMMdd keys."""
    return dimensions.with_date_keys(standardize(spark, data_dir)).select(
        ORDER_COL, *[f"{c}_key" for c in DATE_COLUMNS]
    )


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observed date with year, month and day."""
    return _star(spark, data_dir)["dim_date"]


def term_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (semester, fee) pairs keyed by first appearance."""
    return _star(spark, data_dir)["dim_term"]


def student_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct student profile, keyed by student and first semester."""
    return _star(spark, data_dir)["versions"].drop("active", "created_key", "updated_key")


def current_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each version's current flag: the last one introduced per student."""
    return _star(spark, data_dir)["versions"].select("student_key", "student_id", "active")


def student_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The student dimension as loaded."""
    return _star(spark, data_dir)["dim_student"]


def resolve_student_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The version key each standardized row resolves to."""
    return _star(spark, data_dir)["fact_rows"].select(ORDER_COL, "student_key")


def resolve_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Program, reason, shift and term keys of each standardized row."""
    return _star(spark, data_dir)["fact_rows"].select(ORDER_COL, "program_key", "reason_key", "shift_key", "term_key")


def running_debt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running arrears of each standardized row."""
    return _star(spark, data_dir)["fact_rows"].select(ORDER_COL, "debt")


def fact_serial_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gapless fact numbering in (student, semester, src_row) order."""
    return _star(spark, data_dir)["fact_rows"].select(ORDER_COL, "fact_key")


def enrollment_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enrollment fact as loaded, with each row's src_row."""
    return _star(spark, data_dir)["fact_rows"]


def decimal_overflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """GPA and money values of the built fact that do not fit their decimal type."""
    return _star(spark, data_dir)["overflow"]


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-date stamps and active flags of the term, student and fact tables."""
    star = _star(spark, data_dir)
    parts = [
        star["dim_term"].select(F.lit("dim_term").alias("table_name"), F.col("term_key").alias("row_key"), "created_key", "updated_key", "active"),
        star["dim_student"].select(F.lit("dim_student").alias("table_name"), F.col("student_key").alias("row_key"), "created_key", "updated_key", "active"),
        star["fact_enrollment"].select(F.lit("fact_enrollment").alias("table_name"), F.col("fact_key").alias("row_key"), "created_key", "updated_key", "active"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def unknown_key_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Program, reason and shift keys resolved against the given lookups; 0 when unresolved."""
    given = {
        "program": tables.read_table(spark, data_dir, "dim_program"),
        "reason": tables.read_table(spark, data_dir, "dim_reason"),
        "shift": tables.read_table(spark, data_dir, "dim_shift"),
    }
    resolved = dimensions.resolve_label_keys(
        standardize(spark, data_dir),
        given,
        {
            "program": ("program_key", "program", "name"),
            "reason": ("reason_key", "reason", "kind"),
            "shift": ("shift_key", "shift", "kind"),
        },
    )
    return resolved.select(ORDER_COL, "program_key", "reason_key", "shift_key")


# ---------------------------------------------------------------- checks


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated or null primary keys in the loaded star."""
    return constraints.check_primary_keys(tables.given_star(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """References of the loaded star that match no row."""
    return constraints.check_foreign_keys(tables.given_star(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of the loaded star's required columns."""
    return constraints.check_not_null(tables.given_star(spark, data_dir))


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of the loaded star too long or too large for their declared types."""
    return constraints.conform_types(tables.given_star(spark, data_dir))


# ---------------------------------------------------------------- reports


def enrollment_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's master view over the loaded star."""
    return reports.enrollment_wide(tables.given_star(spark, data_dir))


def dropout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master-view rows that belong to a dropout."""
    return reports.dropout_rows(enrollment_wide(spark, data_dir))


def _report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return reports.all_reports(dropout_rows(spark, data_dir))[name]


def dropout_debt_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running arrears carried by dropout rows, summed per program, largest first."""
    return reports.dropout_debt_by_program(tables.given_star(spark, data_dir))


def debt_at_dropout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrears that dropouts left behind, each student counted once, per program and stratum."""
    return reports.debt_at_dropout(tables.given_star(spark, data_dir))


def dropout_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropouts per reason and semester level at which they happened."""
    return reports.dropout_timing(tables.given_star(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each starting year's students who are still enrolled at each semester level."""
    return reports.cohort_retention(tables.given_star(spark, data_dir))


def risk_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropout rate for every combination of two or three student attributes."""
    return reports.risk_concentration(tables.given_star(spark, data_dir))


def silent_leavers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students who stopped enrolling without a dropout date or a degree, with the revenue lost."""
    return students.silent_leavers(tables.given_star(spark, data_dir))


def dropout_risk_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each enrolled student's probability of dropping out within a year."""
    return forecast.dropout_risk_forecast(tables.given_star(spark, data_dir))


def funding_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether students with each funding drop out less than comparable students do."""
    return research.funding_effect(tables.given_star(spark, data_dir))


def anonymous_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropout per student for researchers, without identifying columns or rare descriptions."""
    return research.anonymous_extract(tables.given_star(spark, data_dir))


def next_term_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students to expect back next term and the fees they bring, per program."""
    return students.next_term_outlook(tables.given_star(spark, data_dir))


def loss_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected dropout loss per program, largest first."""
    return reports.loss_by_program(dropout_rows(spark, data_dir))


def dropouts_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten cities with the most dropout rows."""
    return _report(spark, data_dir, "dropouts_by_city")


def dropouts_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropout rows per gender."""
    return _report(spark, data_dir, "dropouts_by_gender")


def dropouts_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropout rows per age band."""
    return reports.dropouts_by_age_band(dropout_rows(spark, data_dir))


def dropouts_by_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropout rows per stratum."""
    return _report(spark, data_dir, "dropouts_by_stratum")


def dropouts_by_semester(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropout rows per semester level."""
    return _report(spark, data_dir, "dropouts_by_semester")


def dropouts_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropout rows per occupation."""
    return _report(spark, data_dir, "dropouts_by_occupation")


def dropouts_by_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropout rows per funding type."""
    return _report(spark, data_dir, "dropouts_by_funding")


def dropouts_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropout rows per reason label."""
    return _report(spark, data_dir, "dropouts_by_reason")


def dropouts_by_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropout rows per study shift."""
    return _report(spark, data_dir, "dropouts_by_shift")


def dropout_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gender's and shift's percent of dropout rows."""
    return reports.dropout_shares(dropout_rows(spark, data_dir))


# ---------------------------------------------------------------- dashboard


def _filtered(spark: SparkSession, data_dir: str, program: str | None, semester: int | None):
    star = tables.given_star(spark, data_dir)
    return star, dashboard.filtered_enrollments(star, program, semester)


def filtered_enrollments(spark: SparkSession, data_dir: str, program: str | None = None, semester: int | None = None) -> DataFrame:
    """Fact rows of an optional program and semester."""
    _, filtered = _filtered(spark, data_dir, program, semester)
    return filtered.select("fact_key", "program", "semester")


def summary_count(spark: SparkSession, data_dir: str, program: str | None = None, semester: int | None = None) -> DataFrame:
    """The dashboard's headline row count."""
    return dashboard.summary_count(_filtered(spark, data_dir, program, semester)[1])


def summary_loss(spark: SparkSession, data_dir: str, program: str | None = None, semester: int | None = None) -> DataFrame:
    """Total projected loss over the filtered rows."""
    return dashboard.summary_loss(_filtered(spark, data_dir, program, semester)[1])


def summary_by_reason(spark: SparkSession, data_dir: str, program: str | None = None, semester: int | None = None) -> DataFrame:
    """Filtered rows per reason label."""
    return dashboard.summary_by_reason(*_filtered(spark, data_dir, program, semester))


def summary_reason_share(spark: SparkSession, data_dir: str, program: str | None = None, semester: int | None = None) -> DataFrame:
    """Each reason's percent of the filtered rows."""
    return dashboard.summary_reason_share(*_filtered(spark, data_dir, program, semester))


def summary_by_reason_ranked(spark: SparkSession, data_dir: str, program: str | None = None, semester: int | None = None) -> DataFrame:
    """Filtered rows per reason, largest first."""
    return dashboard.summary_by_reason_ranked(*_filtered(spark, data_dir, program, semester))


def dashboard_summary(spark: SparkSession, data_dir: str, program: str | None = None, semester: int | None = None) -> DataFrame:
    """The summary call: per-reason counts and shares with the totals."""
    return dashboard.dashboard_summary(*_filtered(spark, data_dir, program, semester))


def enrollments_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per term start date."""
    return dashboard.enrollments_per_day(tables.read_table(spark, data_dir, "fact_enrollment"))


def dropout_rate_by_semester(spark: SparkSession, data_dir: str, program: str | None = None, semester: int | None = None) -> DataFrame:
    """KPI 1: dropout rate of distinct students per semester."""
    return dashboard.dropout_rate_by_semester(*_filtered(spark, data_dir, program, semester)).select("semester", "rate")


def dropout_rate_by_program(spark: SparkSession, data_dir: str, semester: int | None = None) -> DataFrame:
    """Dropout rate of distinct students per program, for an optional semester; highest first."""
    return dashboard.dropout_rate_by_program(*_filtered(spark, data_dir, None, semester))


def approx_dropout_rate_by_semester(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI 1 estimated from distinct-count sketches."""
    return dashboard.approx_dropout_rate_by_semester(tables.given_star(spark, data_dir))


def stored_dashboard_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropout rate of every filter of program, semester and stratum, answered from the stored summary."""
    star = tables.given_star(spark, data_dir)
    return stored_rates.rates(tables.materialize(spark, data_dir, "dashboard_summary", lambda: stored_rates.summarize(star)))


def economic_impact(spark: SparkSession, data_dir: str, program: str | None = None, semester: int | None = None) -> DataFrame:
    """KPI 2: total projected loss."""
    return dashboard.economic_impact(_filtered(spark, data_dir, program, semester)[1])


def risk_by_stratum(spark: SparkSession, data_dir: str, program: str | None = None, semester: int | None = None) -> DataFrame:
    """KPI 3: dropout rate per stratum."""
    return dashboard.risk_by_stratum(*_filtered(spark, data_dir, program, semester))


def dropout_rate_status(spark: SparkSession, data_dir: str, program: str | None = None, semester: int | None = None) -> DataFrame:
    """Verdict on KPI 1."""
    return dashboard.dropout_rate_status(dashboard.dropout_rate_by_semester(*_filtered(spark, data_dir, program, semester)))


def economic_impact_status(spark: SparkSession, data_dir: str, program: str | None = None, semester: int | None = None) -> DataFrame:
    """Verdict on KPI 2."""
    return dashboard.economic_impact_status(dashboard.economic_impact(_filtered(spark, data_dir, program, semester)[1]))


def risk_status(spark: SparkSession, data_dir: str, program: str | None = None, semester: int | None = None) -> DataFrame:
    """Verdict on KPI 3."""
    return dashboard.risk_status(dashboard.risk_by_stratum(*_filtered(spark, data_dir, program, semester)))


def dashboard_kpis(spark: SparkSession, data_dir: str, program: str | None = None, semester: int | None = None) -> DataFrame:
    """The KPI call: all KPI items and verdicts."""
    return dashboard.dashboard_kpis(tables.given_star(spark, data_dir), program, semester)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's program and semester choices."""
    return dashboard.filter_options(tables.given_star(spark, data_dir))


def reason_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose reason mentions 'mixt' against all others."""
    return dashboard.reason_class_counts(tables.given_star(spark, data_dir))


# ---------------------------------------------------------------- stage audit


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined raw rows per source workbook and reason."""
    return etl.reject_report(tables.typed_raw(spark, data_dir))


def etl_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns through the cleaning stage, as (measure, value)."""
    return etl.cleaning_audit(tables.typed_raw(spark, data_dir), tables.standardized(spark, data_dir))


# ---------------------------------------------------------------- bundles and sinks


def _dropout_rows_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dropout rows of the loaded star, computed once and read back for every report."""
    return tables.materialize(spark, data_dir, "dropout_rows", lambda: dropout_rows(spark, data_dir))


def dropout_report_bundle(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The batch dropout report: every breakdown as (report, label, value, rank), written as one bundle."""
    rows = _dropout_rows_once(spark, data_dir)
    all_reports = reports.all_reports(rows)
    target = out_dir or scratch_dir(spark, "dropout_report")
    reports.write_reports(all_reports, target)
    written = {name: spark.read.parquet(f"{target}/{name}") for name in all_reports}
    return reports.bundle_rows(written)


def report_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save each breakdown as its own dataset, replacing the previous bundle; rows written per report."""
    rows = _dropout_rows_once(spark, data_dir)
    return reports.write_reports(reports.all_reports(rows), out_dir or scratch_dir(spark, "report_export"))


def star_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each table of the loaded star under its own name; rows written per table."""
    return warehouse.export_tables(tables.given_star(spark, data_dir), out_dir or scratch_dir(spark, "star_export"))


def csv_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write enrollment_raw as CSV (replacing earlier output) and read it back as plain text."""
    raw = tables.read_table(spark, data_dir, "enrollment_raw")
    target = out_dir or scratch_dir(spark, "csv_sink")
    csv_io.write_csv(raw, target)
    return csv_io.read_csv_text(spark, target, raw.columns)


PARAMETERIZED_SQL = """
SELECT COUNT(*) AS total, CAST(COALESCE(SUM(f.dropout_loss), 0) AS DOUBLE) AS loss
FROM {fact} f
JOIN {program} p ON f.program_key = p.program_key
JOIN {term} t ON f.term_key = t.term_key
WHERE p.name = :program AND t.semester = :semester
"""


def parameterized_sql(spark: SparkSession, data_dir: str, program: str = "derecho", semester: int = 3) -> DataFrame:
    """The dashboard's filtered count and loss as SQL with bound values, never spliced into the text."""
    star = tables.given_star(spark, data_dir)
    return spark.sql(
        PARAMETERIZED_SQL,
        args={"program": program, "semester": int(semester)},
        fact=star["fact_enrollment"],
        program=star["dim_program"],
        term=star["dim_term"],
    )


# ---------------------------------------------------------------- warehouse


def warehouse_reset(spark: SparkSession, data_dir: str, database: str = etl.DEFAULT_DATABASE) -> DataFrame:
    """Drop and recreate the warehouse tables empty, typed like the loaded star's tables."""
    star = tables.given_star(spark, data_dir)
    etl.ensure_warehouse(spark, database)
    return warehouse.reset_tables(spark, database, {name: df.schema for name, df in star.items()})


def warehouse_load(spark: SparkSession, data_dir: str, database: str = etl.DEFAULT_DATABASE) -> DataFrame:
    """Validate the loaded star and write it to the warehouse only when every check passes."""
    etl.ensure_warehouse(spark, database)
    return warehouse.load_star(spark, tables.given_star(spark, data_dir), database).summary


def repair_star(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repair the loaded star, write every part of the repair, and return the repaired fact."""
    repaired = repair.repair_star(tables.given_star(spark, data_dir))
    target = out_dir or scratch_dir(spark, "repair_star")
    parts = {"fact_enrollment": repaired.fact, "dim_student": repaired.students, "set_aside": repaired.set_aside, "report": repaired.report}
    write_side_by_side({f"{target}/{name}": part for name, part in parts.items()})
    return spark.read.parquet(f"{target}/fact_enrollment")


def etl_command(
    spark: SparkSession,
    data_dir: str,
    database: str = etl.DEFAULT_DATABASE,
    process_date: _dt.date = etl.DEFAULT_PROCESS_DATE,
) -> DataFrame:
    """Raw rows to a loaded warehouse in one run dated ``process_date``; rows written per warehouse table."""
    return etl.run(spark, tables.read_table(spark, data_dir, "enrollment_raw"), database, process_date)


def apply_redelivery(
    spark: SparkSession,
    data_dir: str,
    database: str = "redelivered_warehouse",
    process_date: _dt.date = etl.DEFAULT_PROCESS_DATE,
) -> DataFrame:
    """Load the warehouse from enrollment_raw, apply enrollment_redelivery to it, and list what changed."""
    etl.run(spark, tables.read_table(spark, data_dir, "enrollment_raw"), database, process_date, keep_lines=True)
    redelivered = tables.read_table(spark, data_dir, "enrollment_redelivery")
    return redelivery.apply_redelivery(spark, redelivered, database, process_date)

"""The eleven-row golden case: imputation, deduplication, versions, terms, debt and loss.

The rows are made up for the test.  Columns not listed hold one constant,
non-null value each.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from enrollmart.plans import dashboard, reports
from enrollmart.plans import standardize as std
from enrollmart.plans.star import Star
from enrollmart.schema import DATA_COLUMNS

# src_row, student_id, semester, city, age, occupation, fee, gpa, in_arrears, dropout_date
GOLDEN = [
    (1, "1", "1", None, "18", "Estudiante", "1000000", "4.0", "true", None),
    (2, "1", "2", "Bogotá", "18", "Trabaja", "1000000", None, "true", None),
    (3, "1", "2", None, "18", "Trabaja", "2000000", "3.5", "TRUE", None),
    (4, "1", "3", None, "18", "Estudiante", "1000000", "3.0", "false", None),
    (5, "1", "4", None, "18", "Estudiante", "1000000", "2.0", "true", "2021-10-01"),
    (6, "2", "6", "Medellín", "15", "Estudiante", "500000", "3.0", "false", "2022-03-01"),
    (7, "2", "5", None, "150", "Estudiante", "500000", "3.0", "false", None),
    (8, "2", "4", "Cali", "15", "Estudiante", "-5", "3.0", "true", None),
    (9, "3", None, "???", "41", "Desempleado", "1000000", "3.0", "si", "2020-05-01"),
    (10, "3", "10", None, "41", "Desempleado", "1000000", "4.0", "1", "2020-05-01"),
    (11, "3", "10", None, "41", "Desempleado", "2000000", "4.5", "0", "2020-05-01"),
]
CONSTANTS = {
    "id_type": "C.C.", "name": "Ana Pérez", "phone": "3001234567.0", "address": "Cra. 7 # 5-10",
    "gender": "Femenino", "birth_date": "2000-01-01", "stratum": "3", "funding": "Beca",
    "program": "Derecho", "shift": "Diurna", "reason": "Activo", "failed_courses": "0",
    "studies_start": "2019-02-01", "term_start": "2020-02-01", "term_end": "2020-06-01",
}
# fact_key, src_row, semester, city, age, student_key, current, term_key, debt, loss
EXPECTED = [
    (1, 1, 1, "bogota", 18, 1, False, 1, "1000000.00", "0.00"),
    (2, 3, 2, "bogota", 18, 2, True, 2, "3000000.00", "0.00"),
    (3, 4, 3, "bogota", 18, 1, False, 3, "0.00", "0.00"),
    (4, 5, 4, "bogota", 18, 1, False, 4, "1000000.00", "7142008.45"),
    (5, 8, 4, "cali", 15, 3, False, 5, "0.00", "0.00"),
    (6, 7, 5, "medellin", -1, 4, False, 6, "0.00", "0.00"),
    (7, 6, 6, "medellin", 15, 5, True, 7, "0.00", "2262815.62"),
    (8, 9, -1, "sin definir", 41, 6, True, 9, "0.00", "14917126.52"),
    (9, 10, 10, "sin definir", 41, 6, True, 8, "1000000.00", "0.00"),
]


def golden_raw(spark):
    rows = []
    for src, sid, sem, city, age, occ, fee, gpa, arrears, dropout in GOLDEN:
        values = dict(CONSTANTS)
        values.update(student_id=sid, semester=sem, city=city, age=age, occupation=occ, fee=fee, gpa=gpa,
                      in_arrears=arrears, dropout_date=dropout)
        rows.append((src, f"sede00/matricula_2020_{1 + src % 2}.xlsx", *[values[c] for c in DATA_COLUMNS]))
    schema = "src_row bigint, source_file string, " + ", ".join(f"{c} string" for c in DATA_COLUMNS)
    return spark.createDataFrame(rows, schema)


def _star(spark, hot_rows=None, chunk_rows=None, partitions=8):
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    skew = std.SkewSettings() if hot_rows is None else std.SkewSettings(hot_rows, chunk_rows)
    standardized = std.standardize_typed(std.type_raw_cells(golden_raw(spark)), skew)
    kwargs = {} if hot_rows is None else {"hot_rows": hot_rows, "chunk_rows": chunk_rows}
    return standardized, Star(standardized, dt.date(2024, 1, 1), **kwargs)


def _facts(standardized, star):
    facts = star["fact_rows"].join(standardized.select("src_row", "semester", "city", "age"), "src_row")
    current = star["versions"].select("student_key", F.col("active").alias("current"))
    rows = facts.join(current, "student_key").orderBy("fact_key").collect()
    return [
        (r.fact_key, r.src_row, r.semester, r.city, r.age, r.student_key, r.current, r.term_key, str(r.debt), str(r.dropout_loss))
        for r in rows
    ]


@pytest.mark.parametrize(
    "hot_rows, chunk_rows, partitions",
    [(None, None, 8), (2, 2, 1), (2, 3, 16)],
    ids=["plain", "chunked-1-partition", "chunked-16-partitions"],
)
def test_golden_facts(spark, hot_rows, chunk_rows, partitions):
    standardized, star = _star(spark, hot_rows, chunk_rows, partitions)
    try:
        assert _facts(standardized, star) == EXPECTED
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_golden_summary_and_kpis(spark):
    _, star = _star(spark)
    tables = star
    filtered = dashboard.filtered_enrollments(tables)
    totals = dashboard.summary_totals(filtered).first()
    assert totals.total_servicios == 9
    assert totals.total_unidades == pytest.approx(24321950.59, abs=1e-6)
    impact = dashboard.economic_impact_status(dashboard.economic_impact(filtered)).first()
    assert (impact.progress, impact.verdict) == (48.6, "CUMPLE")
    rates = {r.semester: r.rate for r in dashboard.dropout_rate_by_semester(tables, filtered).collect()}
    assert rates == {-1: 100.0, 1: 0.0, 2: 0.0, 3: 0.0, 4: 50.0, 5: 0.0, 6: 100.0, 10: 100.0}
    status = dashboard.dropout_rate_status(dashboard.dropout_rate_by_semester(tables, filtered)).first()
    assert (status.mean_rate, status.verdict) == (43.75, "ALERTA")
    risk = dashboard.risk_by_stratum(tables, filtered).collect()
    assert [(r.stratum, r.students, r.dropouts, r.rate) for r in risk] == [("3", 3, 3, 100.0)]
    assert dashboard.risk_status(dashboard.risk_by_stratum(tables, filtered)).first().verdict == "ALERTA"


def test_golden_reports(spark):
    _, star = _star(spark)
    rows = reports.dropout_rows(reports.enrollment_wide(star))
    cities = {r.city: r.dropouts for r in reports.count_report(rows, "city", "count", 10).collect()}
    assert cities == {"sin definir": 2, "bogota": 1, "medellin": 1}
    bands = {r.age_band: r.dropouts for r in reports.dropouts_by_age_band(rows).collect()}
    assert bands == {"15-20": 1, "21-25": 0, "26-30": 0, "31-40": 0, "41+": 2}


def test_golden_terms_and_versions(spark):
    _, star = _star(spark)
    terms = [(r.term_key, r.semester, r.fee) for r in star["dim_term"].orderBy("term_key").collect()]
    assert terms[:3] == [(1, 1, Decimal("1000000.00")), (2, 2, Decimal("2000000.00")), (3, 3, Decimal("1000000.00"))]
    assert terms[-2:] == [(8, 10, Decimal("1000000.00")), (9, -1, Decimal("1000000.00"))]
    versions = star["versions"].orderBy("student_key").collect()
    assert [v.student_key for v in versions] == [1, 2, 3, 4, 5, 6]
    assert [v.active for v in versions] == [False, True, False, False, True, True]


def test_current_version_is_each_students_largest_key(spark, odd_dir):
    from enrollmart import tables as built

    versions = built.built_star(spark, odd_dir)["versions"]
    latest = versions.groupBy("student_id").agg(F.max("student_key").alias("_latest"))
    checked = versions.join(latest, "student_id")
    assert checked.where(F.col("active") != (F.col("student_key") == F.col("_latest"))).count() == 0
    assert versions.where("active").count() == latest.count()

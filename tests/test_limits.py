"""Values far outside the usual range, paths with a scheme, fresh input, and safe reruns."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from enrollmart import jobs, tables
from enrollmart.functions import money
from enrollmart.operators import windows
from enrollmart.plans import reports


def test_loss_adds_any_number_of_terms(spark):
    row = spark.createDataFrame([(100.0, -60), (100.0, 12), (100.0, -2_000_000_000)], "fee double, semester int")
    found = [r[0] for r in row.select(money.projected_loss(F.col("fee"), F.col("semester"), F.lit(True), 10, (105, 100))).collect()]
    assert found[0] == pytest.approx(sum(100 * 1.05**i for i in range(1, 71)), rel=1e-12)
    assert found[1] == 0.0
    assert found[2] == float("inf")


def test_running_sum_is_the_same_with_and_without_chunks(spark):
    rows = [("a", i % 7, i, 1000.125 + i / 1000, i % 11 != 0) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, s int, o long, v double, keep boolean")

    def sums(size):
        out = windows.reset_running_sum(df, "k", ["s", "o"], F.col("v"), F.col("keep"), "t", size, size)
        return {r["o"]: r["t"] for r in out.collect()}

    assert sums(10**6) == sums(13)


def test_jobs_take_paths_with_a_scheme(spark, small_dir):
    uri = f"file://{small_dir}"
    for job in (jobs.summary_count, jobs.loss_by_program, jobs.check_primary_keys):
        assert sorted(map(str, job(spark, uri).collect())) == sorted(map(str, job(spark, small_dir).collect()))


def test_new_input_is_seen_by_the_next_call(spark, small_dir, tmp_path):
    raw = tables.read_table(spark, small_dir, "enrollment_raw")
    target = str(tmp_path / "enrollment_raw.parquet")
    raw.limit(50).write.parquet(target)
    before = jobs.type_raw_cells(spark, str(tmp_path)).count()
    raw.limit(30).write.mode("append").parquet(target)
    assert jobs.type_raw_cells(spark, str(tmp_path)).count() == before + 30


def test_a_student_counts_once_with_the_last_dropout_row(spark):
    star = {
        "fact_enrollment": spark.createDataFrame(
            [(1, 1, 1, 1, 1, 20200101, 10.0), (2, 1, 2, 1, 1, 20200101, 25.0), (3, 2, 3, 1, 2, 20200101, 40.0), (4, 3, 1, 1, 1, 39991231, 9.0)],
            "fact_key long, student_key long, term_key long, program_key long, reason_key long, dropout_date_key int, debt double",
        ).withColumn("debt", F.col("debt").cast("decimal(12,2)")).withColumn("dropout_loss", (F.col("fact_key") * 100).cast("decimal(12,2)")),
        "dim_student": spark.createDataFrame([(1, "x", 1), (2, "x", 2), (3, "y", 1)], "student_key long, id_number string, stratum_key long"),
        "dim_term": spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "term_key long, semester int"),
        "dim_program": spark.createDataFrame([(1, "law")], "program_key long, name string"),
        "dim_stratum": spark.createDataFrame([(1, "1"), (2, "2")], "stratum_key long, description string"),
        "dim_reason": spark.createDataFrame([(1, "money"), (2, "health")], "reason_key long, kind string"),
    }
    assert [tuple(r) for r in reports.dropout_debt_by_program(star).collect()] == [("law", 1, 1, 40.0, 300.0, 1)]
    assert [tuple(r)[:4] for r in reports.debt_at_dropout(star).collect()] == [("law", "2", 1, 1)]
    assert [tuple(r) for r in reports.dropout_timing(star).collect()] == [("health", 3, 1)]

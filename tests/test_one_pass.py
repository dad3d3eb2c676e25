"""KPIs and reference checks read the fact once and still agree with the single queries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from enrollmart import jobs

from .compare import assert_same_rows


def _fact_scans(df) -> int:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return sum("Relation" in line and "fact_key" in line for line in plan.splitlines())


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("program, semester", [(None, None), ("derecho", 3), ("no such program", None)])
def test_kpi_items_equal_the_single_kpis(spark, request, folder, program, semester):
    where = (spark, request.getfixturevalue(folder), program, semester)

    def rows(df, kpi, label=None, value=None, verdict=None):
        return df.select(
            F.lit(kpi).alias("kpi"),
            (F.col(label) if label else F.lit(None)).cast("string").alias("label"),
            (F.col(value) if value else F.lit(None)).cast("double").alias("value"),
            (F.col(verdict) if verdict else F.lit(None)).cast("string").alias("verdict"),
        )

    expected = (
        rows(jobs.dropout_rate_by_semester(*where), "rate", "semester", "rate")
        .union(rows(jobs.risk_by_stratum(*where), "risk", "stratum", "rate"))
        .union(rows(jobs.economic_impact(*where), "impact", value="economic_impact"))
        .union(rows(jobs.dropout_rate_status(*where), "rate_status", verdict="verdict"))
        .union(rows(jobs.economic_impact_status(*where), "impact_status", verdict="verdict"))
        .union(rows(jobs.risk_status(*where), "risk_status", verdict="verdict"))
    )
    assert_same_rows(jobs.dashboard_kpis(*where).toPandas(), expected.toPandas())


def test_the_fact_is_read_once(spark, small_dir):
    assert _fact_scans(jobs.dashboard_kpis(spark, small_dir)) == 1
    assert _fact_scans(jobs.check_foreign_keys(spark, small_dir)) == 1

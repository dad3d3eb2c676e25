"""Cleaning and modeling of large tables: few shuffles, and hot students split from the others."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Window
from pyspark.sql import functions as F

from enrollmart import tables
from enrollmart.operators import windows
from enrollmart.plans import standardize as std
from enrollmart.plans.star import Star
from enrollmart.session import checkpoint_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_imputation_and_deduplication_share_one_shuffle(spark, small_dir):
    kept = std.kept_rows(tables.typed_raw(spark, small_dir))
    assert _plan(std.deduplicated(kept)).count("Exchange hashpartitioning") == 1


def test_hot_students_are_cleaned_like_others(spark, small_dir):
    kept = std.kept_rows(tables.typed_raw(spark, small_dir))
    split = std.deduplicated(kept, std.SkewSettings(hot_rows=20, chunk_rows=7))
    whole = std.deduplicated(kept)
    assert split.exceptAll(whole).isEmpty() and whole.exceptAll(split).isEmpty()


def test_steps_within_a_student_share_one_shuffle(spark):
    rows = spark.range(1000).selectExpr("string(id % 90) as student", "int(id % 7) as semester", "id as line")
    dealt = windows.deal_chunks(windows.in_chunks(rows, "student", ["semester", "line"]), "student", ["semester", "line"], 1000)
    chunk = windows.chunk_keys("student", ["semester", "line"])
    plan = _plan(dealt.withColumn("n", F.count("*").over(Window.partitionBy(*chunk).orderBy("semester", "line"))))
    assert "Exchange rangepartitioning" in plan and "Exchange hashpartitioning" not in plan


def test_star_is_the_same_with_and_without_hot_students(spark, small_dir):
    # Most rows moved to one id made up for the test, which so has many profiles and long debts.
    ids = F.when(F.col("src_row") % 3 > 0, F.lit("1000500000")).otherwise(F.col("student_id"))
    rows = tables.standardized(spark, small_dir).withColumn("student_id", ids).withColumn("in_arrears", F.when(F.col("src_row") % 9 > 0, "true").otherwise("false"))
    split, whole = Star(rows, hot_rows=20, chunk_rows=7), Star(rows)
    for name in ("versions", "dim_student", "fact_rows"):
        assert sorted(map(str, split[name].collect())) == sorted(map(str, whole[name].collect()))
    versions = whole["versions"].select("student_key", "student_id", "active").orderBy("student_key").collect()
    assert [v.student_key for v in versions] == list(range(1, len(versions) + 1))
    newest = {v.student_id: v.student_key for v in versions}
    assert {v.student_key for v in versions if v.active} == set(newest.values())
    facts = whole["fact_rows"].join(rows.select("src_row", "student_id", "semester"), "src_row").orderBy("student_id", "semester", "src_row")
    assert [r.fact_key for r in facts.collect()] == list(range(1, rows.count() + 1))


def test_numbered_rows_are_kept_in_little_space(spark):
    def kept() -> int:
        return sum(f.stat().st_size for f in Path(checkpoint_root(spark).removeprefix("file:")).rglob("*") if f.is_file())

    keys = [f"pmod(xxhash64(id, {i}), 50) as key_{i}" for i in range(12)]
    rows = spark.range(50_000).selectExpr("id as src_row", "cast(id % 5000 as string) as student", *keys)
    before = kept()
    dealt = windows.deal_chunks(windows.in_chunks(rows, "student", ["src_row"]), "student", ["src_row"], 50_000)
    numbered = windows.number_chunks(dealt, "student", ["src_row"], "number")
    places = numbered.orderBy("student", "src_row").agg(F.collect_list("number")).first()[0]
    assert places == list(range(1, 50_001))
    assert kept() - before < 50_000 * 30

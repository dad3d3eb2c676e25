"""Loads that switch all tables at once, keys that outlive a run, and deliveries with columns missing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from enrollmart import jobs
from enrollmart.operators import registry, windows
from enrollmart.operators.skew import join_members
from enrollmart.plans import identities, repair, stored_rates
from enrollmart.plans import standardize as std
from enrollmart.plans.star import Star
from enrollmart.schema import STAR_TABLES

from .test_golden import golden_raw


def _rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_tables_are_built_only_when_asked_for(spark):
    standardized = std.standardize_typed(std.type_raw_cells(golden_raw(spark)))
    star = Star(standardized)
    assert star["dim_city"].count() > 0 and star.built() == {"dim_city", "lookups"}
    assert star["dim_student"].count() == 6
    assert not {"facts", "terms"} & star.built()
    text = {f.name for f in star["facts"].schema.fields if f.dataType.simpleString() == "string"}
    assert text == {"student_id", "failed_courses"}


def test_raw_loss_survives_any_amount(spark, tmp_path):
    raw = golden_raw(spark).withColumn("fee", F.when(F.col("src_row") == 5, "1" + "0" * 27).otherwise(F.col("fee")))
    raw.write.parquet(f"{tmp_path}/enrollment_raw.parquet")
    assert jobs.raw_loss_by_program(spark, str(tmp_path)).first()["total_loss"] == pytest.approx(7.142e27, rel=1e-3)


def test_current_flags_of_students_that_are_not_delivered_stay(spark):
    schema = "student_key long, student_id string, city string, first_semester int, active boolean, created_key int, updated_key int"
    known = spark.createDataFrame(
        [(1, "a", "x", 1, False, 1, 1), (2, "a", "y", 2, True, 1, 1), (3, "b", "x", 1, True, 1, 1), (4, "c", None, 1, True, 1, 1)], schema
    )
    delivered = spark.createDataFrame(
        [(1, "a", "x", 1, True), (2, "c", "z", 1, False), (3, "c", None, 1, True)], schema.rsplit(", ", 2)[0]
    )
    merged = registry.merge_versions(known, delivered, ["student_id", "city"], "student_id", 9)
    assert {(r["student_key"], r["student_id"], r["city"], r["active"], r["created_key"], r["updated_key"]) for r in merged.collect()} == {
        (1, "a", "x", True, 1, 9), (2, "a", "y", False, 1, 9), (3, "b", "x", True, 1, 1), (4, "c", None, True, 1, 1), (5, "c", "z", False, 9, 9),
    }


def test_ids_are_recovered_only_from_a_unique_person(spark):
    # Made-up people: Ana has one id, two people are called Luz and born on the same day.
    people = [
        (1, "100", "Ana Pérez", "2000-01-01"), (2, " 100", "ANA  PEREZ", "2000-01-01"), (3, "0", "ana perez.", "2000-01-01"),
        (4, None, "Ana Pérez", "2000-01-01"), (5, "200", "Luz", "1999-05-05"), (6, "300", "Luz", "1999-05-05"), (7, "0", "luz", "1999-05-05"),
        (8, "0", "Ana Pérez", "2001-01-01"), (9, "0", None, "2000-01-01"), (10, "0", "Ana Pérez", None), (11, " . ", "?", "2000-01-01"),
    ]
    typed = spark.createDataFrame(people, "src_row long, student_id string, name string, birth_date string").withColumn("birth_date", F.col("birth_date").cast("date"))
    got = {r["src_row"]: (r["student_id"], r["outcome"]) for r in identities.recover_student_ids(typed).collect()}
    assert [got[i][1] for i in range(1, 12)] == [
        "given", "given", "recovered", "recovered", "given", "given", "ambiguous", "unmatched", "unmatched", "unmatched", "unmatched",
    ]
    assert got[3][0] == got[4][0] == "100" and got[7][0] == "0"


def test_hot_keys_join_like_others(spark):
    rows = spark.createDataFrame([(i, "hot" if i % 3 else str(i), None if i % 10 == 0 else 1) for i in range(300)], "i int, k string, d int").repartition(3)
    members = spark.createDataFrame([("hot", 1, "h"), ("3", 1, "three"), ("10", 1, "ten")], "k string, d int, v string")
    expected = _rows(rows.join(members, ["k", "d"], "left").select("i", "v"))
    assert _rows(join_members(rows, members, ["k", "d"], hot=4).select("i", "v")) == expected


def test_stored_rates_are_close_and_grow_by_merging(spark, mid_dir):
    star = {name: spark.read.parquet(f"{mid_dir}/{name}.parquet") for name in STAR_TABLES if name != "dim_date"}
    fact = star["fact_enrollment"]
    halves = [stored_rates.summarize(star | {"fact_enrollment": fact.where(f"fact_key % 3 {op} 0")}) for op in ("=", ">=")]  # they overlap
    got = {tuple(r)[:3]: (r["students"], r["dropouts"]) for r in stored_rates.rates(stored_rates.merged(*halves)).collect()}
    rows = fact.join(star["dim_student"], "student_key").join(star["dim_program"].select("program_key", F.col("name").alias("program")), "program_key")
    rows = rows.join(star["dim_term"].select("term_key", "semester"), "term_key").join(star["dim_stratum"].select("stratum_key", F.col("description").alias("stratum")), "stratum_key")
    dropped = F.when(F.col("dropout_date_key") != 39991231, F.col("id_number"))
    exact = rows.cube("program", "semester", "stratum").agg(F.count_distinct("id_number"), F.count_distinct(dropped)).collect()
    assert len(exact) == len(got)
    for program, semester, stratum, *counts in exact:
        for estimate, count in zip(got[program, semester, stratum], counts):
            assert estimate == count if count < 20 else abs(estimate - count) <= 0.05 * count


def test_a_repair_task_holds_no_more_facts_in_a_larger_warehouse(spark, monkeypatch):
    dates = ", ".join(f"20240101 as {c}" for c in repair.DATE_KEYS)
    facts = spark.sql(f"select id as fact_key, id % 300 as student_key, {dates} from range(1000)")
    star = {"fact_enrollment": facts, "dim_student": spark.range(300).withColumnRenamed("id", "student_key")}
    monkeypatch.setattr(windows, "TASK_ROWS", 10)
    mended = repair.repair_star(star)
    assert mended.fact.rdd.getNumPartitions() == 100
    assert mended.fact.agg(F.sum("fact_key")).first()[0] == sum(range(300))

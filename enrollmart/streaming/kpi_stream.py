"""KPI 1 (dropout rate per semester) kept current while fact rows arrive as a stream.

Distinct students must be counted across batches, so the stream is reduced
to distinct (semester, id number, dropped) rows with a streaming
``dropDuplicates``: its state store, kept in the checkpoint, remembers every
tuple already emitted, and the file sink commits each batch exactly once.
The rate is then an aggregate over that small distinct table.  The
dimensions are static and joined to every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..schema import DATE_KEY_SENTINEL


def distinct_students(fact_stream: DataFrame, star: dict[str, DataFrame]) -> DataFrame:
    """(semester, id_number, dropped) per fact row, deduplicated across the whole stream."""
    students = star["dim_student"].select(F.col("student_key").alias("_sk"), "id_number")
    programs = star["dim_program"].select(F.col("program_key").alias("_pk"))
    terms = star["dim_term"].select(F.col("term_key").alias("_tk"), "semester")
    rows = (
        fact_stream.join(programs, fact_stream["program_key"] == programs["_pk"])
        .join(terms, fact_stream["term_key"] == terms["_tk"])
        .join(students, fact_stream["student_key"] == students["_sk"])
    )
    dropped = F.col("dropout_date_key").isNotNull() & (F.col("dropout_date_key") != F.lit(DATE_KEY_SENTINEL))
    return rows.select(
        F.col("semester").cast("int").alias("semester"), "id_number", dropped.alias("dropped")
    ).dropDuplicates(["semester", "id_number", "dropped"])


def start(
    fact_stream: DataFrame,
    star: dict[str, DataFrame],
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start maintaining the distinct (semester, student, dropped) table under ``out_dir``."""
    writer = (
        distinct_students(fact_stream, star)
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_rate(spark: SparkSession, out_dir: str) -> DataFrame:
    """KPI 1 from the distinct table: (semester, rate), one row per semester seen."""
    seen = spark.read.parquet(out_dir)
    per_student = seen.groupBy("semester", "id_number").agg(F.max(F.col("dropped").cast("int")).alias("_d"))
    per_semester = per_student.groupBy("semester").agg(
        F.count(F.lit(1)).alias("students"), F.sum("_d").alias("dropouts")
    )
    return per_semester.select(
        "semester", (F.lit(100.0) * F.col("dropouts").cast("double") / F.col("students").cast("double")).alias("rate")
    )

"""The CSV sink keeps its files small enough for one task each."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from enrollmart.sources import csv_io


def test_csv_sink_starts_new_files(spark, tmp_path):
    rows = spark.range(25).select("id", F.lit("a\nb").alias("text")).coalesce(1)
    csv_io.write_csv(rows, f"{tmp_path}/out", file_rows=10)
    assert len(glob.glob(f"{tmp_path}/out/*.csv")) == 3
    assert csv_io.read_csv_text(spark, f"{tmp_path}/out").distinct().count() == 25

"""The cleaning stage against its brute-force rendering, on the odd tables and a larger scale."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from enrollmart.plans import standardize as std

from . import brute
from .compare import assert_same_rows


def _raw(folder):
    return pq.read_table(os.path.join(folder, "enrollment_raw.parquet")).to_pandas()


@pytest.mark.parametrize("folder", ["odd_dir", "mid_dir"])
def test_standardize_matches_brute_force(spark, request, folder):
    path = request.getfixturevalue(folder)
    raw = spark.read.parquet(os.path.join(path, "enrollment_raw.parquet"))
    actual = std.public_columns(std.standardize_typed(std.type_raw_cells(raw))).toPandas()
    expected = brute.standardize(_raw(path))
    assert_same_rows(actual, expected)


def test_hot_students_split_into_chunks_match(spark, odd_dir):
    raw = spark.read.parquet(os.path.join(odd_dir, "enrollment_raw.parquet"))
    typed = std.type_raw_cells(raw)
    plain = std.public_columns(std.standardize_typed(typed)).toPandas()
    chunked = std.public_columns(std.standardize_typed(typed, std.SkewSettings(hot_rows=20, chunk_rows=500))).toPandas()
    assert_same_rows(chunked, plain)


def test_type_raw_cells_matches_brute_force(spark, odd_dir):
    raw = spark.read.parquet(os.path.join(odd_dir, "enrollment_raw.parquet"))
    actual = std.type_raw_cells(raw).drop("source_file").toPandas()
    expected = brute.typed_rows(_raw(odd_dir))
    assert_same_rows(actual, expected[list(actual.columns)])

"""Each job with reference SQL returns what DuckDB computes from the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from enrollmart import jobs, reference_sql
from enrollmart.schema import STAR_TABLES

from .compare import assert_same_rows

# Rounded percentages may differ by one unit on a binary tie between the engines.
ROUNDED = {"percent": 0.1 + 1e-9, "share": 0.01 + 1e-9, "progress": 0.1 + 1e-9}


def _duckdb(folder: str, sql: str):
    con = duckdb.connect()
    for name in STAR_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    actual = getattr(jobs, name)(spark, path).toPandas()
    expected = _duckdb(path, reference_sql.QUERIES[name])
    assert_same_rows(actual, expected, ROUNDED)

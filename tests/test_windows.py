"""Skew-split window operators against plain Python on a table with one very hot key."""

from __future__ import annotations

import random

import pytest

from pyspark.sql import functions as F

from enrollmart.operators import windows


def _rows(seed: int):
    rng = random.Random(seed)
    rows = []
    for order in range(1, 601):
        # Key 0 holds most rows, like the placeholder id; a few small keys and a null key share the rest.
        key = 0 if rng.random() < 0.7 else rng.choice([1, 2, 3, None])
        level = rng.choice([None, 1, 2, 3])
        fee = float(rng.choice([0, 1000, 2500, 1_000_000]))
        # Long stretches in arrears, so a run crosses many chunks.
        keep = rng.random() < 0.95
        city = rng.choice([None, None, "cali", "bogota"])
        rows.append((order, key, level, fee, keep, city))
    return rows


def _plain_running_sum(rows):
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, r[2] is not None, r[2] or 0, r[0])):
        by_key.setdefault(r[1], []).append(r)
    out = {}
    for group in by_key.values():
        total = 0.0
        for order, _, _, fee, keep, _ in group:
            total = total + fee if keep else 0.0
            out[order] = total
    return out


def _plain_fill(rows):
    by_key = {}
    for r in sorted(rows, key=lambda r: r[0]):
        by_key.setdefault(r[1], []).append(r)
    out = {}
    for group in by_key.values():
        values = [r[5] for r in group]
        first = next((v for v in values if v is not None), None)
        last = None
        for r, v in zip(group, values):
            last = v if v is not None else last
            out[r[0]] = last if last is not None else first
    return out


@pytest.mark.parametrize("hot_rows, chunk_rows", [(50, 7), (10, 40), (1_000_000, 1_000_000)])
def test_reset_running_sum_matches_plain_python(spark, hot_rows, chunk_rows):
    rows = _rows(7)
    df = spark.createDataFrame(rows, "o long, k long, lvl int, fee double, keep boolean, city string")
    got = windows.reset_running_sum(df, "k", ["lvl", "o"], F.col("fee"), F.col("keep"), "debt", hot_rows, chunk_rows)
    actual = {r.o: r.debt for r in got.collect()}
    assert actual == _plain_running_sum(rows)


@pytest.mark.parametrize("hot_rows, chunk_rows", [(50, 7), (10, 40), (1_000_000, 1_000_000)])
def test_fill_from_history_matches_plain_python(spark, hot_rows, chunk_rows):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "o long, k long, lvl int, fee double, keep boolean, city string")
    got = windows.fill_from_history(df, "k", "o", ["city"], hot_rows, chunk_rows)
    actual = {r.o: r.city for r in got.collect()}
    assert actual == _plain_fill(rows)

"""The extract for researchers, against a plain Python version of its passes."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from enrollmart.plans import reports, research
from enrollmart.tables import given_star


def _expected(facts, min_group: int) -> Counter:
    rows = defaultdict(list)
    for r in facts.collect():
        rows[r["id_number"]].append(r)
    left = []
    for history in rows.values():
        last = max(history, key=lambda r: (r["semester"], r["fact_key"]))
        dropped = any(r["dropout_date_key"] not in (None, 39991231) for r in history)
        left.append(([last[c] for c in research.DESCRIPTION], last["semester"], dropped))
    published = Counter()
    for nulls in range(len(research.DESCRIPTION) + 1):
        kept = len(research.DESCRIPTION) - nulls
        described = [(tuple(d[:kept] + [None] * nulls), semester, dropped) for d, semester, dropped in left]
        sizes = Counter(d for d, _, _ in described)
        published.update(row for row in described if sizes[row[0]] >= min_group)
        left = [row for row, (d, _, _) in zip(left, described) if sizes[d] < min_group]
    return published


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("min_group", [3, 10])
def test_extract_matches_plain_passes(spark, request, folder, min_group):
    star = given_star(spark, request.getfixturevalue(folder))
    got = Counter((tuple(r)[:6], r["semester"], r["dropped_out"]) for r in research.anonymous_extract(star, min_group).collect())
    assert got == _expected(reports.labelled_facts(star), min_group)
    assert min(Counter(d for d, _, _ in got.elements()).values()) >= min_group


def test_facts_loaded_twice_change_no_extract(spark, small_dir):
    star = given_star(spark, small_dir)
    again = star["fact_enrollment"].withColumn("fact_key", F.col("fact_key") + 10**9)
    doubled = star | {"fact_enrollment": star["fact_enrollment"].unionByName(again)}
    count = lambda s: Counter(map(tuple, research.anonymous_extract(s).collect()))
    assert count(doubled) == count(star)

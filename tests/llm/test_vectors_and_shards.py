"""Whitening, sharding and hard negatives against plain versions, with odd rows among the input."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from enrollmart.llm import hard_negatives, queries, sharding, whitening
from enrollmart.llm.hard_negatives import PackedCandidates
from enrollmart.llm.inertia import count_above, leading_eigenpairs
from pyspark.sql import functions as F

VECTORS = "vec_id long, embedding array<double>, label int"
NO_VECTORS = [(900, None, 1), (901, [], 1), (902, [1.0, None, 0.0, 0.0], 1), (903, [math.nan, 0.0, 0.0, 0.0], 1), (904, [math.inf, 0.0, 0.0, 0.0], 1)]


def _vectors(count: int, seed: int, dimension: int = 4) -> list[tuple]:
    made = np.random.default_rng(seed).normal(0, 0.5, (count, dimension))
    return [(i, [float(x) for x in row], i % 3) for i, row in enumerate(made)]


# ---------------------------------------------------------------- eigenvalues


@pytest.mark.parametrize(
    "spectrum",
    [[3.0], [5.0] * 4 + [1.0] * 4, [9.0] + [1e-3] * 7, [2.0, 1.0] + [0.0] * 6, [1.0, 1.0 + 1e-13, 0.5], [1e9, 1.0, 1.0]],
)
def test_leading_eigenpairs_of_spectra_with_ties_gaps_and_zeros(spectrum):
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(spectrum), len(spectrum))))
    matrix = (turn * np.array(spectrum)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    expected = sorted((s for s in spectrum if s > 0), reverse=True)[:5]
    values, vectors = leading_eigenpairs(matrix, 5)
    assert np.allclose(values, expected, rtol=0, atol=1e-14 * max(spectrum) * len(spectrum))
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-13)
    assert np.allclose(vectors @ matrix, values[:, None] * vectors, atol=1e-13 * max(spectrum))


def test_inertia_counts_need_no_positive_pivot():
    assert count_above(np.array([[0.0, 2.0], [2.0, 0.0]]), 0.0) == 1  # no entry of the diagonal can be a pivot
    assert count_above(np.zeros((3, 3)), 0.0) == 0
    assert count_above(np.diag([1.0, 2.0, 3.0]), 1.5) == 2


# ---------------------------------------------------------------- whitening


def test_whitening_equals_a_dense_decomposition(spark):
    rows = _vectors(60, 2)
    many = rows + [rows[3]] * 40 + [(500, rows[3][1], 0)] + NO_VECTORS + [(905, [1.0, 2.0], 1)]
    table = spark.createDataFrame([(*r, "x", 7) for r in many], VECTORS + ", whitened string, `row` int").repartition(5)
    model = whitening.fit_whitening(table)
    x = np.floor(64 * np.array([r[1] for r in rows])).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    variances, axes = np.linalg.eigh(np.cov((fit - 1_000_000).T, bias=True))
    assert model.rows == len(fit) and model.sums == tuple(fit.sum(axis=0))
    assert np.allclose(model.variances, variances[::-1])
    assert np.allclose(model.explained.sum(), 1)
    assert model.identity_error < 1e-9
    found = whitening.whiten(table, model)
    assert found.columns == ["vec_id", "embedding", "label", "row", "whitened", "deviation"]
    found = found.collect()
    assert len(found) == 60 + 40 + 1  # repeated rows stay, unusable vectors go
    for r in found:
        own = np.floor(64 * np.array(r["embedding"])).astype(int) + 1_000_000
        plain = (own - 1_000_000 - (fit - 1_000_000).mean(axis=0)) @ axes[:, ::-1] / np.sqrt(variances[::-1])
        assert np.allclose(np.abs(r["whitened"]), np.abs(plain), atol=1e-8)
        assert int(r["deviation"]) == int(((len(fit) * own - fit.sum(axis=0)) ** 2).sum())


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(i, [0.5, 0.25], 0) for i in range(3)], VECTORS)
    model = whitening.fit_whitening(same)
    assert model.rows == 1 and len(model.variances) == 0
    assert [r["whitened"] for r in whitening.whiten(same, model).collect()] == [[], [], []]
    none = spark.createDataFrame(NO_VECTORS, VECTORS)
    assert whitening.fit_whitening(none) is None
    assert whitening.whiten(none, None).count() == 0


def test_whitening_leaves_out_a_component_without_variance(spark):
    flat = spark.createDataFrame([(i, [i / 64, 2 * i / 64, 0.5], 0) for i in range(9)], VECTORS)
    model = whitening.fit_whitening(flat)
    assert len(model.variances) == 1 and model.explained[0] == pytest.approx(1)


def test_whitened_components_of_a_folder(spark, tmp_path):
    spark.createDataFrame(_vectors(30, 3) + NO_VECTORS, VECTORS).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.whitened_components(spark, str(tmp_path)).toPandas()
    assert sorted(got["component"].unique()) == [1, 2, 3, 4] and len(got) == 120
    first = got[got["component"] == 1]
    assert first["explained"].nunique() == 1 and first["explained"].iloc[0] == got["explained"].max()


# ---------------------------------------------------------------- sharding


def test_differencing_comes_close_to_the_best_split():
    sizes = [34, 23, 21, 17, 11, 8, 5, 3, 3, 1]
    placed = sharding.differenced(sizes, [0, 0])
    first = sum(s for s, p in zip(sizes, placed) if p == 0)
    best = min(abs(sum(sizes) - 2 * sum(c)) for n in range(11) for c in itertools.combinations(sizes, n))
    assert abs(sum(sizes) - 2 * first) <= best + 2
    held = [100, 0, 40]
    for size, shard in zip([50, 50, 30, 30], sharding.differenced([50, 50, 30, 30], held)):
        held[shard] += size
    assert max(held) - min(held) <= 30  # what is held already stays where it is and is levelled
    assert sharding.differenced([], [0, 0]) == []


@pytest.mark.parametrize("bucket_groups", [50_000, 40])
def test_shards_level_bytes_keep_groups_whole_and_number_rows(spark, monkeypatch, bucket_groups):
    monkeypatch.setattr(sharding, "BUCKET_GROUPS", bucket_groups)
    monkeypatch.setattr(sharding, "LARGE", 64)
    rng = np.random.default_rng(4)
    rows = [(i, f"g{i % 700}", int(s), "old") for i, s in enumerate(rng.lognormal(5, 1, 1500))]
    rows += [(9000 + i, "common", 20, "old") for i in range(3000)]  # two thirds of the rows stay together
    rows += [(None, None, None, None), (None, None, 5, None), rows[0], rows[0]]
    table = spark.createDataFrame(rows, "id long, name string, weight int, shard string").repartition(6)
    got = sharding.balanced_shards(table, F.col("weight"), [F.col("name")], 4)
    assert got.columns == ["id", "name", "weight", "shard", "slot"]
    got = got.toPandas()
    assert len(got) == len(rows)
    assert got.groupby("name", dropna=False)["shard"].nunique().max() == 1
    for _, shard in got.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    held = got.groupby("shard")["weight"].sum()
    assert held.max() - held.min() <= 0.001 * held.sum()


def test_shards_of_a_heavy_group_leave_the_others_level(spark):
    rows = [(i, "heavy" if i < 500 else str(i), 100 if i < 500 else 7) for i in range(2000)]
    got = sharding.balanced_shards(spark.createDataFrame(rows, "id long, name string, size int"), F.col("size"), [F.col("name")]).toPandas()
    held = sorted(got.groupby("shard")["size"].sum())
    assert held[-1] == 50_000 and held[-2] - held[0] <= 7


def test_shards_of_no_rows_and_of_a_folder(spark, tmp_path):
    empty = spark.createDataFrame([], "id long, size int")
    assert sharding.balanced_shards(empty, F.col("size"), [F.col("id")]).count() == 0
    docs = [(1, "one"), (2, None), (3, ""), (4, "one"), (5, "añ")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in queries.byte_balanced_shards(spark, str(tmp_path)).collect()}
    assert [got[i]["size"] for i in range(1, 6)] == [4, 1, 1, 4, 4]
    assert got[1]["shard"] == got[4]["shard"] and got[2]["text_crc32"] == 0


# ---------------------------------------------------------------- hard negatives


@pytest.mark.parametrize("bound, dimension", [(1, 1), (90, 64), (5000, 8), (1 << 21, 3)])
def test_packed_products_are_exact(bound, dimension):
    rng = np.random.default_rng(5)
    rows = rng.integers(-bound, bound, (33, dimension), endpoint=True)
    asked = rng.integers(-bound, bound, (7, dimension), endpoint=True)
    rows[0], asked[0] = bound, -bound
    assert (PackedCandidates(rows, bound).scores(asked) == asked @ rows.T).all()


def _plain_negatives(rows: list[tuple]) -> list[tuple]:
    x = {i: np.floor(256 * np.array(v)).astype(int) for i, v, _ in rows}
    label = {i: l for i, _, l in rows}
    out = []
    for a in (i for i in x if i % 5 == 0):
        score = {i: int(x[a] @ x[i]) for i in x}
        ranked = sorted(x, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if label[i] == label[a] and i != a][:5]:
            near = [i for i in ranked if label[i] != label[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out += [(a, p, n, i, score[p], score[i]) for n, i in enumerate(near[:5], 1)]
    return sorted(out)


@pytest.mark.parametrize("slice_rows", [10_000, 7])
def test_hard_negatives_equal_a_plain_search(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(hard_negatives, "SLICE_ROWS", slice_rows)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 3)
    rows = _vectors(120, 6)
    rows += [(200 + i, rows[5][1], i % 3) for i in range(30)]  # ties with one another
    rows += [(300, rows[7][1], 8), (305, rows[8][1], 9), (310, [-c for c in rows[9][1]], 9)]  # few or no others of the label
    odd = NO_VECTORS + [(None, rows[1][1], 1), (400, rows[2][1], None), (405, [0.1], 1), rows[0], rows[0]]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], VECTORS + ", score int").repartition(4)
    got = hard_negatives.mine(table, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == _plain_negatives(rows)


def test_hard_negatives_of_no_rows(spark):
    assert hard_negatives.mine(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0

"""Whitening of embeddings: centred, turned to the leading components, and scaled to unit variance.

Each distinct vector counts once in the fit, so a vector that half of the rows
share does not bend the components.  Spark sums the covariance over all
distinct vectors; only that square matrix, whose size depends on the dimension
and not on the rows, reaches the driver, where its leading eigenpairs are found
(:mod:`.inertia`).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .inertia import leading_eigenpairs
from .vectors import matrix, whole_entries
from .workspace import Workspace

SCALE, OFFSET = 64, 1_000_000
COMPONENTS = 16


@dataclass(frozen=True)
class Whitening:
    """``rows`` distinct vectors of whole numbers with their ``sums``, and the components fitted to them.

    ``axes`` has one unit eigenvector a row, ``variances`` their eigenvalues,
    ``explained`` each one's part of the whole variance. ``identity_error`` is
    the largest entry by which the covariance of the whitened fit differs from
    the identity.
    """

    rows: int
    sums: tuple[int, ...]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors less their mean, taken off as a whole number first so that no digit is lost."""
        whole = np.array([s // self.rows for s in self.sums])
        rest = np.array([s % self.rows / self.rows for s in self.sums])
        return (vectors - whole) - rest

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.axes.T / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> list[Decimal]:
        """For each vector the exact sum over its entries of (rows * entry - sum) squared."""
        whole = np.array([s // self.rows for s in self.sums])
        rest = np.array([s % self.rows for s in self.sums], object)
        near = vectors - whole
        # (rows * near - rest) squared, summed: three exact sums instead of a wide number for each entry.
        squares, mixed = (near * near).sum(axis=1), near.astype(object) @ rest
        return [Decimal(self.rows**2 * int(a) - 2 * self.rows * int(b) + int(rest @ rest)) for a, b in zip(squares, mixed)]


def summed(vectors: DataFrame, cells: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all batches of the array that ``cells`` makes of a batch; only the sum reaches the driver."""

    def partial(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                part = cells(matrix(batch.column(0))).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    sums = vectors.mapInArrow(partial, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return sums.toPandas().sort_values("cell")["value"].to_numpy()


def _entries(vector_col: str) -> Column:
    return whole_entries(F.col(vector_col), SCALE, OFFSET)


def fit_whitening(rows: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Fit up to ``components`` components to the distinct vectors of ``rows``; None without a usable vector.

    Rows whose vector is null, empty or holds a null or non-finite entry are
    left out, and so are vectors of another length than most. Components
    without variance are left out as well.
    """
    work = Workspace(rows.sparkSession, "whitening")
    fit = work.write(rows.select(_entries(vector_col).alias("x")).where("x is not null").distinct())
    lengths = fit.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        work.drop(fit)
        return None
    length, count = lengths
    vectors = fit.where(F.size("x") == length)
    sums = tuple(int(s) for s in summed(vectors, lambda x: x.sum(axis=0), "long"))
    start = Whitening(count, sums, np.zeros((0, length)), np.zeros(0), np.zeros(0), 0.0)

    def products(x: np.ndarray) -> np.ndarray:
        y = start.centred(x)
        return y.T @ y

    covariance = summed(vectors, products, "double").reshape(length, length) / count
    variances, axes = leading_eigenpairs((covariance + covariance.T) / 2, components)
    if not len(variances):
        work.drop(fit)
        return start
    model = Whitening(count, sums, axes, variances, variances / np.trace(covariance), 0.0)

    def white_products(x: np.ndarray) -> np.ndarray:
        y = model.whitened(x)
        return y.T @ y

    white = summed(vectors, white_products, "double").reshape(len(variances), -1) / count
    work.drop(fit)
    return Whitening(count, sums, axes, variances, model.explained, float(np.abs(white - np.eye(len(white))).max()))


def whiten(rows: DataFrame, model: Whitening | None, vector_col: str = "embedding") -> DataFrame:
    """The rows with a usable vector, with ``whitened`` and ``deviation`` in place of any such columns.

    ``whitened`` holds one double for each component; ``deviation`` is the
    exact squared distance from the mean, in units of 1 / rows². Without a
    model the result is empty. Repeated rows stay.
    """
    length = len(model.sums) if model else -1

    @F.arrow_udf("struct<whitened: array<double>, deviation: decimal(38,0)>")
    def placed(vectors: pa.Array) -> pa.Array:
        x = matrix(vectors)
        if not len(x):
            return pa.array([], pa.struct([("whitened", pa.list_(pa.float64())), ("deviation", pa.decimal128(38, 0))]))
        white = model.whitened(x)
        ends = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel()))
        return pa.StructArray.from_arrays([lists, pa.array(model.deviations(x), pa.decimal128(38, 0))], ["whitened", "deviation"])

    # The row travels as one value, so none of its columns can clash with the working ones.
    usable = rows.select(F.struct("*").alias("row"), _entries(vector_col).alias("x")).where(F.size("x") == length)
    others = [f"row.`{c.replace('`', '``')}`" for c in rows.columns if c not in ("whitened", "deviation")]
    return usable.select("row", placed("x").alias("placed")).select(*others, "placed.*")

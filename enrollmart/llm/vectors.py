"""Embedding vectors as whole numbers, so that sums and products over them are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Larger entries are no embeddings; a hundred times the product of vectors with smaller ones fits 64 bits.
LARGEST = float(1 << 22)


def whole_entries(vector: Column, scale: int, offset: int = 0) -> Column:
    """``floor(scale * entry) + offset`` for each entry, as an array of longs.

    Null when the vector is null or empty, or when an entry is null, NaN,
    infinite or at least ``LARGEST`` once scaled.
    """
    usable = lambda c: F.coalesce(~F.isnan(c) & (F.abs(c.cast("double") * scale) < LARGEST), F.lit(False))
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + F.lit(offset).cast("long"))
    return F.when((F.size(vector) > 0) & F.forall(vector, usable), whole)


def matrix(column: pa.Array) -> np.ndarray:
    """Arrow lists of equal length without nulls as the rows of one matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)

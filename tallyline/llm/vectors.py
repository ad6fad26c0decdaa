"""Whole-number vectors from embedding columns, for exact arithmetic in tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Doubles hold whole numbers up to this size exactly.
EXACT = 2**53


def whole_vectors(table: DataFrame, vector: str, scale: int, offset: int = 0) -> DataFrame:
    """Rows with ``x``: each entry c of ``vector`` as floor(scale * c) + offset, computed as double.

    Drops rows whose vector is null, empty or holds a null, NaN or infinite entry, and rows whose
    vector has another length than most rows have (of equally frequent lengths, the longest).
    """
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    usable = table.where((F.size(vector) > 0) & finite)
    length = usable.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    kept = usable.where(F.size(vector) == (length["length"] if length else 0))
    return kept.withColumn("x", F.transform(vector, lambda c: _whole(c, scale) + offset)).drop(vector)


def _whole(c: Column, scale: int) -> Column:
    return F.floor(c.cast("double") * scale).cast("long")


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors of whole numbers as rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return entries.reshape(len(column), len(entries) // max(len(column), 1))

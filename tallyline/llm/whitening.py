"""Whitening of embeddings with covariances from sums of squares alone.

Var(a + b) = Var(a) + Var(b) + 2 Cov(a, b), so the squares of every dimension and of every sum of
two dimensions give all covariances. Entries are whole numbers, centred at a whole number near
their mean before they are squared, so all sums are exact, in whatever order tasks add them up.
The small covariance matrix is decomposed once; rows are then projected where they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyline.llm.texts import read_table, stored
from tallyline.llm.totals import array_totals
from tallyline.llm.vectors import matrix, whole_vectors

COMPONENTS = 16
#: Vectors handled at a time, and the bound of exact 64-bit sums.
ROWS, LARGEST = 4096, 2**62


@dataclass
class Whitening:
    """Centre and axes that turn ``n`` fitted vectors into uncorrelated ones of variance 1."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    values: np.ndarray
    total: float
    identity_error: float = 0.0

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.axes / np.sqrt(self.values)

    def centred(self, x: np.ndarray) -> np.ndarray:
        # The whole part is subtracted exactly, so large offsets cost no digits.
        whole, rest = np.divmod(self.sums, self.n)
        return (x - whole) - rest / self.n


def _summed(fit: DataFrame, figures: Callable[[np.ndarray], np.ndarray]) -> list:
    """The sums over all fitted vectors of ``figures``, an array per block of rows."""

    def add(batch: pa.RecordBatch) -> np.ndarray:
        x = matrix(batch.column("x"))
        return sum(figures(x[at : at + ROWS]).astype(object) for at in range(0, len(x), ROWS))

    return array_totals(fit.select("x"), add)


def _squares(y: np.ndarray) -> np.ndarray:
    """Sums of squares of each dimension and of each sum of two, in the order of np.triu_indices."""
    if y.size and int(np.abs(y).max()) ** 2 * 4 * len(y) > LARGEST:
        y = y.astype(object)
    out = []
    for i in range(y.shape[1]):
        pair = y[:, i:] + y[:, i : i + 1]
        pair[:, 0] = y[:, i]
        out.append((pair * pair).sum(axis=0))
    return np.concatenate(out)


def fit_whitening(fit: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on all vectors ``x`` (whole numbers, equally long); None without a vector or variance.

    Axes without variance are left out, so there can be fewer than ``components``.
    """
    figures = _summed(fit, lambda x: np.append(x.sum(axis=0), len(x)))
    if not figures:
        return None
    *sums, n = figures
    dims, centre = len(sums), np.array([s // n for s in sums], np.int64)
    squares = _summed(fit, lambda x: _squares(x - centre))
    rest = [s - n * int(c) for s, c in zip(sums, centre, strict=True)]
    rows, columns = np.triu_indices(dims)
    # n^2 times the variance of each dimension, or of each sum of two, as whole numbers.
    spread = {
        (i, j): n * square - (rest[i] + (rest[j] if i != j else 0)) ** 2
        for i, j, square in zip(rows.tolist(), columns.tolist(), squares, strict=True)
    }
    covariance = np.empty((dims, dims))
    for (i, j), s in spread.items():
        both = 2 * s if i == j else s - spread[i, i] - spread[j, j]
        covariance[i, j] = covariance[j, i] = both / (2 * n * n)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    keep = np.flatnonzero(values > max(values[:1].max(initial=0), 0) * dims * np.finfo(float).eps)[:components]
    if not len(keep):
        return None
    model = Whitening(n, np.array(sums), axes[:, keep], values[keep], float(np.trace(covariance)))

    def products(x: np.ndarray) -> np.ndarray:
        z = model.apply(x)
        return np.append(z.sum(axis=0), z.T @ z)

    k = len(keep)
    found = np.array(_summed(fit, products)) / n
    means, second = found[:k], found[k:].reshape(k, k)
    model.identity_error = float(np.abs(second - np.outer(means, means) - np.eye(k)).max())
    return model


def whitened_components(vectors: DataFrame, key: str, components: int = COMPONENTS) -> DataFrame:
    """Each row's coordinates on the leading whitened components, one row per component.

    Takes ``key`` and ``x``, equally long vectors of whole numbers. Equal vectors count once when
    fitting. Returns key, component (from 1), n (vectors fitted), deviation (n^2 times the squared
    distance from the mean; null if a 64-bit number can't hold it), whitened, explained (the
    component's share of the variance) and identity_error (how far the fitted vectors' covariance
    is from the identity after whitening). Nothing comes back if no two vectors differ.
    """
    kind = vectors.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = fit_whitening(stored(vectors.select("x").distinct()), components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.values)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                x = matrix(rows.column("x"))
                off = model.n * x.astype(object) - model.sums if _overflows(x, model) else model.n * x - model.sums
                deviation = [d if d < 2**63 else None for d in (off * off).sum(axis=1).tolist()]
                each = np.repeat(np.arange(len(x)), k)
                columns = [
                    rows.column(key).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), model.n)), pa.array(deviation, pa.int64()).take(pa.array(each)),
                    pa.array(model.apply(x).ravel()), pa.array(np.tile(model.values / model.total, len(x))),
                    pa.array(np.full(len(each), model.identity_error)),
                ]
                yield pa.record_batch(columns, [key, *schema_names])

    schema_names = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    return vectors.select(key, "x").mapInArrow(project, schema)


def _overflows(x: np.ndarray, model: Whitening) -> bool:
    farthest = float(np.abs(model.centred(x)).max(initial=0)) * model.n
    return max(farthest**2 * x.shape[1], float(np.abs(x).max(initial=0)) * model.n) > LARGEST


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their 16 leading whitened components, in steps of 1/64."""
    table = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return whitened_components(whole_vectors(table, "embedding", 64, 1_000_000), "vec_id")

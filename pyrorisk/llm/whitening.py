"""Whitening of vectors: centred, turned to their principal components, each scaled to variance 1.

Two passes over the vectors add up their entries, then the products of their centred
entries. Only these sums, whose size depends on the number of dimensions alone, reach
the driver. There a pivoted Cholesky factor of the covariance is turned by one-sided
Jacobi rotations until its columns are orthogonal: their squared norms are then the
eigenvalues and their directions the components. The covariance itself is never
diagonalised, so small eigenvalues keep their relative precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPSILON = np.finfo(np.float64).eps
MAX_SWEEPS = 60


@dataclass
class Whitening:
    """Mean and components of the vectors that it was fitted on.

    ``components`` holds one unit vector per row, by falling variance; directions
    without variance are left out. ``total_variance`` is the sum over all directions.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """L with ``matrix`` = L @ L.T and one column per unit of rank; triangular once its rows stand in pivot order."""
    rest, columns = matrix.copy(), []
    least = len(matrix) * EPSILON * np.diag(matrix).max(initial=0)
    for _ in range(len(matrix)):
        pivot = int(np.argmax(np.diag(rest)))
        if rest[pivot, pivot] <= least:
            break
        column = rest[pivot] / np.sqrt(rest[pivot, pivot])
        columns.append(column)
        rest -= np.outer(column, column)
        rest[pivot] = rest[:, pivot] = 0
    return np.array(columns).reshape(-1, len(matrix)).T


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` times rotations that make its columns orthogonal.

    In each step all columns meet in disjoint pairs, and a sweep lets every pair meet once.
    """
    size = factor.shape[1]
    columns, order = np.pad(factor, ((0, 0), (0, size % 2))), np.arange(size + size % 2)
    for _ in range(MAX_SWEEPS):
        largest = 0.0
        for _ in range(len(order) - 1):
            p, q = order[:len(order) // 2], order[len(order) // 2:][::-1]
            x, y = columns[:, p], columns[:, q]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            cosine = np.abs(xy) / np.sqrt(np.maximum(xx * yy, np.finfo(np.float64).tiny))
            largest = max(largest, cosine.max())
            slope = (yy - xx) / (2 * np.where(xy == 0, 1, xy))
            tangent = np.where(xy == 0, 0, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)))
            c = 1 / np.hypot(1, tangent)
            columns[:, p], columns[:, q] = c * (x - tangent * y), c * (y + tangent * x)
            order = np.append(order[:1], np.roll(order[1:], 1))
        if largest <= len(factor) * EPSILON:
            break
    return columns[:, :size]


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit eigenvectors as rows, and their eigenvalues, by falling eigenvalue; those of eigenvalue 0 are left out."""
    turned = orthogonal_columns(pivoted_cholesky(covariance))
    variances = (turned * turned).sum(0)
    order = np.argsort(-variances, kind="stable")
    return (turned[:, order] / np.sqrt(variances[order])).T, variances[order]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed_products(vectors: DataFrame, centre: np.ndarray) -> np.ndarray:
    """Sum of the outer products of the centred ``vector`` column, added up per task, then over tasks."""
    size = len(centre)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                centred = (_matrix(batch.column(0)) - centre).astype(np.float64)
                total += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"row": pa.array(range(size), pa.int32()), "products": total.tolist()})

    parts = vectors.select("vector").mapInArrow(add, "row int, products array<double>")
    sums = parts.select("row", F.posexplode("products")).groupBy("row", "pos").agg(F.sum("col").alias("s")).collect()
    found = np.zeros((size, size))
    for row, pos, value in sums:
        found[row, pos] = value
    return found


def fit_whitening(vectors: DataFrame) -> Whitening | None:
    """Mean, components and variances of ``vector``, arrays of whole numbers.

    Null vectors take no part, and of differing lengths only the most common one, the
    shortest if several are. Without any vector there is nothing to fit: None.
    Entries are centred at the whole number next to their mean before they are
    multiplied, so the sums of products are exact up to 2**53 and the same in any order.
    """
    lengths = vectors.filter(F.size("vector") > 0).groupBy(F.size("vector").alias("size")).count()
    common = lengths.orderBy(F.desc("count"), "size").first()
    if common is None:
        return None
    size, n = common
    used = vectors.filter(F.size("vector") == size)
    entries = used.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("s")).orderBy("pos").collect()
    sums = np.array([s for _, s in entries], np.int64)
    centre = np.array([round(s / n) for s in sums.tolist()], np.int64)
    offset = (sums - n * centre) / n
    covariance = _summed_products(used, centre) / n - np.outer(offset, offset)
    return Whitening(n, sums, *principal_components(covariance), float(np.trace(covariance)))


def whiten(vectors: DataFrame, fitted: Whitening, components: int) -> DataFrame:
    """vec_id, ``deviation`` and ``vector``, the first ``components`` whitened coordinates.

    ``deviation`` is the squared distance from the mean times n squared, exact; null beyond
    the range of a long. Rows whose vector is null or of another length than the fitted
    ones are left out. Repeated rows stay repeated.
    """
    n, sums, size = fitted.n, fitted.sums, len(fitted.sums)
    turn = (fitted.components[:components] / np.sqrt(fitted.variances[:components, None]) / n).T

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            centred = n * _matrix(batch.column(1)) - sums
            too_long = (centred.astype(np.float64) ** 2).sum(1) >= 2.0 ** 63
            white = centred @ turn
            ends = np.arange(0, white.size + 1, white.shape[1] or 1, dtype=np.int32) if white.size else np.zeros(len(white) + 1, np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array((centred ** 2).sum(1), pa.int64(), mask=too_long),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel()))], ["vec_id", "deviation", "vector"])

    used = vectors.filter(F.size("vector") == size).select(F.col("vec_id").cast("long"), "vector")
    return used.mapInArrow(project, "vec_id bigint, deviation bigint, vector array<double>")


def identity_error(whitened: DataFrame, fitted: Whitening, components: int) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    size = min(components, len(fitted.components))
    covariance = _summed_products(whitened, np.zeros(size)) / fitted.n
    return float(np.abs(covariance - np.eye(size)).max(initial=0))

"""Whitening of vectors: their leading principal components, each scaled to variance 1.

Spark sums the covariance over all vectors; its eigenvectors are found on the driver, where
only a square matrix of the vectors' length is held. The eigenvalues wanted lie in one interval.
FEAST projects onto their space by integrating the resolvent ``(z - V)^-1`` along a circle
around that interval, and counts of inertia prove that no eigenvalue in it is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from storeline.llm.common import prepare

NODES = 8
PIVOT = (1 + np.sqrt(17)) / 8  # from this share of the largest entry on, a diagonal entry is a safe pivot


class Whitening(NamedTuple):
    """What :func:`fit` learned from ``n`` vectors."""

    n: int
    sums: np.ndarray       # per dimension
    axes: np.ndarray       # one unit eigenvector of the covariance per column
    variances: np.ndarray  # their eigenvalues, falling
    total: float           # variance over all dimensions


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``.

    ``matrix - shift`` is reduced by pivots of one or two rows. By Sylvester's law
    of inertia, as many of the pivots are positive as eigenvalues.
    """
    left, count = matrix - shift * np.eye(len(matrix)), 0
    while len(left):
        diagonal = np.abs(np.diag(left))
        i, j = np.unravel_index(np.argmax(np.abs(left)), left.shape)
        if diagonal.max() >= PIVOT * abs(left[i, j]):
            pivot = [int(diagonal.argmax())]
        else:
            pivot = [int(i), int(j)]
        block = left[np.ix_(pivot, pivot)]
        if not block.any():
            break
        count += 1 if len(pivot) == 2 else int(block[0, 0] > 0)  # a pair has one of each sign
        rest = np.delete(np.arange(len(left)), pivot)
        side = left[np.ix_(rest, pivot)]
        left = left[np.ix_(rest, rest)] - side @ np.linalg.solve(block, side.T)
    return count


def interval_of_largest(matrix: np.ndarray, count: int) -> tuple[float, float, int]:
    """An interval that holds the ``count`` largest eigenvalues of a covariance, and how many it holds.

    It holds more only if eigenvalues are equal, and fewer if only so many are above zero.
    """
    top = float(np.trace(matrix)) * 1.01
    least = top * 1e-13
    while not eigenvalues_above(matrix, top / 2):
        top /= 2
    low, high, held = least, top, eigenvalues_above(matrix, least)
    if held <= count:
        return low, top, held
    while high - low > 1e-12 * top:
        middle = (low + high) / 2
        above = eigenvalues_above(matrix, middle)
        if above == count:
            return middle, top, count
        if above > count:
            low, held = middle, above
        else:
            high = middle
    return low, top, held


def circles(matrix: np.ndarray, top: float, count: int) -> list[tuple[float, float, int]]:
    """Intervals around the ``count`` largest eigenvalues of a covariance, and how many each holds.

    ``top`` is above all eigenvalues. Close ones share an interval. Each is narrow against its distance
    from the next eigenvalue outside, however near to one another eigenvalues lie.
    """
    near, found, above, intervals = top * 1e-7, 0, None, []

    def place(k: int, high: float) -> float:
        """The eigenvalue that ``k - 1`` others exceed; 0 if there is none."""
        low = 0.0
        while high - low > near / 100:
            middle = (low + high) / 2
            low, high = (middle, high) if eigenvalues_above(matrix, middle) >= k else (low, middle)
        return low

    first = place(1, top)
    while found < count:
        last, held = first, found
        while (more := eigenvalues_above(matrix, last - near)) > held:
            last, held = last - near, more
        following = place(held + 1, last)
        margin = min(last - following, np.inf if above is None else above - first) / 2
        intervals.append((last - margin, first + margin, held - found))
        first, found, above = following, held, last
    return intervals


def project(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """The unit eigenvectors of the ``count`` eigenvalues of a symmetric matrix between ``low`` and ``high``.

    Each round projects a subspace by quadrature along the upper half of the circle through
    ``low`` and ``high`` (the lower half gives the conjugate), and takes the eigenpairs of the matrix
    within it (Rayleigh-Ritz), until they stop improving.
    """
    size = len(matrix)
    space = np.random.default_rng(0).normal(size=(size, min(size, 2 * count + 2)))
    points, weights = np.polynomial.legendre.leggauss(NODES)
    best = None
    for _ in range(40):
        projected = np.zeros_like(space)
        for point, weight in zip(points, weights):
            step = (high - low) / 2 * np.exp(0.5j * np.pi * (1 + point))
            shifted = ((low + high) / 2 + step) * np.eye(size) - matrix
            projected += weight / 2 * (step * np.linalg.solve(shifted, space.astype(complex))).real
        space = np.linalg.qr(projected)[0]
        values, turn = np.linalg.eigh(space.T @ matrix @ space)
        space = space @ turn
        inside = np.argsort(np.abs(values - (low + high) / 2))[:count]
        values, vectors = values[inside], space[:, inside]
        error = np.abs(matrix @ vectors - vectors * values).max()
        if best is not None and error >= best[0] / 2:
            break
        best = error, vectors
    return min((best, (error, vectors)), key=lambda found: found[0])[1]


def eigenpairs(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues of a covariance between ``low`` and ``high``, falling, and their vectors.

    ``high`` is above all eigenvalues. Those of many vectors differ little, so each group of close ones has a
    circle of its own; the eigenpairs of the matrix within all spaces found are the result.
    """
    space = np.linalg.qr(np.hstack([project(matrix, *circle) for circle in circles(matrix, high, count)]))[0]
    values, turn = np.linalg.eigh(space.T @ matrix @ space)
    values, vectors = values[::-1][:count], (space @ turn)[:, ::-1][:, :count]
    if (values > low).sum() != count:
        raise ArithmeticError(f"{count} eigenvalues lie above {low}, but {(values > low).sum()} were found")
    return values, vectors


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of vectors of a task, and their sums."""
    n, sums = 0, 0.0
    for batch in batches:
        if len(batch):
            n, sums = n + len(batch), sums + _rows(batch.column(0)).sum(axis=0)
    if n:
        yield pa.RecordBatch.from_pydict({"at": np.arange(len(sums)), "n": np.full(len(sums), n), "value": sums})


def _products(batches: Iterator[pa.RecordBatch], mean: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The sums of products of each two dimensions over a task's centred vectors."""
    sums = np.zeros((len(mean), len(mean)))
    for batch in batches:
        if len(batch):
            centred = _rows(batch.column(0)) - mean
            sums += centred.T @ centred
    yield pa.RecordBatch.from_pydict({"at": np.arange(sums.size), "value": sums.ravel()})


def moments(vectors: DataFrame, column: str) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of vectors, their sums and their covariance (divisor n), centred before multiplying."""
    only = vectors.select(column)
    found = only.mapInArrow(_sum, "at long, n long, value double").groupBy("at").agg(
        F.sum("n").alias("n"), F.sum("value").alias("value")).orderBy("at").collect()
    if not found:
        return 0, np.zeros(0), np.zeros((0, 0))
    if len({row.n for row in found}) > 1:
        raise ValueError("vectors must have one length")
    n, sums = found[0].n, np.array([row.value for row in found])
    cells = only.mapInArrow(partial(_products, mean=sums / n), "at long, value double").groupBy("at").agg(
        F.sum("value").alias("value")).orderBy("at").collect()
    return n, sums, np.array([row.value for row in cells]).reshape(len(sums), -1) / n


def valid(vector: Column) -> Column:
    """Whether a vector has components, none of them null or non-finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def fit(vectors: DataFrame, components: int = 8, column: str = "embedding") -> Whitening:
    """Learn up to ``components`` principal components from all valid vectors in ``column``.

    Vectors that are null, empty, or hold null or non-finite components are left out. Repeated rows count
    each. There are fewer components if the vectors vary in fewer directions, and none without vectors.
    Sums are exact for whole numbers while they stay below 2**53. Vectors of different lengths
    raise ``ValueError``.
    """
    prepare(vectors.sparkSession)
    vector = F.col(column).cast("array<double>")
    n, sums, covariance = moments(vectors.where(valid(vector)).select(vector.alias("vector")), "vector")
    covariance = (covariance + covariance.T) / 2
    count = 0
    if covariance.any():
        low, high, count = interval_of_largest(covariance, components)
    if not count:
        return Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0)
    values, axes = eigenpairs(covariance, low, high, count)
    return Whitening(n, sums, axes[:, :components], values[:components], float(np.trace(covariance)))


def _project(batches: Iterator[pa.RecordBatch], mean: np.ndarray, axes: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        *kept, vector = batch.columns
        white = (_rows(vector) - mean) @ axes if len(batch) else np.zeros((0, axes.shape[1]))
        ends = np.arange(0, white.size + 1, axes.shape[1], dtype=np.int32)
        yield pa.RecordBatch.from_arrays([*kept, pa.ListArray.from_arrays(ends, white.ravel())],
                                         [*batch.schema.names[:-1], "whitened"])


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """The valid rows of ``vectors`` with ``whitened``, an array of one value per component.

    All other columns stay but one that is named ``whitened`` already. Over the vectors that the model was
    fitted to, every component has mean 0 and variance 1, and no two of them correlate.
    """
    prepare(vectors.sparkSession)
    vector = F.col(column).cast("array<double>")
    kept = [c for c in vectors.columns if c != "whitened"]
    rows = vectors.where(valid(vector))
    if not len(model.variances):
        return rows.select(*kept, F.array().cast("array<double>").alias("whitened"))
    schema = StructType([*vectors.select(*kept).schema, StructField("whitened", ArrayType(DoubleType()))])
    return rows.select(*kept, vector.alias("whitened")).mapInArrow(
        partial(_project, mean=model.sums / model.n, axes=model.axes / np.sqrt(model.variances)), schema)


def identity_error(whitened: DataFrame) -> float:
    """The largest difference between the covariance of ``whitened`` and the identity matrix."""
    covariance = moments(whitened.where("size(whitened) > 0"), "whitened")[2]
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0.0))

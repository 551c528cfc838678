"""Whitening of embeddings on their leading principal components.

The covariance is summed up in the tasks that read the vectors.  What is left,
one square matrix of the vectors' width, is small: Householder reflections
bring it to tridiagonal form, bisection by Sturm counts finds its leading
eigenvalues, and inverse iteration their vectors, kept at right angles within
clusters of close eigenvalues.  The components are then broadcast and every
vector is projected on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLUSTER = 1e-3  # eigenvalues closer than this share of the largest are treated together
NEGLIGIBLE = 1e-12  # share of the largest eigenvalue below which a direction has no spread


@dataclass
class Whitening:
    """What whitening needs to know of the vectors it was fitted to."""

    count: int
    sums: np.ndarray  # whole numbers, one a dimension
    eigenvalues: np.ndarray  # falling
    axes: np.ndarray  # unit eigenvectors as columns
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.count, 1)


def whole_entries(vector: Column | str, scale: int = 1024, shift: int = 100_000) -> Column:
    """A vector's entries as whole numbers, so that their sums are exact."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + F.lit(shift).cast("long"))


def usable(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has entries, all of them finite; null entries count as missing."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < float("inf")))
    return rows.where((F.size(vector) > 0) & finite)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(rows: DataFrame, vector: str) -> tuple[int, np.ndarray]:
    """How many vectors there are, and their exact sum in each dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = 0, np.zeros(0, np.int64)
        for batch in batches:
            if batch.num_rows:
                count += batch.num_rows
                sums = _matrix(batch.column(0)).sum(axis=0) + (sums if len(sums) else 0)
        yield pa.record_batch([pa.array(np.arange(len(sums)), pa.int32()), pa.array(np.full(len(sums), count)), pa.array(sums)],
                              ["dimension", "n", "total"])

    partial = rows.select(vector).mapInArrow(run, "dimension int, n long, total long")
    found = partial.groupBy("dimension").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("dimension").collect()
    return (found[0].n if found else 0), np.array([row.total for row in found], np.int64)


def covariance(rows: DataFrame, vector: str, centre: np.ndarray) -> np.ndarray:
    """Covariance matrix of ``vector``, divided by the number of rows.

    ``centre`` is the mean or close to it; it is taken off before anything is
    multiplied, and what it lacks is made good at the end.  Every task sends
    one matrix, row by row; few tasks read many files each, so that these
    matrices don't outgrow the vectors.
    """
    width = len(centre)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((width + 1, width + 1))  # the last row and column hold sums and the count
        for batch in batches:
            if batch.num_rows:
                centred = np.ones((batch.num_rows, width + 1))
                centred[:, :-1] = _matrix(batch.column(0)) - centre
                products += centred.T @ centred
        yield pa.record_batch([pa.array(np.arange(width + 1), pa.int32()), pa.array(list(products))], ["line", "products"])

    def add_up(table: pa.Table) -> pa.Table:
        products = table.column("products").combine_chunks()
        return pa.table({"line": table.column("line")[:1], "products": [_matrix(products).sum(axis=0)]})

    schema = "line int, products array<double>"
    few = rows.select(vector).coalesce(4 * rows.sparkSession.sparkContext.defaultParallelism)
    lines = few.mapInArrow(run, schema).groupBy("line").applyInArrow(add_up, schema).orderBy("line").collect()
    products = np.array([line.products for line in lines])
    count = max(products[-1, -1], 1) if len(products) else 1
    if not len(products):
        return np.zeros((width, width))
    off = products[-1, :-1] / count
    return products[:-1, :-1] / count - np.outer(off, off)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, side diagonal and unit reflectors of a symmetric matrix."""
    a, reflectors = matrix.copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length:
            v /= length
            rest = a[k + 1:, k + 1:]
            p = rest @ v
            w = p - (p @ v) * v
            rest -= 2 * (np.outer(v, w) + np.outer(w, v))
            a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
        reflectors.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflectors


def leading_eigenvalues(diagonal: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """The largest eigenvalues of a tridiagonal matrix, falling, by bisection.

    The sequence of pivots of T - x has as many negative members as T has
    eigenvalues below x.
    """
    reach = np.append(np.abs(side), 0) + np.append(0, np.abs(side))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    tiny = np.finfo(float).tiny
    wanted = len(diagonal) - np.arange(count)
    squares = np.append(0, side ** 2)
    while True:
        middle = (low + high) / 2
        if not ((low < middle) & (middle < high)).any():
            return high
        below, pivot = np.zeros(count, int), np.ones(count)
        for d, square in zip(diagonal, squares):
            pivot = d - middle - square / pivot
            pivot = np.where(np.abs(pivot) < tiny ** 0.5, -tiny ** 0.5, pivot)
            below += pivot < 0
        enough = below >= wanted
        low, high = np.where(enough, low, middle), np.where(enough, middle, high)


def eigenvectors(diagonal: np.ndarray, side: np.ndarray, values: np.ndarray, reflectors: list[np.ndarray]) -> np.ndarray:
    """Unit vectors (columns) of the given falling eigenvalues, by inverse iteration."""
    width = len(diagonal)
    matrix = np.diag(diagonal) + np.diag(side, -1) + np.diag(side, 1)
    found = np.random.default_rng(1).standard_normal((width, len(values)))
    scale = max(np.abs(values).max(initial=0), np.finfo(float).tiny)
    cluster = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER * scale:
            cluster = k
        shifted = matrix - (value + (k - cluster + 1) * 4 * np.finfo(float).eps * scale) * np.eye(width)
        v = found[:, k]
        for _ in range(4):
            v = np.linalg.solve(shifted, v)
            for _ in range(2):
                v = v / np.linalg.norm(v)
                v = v - found[:, cluster:k] @ (found[:, cluster:k].T @ v)
            v /= np.linalg.norm(v)
        found[:, k] = v
    for k in range(len(reflectors) - 1, -1, -1):
        v = reflectors[k]
        found[k + 1:] -= 2 * np.outer(v, v @ found[k + 1:])
    return found


def fit(rows: DataFrame, vector: str, components: int = 8) -> Whitening:
    """Principal components of the whole-numbered vectors in column ``vector``.

    All vectors must be as long as each other.  Directions without spread are
    left out, so there may be fewer than ``components``: none for an empty
    table, a single row or equal rows.
    """
    count, sums = _sums(rows, vector)
    matrix = covariance(rows, vector, sums / max(count, 1)) if count else np.zeros((0, 0))
    total = float(np.trace(matrix))
    if total <= 0:
        return Whitening(count, sums, np.zeros(0), np.zeros((len(sums), 0)), 0.0)
    diagonal, side, reflectors = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, side, min(components, len(sums)))
    values = values[values > NEGLIGIBLE * values[0]]
    return Whitening(count, sums, values, eigenvectors(diagonal, side, values, reflectors), total)


def project(rows: DataFrame, vector: str, fitted: Whitening) -> DataFrame:
    """Add ``whitened`` (one double a component) and ``deviation`` to every row.

    ``deviation`` is the squared distance from the mean times the squared
    number of fitted rows, a whole number; null where it doesn't fit a long.
    Columns already named so are replaced; equal rows get equal values.
    """
    shared = rows.sparkSession.sparkContext.broadcast(
        (fitted.count, fitted.sums, fitted.mean, fitted.axes / np.sqrt(fitted.eigenvalues)))
    kept = rows.drop("whitened", "deviation")
    names = [*kept.columns, "whitened", "deviation"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums, mean, axes = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(names.index(vector)))
            off = count * x - sums
            fits = (off.astype(float) ** 2).sum(axis=1) < 2.0 ** 62
            deviation = pa.array((off ** 2).sum(axis=1), pa.int64(), mask=~fits)
            yield pa.record_batch([*batch.columns, pa.array(list((x - mean) @ axes), pa.list_(pa.float64())), deviation], names)

    schema = kept.select("*", F.lit(None).cast("array<double>").alias("whitened"), F.lit(None).cast("long").alias("deviation")).schema
    return kept.mapInArrow(run, schema)


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest difference between the covariance of column ``whitened`` and the unit matrix."""
    if not components:
        return 0.0
    return float(np.abs(covariance(whitened, "whitened", np.zeros(components)) - np.eye(components)).max())

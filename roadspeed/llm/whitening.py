"""Whitening embeddings: projecting them on the principal components of the distinct ones.

Vectors are first put on a grid, so that sums are exact and equal vectors count once.
The covariance matrix is never formed. Its leading eigenvectors come from the
Jacobi-Davidson method: the driver holds a small subspace, and every product with the
covariance is a pass over the centred vectors on the executors. Corrections to the
subspace solve projected equations by some steps of MINRES, for all open eigenvectors
together, so that each step is one pass. Eigenvectors are locked once their residual is
down to the rounding error of the products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored

#: Grid steps in a unit, and the number that the grid gives to 0.
STEPS, OFFSET = 64, 1_000_000
#: Entries are kept relative to the offset; larger ones than this don't fit the grid.
_LARGEST = float(1 << 62)
_WIDTHS = [np.int8, np.int16, np.int32, np.int64]
_CHUNK = 4096


class Whitening(NamedTuple):
    """A fitted model: ``n`` distinct vectors, exact sums relative to the offset, unit
    eigenvectors as columns, their eigenvalues and shares of the total variance, and the
    largest error of the whitened vectors' covariance against the identity."""

    n: int
    sums: list[int]
    vectors: np.ndarray
    variances: np.ndarray
    explained: list[float]
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def grid_rows(column: pa.Array | pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of usable vectors, and their grid numbers relative to the offset.

    Usable vectors have ``size`` entries, all of them finite and on the grid.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths == size)
    values = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
    with np.errstate(over="ignore", invalid="ignore"):
        steps = np.floor(values * STEPS)
        good = (np.abs(steps) < _LARGEST).all(axis=1)
    return rows[good], steps[good].astype(np.int64)


def _packed(vectors: np.ndarray) -> list[bytes]:
    """Each vector in the narrowest integers that hold it; equal vectors give equal bytes."""
    reach = np.maximum(vectors.max(axis=1), -(vectors.min(axis=1) + 1))
    widths = np.searchsorted([np.iinfo(w).max for w in _WIDTHS[:-1]], reach)
    return [row.astype(_WIDTHS[w]).tobytes() for row, w in zip(vectors, widths)]


def _unpacked(column: pa.Array, size: int) -> np.ndarray:
    return np.array([np.frombuffer(b, _WIDTHS[(len(b) // size).bit_length() - 1]) for b in column.to_pylist()], np.int64).reshape(-1, size)


def distinct_vectors(vectors: DataFrame, vector_column: str, size: int) -> DataFrame:
    """The distinct grid vectors in packed form, column ``packed``, kept in the shared folder."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, found = grid_rows(batch.column(0), size)
            yield pa.record_batch({"packed": pa.array(_packed(found) if len(found) else [], pa.binary())})

    return stored(vectors.select(vector_column).mapInArrow(pack, "packed binary").distinct(), "distinct-vectors")


def _summed(fit: DataFrame, size: int, columns: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> list[list]:
    """Sum ``part(vectors)``, a matrix with some rows and ``columns`` columns, over all distinct vectors.

    Every task adds up its own vectors; one row for each row of the matrix and task is shuffled.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for i in range(0, batch.num_rows, _CHUNK):
                total = total + part(_unpacked(batch.column(0).slice(i, _CHUNK), size))
        if not isinstance(total, int):
            yield pa.record_batch({"place": pa.array(range(len(total)), pa.int32())} | {f"c{i}": pa.array(total[:, i]) for i in range(columns)})

    names = [f"c{i}" for i in range(columns)]
    partial = fit.mapInArrow(add, "place int, " + ", ".join(f"{c} {kind}" for c in names))
    wide = "decimal(38,0)" if kind == "long" else kind
    rows = partial.groupBy("place").agg(*[F.sum(F.col(c).cast(wide)).alias(c) for c in names]).collect()
    return [list(row)[1:] for row in sorted(rows, key=lambda row: row["place"])]


def _orthonormal(block: np.ndarray, against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``block`` adds to the orthonormal columns of ``against``."""
    for _ in range(2):
        block = block - against @ (against.T @ block)
        norms = np.linalg.norm(block, axis=0)
        block = block[:, norms > 0] / norms[norms > 0]
    left, sizes, _ = np.linalg.svd(block, full_matrices=False)
    left = left[:, sizes > 1e-8]
    return np.linalg.qr(left - against @ (against.T @ left))[0]


def _corrections(product: Callable[[np.ndarray], np.ndarray], values: np.ndarray, residuals: np.ndarray, found: np.ndarray,
                 steps: int) -> np.ndarray:
    """MINRES on ``(I - QQ')(A - value)(I - QQ') t = -residual``, one equation for each column; Q is ``found``."""
    project = lambda x: x - found @ (found.T @ x)
    old, now = np.zeros_like(residuals), project(-residuals)
    size = np.linalg.norm(now, axis=0)
    left, answer = size.copy(), np.zeros_like(residuals)
    now = now / np.where(size > 0, size, 1)
    beta, cos, sin, cos_old, sin_old = np.zeros_like(size), np.ones_like(size), np.zeros_like(size), np.ones_like(size), np.zeros_like(size)
    way, way_old = np.zeros_like(residuals), np.zeros_like(residuals)
    for _ in range(steps):
        image = project(product(now) - now * values)
        alpha = (now * image).sum(axis=0)
        image = project(image - now * alpha - old * beta)
        beta_next = np.linalg.norm(image, axis=0)
        # The new column of the tridiagonal matrix, turned by the last two rotations.
        far, middle = sin_old * beta, cos_old * beta
        near, diagonal = cos * middle + sin * alpha, cos * alpha - sin * middle
        length = np.hypot(diagonal, beta_next)
        safe = np.where(length > 0, length, 1)
        cos_old, sin_old, cos, sin = cos, sin, diagonal / safe, beta_next / safe
        way_old, way = way, np.where(length > 0, (now - way * near - way_old * far) / safe, 0)
        answer = answer + way * (cos * left)
        left = -sin * left
        old, now, beta = now, image / np.where(beta_next > 0, beta_next, 1), beta_next
    return answer


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, inner_steps: int = 4,
                       most_rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric, non-negative matrix, and unit eigenvectors as columns.

    ``product`` multiplies the matrix with the columns of a block. Fails if some residual
    does not get down to rounding error.
    """
    block = min(size, wanted + 4)
    basis = _orthonormal(np.random.default_rng(0).standard_normal((size, block)), np.zeros((size, 0)))
    images = product(basis)
    for _ in range(most_rounds):
        small = basis.T @ images
        values, turns = np.linalg.eigh((small + small.T) / 2)
        values, turns = values[::-1], turns[:, ::-1]
        ritz, ritz_images = basis @ turns, images @ turns
        residuals = ritz_images[:, :wanted] - ritz[:, :wanted] * values[:wanted]
        locked = np.linalg.norm(residuals, axis=0) <= 32 * np.finfo(float).eps * max(values[0], 0) * np.sqrt(size)
        if locked.all():
            return values[:wanted], ritz[:, :wanted]
        if basis.shape[1] + wanted > max(4 * block, size) and basis.shape[1] < size:
            basis, images = ritz[:, :2 * block], ritz_images[:, :2 * block]
        else:
            basis, images = ritz, ritz_images
        open_ones = np.flatnonzero(~locked)
        fixed = ritz[:, :wanted]
        more = _orthonormal(_corrections(product, values[open_ones], residuals[:, open_ones], fixed, inner_steps), basis)
        if not more.shape[1]:
            # Nothing is left to add: compute the products anew, which rids them of rounding errors.
            basis = np.linalg.qr(basis)[0]
            images = product(basis)
            continue
        basis, images = np.hstack([basis, more]), np.hstack([images, product(more)])
    raise ArithmeticError(f"{(~locked).sum()} eigenvectors did not converge")


def fit_whitening(vectors: DataFrame, vector_column: str = "embedding", components: int = 16) -> Whitening | None:
    """Fit the leading components of the distinct vectors on the grid.

    Vectors that are null, hold null or non-finite entries, or have another length than most
    are left out. There are fewer components where the vectors vary in fewer directions, and
    none where they are all equal. Returns None if no vector is usable.
    """
    sizes = vectors.where(F.size(vector_column) > 0).groupBy(F.size(vector_column).alias("size")).count()
    most = sizes.orderBy(F.desc("count"), "size").first()
    if most is None:
        return None
    size = most["size"]
    fit = distinct_vectors(vectors, vector_column, size)
    n = fit.count()
    if not n:
        return None
    # Halves of 32 bits, so that no sum overflows.
    halves = _summed(fit, size, 2, lambda x: np.stack([(x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)], axis=1), "long")
    sums = [(int(high) << 32) + int(low) for high, low in halves]
    mean = np.array([s / n for s in sums])

    def product(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)

        return np.array(_summed(fit, size, block.shape[1], part)) / n

    trace = sum(v[0] for v in _summed(fit, size, 1, lambda x: ((x - mean) ** 2).sum(axis=0)[:, None])) / n
    if not trace > 0:
        return Whitening(n, sums, np.zeros((size, 0)), np.zeros(0), [], 0.0)
    values, found = leading_eigenpairs(product, size, min(components, size))
    real = values > trace * 1e-12
    values, found = values[real], found[:, real]
    scaled = found / np.sqrt(values)

    def covariance(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ scaled
        return white.T @ white

    error = np.abs(np.array(_summed(fit, size, len(values), covariance)) / n - np.eye(len(values))).max()
    return Whitening(n, sums, found, values, [float(v / trace) for v in values], float(error))


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """The exact sum of ``(n * x - sum) ** 2`` for each vector; None beyond 64 bits."""
    rough = ((n * x.astype(float) - np.array(sums, float)) ** 2).sum(axis=1)
    out: list[int | None] = [None] * len(x)
    for i in np.flatnonzero(rough < 2.0 ** 63 * 1.001):
        exact = sum((n * int(v) - s) ** 2 for v, s in zip(x[i], sums))
        out[i] = exact if exact < 1 << 63 else None
    return out


def whiten(vectors: DataFrame, model: Whitening | None, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Every usable vector under ``model``: the id, ``deviation`` and ``whitened`` (one number for each component).

    ``deviation`` is the sum over the dimensions of ``(n * x - sum) ** 2``, exact, or null beyond 64 bits.
    """
    schema = pa.schema([("id", pa.int64()), ("deviation", pa.int64()), ("whitened", pa.list_(pa.float64()))])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scaled = model.vectors / np.sqrt(model.variances)
        for batch in batches:
            rows, x = grid_rows(batch.column(1), len(model.sums))
            white = (x - model.mean) @ scaled
            yield pa.record_batch([batch.column(0).take(pa.array(rows)), pa.array(_deviations(x, model.n, model.sums), pa.int64()),
                                   pa.array(list(white), pa.list_(pa.float64()))], schema=schema)

    rows = vectors.select(F.col(id_column).cast("long").alias("id"), vector_column)
    if model is None:
        rows, apply = rows.limit(0), lambda batches: iter(())
    return rows.mapInArrow(apply, "id long, deviation long, whitened array<double>").withColumnRenamed("id", id_column)

"""Whitening of embeddings by their main components.

Spark sums up the covariance of all vectors. Its components come from spectral
divide-and-conquer: the polar factor of the covariance, shifted by a number inside its
spectrum, is +1 on the components above the shift and -1 on those below. That gives a
projector on either side, and each side is split again until single components are
left. Polar factors are found by dynamically weighted Halley steps, which need six rounds
at most. The components are small and travel to every task, which projects its vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_ROWS = 4096
#: Components whose variance is below this share of the largest are rounding errors.
LEAST_VARIANCE = 1e-12


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: the same eigenvectors, with the
    signs of the eigenvalues."""
    n = len(a)
    x, low = a / np.linalg.norm(a), 1e-17
    for _ in range(12):
        # Weights that lift the smallest singular value, at least ``low``, as far as one step can.
        g = (4 * (1 - low ** 2) / low ** 4) ** (1 / 3)
        p = np.sqrt(1 + g) + np.sqrt(8 - 4 * g + 8 * (2 - low ** 2) / (low ** 2 * np.sqrt(1 + g))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        top = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(n)]))[0]
        moved = q / r * x + (p - q / r) / np.sqrt(r) * top[:n] @ top[n:].T
        moved = (moved + moved.T) / 2
        change, x = np.linalg.norm(moved - x), moved
        low = min(1.0, low * (p + q * low ** 2) / (1 + r * low ** 2))
        if 1 - low < 1e-15 and change < 1e-10:
            break
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of two invariant subspaces, that of the larger eigenvalues first;
    None if all eigenvalues are equal to rounding."""
    n, mean = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - mean * np.eye(n))
    if spread <= 1e-14 * max(np.linalg.norm(a), 1e-300) * np.sqrt(n):
        return None
    start = np.random.default_rng(0).standard_normal((n, n))
    best = None
    # The mean lies strictly inside the spectrum. A shift that hits an eigenvalue gives no clean
    # projector, so others near it follow.
    for shift in (np.median(np.diag(a)), mean, *(mean + spread / n * s for s in (0.1, -0.1, 0.03, -0.03, 0.01, -0.01))):
        above = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
        k = int(round(np.trace(above)))
        if not 0 < k < n:
            continue
        basis = np.linalg.qr(above @ start[:, :k])[0]
        basis = np.linalg.qr(above @ basis, mode="complete")[0]
        left = np.linalg.norm(basis[:, k:].T @ a @ basis[:, :k])
        if best is None or left < best[0]:
            best = left, basis[:, :k], basis[:, k:]
        if left <= 1e-14 * n * np.linalg.norm(a):
            break
    return best and best[1:]


def components(a: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their unit
    eigenvectors as columns."""
    parts = _split(a) if len(a) > 1 else None
    if parts is None:
        kept = min(wanted, len(a))
        return np.diag(a)[:kept], np.eye(len(a))[:, :kept]
    values, vectors = np.zeros(0), np.zeros((len(a), 0))
    for basis in parts:
        if len(values) < wanted:
            inner = basis.T @ a @ basis
            own, directions = components((inner + inner.T) / 2, wanted - len(values))
            values, vectors = np.append(values, own), np.hstack([vectors, basis @ directions])
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _blocks(batches: Iterator[pa.RecordBatch], column: str, length: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows, which of them hold a vector of ``length``, and those vectors as a matrix."""
    for batch in batches:
        for at in range(0, len(batch), BLOCK_ROWS):
            rows = batch.slice(at, BLOCK_ROWS)
            fits = pc.fill_null(pc.equal(pc.list_value_length(rows.column(column)), length), False)
            flat = rows.column(column).filter(fits).flatten().to_numpy(zero_copy_only=False)
            yield rows, fits.to_numpy(zero_copy_only=False), flat.reshape(-1, length)


def sums(vectors: DataFrame, column: str, length: int) -> tuple[int, list[int]]:
    """Number of vectors of ``length`` and their exact sum, for integer vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(length, np.int64)
        for _, _, x in _blocks(batches, column, length):
            n, total = n + len(x), total + x.sum(axis=0)
        yield pa.record_batch({"i": np.arange(length), "n": np.full(length, n), "total": total})

    found = (vectors.select(column).mapInArrow(add, "i long, n long, total long")
             .groupBy("i").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("i").collect())
    return (found[0]["n"], [r["total"] for r in found]) if found else (0, [0] * length)


def covariance(vectors: DataFrame, column: str, centre: np.ndarray) -> np.ndarray:
    """Covariance (divisor n) of all vectors as long as ``centre``, a point close to their mean,
    which is subtracted before multiplying. Only length x length sums reach the driver."""
    length = len(centre)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length + 1, length + 1))
        for _, _, x in _blocks(batches, column, length):
            x = np.hstack([x - centre, np.ones((len(x), 1))])
            total += x.T @ x
        i, j = np.triu_indices(length + 1)
        yield pa.record_batch({"i": i, "j": j, "total": total[i, j]})

    out = np.zeros((length + 1, length + 1))
    parts = vectors.select(column).mapInArrow(multiply, "i long, j long, total double")
    for r in parts.groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        out[r["i"], r["j"]] = out[r["j"], r["i"]] = r["total"]
    shift = out[:-1, -1] / max(out[-1, -1], 1)
    return out[:-1, :-1] / max(out[-1, -1], 1) - np.outer(shift, shift)


@dataclass
class Whitening:
    """Components of the fitted vectors. ``total``: their exact sum; ``variances``: of each
    component, falling; ``explained``: its share of the whole variance."""

    n: int
    total: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([t / max(self.n, 1) for t in self.total])


def fit(vectors: DataFrame, wanted: int = 8, column: str = "vector") -> Whitening:
    """Find up to ``wanted`` components of the integer vectors in ``column``.

    Null vectors take no part, nor do those of another length than most have (ties: the
    longer). Directions without variance are no components, so equal vectors, a single one or
    an empty table have none.
    """
    sizes = vectors.where(F.size(column) > 0).groupBy(F.size(column).alias("length")).count()
    usual = sizes.orderBy(F.desc("count"), F.desc("length")).first()
    if usual is None:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    n, total = sums(vectors, column, usual["length"])
    spread = covariance(vectors, column, np.array([t / n for t in total]))
    values, directions = components(spread, wanted)
    real = values > LEAST_VARIANCE * max(np.trace(spread), 1e-300)
    return Whitening(n, total, directions[:, real], values[real], values[real] / max(np.trace(spread), 1e-300))


def whiten(vectors: DataFrame, model: Whitening, column: str = "vector") -> DataFrame:
    """Add ``whitened`` to every row: the vector's distance from the mean along each
    component, in standard deviations. Null for null vectors and those of another length than the
    model's. A column of this name is replaced; all others are kept."""
    vectors = vectors.drop("whitened")
    schema = T.StructType([*vectors.schema.fields, T.StructField("whitened", T.ArrayType(T.DoubleType(), False))])
    mean, scaled = model.mean, model.directions / np.sqrt(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, fits, x in _blocks(batches, column, len(mean)):
            flat = ((x - mean) @ scaled).ravel()
            ends = np.concatenate([[0], np.cumsum(fits)]) * scaled.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat), mask=pa.array(~fits))
            yield pa.RecordBatch.from_arrays([*rows.columns, lists], names=schema.names)

    if not model.n:
        return vectors.withColumn("whitened", F.lit(None).cast("array<double>"))
    return vectors.mapInArrow(project, schema)

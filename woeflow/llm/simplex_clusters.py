"""Exact centroid clustering of integer vectors with simplex bounds.

Some vectors serve as pivots. They span a simplex, and the distances from any vector to
them fix where it stands above that simplex: its apex. Apexes have one coordinate per
pivot, and the distance between two of them is at most that of their vectors; with the
height of one turned over, it is at least that. Apexes are computed once and stored beside
the vectors. Each round compares every vector's apex with those of the centroids, and only
centroids that may be nearest are measured exactly, in integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from woeflow.session import work_path

#: Pivots are the first vectors by id hash that stand clear of the simplex of those before them.
PIVOTS = 12
PIVOT_CANDIDATES = 64
#: Vectors measured at once.
BLOCK_ROWS = 4096
#: Components must lie within this, so that squared distances stay exact.
LARGEST = 1 << 26


@dataclass
class Simplex:
    """Pivots and the simplex they span, its first corner at the origin."""

    pivots: np.ndarray
    corners: np.ndarray

    @classmethod
    def span(cls, candidates: np.ndarray, pivots: int = PIVOTS) -> Simplex:
        """Choose up to ``pivots`` corners among ``candidates``. One too close to the span
        of those before it would only add rounding errors and is passed over."""
        chosen, corners = candidates[:1], np.zeros((1, 0))
        for one in candidates[1:]:
            if len(chosen) == pivots:
                break
            simplex = cls(chosen, corners)
            apex = simplex.apexes(one[None])[0]
            if apex[-1] > 1e-3 * max(1.0, np.linalg.norm(apex)):
                corners = np.vstack([np.pad(corners, ((0, 0), (0, 1))), apex])
                chosen = np.vstack([chosen, one])
        return cls(chosen, corners)

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates of vectors above the simplex, from their distances to the pivots alone."""
        square = np.stack([((vectors - p) ** 2).sum(axis=1) for p in self.pivots], axis=1).astype(np.float64)
        out = np.zeros((len(vectors), len(self.pivots)))
        for k in range(1, len(self.pivots)):
            # Corner k has its height as last coordinate, so coordinate k - 1 follows from those before it.
            corner = self.corners[k]
            inner = (square[:, 0] + (corner ** 2).sum() - square[:, k]) / 2
            out[:, k - 1] = (inner - out[:, :k - 1] @ corner[:k - 1]) / corner[k - 1]
        out[:, -1] = np.sqrt(np.maximum(square[:, 0] - (out[:, :-1] ** 2).sum(axis=1), 0))
        return out


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray,
            peaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number of the nearest centroid of each vector (ties: the smaller), the squared
    distance, and how many distances were measured."""
    base = ((apexes[:, None, :-1] - peaks[None, :, :-1]) ** 2).sum(axis=2)
    low = base + (apexes[:, None, -1] - peaks[None, :, -1]) ** 2
    high = base + (apexes[:, None, -1] + peaks[None, :, -1]) ** 2
    # Rounding errors of the apexes are far below a millionth of the lengths involved.
    slack = 1e-6 * (1 + (apexes ** 2).sum(axis=1)[:, None] + (peaks ** 2).sum(axis=1)[None])
    row, centroid = np.nonzero(low - slack <= (high + slack).min(axis=1)[:, None])
    exact = np.full(low.shape, np.iinfo(np.int64).max)
    exact[row, centroid] = ((vectors[row] - centroids[centroid]) ** 2).sum(axis=1)
    best = exact.argmin(axis=1)
    return best, exact[np.arange(len(best)), best], len(row)


def _matrix(column: pa.Array, dtype: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(column), -1)


@dataclass
class Clusters:
    """``rows``: every vector's row with cluster and distance; ``inertia``: summed distance of
    each cluster; ``measured``: exact distances computed in the last round."""

    rows: DataFrame
    centroids: np.ndarray
    inertia: dict[int, int]
    measured: int


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3) -> Clusters | None:
    """Cluster the integer ``vector`` of every row around ``k`` centroids.

    Centroids start as the vectors of the rows whose sha256 of "seed:vec_id" is smallest.
    A round assigns all vectors to the nearest centroid and moves each centroid to the floor of
    its vectors' mean; centroids without vectors stay. A last assignment follows. Rows that share an id
    all take part. With fewer than ``k`` rows there are as many centroids; without rows the
    result is None. All vectors must have the same length and components up to LARGEST.
    Columns ``cluster`` and ``distance`` are replaced; all others are kept.
    """
    spark, path = vectors.sparkSession, work_path(vectors.sparkSession, "clusters")
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    vectors = vectors.drop("cluster", "distance")
    first = vectors.select(rank.alias("rank"), "vector").orderBy("rank", "vector").limit(max(k, PIVOT_CANDIDATES)).collect()
    if not first:
        return None
    length = len(first[0]["vector"])
    candidates = np.array([r["vector"] for r in first if len(r["vector"]) == length], np.int64)
    centroids, simplex = candidates[:k], Simplex.span(candidates)

    schema = T.StructType([*vectors.schema.fields, T.StructField("_apex", T.ArrayType(T.DoubleType(), False))])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                if not pc.all(pc.equal(pc.list_value_length(part.column("vector")), length)).as_py():
                    raise ValueError("all vectors must have the same length")
                x = _matrix(part.column("vector"), np.int64)
                if np.abs(x).max() > LARGEST:
                    raise ValueError(f"components beyond {LARGEST} can't be measured exactly")
                apexes = simplex.apexes(x)
                ends = pa.array(np.arange(len(x) + 1) * apexes.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(ends, pa.array(apexes.ravel()))],
                                                 names=schema.names)

    vectors.mapInArrow(place, schema).write.parquet(f"{path}/placed")
    placed = spark.read.schema(schema).parquet(f"{path}/placed")

    def assigned(batch: pa.RecordBatch, centres: np.ndarray) -> Iterator[tuple]:
        peaks = simplex.apexes(centres)
        for at in range(0, len(batch), BLOCK_ROWS):
            part = batch.slice(at, BLOCK_ROWS)
            x = _matrix(part.column("vector"), np.int64)
            yield part, x, *nearest(x, _matrix(part.column("_apex"), np.float64), centres, peaks)

    def sums_by(centres: np.ndarray) -> DataFrame:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros(centres.shape, np.int64), np.zeros(len(centres), np.int64)
            for batch in batches:
                for _, x, best, _, _ in assigned(batch, centres):
                    counts += np.bincount(best, minlength=len(centres))
                    for c in np.unique(best):
                        sums[c] += x[best == c].sum(axis=0)
            # One row for each centroid and component, so that Spark adds them up.
            c, d = np.indices(sums.shape).reshape(2, -1)
            yield pa.record_batch({"c": c, "d": d, "total": sums.ravel(), "n": counts[c]})

        parts = placed.select("vector", "_apex").mapInArrow(add_up, "c long, d long, total long, n long")
        return parts.groupBy("c", "d").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))

    for _ in range(rounds):
        moved = centroids.copy()
        for r in sums_by(centroids).collect():
            if r["n"]:
                moved[r["c"], r["d"]] = r["total"] // r["n"]
        if (moved == centroids).all():
            break
        centroids = moved

    result = T.StructType([*vectors.schema.fields, T.StructField("cluster", T.IntegerType()),
                           T.StructField("distance", T.LongType()), T.StructField("_measured", T.LongType())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, best, distance, measured in assigned(batch, centroids):
                share = np.zeros(len(best), np.int64)
                share[0] = measured
                yield pa.RecordBatch.from_arrays([*part.drop_columns("_apex").columns, pa.array(best, pa.int32()),
                                                  pa.array(distance), pa.array(share)], names=result.names)

    placed.mapInArrow(label, result).write.parquet(f"{path}/labelled")
    rows = spark.read.schema(result).parquet(f"{path}/labelled")
    found = rows.groupBy("cluster").agg(F.sum("distance").alias("inertia"), F.sum("_measured").alias("measured")).collect()
    return Clusters(rows.drop("_measured"), centroids, {r["cluster"]: r["inertia"] for r in found},
                    sum(r["measured"] for r in found))


def centroid_digest(centroid: np.ndarray) -> str:
    """Sha256 of a centroid's components in decimal, joined by commas."""
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()

"""Exact top-k search by inner product over bit-sliced vectors.

Each block of vectors is stored as bitmaps: one for every bit of every quantised
component, over the rows of the block. A query's products are bitmaps shifted
by the set bits of its components; they are added with carry-save bitmap
arithmetic into the bit slices of all scores at once. The best rows are then
picked from the most significant slice downward, and rows that tie at the
boundary are resolved by id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Components are multiplied by this and rounded down.
SCALE = 1024

#: Vectors in a block of the index, and queries that meet it in one task.
BLOCK_ROWS = 4096
BLOCK_QUERIES = 1024

RESULT = "query_id long, vec_id long, score long"


class SlicedBlock:
    """Bit slices of a block of integer vectors, rows in ascending id order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.rows, self.dims = ids, len(ids), vectors.shape[1]
        self.low = vectors.min(axis=0)
        raised = (vectors - self.low).astype(np.uint64)
        self.top = (raised.max(axis=0)).astype(np.int64)
        self.bits = max(1, int(self.top.max()).bit_length())
        words = -(-self.rows // 64)
        padded = np.zeros((words * 64, self.dims), np.uint64)
        padded[:self.rows] = raised
        self.valid = self._pack(np.arange(words * 64)[:, None] < self.rows)[0]
        # slices[bit][component]; the second half holds (2^bits - 1) - x for negative factors.
        plain = np.stack([self._pack((padded >> np.uint64(b)) & np.uint64(1)) for b in range(self.bits)])
        self.slices = np.concatenate([plain, ~plain], axis=1)

    @staticmethod
    def _pack(bits: np.ndarray) -> np.ndarray:
        packed = np.packbits(bits.astype(bool).T, axis=1, bitorder="little")
        return np.ascontiguousarray(packed).view(np.uint64)

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Bit slices of all rows' inner products, least significant first, and
        the constant to add to them."""
        size, negative = np.abs(query), query < 0
        source = np.arange(self.dims) + self.dims * negative
        base = int((query * self.low).sum()) - int(size[negative].sum()) * ((1 << self.bits) - 1)
        waiting: dict[int, list[np.ndarray]] = {}
        for shift in range(int(size.max()).bit_length()):
            chosen = source[(size >> shift) & 1 == 1]
            for b in range(self.bits) if len(chosen) else ():
                waiting.setdefault(shift + b, []).append(self.slices[b][chosen])
        out, weight = [], 0
        while waiting:
            stack = waiting.pop(weight, None)
            stack = np.concatenate(stack) if stack else np.zeros((1, len(self.valid)), np.uint64)
            carries = []
            while len(stack) > 1:
                # Three bitmaps of one weight become their sum bit and a carry of the next weight.
                third = max(1, len(stack) // 3)
                a, b = stack[:third], stack[third:2 * third]
                c = stack[2 * third:3 * third] if len(stack) >= 3 else np.zeros_like(a)
                half = a ^ b
                carries.append((a & b) | (half & c))
                stack = np.concatenate([half ^ c, stack[3 * third:]])
            if carries:
                waiting.setdefault(weight + 1, []).extend(carries)
            out.append(stack[0])
            weight += 1
        return out, base

    def best(self, slices: list[np.ndarray], k: int, but: int | None) -> np.ndarray:
        """Row numbers of the k highest scores; ties go to the smaller id."""
        edge = self.valid.copy()
        if but is not None:
            at = np.flatnonzero(self.ids == but)
            edge[at // 64] &= ~(np.uint64(1) << (at % 64).astype(np.uint64))
        sure, n_sure = np.zeros_like(edge), 0
        for one in reversed(slices):
            high = edge & one
            n = int(np.bitwise_count(high).sum())
            if n_sure + n <= k:
                sure, n_sure, edge = sure | high, n_sure + n, edge & ~one
                if n_sure == k:
                    return self._rows(sure)
            else:
                edge = high
        return np.concatenate([self._rows(sure), self._rows(edge)[:k - n_sure]])

    @staticmethod
    def _rows(bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        slices, base = self.scores(query)
        rows = self.best(slices, k, query_id)
        score = np.full(len(rows), base, np.int64)
        for weight, one in enumerate(slices):
            score += ((one[rows // 64] >> (rows % 64).astype(np.uint64)) & np.uint64(1)).astype(np.int64) << weight
        return self.ids[rows], score


def quantise(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and ``vector``: floor(scale * x) of every component. Rows whose
    embedding is null or holds a null or a component that isn't finite are left out."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~odd)
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS,
          block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` highest inner products of every query with the vectors of other
    ids: query_id, rank (from 1), vec_id, score. Ties go to the smaller vec_id;
    a query with fewer partners has fewer rows.

    Both inputs are outputs of ``quantise``; only vectors of one length meet, and
    their products must fit 63 bits. Of rows that share an id the largest vector counts.
    Blocks of vectors meet blocks of queries, so no task holds more than
    one of each, and each returns ``k`` rows a query.
    """
    n_blocks = max(1, -(-vectors.count() // block_rows))
    n_sets = max(1, -(-queries.count() // block_queries))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).alias("block")
    part = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(n_sets)).alias("part")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    index = vectors.select("*", block, every(n_sets).alias("part"))
    asked = queries.select("*", part, every(n_blocks).alias("block"))

    def meet(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        for length, same in _distinct(rows).groupby("length", sort=False):
            sliced = SlicedBlock(same["vec_id"].to_numpy(), np.stack(same["vector"].to_numpy()))
            own = _distinct(wanted)
            own = own[own["length"] == length]
            for query_id, vector in zip(own["vec_id"], own["vector"], strict=True):
                ids, scores = sliced.search(query_id, np.asarray(vector), k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({c: [] for c in ("query_id", "vec_id", "score")}, dtype="int64")

    met = index.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInPandas(meet, RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _distinct(rows: pd.DataFrame) -> pd.DataFrame:
    """One row an id, in ascending id order, with the vector's length."""
    rows = rows.assign(length=rows["vector"].map(len))
    if rows["vec_id"].duplicated().any():
        rows = rows.assign(order=rows["vector"].map(tuple)).sort_values("order")
        rows = rows.drop_duplicates("vec_id", keep="last")
    return rows[rows["length"] > 0].sort_values("vec_id")

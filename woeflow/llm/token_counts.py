"""Token counts of a pair-merging SentencePiece model, without building tokens.

Distinct chunks of a slice of texts are merged together: their symbols lie in
one ragged array, each round applies every chunk's best-ranked pair, and the
symbols that survive are counted. Chunks that stay long (unbroken runs of
letters) are finished one by one with a heap, which keeps very long ones fast.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from woeflow.llm.chunks import ChunkStore, lead_with_space, marks_to_spaces
from woeflow.llm.sentencepiece_codec import DEFINED, MARK, NORMAL, PAIRS, parse_model, piece_pairs
from woeflow.llm.textops import row_sums, text_slices

#: Tokens of a document above which ``over_limit`` is set.
TOKEN_LIMIT = 4096

#: Chunks of more symbols are merged with a heap.
ROUND_LIMIT = 48

_SLOTS = 1 << 19
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class PairMerger:
    """Merges symbols by the piece scores of a model."""

    def __init__(self, content: bytes):
        proto = parse_model(content)
        norm = proto.normalizer_spec
        if (proto.trainer_spec.model_type != PAIRS or norm.precompiled_charsmap or norm.remove_extra_whitespaces
                or any(p.type == DEFINED for p in proto.pieces)):
            raise ValueError("counts need a pair-merging model that only marks spaces")
        self.bytes_count = proto.trainer_spec.byte_fallback
        self.leads = norm.add_dummy_prefix
        usable = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.symbols = {s: i for s, i in usable.items() if len(s) == 1}
        order = sorted(usable.values(), key=lambda i: (-proto.pieces[i].score, i))
        rank = {i: r for r, i in enumerate(order)}
        self.pairs = {(usable[s[:k]], usable[s[k:]]): (rank[i], i)
                      for s, i in usable.items() for k in range(1, len(s)) if s[:k] in usable and s[k:] in usable}
        # The pairs once more as an open-addressed table that arrays can probe.
        self.keys, self.ranks, self.made = np.full(_SLOTS, -1, np.int64), np.zeros(_SLOTS, np.int32), np.zeros(_SLOTS, np.int32)
        self.steps = 0
        for (a, b), (r, made) in self.pairs.items():
            key, step = a << 32 | b, 0
            slot = int(self._slot(np.array([key]))[0])
            while self.keys[slot] >= 0:
                slot, step = (slot + 1) % _SLOTS, step + 1
            self.keys[slot], self.ranks[slot], self.made[slot] = key, r, made
            self.steps = max(self.steps, step)

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * _SPREAD) >> np.uint64(64 - _SLOTS.bit_length() + 1)).astype(np.int64)

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair (a large number if it has none) and the piece it makes."""
        keys = left.astype(np.int64) << 32 | right
        slots = self._slot(keys)
        found = self.keys[slots]
        open_ = np.flatnonzero((found != keys) & (found >= 0))
        for _ in range(self.steps):
            if not len(open_):
                break
            slots[open_] = (slots[open_] + 1) % _SLOTS
            found[open_] = self.keys[slots[open_]]
            open_ = open_[(found[open_] != keys[open_]) & (found[open_] >= 0)]
        hit = (found == keys) & (left >= 0) & (right >= 0)
        return np.where(hit, self.ranks[slots], np.int32(1 << 30)), self.made[slots]

    def count(self, chunks: list[str]) -> np.ndarray:
        """Tokens of each chunk, spaces being marked already."""
        points = np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32)
        owner = np.repeat(np.arange(len(chunks)), np.fromiter(map(len, chunks), np.int64, len(chunks)))
        distinct, codes = np.unique(points, return_inverse=True)
        symbol = np.array([self.symbols.get(chr(p), -1) for p in distinct.tolist()], np.int32)
        # A character without a piece costs its bytes, or one unknown token.
        width = np.array([len(chr(p).encode()) for p in distinct.tolist()], np.int64)
        ids = symbol[codes] if len(codes) else np.zeros(0, np.int32)
        lost = ids < 0
        if self.bytes_count:
            counts = np.bincount(owner[lost], (width[codes] - 1)[lost], len(chunks)).astype(np.int64)
        else:
            joins = lost & np.append(False, lost[:-1] & (owner[1:] == owner[:-1]))
            counts = -np.bincount(owner[joins], minlength=len(chunks))
        sizes = np.bincount(owner, minlength=len(chunks))
        long = sizes > ROUND_LIMIT
        for i in np.flatnonzero(long):
            counts[i] += self._count_long(ids[np.searchsorted(owner, i):np.searchsorted(owner, i, "right")].tolist())
        ids, owner = ids[~long[owner]], owner[~long[owner]]
        while len(ids) > 1:
            rank, made = self._look_up(ids[:-1], ids[1:])
            rank[owner[:-1] != owner[1:]] = 1 << 30
            rank = np.append(rank, np.int32(1 << 30))
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.minimum.reduceat(rank, first)
            sizes = np.diff(np.append(first, len(ids)))
            done = best == 1 << 30
            counts[owner[first[done]]] += sizes[done]
            hits = np.flatnonzero((rank == np.repeat(best, sizes)) & (rank < 1 << 30))
            # The leftmost of equal pairs goes first, as in the model's own order.
            hits = hits[np.append(True, owner[hits[1:]] != owner[hits[:-1]])] if len(hits) else hits
            ids[hits] = made[hits]
            keep = np.repeat(~done, sizes)
            keep[hits + 1] = False
            ids, owner = ids[keep], owner[keep]
        if len(ids):
            counts[owner[0]] += 1
        return counts

    def _count_long(self, ids: list[int]) -> int:
        """Tokens of one long chunk: merge the best pair, leftmost first, by a heap."""
        after = list(range(1, len(ids) + 1))
        before = list(range(-1, len(ids) - 1))
        heap = []

        def offer(i: int) -> None:
            j = after[i]
            if j < len(ids) and (found := self.pairs.get((ids[i], ids[j]))):
                heapq.heappush(heap, (found[0], i, ids[i], ids[j], found[1]))

        for i in range(len(ids)):
            offer(i)
        alive, left = [True] * len(ids), len(ids)
        while heap:
            _, i, a, b, made = heapq.heappop(heap)
            j = after[i]
            if not alive[i] or ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], alive[j], after[i] = made, False, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            left -= 1
            if before[i] >= 0:
                offer(before[i])
            offer(i)
        return left


@lru_cache(maxsize=1)
def counter(content: bytes) -> tuple[PairMerger, ChunkStore]:
    """A worker process keeps the merger, and the chunks it has counted, from task to task."""
    merger = PairMerger(content)

    def encode(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        counts = merger.count([c.replace(" ", MARK) for c in chunks])
        return counts.astype(np.int32), np.ones(len(chunks), np.int64)

    return merger, ChunkStore(piece_pairs(content), encode)


def count_tokens(docs: DataFrame, model: bytes, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit``
    tokens) of the whole ``text`` to every row.

    A null or empty text has no bytes and no tokens. Columns of these names are
    replaced; all others are kept.
    """
    counted = docs.drop("n_tokens", "n_bytes", "over_limit").withColumn(
        "n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    schema = T.StructType([*counted.schema.fields, T.StructField("n_tokens", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in text_slices(batch):
                merger, store = counter(model)
                data, bounds, _ = marks_to_spaces(data, bounds)
                values, ends = store.tokens(*(lead_with_space(data, bounds) if merger.leads else (data, bounds)))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(row_sums(values.astype(np.int64), ends))],
                                                 names=schema.names)

    return counted.mapInArrow(count, schema).withColumn("over_limit", F.col("n_tokens") > limit)

"""Encode texts through their distinct chunks.

Where no token spans two neighbouring characters, a text can be cut between
them and has the tokens of its chunks in a row. Words repeat a lot, so each task encodes a chunk
once and assembles the texts from array slices. Chunks are told apart by
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd

from woeflow.llm.textops import ragged_take, span_hashes

#: Memory that a worker's store may take; it starts anew beyond it.
STORE_BYTES = 16 << 20
#: New chunks encoded at once: encoders return large objects for each.
ENCODED_AT_ONCE = 1 << 14

#: Byte classes of the pair tables: each ASCII byte, and 128 for all others.
CLASSES = 129


def lead_with_space(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Give each text that isn't empty one space in front."""
    filled = np.diff(bounds) > 0
    return np.insert(data, bounds[:-1][filled], 32), bounds + np.concatenate([[0], np.cumsum(filled)])


def marks_to_spaces(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Turn the space marker (U+2581) inside texts into a space, as models that
    use it do. Returns bytes, bounds, and which texts held one."""
    at = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81)) if len(data) > 2 else data[:0]
    before = np.searchsorted(at, bounds)
    if len(at):
        data = data.copy()
        data[at] = 32
        data = np.delete(data, np.concatenate([at + 1, at + 2]))
    return data, bounds - 2 * before, np.diff(before) > 0


def cut(data: np.ndarray, bounds: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts between neighbouring bytes whose classes are not ``joined``.

    Returns chunk starts, chunk ends, and each text's bounds in the chunks.
    """
    kind = np.minimum(data, CLASSES - 1).astype(np.int16)
    opens = np.ones(len(data) + 1, bool)
    opens[1:-1] = ~joined.ravel()[kind[:-1] * np.int16(CLASSES) + kind[1:]]
    opens[bounds] = True
    edges = np.flatnonzero(opens)
    return edges[:-1], edges[1:], np.searchsorted(edges, bounds)


class ChunkStore:
    """Values of distinct chunks, encoded when first met.

    ``joined[a, b]`` says whether a token may hold a byte of class a followed by
    one of class b; texts are cut everywhere else. ``encode(chunks)`` returns
    (flat values, lengths) for a list of strings. With ``fold_case`` chunks that
    differ in A-Z alone share their values.
    """

    def __init__(self, joined: np.ndarray, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 fold_case: bool = False, limit: int = STORE_BYTES):
        self.joined, self.encode, self.fold_case, self.limit = joined, encode, fold_case, limit
        self._reset()

    def _reset(self) -> None:
        # Hashes of the known chunks in ascending order, and the number of each.
        self.hashes = np.zeros(0, np.uint64)
        self.numbers = np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.int32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def look_up(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each chunk of the texts, and the texts' bounds in them."""
        if sum(x.nbytes for x in (self.hashes, self.numbers, self.flat, self.starts, self.lengths)) > self.limit:
            self._reset()
        starts, ends, chunk_bounds = cut(data, bounds, self.joined)
        codes, distinct = pd.factorize(span_hashes(data, starts, ends, self.fold_case))
        first = np.zeros(len(distinct), np.int64)
        first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
        place = np.searchsorted(self.hashes, distinct)
        known = np.append(self.hashes, np.uint64(0))[place] == distinct
        known &= place < len(self.hashes)
        numbers = np.append(self.numbers, -1)[place]
        fresh = np.flatnonzero(~known)
        if len(fresh):
            flat, lengths = self._encode_spans(data, starts[first[fresh]], ends[first[fresh]])
            numbers[fresh] = len(self.numbers) + np.arange(len(fresh))
            ascending = fresh[np.argsort(distinct[fresh])]
            self.hashes = np.insert(self.hashes, place[ascending], distinct[ascending])
            self.numbers = np.insert(self.numbers, place[ascending], numbers[ascending])
            self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.flat = np.concatenate([self.flat, flat])
        return numbers[codes], chunk_bounds

    def _encode_spans(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raw, found = data.tobytes(), []
        for at in range(0, len(starts), ENCODED_AT_ONCE):
            own = slice(at, at + ENCODED_AT_ONCE)
            spans = zip(starts[own].tolist(), ends[own].tolist(), strict=True)
            found.append(self.encode([raw[a:b].decode() for a, b in spans]))
        flat, lengths = zip(*found, strict=True)
        return np.concatenate(flat), np.concatenate(lengths)

    def tokens(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values of the texts' chunks in text order, and the texts' bounds in them."""
        numbers, chunk_bounds = self.look_up(data, bounds)
        lengths = self.lengths[numbers]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return ragged_take(self.flat, self.starts[numbers], lengths), ends[chunk_bounds]


def flatten(lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """One array of all values, and the length of each list."""
    lists = list(lists)
    lengths = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter((x for ids in lists for x in ids), np.int32, int(lengths.sum())), lengths

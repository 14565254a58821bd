"""Array helpers shared by the corpus operators.

Texts arrive in Arrow batches. The helpers read the UTF-8 bytes of many texts
at once, in slices of half a megabyte, so memory stays flat whatever the batch
size; a longer single text forms its own slice and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Helpers hold dozens of bytes for each byte of a slice.
SLICE_BYTES = 1 << 19
SLICE_ROWS = 4096

_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20170401).integers(1, 1 << 63, 256, dtype=np.uint64)


def text_slices(batch: pa.RecordBatch, column: str = "text",
                limit: int = SLICE_BYTES,
                most_rows: int = SLICE_ROWS) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into row ranges of about ``limit`` text bytes and ``most_rows`` rows at most.

    Yields (rows, bytes, bounds): row i's text is bytes[bounds[i]:bounds[i+1]].
    A null text has no bytes.
    """
    texts = batch.column(column)
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if len(texts) == 0:
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), first + most_rows, len(texts))
        own = bounds[first:last + 1]
        yield batch.slice(first, last - first), data[own[0]:own[-1]], own - own[0]
        first = last


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(log_size: int, base: int) -> np.ndarray:
    out = np.full(1 << log_size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                fold_case: bool = False) -> np.ndarray:
    """Hash the byte spans data[starts[i]:ends[i]]; equal spans hash alike
    wherever they stand. ``fold_case`` treats A-Z as a-z."""
    codes = _BYTE_CODES
    if fold_case:
        codes = codes.copy()
        codes[65:91] = codes[97:123]
    log_size = max(20, int(len(data)).bit_length())
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * _powers(log_size, _STEP)[:len(data)], out=total[1:])
    return scramble((total[ends] - total[starts]) * _powers(log_size, _STEP_INVERSE)[starts])


def word_spans(data: np.ndarray, bounds: np.ndarray,
               is_space: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of bytes that are no space, never across two
    rows. Row i's words are those numbered word_bounds[i] to word_bounds[i+1]."""
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~is_space
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(solid[1:-1] & (~solid[:-2] | edge[:-1]))
    ends = np.flatnonzero(solid[1:-1] & (~solid[2:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of a slice: A-Z lower-cased, words parted by ASCII white
    space (0x20, 0x09-0x0D).

    Returns (hashes, word_bounds): row i's words are
    hashes[word_bounds[i]:word_bounds[i+1]], in text order.
    """
    starts, ends, word_bounds = word_spans(data, bounds, (data == 32) | ((data >= 9) & (data <= 13)))
    return span_hashes(data, starts, ends, fold_case=True), word_bounds


def ngram_hashes(words: np.ndarray, word_bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each run of ``n`` consecutive words of a row; a row of fewer words,
    but not none, gives one hash of its whole sequence.

    Returns (hashes, bounds) like ``word_hashes``.
    """
    counts = np.diff(word_bounds)
    made = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(made)])
    if not len(words):
        return np.zeros(0, np.uint64), bounds
    where = np.repeat(word_bounds[:-1] - bounds[:-1], made) + np.arange(bounds[-1])
    length = np.repeat(np.minimum(counts, n), made)
    out = np.zeros(len(where), np.uint64)
    for k in range(n):
        inside = length > k
        step = out * np.uint64(_STEP) + words[np.minimum(where + k, len(words) - 1)]
        out = np.where(inside, step, out)
    return scramble(out + length.astype(np.uint64)), bounds


def ragged_take(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate flat[starts[i]:starts[i]+lengths[i]] for all i."""
    total = int(lengths.sum())
    if total == 0:
        return flat[:0]
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return flat[shift + np.arange(total)]


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of values[bounds[i]:bounds[i+1]] for each row i."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def byte_features(data: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Counts of hashed byte pairs, triples and quadruples of each row, as a
    (rows, size) matrix. ``size`` is a power of two; digits count as one
    character and A-Z keep their case."""
    rows = len(bounds) - 1
    codes = _BYTE_CODES.copy()
    codes[48:58] = codes[48]
    x = (codes >> np.uint64(32)).astype(np.uint32)[data]
    row = np.repeat(np.arange(rows, dtype=np.int64) * size, np.diff(bounds))
    out = np.zeros(rows * size)
    h = x
    for k in (1, 2, 3):
        if len(data) <= k:
            break
        h = h[:-1] * np.uint32(0x9E3779B1) + x[k:]
        slot = ((h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA77)) >> np.uint32(32 - size.bit_length() + 1)
        within = row[:-k] == row[k:]
        out += np.bincount((row[:-k] + slot)[within], minlength=rows * size)
    return out.reshape(rows, size)

"""Sorted 64-bit keys as compact binary values.

Counting jobs shuffle many hashed keys. Sorted keys are stored as gaps, byte plane
by byte plane, so that the leading zero bytes compress away.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa


def pack_keys(keys: np.ndarray) -> bytes:
    """Binary form of ascending unsigned 64-bit keys."""
    gaps = np.diff(keys, prepend=np.zeros(1, np.uint64)).astype("<u8")
    return np.ascontiguousarray(gaps.view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack_keys(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype=np.uint64)


def squeeze(data: bytes) -> bytes:
    """Compressed form of binary data, with its length in front."""
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def unsqueeze(packed: bytes) -> bytes:
    return pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True)


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Binary form of unsigned 32-bit numbers in any order, byte plane by byte plane."""
    return np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def unpack_numbers(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def range_edges(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where ascending keys pass from one of ``ranges`` equal key ranges to the next."""
    bounds = np.array([(r << 64) // ranges for r in range(1, ranges)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, bounds), [len(keys)]])


def range_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Number of the key range that holds each key."""
    bounds = np.array([(r << 64) // ranges for r in range(1, ranges)], np.uint64)
    return np.searchsorted(bounds, keys, side="right")


def sum_by_key(keys: Iterable[np.ndarray], counts: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, and the sum of their counts."""
    keys, counts = np.concatenate([*keys, np.zeros(0, np.uint64)]), np.concatenate([*counts, np.zeros(0, np.int64)])
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts

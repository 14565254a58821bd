"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from woeflow.llm.textops import byte_features, row_sums, text_slices, word_hashes

#: Slots that byte n-grams are hashed to.
FEATURES = 2048
#: Texts that get their features at once: each takes a row of FEATURES numbers, however short it is.
FEATURE_ROWS = 512


def bounded_sample(rows: DataFrame, size: int) -> DataFrame:
    """About ``size`` rows at random, the same ones each time; all if there are no more."""
    n = rows.count()
    return rows if n <= size else rows.sample(size / n, seed=7)


def language_features(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Damped counts of byte n-grams with A-Z lower-cased, each row of unit length (or zero)."""
    return _unit(np.log1p(byte_features(np.where((data >= 65) & (data <= 90), data + 32, data), bounds, FEATURES)))


def quality_features(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Damped counts of byte n-grams, each row of unit length, with the shares of
    words that repeat the one before or one of the eight before, of capitals and
    of marks."""
    words, ends = word_hashes(data, bounds)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(ends))
    near = np.zeros(len(words), np.int64)
    shares = []
    for back in range(1, 9):
        near[back:] |= (words[back:] == words[:-back]) & (row[back:] == row[:-back])
        if back in (1, 8):
            shares.append(row_sums(near, ends) / np.maximum(np.diff(ends), 1))
    capital = (data >= 65) & (data <= 90)
    mark = (data < 128) & ~capital & ~((data >= 97) & (data <= 122)) & (data != 32) & (data != 10)
    shares += [row_sums(x.astype(np.int64), bounds) / np.maximum(np.diff(bounds), 1) for x in (capital, mark)]
    grams = _unit(np.log1p(byte_features(data, bounds, FEATURES)))
    return np.hstack([grams, np.stack(shares, axis=1).astype(np.float32)])


def _unit(x: np.ndarray) -> np.ndarray:
    norm = np.linalg.norm(x, axis=1, keepdims=True)
    return (x / np.where(norm > 0, norm, 1)).astype(np.float32)


def collect_features(rows: DataFrame, label: str, features: Callable) -> tuple[np.ndarray, list]:
    """Features of the whole ``text`` of a bounded sample, with its labels. Only
    vectors reach the driver, never texts."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, data, bounds in text_slices(batch, most_rows=FEATURE_ROWS):
                x = features(data, bounds).astype(np.float16)
                yield pa.record_batch({"label": own.column("label"), "x": [v.tobytes() for v in x]})

    kept = rows.select(F.col(label).alias("label"), "text")
    found = kept.mapInArrow(extract, f"label {kept.schema['label'].dataType.simpleString()}, x binary").toArrow()
    found = found.to_pylist()
    found.sort(key=lambda r: (str(r["label"]), r["x"]))
    x = np.array([np.frombuffer(r["x"], np.float16) for r in found], np.float32)
    return x, [r["label"] for r in found]

"""Quality scores by votes of the nearest labelled texts.

A bounded sample of labelled texts is placed in a latent-semantic space: byte
n-gram counts, weighted by rarity and reduced to their main directions. The
placed texts are broadcast; every document is compared with all of them in
blocks, and its nearest neighbours vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from woeflow.llm.samples import FEATURE_ROWS, FEATURES, bounded_sample, collect_features, quality_features
from woeflow.llm.textops import text_slices

DIRECTIONS = 64
#: Labelled texts that vote, about.
SAMPLE = 4000
NEIGHBOURS = 25
#: Text bytes whose features are scored together. They set the blocks of rows, and with them how sums are rounded.
SCORED_BYTES = 2 << 20
#: Weight of the shares of repeats, capitals and marks beside the n-grams.
SHARE_WEIGHT = 4.0


@dataclass
class QualityModel:
    rarity: np.ndarray
    directions: np.ndarray
    placed: np.ndarray
    labels: np.ndarray
    usual: float

    def place(self, x: np.ndarray) -> np.ndarray:
        z = (x * self.rarity) @ self.directions
        norm = np.linalg.norm(z, axis=1, keepdims=True)
        return z / np.where(norm > 0, norm, 1)

    def score(self, x: np.ndarray, block: int = 512) -> np.ndarray:
        """Share of the neighbours' votes for label 1; without any similar
        neighbour, the share of label 1 among all labelled texts."""
        out = np.full(len(x), self.usual)
        k = min(NEIGHBOURS, len(self.labels))
        for at in range(0, len(x), block):
            near = self.place(x[at:at + block]) @ self.placed.T
            who = np.argpartition(-near, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(near, who, axis=1), 0).astype(np.float64) ** 4
            total = weight.sum(axis=1)
            votes = (weight * self.labels[who]).sum(axis=1)
            out[at:at + block] = np.where(total > 0, votes / np.where(total > 0, total, 1), self.usual)
        return np.clip(out, 0, 1)


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel | None:
    """Fit on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, quality
    0 or 1) marks; null texts count as empty, null labels are left out. None if
    nothing is left."""
    marked = bounded_sample(labels.where("quality is not null").select("doc_id", "quality"), sample)
    x, labels = collect_features(docs.join(F.broadcast(marked), "doc_id"), "quality", quality_features)
    if not labels:
        return None
    rarity = np.log((1 + len(x)) / (1 + (x > 0).sum(axis=0))).astype(np.float32) + 1
    rarity[FEATURES:] = SHARE_WEIGHT
    weighted = x * rarity
    _, vectors = np.linalg.eigh(weighted.T @ weighted)
    y = np.array(labels, np.float64)
    model = QualityModel(rarity, vectors[:, ::-1][:, :DIRECTIONS].astype(np.float32), x[:0], y, float(y.mean()))
    model.placed = model.place(x)
    return model


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``score`` (0 to 1, higher: label 1 is likelier) and ``predicted`` (1 from
    0.5) to every row.

    Only ``text`` is read; a null text counts as empty. Without a model every
    score is 0.5. Columns of these names are replaced.
    """
    docs = docs.drop("score", "predicted")
    schema = T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, _ in text_slices(batch, limit=SCORED_BYTES):
                fitted, score = shared.value, np.full(len(rows), 0.5)
                if fitted:
                    score = fitted.score(np.concatenate([quality_features(data, bounds) for _, data, bounds
                                                         in text_slices(rows, most_rows=FEATURE_ROWS)]))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(score)], names=schema.names)

    scored = docs.mapInArrow(predict, schema)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

"""Language identification by error-correcting output codes.

Every language has a codeword of bits. One binary classifier for each bit is
fitted on byte n-grams; a text's language is the one whose codeword costs the
classifiers least, weighted by how sure they are. A few wrong bits still lead to the right
language, and two codewords of almost equal cost mark a text as ambiguous.

Codewords only tell the learned languages apart. Whether a text is in any of them
is told by how common its n-grams are there, against labelled texts held out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from woeflow.llm.samples import FEATURE_ROWS, FEATURES, bounded_sample, collect_features, language_features
from woeflow.llm.textops import text_slices

#: Labelled texts that the classifiers are fitted on, about.
SAMPLE = 6000
RIDGE = 0.3
#: A text is ambiguous if the best language is no likelier than this.
AMBIGUOUS_BELOW = 0.55
UNKNOWN = "und"
#: Share of held-out texts that set the limit, as a few hold keys or noise, the room
#: above them, and the held-out texts needed to set one.
USUAL_SHARE = 0.998
STRANGE_ROOM = 0.03
LEAST_HELD_OUT = 50


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """Codes of +1 and -1 for ``n`` classes, far from each other: of many random
    codes, the one with the largest smallest distance."""
    if n < 2:
        return np.ones((n, 1))
    bits = max(8, 4 * int(np.ceil(np.log2(n))) + 7)
    rng, best, most = np.random.default_rng(seed), None, -1
    for _ in range(200):
        code = rng.choice([-1.0, 1.0], (n, bits))
        apart = int(((bits - code @ code.T) / 2 + bits * np.eye(n)).min())
        varied = np.abs(code.sum(axis=0)).max() < n
        if apart + varied > most:
            best, most = code, apart + varied
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    offset: np.ndarray
    profiles: np.ndarray
    rarest: float

    def fits(self, x: np.ndarray) -> np.ndarray:
        """Whether each row's n-grams are common enough in one of the languages."""
        return _rarity(x, self.profiles) <= self.rarest

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the best language of each row, and its share of belief."""
        margins = x @ self.weights + self.offset
        # Exponential loss of each bit against each codeword, capped for sure bits.
        cost = np.exp(-np.clip(margins[:, None, :] * self.code[None], -2, 2)).mean(axis=2)
        belief = np.exp(-10 * (cost - cost.min(axis=1, keepdims=True)))
        belief /= belief.sum(axis=1, keepdims=True)
        best = belief.argmax(axis=1)
        return best, belief[np.arange(len(x)), best]


def _rarity(x: np.ndarray, profiles: np.ndarray) -> np.ndarray:
    """Mean rarity of each row's n-grams in the language where they are most common."""
    return (x @ profiles).min(axis=1) / np.maximum(x.sum(axis=1), 1e-6)


def _learn_rarity(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Rarity of n-grams by language, and the limit for texts in one of them. Too
    few texts set no limit."""
    held = np.arange(len(y)) % 5 == 0
    shares = np.stack([x[~held & (y == k)].sum(axis=0) + 1e-3 for k in range(y.max() + 1)], axis=1)
    profiles = -np.log(shares / shares.sum(axis=0)).astype(np.float32)
    if held.sum() < LEAST_HELD_OUT:
        return profiles, np.inf
    return profiles, float(np.quantile(_rarity(x[held], profiles), USUAL_SHARE)) + STRANGE_ROOM


def fit(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """Fit on rows with ``text`` and ``lang``; null texts and labels are left out.
    None if nothing is left."""
    usable = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    x, labels = collect_features(bounded_sample(usable, sample), "lang", language_features)
    if not labels:
        return None
    languages, y = np.unique(labels, return_inverse=True)
    code = codewords(len(languages))
    # Each language weighs the same, however many texts it has.
    weight = np.sqrt(len(y) / (len(languages) * np.bincount(y)[y]))[:, None]
    middle = x.mean(axis=0)
    a, b = (x - middle) * weight, code[y] * weight
    solved = np.linalg.solve(a.T @ a + RIDGE * np.eye(FEATURES), a.T @ b).astype(np.float32)
    return LanguageModel(languages.tolist(), code, solved, -middle @ solved, *_learn_rarity(x, y))


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1), ``ambiguous`` and ``fits`` (whether the
    text looks like a learned language at all) to every row.

    Only ``text`` is read. A null text or one without a letter is ``und`` with
    score 0 and doesn't fit; so is every text if there is no model. Columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "ambiguous", "fits").withColumn(
        "_letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    own = [f for f in docs.schema.fields if f.name != "_letters"]
    schema = T.StructType([*own, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType()), T.StructField("ambiguous", T.BooleanType()),
                           T.StructField("fits", T.BooleanType())])
    names = np.array([*(model.languages if model else []), UNKNOWN], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in text_slices(batch, most_rows=FEATURE_ROWS):
                readable = rows.column("_letters").to_numpy(zero_copy_only=False)
                best, belief, fits = np.full(len(rows), len(names) - 1), np.zeros(len(rows)), np.zeros(len(rows), bool)
                if model:
                    x = language_features(data, bounds)
                    found, sure = model.predict(x)
                    fits = readable & model.fits(x)
                    best, belief = np.where(readable, found, best), np.where(readable, sure, 0.0)
                yield pa.RecordBatch.from_arrays(
                    [*[rows.column(f.name) for f in own], pa.array(names[best], pa.string()),
                     pa.array(belief.astype(np.float64)), pa.array(belief < AMBIGUOUS_BELOW),
                     pa.array(fits)], names=schema.names)

    return docs.mapInArrow(predict, schema)

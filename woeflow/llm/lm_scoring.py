"""Text likelihood under an n-gram model held in a log-frequency Bloom filter.

Word and word-pair counts are summed over the whole training corpus. A pair's
count is stored as its level on a logarithmic scale: the pair enters the filter
once for every level up to its own. A reader finds a count by asking for level
after level until the filter says no. The filter grows with the corpus and is cut
into key ranges, so no task holds all of it. A text sends its pairs to their
ranges, each with the levels of its two words, and gets one sum back from each.

Exact counts of the most frequent words are broadcast. The other words lie in the
key ranges too. A pair with such a word is kept in that word's range, so both are
found in one place; each of these words is rare, so no range gets too many.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from woeflow.llm.packing import pack_keys, range_edges, range_of, squeeze, sum_by_key, unpack_keys, unsqueeze
from woeflow.llm.textops import row_sums, scramble, text_slices, word_hashes
from woeflow.session import work_path

#: Least size of the filter in bits (32 MB), and bits that an entry takes.
FILTER_BITS = 1 << 28
BITS_PER_ENTRY = 16
#: Words whose exact counts are broadcast; the others are looked up.
HEAD_WORDS = 500_000
#: Pairs that make up at least one in so many tokens are broadcast.
COMMON_PAIR = 10_000
#: Step between the levels of counts.
GROWTH = 1.3
#: Weight of the word pair beside the single word.
PAIR_WEIGHT = 0.3
#: Tokens that a task counts before it passes sums on, and training tokens of a key range.
COUNT_AT_ONCE = 1 << 20
RANGE_TOKENS = 1 << 23
#: Text bytes that a task scores at once.
SCORE_BYTES = 1 << 20

END = np.uint64(0x5EED0F7E57E4D)
_PAIR = np.uint64(0xD6E8FEB86659FD93)
_LEVEL = np.uint64(0xA0761D6478BD642F)
#: Word pairs are told apart by the upper 40 bits of their hash.
_DROPPED_BITS = np.uint64(24)


def count_levels(highest: int = 1 << 62, growth: float = GROWTH) -> np.ndarray:
    """Smallest count of each level, each at least ``growth`` times the one before."""
    edges = [1]
    while edges[-1] < highest:
        edges.append(max(edges[-1] + 1, int(np.ceil(edges[-1] * growth))))
    return np.array(edges, np.int64)


LEVELS = count_levels()
#: Smallest and largest count of a level; level 0 stands for an unseen n-gram.
LOW, HIGH = np.insert(LEVELS, 0, 0), np.append(np.insert(LEVELS[1:] - 1, 0, 0), LEVELS[-1] - 1)


def tokens_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end, of the pairs that each closes
    (the first with the end of a text before it), and the texts' bounds."""
    words, ends = word_hashes(data, bounds)
    words = np.insert(words, ends[1:], END)
    before = np.insert(words[:-1], 0, END) if len(words) else words
    pairs = scramble(before * _PAIR + words) >> _DROPPED_BITS << _DROPPED_BITS
    return words, pairs, ends + np.arange(len(ends))


class FrequencyFilter:
    """Levels of n-gram counts in bit arrays, one for each of some equal key
    ranges. An entry sets three bits of one 64-bit word, so a question reads one word."""

    def __init__(self, segments: np.ndarray):
        self.segments = segments  # (ranges, words)

    @staticmethod
    def build(keys: np.ndarray, counts: np.ndarray, least_size: int) -> np.ndarray:
        """Array with all n-grams, of ``least_size`` words or as many as they need."""
        level, step = np.searchsorted(LEVELS, counts, side="right"), 1
        out = np.zeros(max(least_size, int(level.sum()) * BITS_PER_ENTRY // 64 + 1), np.uint64)
        while len(keys):
            np.bitwise_or.at(out, *FrequencyFilter._place(keys, step, len(out)))
            more = level > step
            keys, level, step = keys[more], level[more], step + 1
        return out

    @staticmethod
    def _place(keys: np.ndarray, step: int | np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Word and bits of an entry."""
        h = scramble(keys + np.atleast_1d(step).astype(np.uint64) * _LEVEL)
        one, six = np.uint64(1), np.uint64(63)
        bits = (one << (h & six)) | (one << ((h >> np.uint64(6)) & six)) | (one << ((h >> np.uint64(12)) & six))
        return ((h >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64), bits

    def _held(self, keys: np.ndarray, row: np.ndarray, step: int | np.ndarray) -> np.ndarray:
        word, bits = self._place(keys, step, self.segments.shape[1])
        return self.segments[row, word] & bits == bits

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Level of each n-gram, 0 if the filter doesn't hold it."""
        level, row = np.zeros(len(keys), np.int64), range_of(keys, len(self.segments))
        left = np.arange(len(keys))
        for step in range(1, 9):
            left = left[self._held(keys[left], row[left], step)]
            level[left] = step
        # An n-gram is held at all levels up to its own, so higher ones can be halved. Three levels
        # in a row must be held: a single wrong yes would lead far up.
        above = np.full(len(left), len(LEVELS))
        while len(left) and (level[left] + 1 < above).any():
            middle = (level[left] + above) // 2
            held = middle > level[left]
            for below in range(3):
                held &= self._held(keys[left], row[left], middle - below)
            level[left], above = np.where(held, middle, level[left]), np.where(held, above, np.maximum(middle, level[left] + 1))
        return level

    def counts(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Smallest and largest count that each n-gram can have by its level; both
        0 if the filter doesn't hold it."""
        level = self.levels(keys)
        return LOW[level], HIGH[level]


@dataclass
class LanguageModel:
    """``head`` and ``head_counts``: the most frequent words, in ascending hash
    order; ``common`` and ``common_levels``: the same for word pairs. ``ranges``: number
    of key ranges; ``table``: their rows (part, a, b), with the other words and their
    counts, or with the filter's bits in ``a`` alone."""

    n_tokens: int
    n_words: int
    head: np.ndarray
    head_counts: np.ndarray
    common: np.ndarray
    common_levels: np.ndarray
    ranges: int
    table: DataFrame


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Values of the wanted keys among ascending ones, 0 for a missing key."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def _count_words(docs: DataFrame) -> DataFrame:
    """Sums over key ranges of hashed words: part, n_words, n_tokens, words, counts."""
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def passed_on(words: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(words), return_counts=True)
        edges = range_edges(keys, ranges)
        rows = [(r, squeeze(pack_keys(keys[a:b])), squeeze(counts[a:b].astype(np.uint32).tobytes()))
                for r, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if a < b]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], names=["part", "keys", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, held = [], 0
        for batch in batches:
            for _, data, bounds in text_slices(batch):
                words.append(tokens_of(data, bounds)[0])
                held += len(words[-1])
                if held >= COUNT_AT_ONCE:
                    yield passed_on(words)
                    words, held = [], 0
        if held:
            yield passed_on(words)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        words, counts = sum_by_key([unpack_keys(unsqueeze(k)) for k in rows["keys"]],
                                   [np.frombuffer(unsqueeze(c), np.uint32).astype(np.int64) for c in rows["counts"]])
        return pd.DataFrame({"part": [rows["part"].iloc[0]], "n_words": [len(words)], "n_tokens": [int(counts.sum())],
                             "words": [squeeze(pack_keys(words))], "counts": [squeeze(counts.tobytes())]})

    path = work_path(docs.sparkSession, "word-counts")
    (docs.select("text").mapInArrow(count, "part long, keys binary, counts binary")
     .groupBy("part").applyInPandas(merge, "part long, n_words long, n_tokens long, words binary, counts binary")
     .write.parquet(path))
    return docs.sparkSession.read.parquet(path)


def _count_pairs(docs: DataFrame, head: np.ndarray, ranges: int, least_size: int, common_from: float) -> DataFrame:
    """Filter of each key range: part, bits, and its pairs counted at least
    ``common_from`` times (common, levels)."""
    shared = docs.sparkSession.sparkContext.broadcast(head)

    def passed_on(words: list[np.ndarray], pairs: list[np.ndarray]) -> pa.RecordBatch:
        word = np.concatenate(words)
        keys, first, counts = np.unique(np.concatenate(pairs), return_index=True, return_counts=True)
        # Each slice of texts ends with an end, so the token before is right between slices too.
        word, before = word[first], np.insert(word[:-1], 0, END)[first]
        ones = np.ones(len(shared.value), np.int64)
        rare, rare_before = (_find(shared.value, ones, x) == 0 for x in (word, before))
        part = range_of(keys, ranges)
        part[rare_before] = range_of(before[rare_before], ranges)
        also = part.copy()
        part[rare] = range_of(word[rare], ranges)
        # Two rare words: the pair is kept with either.
        twice = np.flatnonzero(rare & rare_before & (also != part))
        part, at = np.concatenate([part, also[twice]]), np.concatenate([np.arange(len(keys)), twice])
        order = np.lexsort((at, part))
        part, at = part[order], at[order]
        edges = np.searchsorted(part, np.arange(ranges + 1))
        rows = [(r, squeeze(pack_keys(keys[at[a:b]] >> _DROPPED_BITS)), squeeze(counts[at[a:b]].astype(np.uint32).tobytes()))
                for r, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if a < b]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], names=["part", "keys", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs, held = [], [], 0
        for batch in batches:
            for _, data, bounds in text_slices(batch):
                own, closed, _ = tokens_of(data, bounds)
                words.append(own)
                pairs.append(closed)
                held += len(own)
                if held >= COUNT_AT_ONCE:
                    yield passed_on(words, pairs)
                    words, pairs, held = [], [], 0
        if held:
            yield passed_on(words, pairs)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        keys, counts = sum_by_key([unpack_keys(unsqueeze(k)) << _DROPPED_BITS for k in rows["keys"]],
                                  [np.frombuffer(unsqueeze(c), np.uint32).astype(np.int64) for c in rows["counts"]])
        common = counts >= common_from
        return pd.DataFrame({"part": [rows["part"].iloc[0]],
                             "bits": [squeeze(FrequencyFilter.build(keys, counts, least_size).tobytes())],
                             "common": [keys[common].tobytes()],
                             "levels": [np.searchsorted(LEVELS, counts[common], side="right").tobytes()]})

    path = work_path(docs.sparkSession, "pair-filter")
    (docs.select("text").mapInArrow(count, "part long, keys binary, counts binary")
     .groupBy("part").applyInPandas(merge, "part long, bits binary, common binary, levels binary").write.parquet(path))
    shared.unpersist()
    return docs.sparkSession.read.parquet(path)


def fit(docs: DataFrame, filter_bits: int = FILTER_BITS, head_words: int = HEAD_WORDS) -> LanguageModel:
    """Count the words and word pairs of every whole ``text``; null texts count as
    empty. An empty table gives a model without words. The filter has ``filter_bits``
    or as many as its entries need."""
    merged = _count_words(docs)
    n_words, n_tokens = (x or 0 for x in merged.agg(F.sum("n_words"), F.sum("n_tokens")).first())

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(batch["words"], batch["counts"], strict=True):
                yield pa.record_batch({"word": unpack_keys(unsqueeze(keys.as_py())).view(np.int64),
                                       "n": np.frombuffer(unsqueeze(counts.as_py()), np.int64)})

    listed = merged.select("words", "counts").mapInArrow(list_words, "word long, n long")
    # The count that at most ``head_words`` words exceed, from the number of words of each count.
    least, taken = 0, 0
    if n_words > head_words:
        tally = listed.groupBy(F.least("n", F.lit(10_000)).alias("n")).count().orderBy(F.desc("n")).collect()
        for row in tally:
            taken += row["count"]
            if taken > head_words:
                least = row["n"]
                break
    found = listed.where(F.col("n") > least).toArrow()
    head, head_counts = found["word"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(head)
    head, head_counts = head[order], head_counts[order]

    ranges = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_tokens // RANGE_TOKENS)
    pairs = _count_pairs(docs, head, ranges, filter_bits // 64 // ranges, n_tokens / COMMON_PAIR)
    rows = pairs.select("common", "levels").toArrow().to_pylist()
    common = np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(r["common"], np.uint64) for r in rows)])
    levels = np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(r["levels"], np.int64) for r in rows)])
    # A pair of two rare words may stand in two ranges.
    common, first = np.unique(common, return_index=True)

    def rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in list_words(batches):
            n = batch["n"].to_numpy()
            keys, n = batch["word"].to_numpy().view(np.uint64)[n <= least], n[n <= least]
            edges = range_edges(keys, ranges)
            for r, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                if a < b:
                    yield pa.record_batch({"part": pa.array([r]), "a": [squeeze(pack_keys(keys[a:b]))],
                                           "b": [squeeze(n[a:b].tobytes())]})

    table = (merged.select("words", "counts").mapInArrow(rare_words, "part long, a binary, b binary")
             .unionByName(pairs.select("part", F.col("bits").alias("a")), allowMissingColumns=True))
    return LanguageModel(n_tokens, n_words, head, head_counts, common, levels[first], ranges, table)


def _chances(word: np.ndarray, before: np.ndarray, pair: np.ndarray, mass: float, pair_weight: float) -> np.ndarray:
    """Log10 chance of tokens by the levels of the word, the word before and the pair."""
    together = LOW[pair]
    share = together / np.maximum(np.maximum(HIGH[before], together), 1)
    return np.log10(pair_weight * share + (1 - pair_weight) * ((LOW[word] + 1) / mass))


#: A pair sent to its key range: row of its text in the slice, levels of the word and the word before.
_KNOWN = (np.uint16, np.uint8, np.uint8)
#: A pair with a rare word, sent to that word's range: its hash, the text's row, the other word's
#: level (0 if rare too), and whether the rare word is the one before.
_RARE = (np.uint64, np.uint16, np.uint8, np.uint8)
#: What a text gets back: log10 chance in units of 1/_UNIT, which take less room than floats
#: of that precision, rare words found, and their part of the add-one score.
_SUMS = (np.int64, np.uint32, np.float64)
_UNIT = float(1 << 28)


def _pack(types: tuple[type, ...], keys: np.ndarray, *columns: np.ndarray) -> bytes:
    """Binary form of rows with ascending keys."""
    planes = [np.ascontiguousarray(c.astype(t).view(np.uint8).reshape(len(c), -1).T).tobytes()
              for t, c in zip(types, columns, strict=True)]
    return squeeze(b"".join([pack_keys(keys), *planes]))


def _unpack(types: tuple[type, ...], packed: bytes) -> list[np.ndarray]:
    data = unsqueeze(packed)
    sizes = [8, *(np.dtype(t).itemsize for t in types)]
    n = len(data) // sum(sizes)
    out, at = [unpack_keys(data[:8 * n])], 8 * n
    for t, size in zip(types, sizes[1:], strict=True):
        planes = np.frombuffer(data, np.uint8, n * size, at).reshape(size, n)
        out.append(np.ascontiguousarray(planes.T).view(t).ravel())
        at += n * size
    return out


def score_texts(docs: DataFrame, model: LanguageModel, pair_weight: float = PAIR_WEIGHT) -> DataFrame:
    """Score every row's whole ``text``: doc_id, n_tokens (words and one end),
    n_known (tokens seen in training), base_score (add-one log10 likelihood from exact
    counts) and score (log10 likelihood under the filter's model).

    A word's chance is the pair's share among all words after the one before,
    mixed with the word's own share; where the pair was never seen, the latter
    alone counts. A null text is an empty one and has its end alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.head, model.head_counts, model.common, model.common_levels))
    total = float(np.log10(model.n_tokens + model.n_words + 1))
    mass, ranges = float(model.n_tokens + model.n_words + 1), model.ranges

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, head_counts, common, common_levels = shared.value
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for rows, data, bounds in text_slices(batch, limit=SCORE_BYTES):
                words, pairs, ends = tokens_of(data, bounds)
                codes, distinct = pd.factorize(words)
                n = _find(head, head_counts, distinct)
                level, gain = np.searchsorted(LEVELS, n, side="right")[codes], np.log10(n + 1.0)[codes]
                # Before a text's first word stands the end of another; a slice's last token is one.
                before, level_before = np.roll(words, 1), np.roll(level, 1)
                row, rare, rare_before = np.repeat(np.arange(len(rows)), np.diff(ends)), level == 0, level_before == 0
                pair_level = _find(common, common_levels, pairs)
                at_hand = (pair_level > 0) & ~rare & ~rare_before
                chance = np.zeros(len(words))
                chance[at_hand] = _chances(level[at_hand], level_before[at_hand], pair_level[at_hand], mass, pair_weight)
                yield pa.RecordBatch.from_arrays([
                    pa.array([number % ranges]), pa.array([number]),
                    pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows.column("doc_id")),
                    pa.array([np.stack([np.diff(ends), row_sums((~rare).astype(np.int64), ends), row_sums(gain, ends),
                                        row_sums(chance, ends)]).astype(np.float64).tobytes()]),
                    pa.nulls(1, pa.binary())], names=names)

                asked = np.flatnonzero(~rare & ~rare_before & ~at_hand)
                asked = asked[np.argsort(pairs[asked])]
                # Two rare words: the pair is asked of both ranges, and one of them answers.
                where = np.concatenate([np.flatnonzero(rare), np.flatnonzero(rare_before)])
                is_before = np.arange(len(where)) >= rare.sum()
                key = np.where(is_before, before[where], words[where])
                order = np.argsort(key)
                where, is_before, key = where[order], is_before[order], key[order]
                other = np.where(is_before, level[where], level_before[where])
                parts, a, b = [], [], []
                edges, rare_edges = range_edges(pairs[asked], ranges), range_edges(key, ranges)
                for r in range(ranges):
                    own, far = asked[edges[r]:edges[r + 1]], slice(rare_edges[r], rare_edges[r + 1])
                    if len(own) or far.start < far.stop:
                        parts.append(r)
                        a.append(_pack(_KNOWN, pairs[own] >> _DROPPED_BITS, row[own], level[own], level_before[own])
                                 if len(own) else None)
                        b.append(_pack(_RARE, key[far], pairs[where[far]], row[where[far]], other[far], is_before[far])
                                 if far.start < far.stop else None)
                if parts:
                    yield pa.RecordBatch.from_arrays([
                        pa.array(parts), pa.array([number] * len(parts)), pa.nulls(len(parts), pa.list_(pa.int64())),
                        pa.array(a, pa.binary()), pa.array(b, pa.binary())], names=names)
                number += 1

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, words, counts = None, None, [], []
        for batch in batches:
            slices, docs, sums = [], [], []
            for row in batch.to_pylist():
                if row["part"] != part:
                    part, held, words, counts = row["part"], None, [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
                if row["slice"] is None:
                    if row["b"] is None:
                        held = FrequencyFilter(np.frombuffer(unsqueeze(row["a"]), np.uint64)[None])
                    else:
                        words, counts = [unpack_keys(unsqueeze(row["a"]))], [np.frombuffer(unsqueeze(row["b"]), np.int64)]
                    continue
                slices.append(row["slice"])
                docs.append(row["docs"])
                sums.append(row["a"] if row["docs"] is not None else add_up(row["a"], row["b"], held, words[0], counts[0]))
            yield pa.record_batch({"slice": pa.array(slices, pa.int64()), "docs": pa.array(docs, pa.list_(pa.int64())),
                                   "a": pa.array(sums, pa.binary())})

    def add_up(known: bytes | None, rare: bytes | None, held: FrequencyFilter | None,
               words: np.ndarray, counts: np.ndarray) -> bytes:
        """Sums for the texts of a slice over what they ask of one key range."""
        def levels(pairs: np.ndarray) -> np.ndarray:
            return held.levels(pairs) if held else np.zeros(len(pairs), np.int64)

        rows, chances, found, gains = [], [], [], []
        if known:
            pairs, row, word, before = _unpack(_KNOWN, known)
            # A pair is no more frequent than its words.
            pair = np.minimum(levels(pairs << _DROPPED_BITS), np.minimum(word, before))
            rows.append(row)
            chances.append(_chances(word, before, pair, mass, pair_weight))
            found.append(np.zeros(len(row)))
            gains.append(np.zeros(len(row)))
        if rare:
            keys, pairs, row, other, is_before = _unpack(_RARE, rare)
            is_before = is_before > 0
            n = _find(words, counts, keys)
            own = np.searchsorted(LEVELS, n, side="right")
            pair = np.minimum(levels(pairs), own)
            # Of two rare words, the later one answers for an unseen pair, the one before for a seen pair.
            word = np.where(is_before, np.where(other > 0, other, pair), own)
            chance = _chances(word, np.where(is_before, own, other), pair, mass, pair_weight)
            rows.append(row)
            chances.append(np.where((other > 0) | (is_before == (pair > 0)), chance, 0.0))
            found.append((n > 0) & ~is_before)
            gains.append(np.where(is_before, 0.0, np.log10(n + 1.0)))
        row = np.concatenate(rows)
        own = np.unique(row)
        chance, n_found, gain = (np.bincount(row, np.concatenate(x))[own] for x in (chances, found, gains))
        return _pack(_SUMS, own.astype(np.uint64), np.round(chance * _UNIT), n_found, gain)

    def finish(parts: pa.Table) -> pa.Table:
        is_own = parts["docs"].is_valid()
        own = parts.filter(is_own)
        n_tokens, n_known, base, score = np.frombuffer(own["a"][0].as_py(), np.float64).reshape(4, -1).copy()
        for packed in parts.filter(pc.invert(is_own))["a"]:
            row, chance, found, gain = _unpack(_SUMS, packed.as_py())
            row = row.astype(np.int64)
            score[row] += chance / _UNIT
            n_known[row] += found
            base[row] += gain
        return pa.table({"doc_id": own["docs"].combine_chunks().flatten(), "n_tokens": n_tokens.astype(np.int64),
                         "n_known": n_known.astype(np.int64), "base_score": base - n_tokens * total, "score": score})

    names = ["part", "slice", "docs", "a", "b"]
    asked = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
             .mapInArrow(ask, "part long, slice long, docs array<long>, a binary, b binary"))
    return (asked.unionByName(model.table, allowMissingColumns=True)
            .repartitionById(ranges, F.col("part").cast("int")).sortWithinPartitions("part", F.col("slice").asc_nulls_first())
            .mapInArrow(answer, "slice long, docs array<long>, a binary")
            .groupBy("slice").applyInArrow(finish, "doc_id long, n_tokens long, n_known long, base_score double, score double"))

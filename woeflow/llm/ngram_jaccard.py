"""Exact near-duplicate groups by the Jaccard similarity of word n-grams.

The global order of n-grams runs from rare to common, by the number of sets that
hold them. Two linked sets differ in few n-grams, so the first one that they share
stands near the front of both. Sets that share such a front n-gram form families,
and no link lies outside them; a common passage stands at the end of the order and
holds no family together. Within a block of a family the shared n-grams, in the order
in which they first appear there, are cut into vertical fragments; the overlap of two sets is counted fragment by fragment and summed for each pair.

Texts with the same set are one node from the start. Only families meet in a
task, in blocks of bounded size, and a task returns the links that connect its
sets, not all pairs; components of these links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from woeflow.llm.components import connected_components
from woeflow.llm.packing import pack_keys, pack_numbers, range_edges, unpack_keys, unpack_numbers
from woeflow.llm.textops import ngram_hashes, ragged_take, row_sums, scramble, text_slices, word_hashes
from woeflow.session import work_path

WORDS = 5
#: Two sets are linked from this share of their union, in hundredths.
SIMILARITY = 80

#: Sets of a family that meet others in one task, and columns counted at once.
BLOCK_SETS = 1024
FRAGMENT_COLUMNS = 2048
#: N-grams that a task gathers before it passes them on.
GRAMS_AT_ONCE = 1 << 20

#: Bits that mark the ids whose texts are read again (16 MB), whatever their number.
MARKS = 1 << 27

#: An n-gram is known by this many bits of its hash.
GRAM_BITS = 52


def gram_sets(data: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed n-grams of each text in ascending order, and their bounds."""
    grams, ends = ngram_hashes(*word_hashes(data, bounds), n)
    row = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(ends))
    keys = np.unique((row << np.uint64(GRAM_BITS)) | (grams >> np.uint64(64 - GRAM_BITS)))
    # The end of the last text is no key: a full slice has as many rows as fit the upper bits.
    starts = np.searchsorted(keys, np.arange(len(bounds) - 1, dtype=np.uint64) << np.uint64(GRAM_BITS))
    ends = np.append(starts, len(keys))
    return keys & np.uint64((1 << GRAM_BITS) - 1), ends


def set_ids(grams: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One number for each set: equal sets have equal numbers."""
    return scramble(row_sums(scramble(grams), ends) + np.diff(ends).astype(np.uint64))


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for x in columns:
        new[1:] |= x[1:] != x[:-1]
    return new


def lowest_reached(linked: np.ndarray) -> np.ndarray:
    """Smallest number of a row that links lead to, for each row of a symmetric matrix."""
    np.fill_diagonal(linked, True)
    root = np.arange(len(linked))
    while True:
        near = np.where(linked, root, len(linked)).min(axis=1)
        near = near[near]
        if (near == root).all():
            return root
        root = near


def _list_sets(docs: DataFrame, n: int) -> DataFrame:
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in text_slices(batch):
                grams, ends = gram_sets(data, bounds, n)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.diff(ends)), pa.array(set_ids(grams, ends).view(np.int64))],
                    names=["doc_id", "n_shingles", "set_id"])

    return docs.mapInArrow(listed, "doc_id long, n_shingles long, set_id long")


def _grams_by_range(docs: DataFrame, n: int, parts: int) -> DataFrame:
    """The n-grams of all sets, dealt out by ranges of their hashes. ``owners`` numbers
    the row's ``sets`` and their ``sizes``."""

    def pack(grams: np.ndarray, sizes: np.ndarray, sets: np.ndarray) -> pa.RecordBatch:
        # Sets are numbered in ascending order, so that they pack like the n-grams.
        place = np.empty(len(sets), np.uint32)
        place[np.argsort(sets)] = np.arange(len(sets), dtype=np.uint32)
        owner = np.repeat(place, sizes)
        sizes, sets = sizes[np.argsort(sets)], np.sort(sets)
        order = np.argsort(grams)
        grams, owner = grams[order], owner[order]
        edges, rows = range_edges(grams << np.uint64(64 - GRAM_BITS), parts), []
        for part, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            if a < b:
                own, local = np.unique(owner[a:b], return_inverse=True)
                rows.append((part, pack_keys(grams[a:b]), pack_numbers(local), pack_keys(sets[own]), pack_numbers(sizes[own])))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)],
                                          names=["part", "grams", "owners", "sets", "sizes"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, held, seen = [], 0, np.zeros(0, np.uint64)
        for batch in batches:
            for _, data, bounds in text_slices(batch):
                grams, ends = gram_sets(data, bounds, n)
                ids, size = set_ids(grams, ends), np.diff(ends)
                # Copies of a set that this task has lately met bring nothing new.
                fresh = np.zeros(len(ids), bool)
                fresh[np.unique(ids, return_index=True)[1]] = True
                fresh &= ~np.isin(ids, seen) & (size > 0)
                seen = np.concatenate([seen, ids[fresh]])
                gathered.append((grams[np.repeat(fresh, size)], size[fresh], ids[fresh]))
                held += int(size[fresh].sum())
                if held >= GRAMS_AT_ONCE:
                    yield pack(*map(np.concatenate, zip(*gathered, strict=True)))
                    gathered, held, seen = [], 0, seen[:0]
        if held:
            yield pack(*map(np.concatenate, zip(*gathered, strict=True)))

    return docs.select("text").mapInArrow(cut, "part long, grams binary, owners binary, sets binary, sizes binary")


def _family_edges(docs: DataFrame, n: int, similarity: int) -> DataFrame:
    """Edges (a, b) between sets that share one of their rarest n-grams.

    Of two linked sets, either lacks at most 100 - ``similarity`` hundredths of the
    other. So the first n-gram in the global order
    that both hold has no more than that many before it, in either set.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def share(rows: pd.DataFrame) -> pd.DataFrame:
        """N-grams of two sets or more: how many hold each, and the lowest of them."""
        owners = [unpack_numbers(o) for o in rows["owners"]]
        grams = np.concatenate([unpack_keys(g) for g in rows["grams"]])
        sets = np.concatenate([unpack_keys(s)[o] for o, s in zip(owners, rows["sets"], strict=True)])
        sizes = np.concatenate([unpack_numbers(s)[o] for o, s in zip(owners, rows["sizes"], strict=True)])
        order = np.argsort(grams)
        ascending = grams[order]
        same = ascending[1:] == ascending[:-1]
        order = order[np.append(same, False) | np.append(False, same)]
        order = order[np.lexsort((sets[order], grams[order]))]
        grams, sets, sizes = grams[order], sets[order], sizes[order]
        fresh = _changes(grams, sets)
        grams, sets, sizes = grams[fresh], sets[fresh], sizes[fresh]
        first = np.flatnonzero(_changes(grams))
        held = np.diff(np.append(first, len(grams)))
        count, lead = np.repeat(held, held).astype(np.uint32), np.repeat(sets[first], held)
        order = np.flatnonzero(count > 1)
        order = order[np.argsort(sets[order])]
        sets, sizes, count, lead = sets[order], sizes[order], count[order], lead[order]
        edges = range_edges(sets, parts)
        return pd.DataFrame([(home, pack_keys(sets[a:b]), pack_numbers(sizes[a:b]), pack_numbers(count[a:b]), lead[a:b].tobytes())
                             for home, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if a < b],
                            columns=["home", "sets", "sizes", "counts", "leads"])

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        """Tie each set to the lowest holder of each n-gram at its front."""
        sets = np.concatenate([unpack_keys(s) for s in rows["sets"]])
        sizes, count = (np.concatenate([unpack_numbers(x) for x in rows[c]]).astype(np.int64) for c in ("sizes", "counts"))
        lead = np.frombuffer(b"".join(rows["leads"]), np.uint64)
        order = np.lexsort((lead, count, sets))
        sets, sizes, count, lead = sets[order], sizes[order], count[order], lead[order]
        first = np.flatnonzero(_changes(sets))
        held = np.diff(np.append(first, len(sets)))
        # N-grams that no other set holds come first; equals in the order share a place.
        place = sizes - np.repeat(held, held) + np.arange(len(sets)) - np.repeat(first, held)
        tie = np.flatnonzero(_changes(sets, count, lead))
        front = tie[100 * place[tie] <= (100 - similarity) * sizes[tie]]
        front = front[lead[front] != sets[front]]
        return pd.DataFrame({"a": lead[front].view(np.int64), "b": sets[front].view(np.int64)}).drop_duplicates()

    shared = _grams_by_range(docs, n, parts).groupBy("part").applyInPandas(
        share, "home long, sets binary, sizes binary, counts binary, leads binary")
    return shared.groupBy("home").applyInPandas(choose, "a long, b long")


def linked_sets(sets: list[np.ndarray], similarity: int) -> np.ndarray:
    """For each set, the smallest number of a set that links lead to.

    The overlaps of all pairs are counted in vertical fragments of the n-grams,
    in the order in which they first appear in ``sets``, and summed.
    """
    size = np.array([len(s) for s in sets], np.int64)
    grams, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), size)
    codes, distinct = pd.factorize(grams)
    shared = np.bincount(codes, minlength=len(distinct)) > 1
    column = (np.cumsum(shared) - 1)[codes]
    keep = shared[codes]
    column, owner = column[keep], owner[keep]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(shared.sum()), FRAGMENT_COLUMNS):
        a, b = np.searchsorted(column, [at, at + FRAGMENT_COLUMNS])
        rows, local = np.unique(owner[a:b], return_inverse=True)
        fragment = np.zeros((len(rows), FRAGMENT_COLUMNS), np.float32)
        fragment[local, column[a:b] - at] = 1
        overlap[np.ix_(rows, rows)] += fragment @ fragment.T
    overlap = overlap.astype(np.int64)
    linked = 100 * overlap >= similarity * (size[:, None] + size - overlap)
    return lowest_reached(linked)


def _in_blocks(sets: DataFrame, families: DataFrame, block_sets: int) -> DataFrame:
    """Give sets (set_id, ...) their family and lay out its blocks so that every two
    of them meet once, in the group of rows alike in family, low and high."""
    parts = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = families.groupBy(F.col("root").alias("family")).agg(
        F.ceil(F.count("*") / block_sets).cast("long").alias("blocks"))
    placed = families.select(F.col("node").alias("set_id"), F.col("root").alias("family")).join(sizes, "family")
    own, other = F.pmod(F.xxhash64("set_id"), "blocks"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    met = sets.join(placed, "set_id").withColumn("own", own).withColumn("other", F.explode(other))
    met = met.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    return met.drop("own", "other", "blocks").withColumn(
        "part", F.pmod(F.xxhash64("family", "low", "high"), F.lit(4 * parts)))


def _connect(met: DataFrame, similarity: int) -> DataFrame:
    """Edges (a, b) that tie each set of a block pair to the lowest one that links lead to there."""

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, own in rows.groupby(["family", "low", "high"], sort=False):
            own = own.drop_duplicates("set_id")
            ids, root = own["set_id"].to_numpy(), linked_sets([unpack_keys(g) for g in own["grams"]], similarity)
            moved = root != np.arange(len(root))
            found.append(pd.DataFrame({"a": ids[root[moved]], "b": ids[moved]}))
        return pd.concat(found)

    return met.groupBy("part").applyInPandas(link, "a long, b long")


def _mark(ids: DataFrame) -> np.ndarray:
    """Bytes in which the bit at the ``_slot`` of each id is set."""
    slot = _slot() + 1
    marked = ids.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).toArrow()
    marks = np.zeros(MARKS // 8, np.uint8)
    for bucket, bits in zip(marked["bucket"].to_pylist(), marked["bits"].to_pylist(), strict=True):
        marks[(bucket - 1) * len(bits):bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    return marks


def _slot() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))


def _links(docs: DataFrame, listed: DataFrame, families: DataFrame, n: int, similarity: int,
           block_sets: int) -> DataFrame:
    """Links (a, b) that connect the sets of each family.

    One text of each set is read again. Its id is marked in a bitmap, so that no text is
    shuffled; another text that shares the mark brings a set that the joins drop or a copy."""
    chosen = listed.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).join(
        families.select(F.col("node").alias("set_id")), "set_id")
    shared = docs.sparkSession.sparkContext.broadcast(_mark(chosen))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = shared.value
        for batch in batches:
            slot = batch["slot"].to_numpy()
            batch = batch.filter(pa.array((marks[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)))
            for _, data, bounds in text_slices(batch):
                grams, ends = gram_sets(data, bounds, n)
                packed = [pack_keys(grams[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(set_ids(grams, ends).view(np.int64)),
                                                  pa.array(packed, pa.binary())], names=["set_id", "grams"])

    sets = docs.select("text", _slot().alias("slot")).mapInArrow(cut, "set_id long, grams binary")
    return _connect(_in_blocks(sets, families, block_sets), similarity)


def near_duplicates(docs: DataFrame, n: int = WORDS, similarity: int = SIMILARITY,
                    block_sets: int = BLOCK_SETS) -> DataFrame:
    """Group texts whose sets of word n-grams are similar: doc_id, n_shingles (size
    of the set), component_id (smallest doc_id that links lead to).

    Words are parted by ASCII white space, A-Z lower-cased; a text of fewer than
    ``n`` words has its whole sequence as one n-gram. Two texts are linked from
    ``similarity`` hundredths of their union. A null or wordless text has an
    empty set and is linked with nothing. Rows without an id are left out. Of several
    texts with one id, each keeps its row, and the links of all count for the id.
    """
    spark = docs.sparkSession
    path = work_path(spark, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.col("doc_id").isNotNull())
    _list_sets(docs, n).write.parquet(f"{path}/sets")
    listed = spark.read.parquet(f"{path}/sets")
    filled = listed.where("n_shingles > 0")
    families = connected_components(_family_edges(docs, n, similarity))
    groups = connected_components(_links(docs, filled, families, n, similarity, block_sets))
    first = filled.groupBy("set_id").agg(F.min("doc_id").alias("first")).join(
        groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    roots = first.groupBy("root").agg(F.min("first").alias("component_id"))
    by_set = first.join(roots, "root").select("set_id", "component_id")
    empty = listed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return filled.join(by_set, "set_id").select("doc_id", "n_shingles", "component_id").unionAll(empty)

"""Find and remove benchmark passages in a corpus, with DataFrame functions only.

Texts and benchmark items are brought to the same words (A-Z lower-cased; words
are runs of digits, a-z and characters beyond ASCII). The hashes of all runs of
``WINDOW`` consecutive item words are broadcast; every run of words in every
document is looked up there, and a hit counts only if the words are equal.
Nothing but hits and one row per document is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words in a window; a shorter item is one window.
WINDOW = 10

#: Windows broadcast at once. A larger benchmark is looked up part by part.
BROADCAST_WINDOWS = 500_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
_OTHER = r"[^0-9A-Za-z\x{80}-\x{10FFFF}]"


def words(text: Column) -> Column:
    """Normalised words of a text, in order; none for null."""
    # lower() would also change letters beyond ASCII.
    low = F.translate(text, _UPPER, _LOWER)
    return F.coalesce(F.regexp_extract_all(low, F.lit(f"{_WORD}+"), F.lit(0)), F.array().cast("array<string>"))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of all items: hash, the words, their number, and the
    items that hold them. Null and wordless items have none."""
    items = benchmark.select("item_id", words(F.col("text")).alias("all")).where(F.size("all") > 0)
    length = F.least(F.size("all"), F.lit(window))
    runs = items.select("item_id", "all", length.alias("length"),
                        F.explode(F.sequence(F.lit(1), F.size("all") - length + 1)).alias("at"))
    runs = runs.select("item_id", "length", F.slice("all", F.col("at"), F.col("length")).alias("window"))
    return (runs.groupBy("window", "length").agg(F.collect_set("item_id").alias("items"))
            .withColumn("hash", F.xxhash64("window")))


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  broadcast_windows: int = BROADCAST_WINDOWS) -> DataFrame:
    """One row per document (rows alike in ``doc_id`` and ``text`` are one):
    doc_id, text_hash, n_words, hit_words (ascending positions of words inside any
    benchmark window, from 0) and items (ids of the items concerned).

    A null or wordless text has no words and no hits; an empty benchmark gives no
    hits. Other columns are ignored.
    """
    windows = benchmark_windows(benchmark, window).cache()
    sizes = windows.groupBy("length").count().collect()  # one row for each length up to ``window``
    lengths = sorted(r["length"] for r in sizes) or [window]
    parts = max(1, -(-sum(r["count"] for r in sizes) // broadcast_windows))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("all"))
    runs = texts.select("doc_id", "text_hash", "all", F.posexplode_outer("all").alias("at", "_word")).drop("_word")
    runs = runs.withColumn("at", F.coalesce("at", F.lit(0)))
    if len(lengths) > 1:
        runs = runs.withColumn("span", F.explode(F.array(*map(F.lit, lengths))))
    else:
        runs = runs.withColumn("span", F.lit(lengths[0]))
    own = F.slice("all", F.col("at") + 1, F.col("span"))
    runs = runs.withColumn("own_hash", F.xxhash64(own))
    found = []
    for part in range(parts):
        # Every document keeps its first row, hit or not, to carry the word count.
        some = windows.where(F.pmod("hash", F.lit(parts)) == part)
        same = (F.col("own_hash") == F.col("hash")) & (own == F.col("window")) & (F.col("span") == F.col("length"))
        hits = runs.join(F.broadcast(some), same, "left")
        found.append(hits.where(F.col("items").isNotNull() | (F.col("at") == 0)).select(
            "doc_id", "text_hash", F.size("all").cast("long").alias("n_words"), "items",
            F.when(F.col("items").isNotNull(), F.struct("at", "span")).alias("hit")))
    covered = F.flatten(F.transform("hits", lambda h: F.sequence(h["at"], h["at"] + h["span"] - 1)))
    return (reduce(DataFrame.unionAll, found).groupBy("doc_id", "text_hash")
            .agg(F.max("n_words").alias("n_words"), F.collect_set("hit").alias("hits"),
                 F.collect_set("items").alias("items"))
            .select("doc_id", "text_hash", "n_words", F.array_sort(F.array_distinct(covered)).alias("hit_words"),
                    F.array_distinct(F.flatten("items")).alias("items")))


def remove_passages(docs: DataFrame, benchmark: DataFrame, spans_only: bool = False, window: int = WINDOW) -> DataFrame:
    """Drop the documents that hold a benchmark window or, with ``spans_only``,
    just the words inside such windows with what stands between them. Other
    documents and all columns stay as they are."""
    hit = find_passages(docs, benchmark, window).where(F.size("hit_words") > 0).select(
        F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"), "hit_words")
    here = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_hash"))
    if not spans_only:
        return docs.join(hit.drop("hit_words"), here, "left_anti")
    pieces = F.regexp_extract_all("text", F.lit(f"{_WORD}+{_OTHER}*"), F.lit(0))
    kept = F.filter(pieces, lambda piece, i: ~F.array_contains(F.col("hit_words"), i))
    rest = F.concat(F.regexp_extract("text", f"^{_OTHER}*", 0), F.array_join(kept, ""))
    joined = docs.join(hit, here, "left")
    return joined.select(*[F.when(F.col("_hash").isNull(), F.col(c)).otherwise(rest).alias(c) if c == "text"
                           else F.col(c) for c in docs.columns])

"""Corpus operators against brute-force versions and held-out rows."""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from woeflow.llm import decontaminate, html_text, language_id, lm_scoring, ngram_jaccard, packing, quality, topk_search
from woeflow.llm.components import connected_components
from woeflow.session import checkpoint_root

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def edited(rng, n_groups=12, copies=9):
    """Made-up texts: groups of copies with a few words changed, and odd rows."""
    words = ["w%d" % i for i in range(5000)]
    texts = [None, "", " \n", "one", "One", "a b", "a  b\tC", "é É"]
    for size in np.geomspace(5, 900, n_groups).astype(int):
        base = rng.choice(words, size)
        for _ in range(copies):
            own = base.copy()
            own[rng.integers(0, size, rng.integers(0, 1 + size // 25))] = rng.choice(words)
            texts.append(" ".join(own))
    return texts


@pytest.mark.parametrize(("n", "similarity"), [(4, 85), (5, 80)])
def test_near_duplicate_groups_equal_all_pairs(spark, n, similarity):
    texts = edited(np.random.default_rng(n))
    sets = []
    for t in texts:
        w = SPACED.findall(fold(t))
        sets.append({tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and 100 * both >= similarity * (len(a) + len(sets[j]) - both):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    # Small blocks make families meet in several tasks.
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
           for r in ngram_jaccard.near_duplicates(docs, n, similarity, block_sets=4).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert ngram_jaccard.near_duplicates(docs.limit(0), n, similarity).count() == 0


def test_short_texts_that_fill_a_slice(spark):
    docs = spark.range(0, 5000, 1, 1).selectExpr("id as doc_id", "concat('a b c d e', id div 2) as text")
    got = {tuple(r) for r in ngram_jaccard.near_duplicates(docs, 4, 85).collect()}
    assert got == {(i, 2, i - i % 2) for i in range(5000)}


def test_shuffled_ngrams_take_little_room(spark):
    rng = np.random.default_rng(8)
    texts = [(i, " ".join(map(str, rng.integers(0, 10**6, 120)))) for i in range(2000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    rows = ngram_jaccard._grams_by_range(docs, 4, 8).drop("part").collect()
    packed = sum(len(pa.compress(b"".join(r), "lz4_raw")) for r in rows)
    assert packed < 8 * 2000 * 117
    numbers = rng.integers(0, 1 << 32, 1000, dtype=np.uint32)
    assert (packing.unpack_numbers(packing.pack_numbers(numbers)) == numbers).all()


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(0, 60) if i != 30], "a long, b long")
    got = {r["node"]: r["root"] for r in connected_components(edges).collect()}
    assert got == {i: 0 if i <= 30 else 31 for i in range(61)}


def test_top_k_equals_all_products(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(0, 0.3, (300, 8))
    x[40:60] = x[3]
    rows = [(i * 5, v.tolist()) for i, v in enumerate(x)]
    odd = [(7, None), (9, [None] * 8), (11, [float("nan")] * 8), (13, [float("inf")] * 8), (None, [0.1] * 8), (15, [])]
    vectors = topk_search.quantise(spark.createDataFrame([*rows, *odd, rows[3]], "vec_id long, embedding array<double>"))
    got = topk_search.top_k(vectors, vectors.where("vec_id % 100 = 0"), 10, block_rows=64, block_queries=4).collect()
    whole = np.floor(x * 1024).astype(int)
    for q in range(0, 300, 20):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:10]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == q * 5)
        assert own == [(k + 1, i * 5, score[i]) for k, i in enumerate(best)]
    assert topk_search.top_k(vectors.limit(0), vectors.limit(0)).count() == 0


@pytest.mark.parametrize("at_once", [500_000, 7])
def test_passages_equal_a_scan(spark, at_once):
    texts = edited(np.random.default_rng(5), 5, 3)
    items = [(1, texts[-1][20:400]), (2, "W1 w2"), (3, None), (4, "!!"), (5, "a, b"), (5, "a, b"), (10, texts[-1][100:300])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        w = PLAIN.findall(fold(text))
        for i in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(item)
    want, dirty = {}, 0
    for i, t in enumerate(texts):
        w, hit, found = PLAIN.findall(fold(t)), set(), set()
        for at in range(len(w)):
            for size in {len(k) for k in windows}:
                if (own := windows.get(tuple(w[at:at + size]))) and at + size <= len(w):
                    hit |= set(range(at, at + size))
                    found |= own
        want[i] = (len(w), sorted(hit), found)
        dirty += bool(hit)
    got = decontaminate.find_passages(docs, bench, broadcast_windows=at_once).collect()
    assert {r["doc_id"]: (r["n_words"], r["hit_words"], set(r["items"])) for r in got} == want
    assert dirty and decontaminate.remove_passages(docs, bench).count() == len(texts) - dirty
    cleaned = {r["doc_id"]: r["text"] for r in decontaminate.remove_passages(docs, bench, spans_only=True).collect()}
    for i, (n_words, hit, _) in want.items():
        assert len(PLAIN.findall(fold(cleaned[i]))) == n_words - len(hit)
    assert decontaminate.remove_passages(docs, bench.limit(0)).count() == len(texts)


def test_language_model_base_is_exact_and_beaten(spark):
    docs = spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet").select("doc_id", "text")
    train, held = docs.where("doc_id % 5 > 0"), docs.where("doc_id % 5 = 0")
    extra = spark.createDataFrame([(-1, None), (-2, ""), (-3, "unseenword")], "doc_id long, text string")
    model = lm_scoring.fit(train, head_words=500)
    counts = Counter()
    for r in train.collect():
        counts.update([*SPACED.findall(fold(r["text"])), None])
    total = math.log10(sum(counts.values()) + len(counts) + 1)
    texts = {r["doc_id"]: r["text"] for r in held.union(extra).collect()}
    rows = lm_scoring.score_texts(held.union(extra), model).collect()
    assert len(rows) == len(texts)
    for r in rows:
        tokens = [*SPACED.findall(fold(texts[r["doc_id"]])), None]
        assert r["n_tokens"] == len(tokens) and r["n_known"] == sum(counts[t] > 0 for t in tokens)
        assert r["base_score"] == pytest.approx(sum(math.log10(counts[t] + 1) - total for t in tokens))
    assert sum(r["score"] for r in rows) > sum(r["base_score"] for r in rows)
    empty = lm_scoring.score_texts(extra, lm_scoring.fit(docs.limit(0))).collect()
    assert all(r["n_known"] == 0 and math.isfinite(r["score"]) for r in empty)


def test_scores_do_not_depend_on_the_size_of_the_filter(spark):
    docs = spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet").select("doc_id", "text")
    train = docs.where("doc_id % 5 > 0")
    roomy, tight, tiny = ({r["doc_id"]: r["score"] for r in lm_scoring.score_texts(
        docs, lm_scoring.fit(train, filter_bits=bits)).collect()} for bits in (1 << 28, 1 << 20, 1 << 10))
    assert len(roomy) == docs.count() and tight.keys() == tiny.keys() == roomy.keys()
    # A filter now and then takes an unseen n-gram for a seen one, the roomy one too.
    assert tiny == pytest.approx(roomy, rel=0.02)
    assert tight == pytest.approx(roomy, rel=0.02)


def test_scores_agree_with_counted_words_and_pairs(spark):
    docs = spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet").select("doc_id", "text")
    texts = {r["doc_id"]: [*SPACED.findall(fold(r["text"])), None] for r in docs.collect()}
    words, pairs = Counter(), Counter()
    for doc_id, tokens in texts.items():
        if doc_id % 5:
            words.update(tokens)
            pairs.update(zip([None, *tokens], tokens))
    mass = sum(words.values()) + len(words) + 1

    def bounds(count):
        level = np.searchsorted(lm_scoring.LEVELS, count, side="right")
        return lm_scoring.LOW[level], lm_scoring.HIGH[level]

    def chance(before, word):
        pair = bounds(pairs[before, word])[0]
        share = pair / max(bounds(words[before])[1], pair, 1)
        return math.log10(0.3 * share + 0.7 * (bounds(words[word])[0] + 1) / mass)

    expected = {d: sum(chance(*p) for p in zip([None, *tokens], tokens)) for d, tokens in texts.items()}
    # With few broadcast words, most pairs hold one or two that are looked up.
    for head_words in (100, 500_000):
        model = lm_scoring.fit(docs.where("doc_id % 5 > 0"), head_words=head_words)
        found = {r["doc_id"]: r["score"] for r in lm_scoring.score_texts(docs, model).collect()}
        # The filter now and then takes an unseen pair for a seen one.
        assert found == pytest.approx(expected, rel=5e-3)


def test_scoring_takes_no_more_disk_when_the_filter_is_small(spark):
    def files():
        blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
        folders = [*(str(f) for f in blocks), checkpoint_root(spark).removeprefix("file:")]
        return {p: p.stat().st_size for f in folders for p in Path(f).rglob("*") if p.is_file()}

    docs = spark.read.parquet(f"{sf_dir('sf0.1')}/documents.parquet").select("doc_id", "text")
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0]
    before = files()
    model = lm_scoring.fit(docs, filter_bits=1 << 20)
    lm_scoring.score_texts(docs, model).write.format("noop").mode("overwrite").save()
    written = sum(size for path, size in files().items() if path not in before)
    assert 0 < written < 2 * n_bytes


def test_filter_counts_are_bounds():
    rng = np.random.default_rng(1)
    keys, counts = rng.integers(0, 1 << 63, 20_000, dtype=np.uint64), rng.geometric(0.2, 20_000)
    counts[:5] = [10, 1_000, 10**6, 10**9, 10**12]
    held = lm_scoring.FrequencyFilter(np.stack([lm_scoring.FrequencyFilter.build(keys, counts, 1 << 15)]))
    low, high = held.counts(keys)
    assert ((low <= counts) & (counts <= high)).mean() > 0.95
    assert (held.counts(rng.integers(0, 1 << 63, 20_000, dtype=np.uint64))[0] > 0).mean() < 0.05


def test_classifiers_on_held_out_rows(spark):
    folder = sf_dir("sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = language_id.fit(docs.where("doc_id % 5 > 0"), sample=3000)
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "12 + 34!")], "doc_id long, text string")
    held = docs.where("doc_id % 5 = 0").select("doc_id", "text", "lang")
    rows = language_id.identify(held, model).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows if r["lang"]]) > 0.97
    assert {r["lang_pred"] for r in language_id.identify(odd, model).collect()} == {"und"}
    assert language_id.fit(docs.limit(0)) is None and language_id.identify(odd, None).count() == 3
    scorer = quality.fit(docs, labels.where("doc_id % 3 > 0"), sample=1500)
    rows = quality.score_quality(docs.join(labels, "doc_id").where("doc_id % 3 = 0"), scorer).collect()
    assert np.mean([r["quality"] == r["predicted"] for r in rows]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in quality.score_quality(odd, scorer).collect())
    assert quality.fit(docs, labels.limit(0)) is None


def test_page_text(spark):
    rng = np.random.default_rng(77)
    drawn = [html_text._draw_page(rng) for _ in range(200)]
    trees = html_text.layout_trees()
    got = html_text.main_texts([p for p, _ in drawn], trees)
    assert np.mean([g == want for g, (_, want) in zip(got, drawn, strict=True)]) > 0.95
    page = ("<nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>One,\n two <b>three</b>.<br>Four"
            "<p>Five is here, and more words follow it.</article><script>var t='</p>';</script><footer>&copy; me</footer>")
    odd = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p"), (5, "u", "</div></p><b>")]
    rows = {r["page_id"]: r for r in html_text.extract_text(
        spark.createDataFrame(odd, "page_id long, url string, html string")).collect()}
    assert rows[1]["text"] == "A & B\nOne, two three. Four\nFive is here, and more words follow it."
    assert rows[1]["n_chars"] == len(rows[1]["text"]) and rows[2]["text"] == "" and len(rows) == 5


@pytest.mark.parametrize(("source", "texts"), [
    ("<head><title>t</title><meta x><body><p>one</p>", ["one"]),
    ("<head><title>t</title><style>s</style><p>one</p>", ["one"]),
    ("<head><title>t</title></head><body><p>one</p></body>", ["one"]),
    ('<p>one <svg class="x"/>two</p><svg><text>s</text></svg><p>three</p>', ["one two", "three"]),
    *((f"<p>one</p><{tag}><p>two</p>", ["one", "two"])
      for tag in ("noscript", "template", "svg", "iframe", "object", "canvas", "title", "select")),
    *((f"<p>one</p><{tag}><p>two</p>", ["one"]) for tag in ("script", "style", "textarea")),
])
def test_skipped_elements_end_where_they_should(source, texts):
    assert [t for t in html_text.Page(source).text if t] == texts


def test_texts_of_families_are_read_without_a_shuffle(spark):
    # Made-up texts: the first two are alike but for their last word.
    common = " ".join(f"w{k}" for k in range(40))
    docs = spark.createDataFrame([(1, f"{common} a"), (2, f"{common} b"), (3, "another text of six words")], "doc_id long, text string")
    listed = ngram_jaccard._list_sets(docs, 5).cache()
    ids = {r["doc_id"]: r["set_id"] for r in listed.collect()}
    families = spark.createDataFrame([(ids[1], min(ids[1], ids[2])), (ids[2], min(ids[1], ids[2]))], "node long, root long")
    links = ngram_jaccard._links(docs, listed, families, 5, 80, 4)
    assert "LeftSemi" not in links._jdf.queryExecution().executedPlan().toString()
    assert [{r["a"], r["b"]} for r in links.collect()] == [{ids[1], ids[2]}]
    listed.unpersist()

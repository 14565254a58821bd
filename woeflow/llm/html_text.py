"""Main text of web pages by boosted trees over the page's elements.

A page is parsed into its block elements and the text runs inside them. Boosted
trees give each the chance of belonging to the article, from its share of text
and links, the words of its attributes, its depth and its siblings. The final
choice is made for the whole tree at once: an element is kept only if everything
around it is kept, and the most likely such choice wins.

The trees are fitted on pages drawn up here from common layouts, so the result
depends on the page alone.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from woeflow.llm.boosting import Trees, fit_trees

#: Elements whose content is never text.
SKIPPED = frozenset("script style noscript template svg iframe object canvas title select textarea".split())
#: Those that reach to the end of the page if they are never closed; of the others, only the tag is skipped then.
OPEN_ENDED = frozenset("script style textarea".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var".split())
#: Opening one of these ends an open element of the same group.
CLOSES = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][\w:-]*)([^>]*)>",
    re.S | re.I)
_END = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in SKIPPED}
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

KINDS = ["nav menu", "header", "footer", "aside", "form button fieldset dialog", "article main", "section div body html",
         "p blockquote pre figure", "h1 h2 h3 h4 h5 h6", "ul ol dl li dt dd", "table tbody thead tr td th", "#text"]
KIND = {tag: k for k, tags in enumerate(KINDS) for tag in tags.split()}

#: Words of class, id and role that tell what an element is for.
PURPOSES = [
    frozenset("nav navigation navbar menu breadcrumb breadcrumbs pagination pager tabs toolbar skip".split()),
    frozenset("ad ads advert adverts advertisement banner promo promotion sponsor sponsored cookie cookies consent "
              "notice popup modal newsletter subscribe signup login search form share social alert".split()),
    frozenset("comment comments reply replies discussion disqus respond reviews".split()),
    frozenset("header footer sidebar aside related recommended widget copyright legal masthead trending popular".split()),
    frozenset("article content main post entry body story text".split()),
]


class Page:
    """Block elements and text runs of a page, parents before children."""

    def __init__(self, source: str):
        self.parent, self.kind, self.purpose = [-1], [KIND["html"]], [(0,) * len(PURPOSES)]
        self.text, self.linked = [""], [0]
        tags, nodes, links, run, run_links, at = ["html"], [0], 0, [], 0, 0
        never_closed = set()

        def add(kind: int, purpose: tuple, text: str = "", linked: int = 0) -> int:
            self.parent.append(nodes[-1])
            self.kind.append(kind)
            self.purpose.append(purpose)
            self.text.append(text)
            self.linked.append(linked)
            return len(self.parent) - 1

        def flush() -> None:
            nonlocal run_links
            text = " ".join(html.unescape("".join(run)).split())
            if text:
                add(KIND["#text"], (0,) * len(PURPOSES), text, min(run_links, len(text)))
            run.clear()
            run_links = 0

        def close(k: int) -> None:
            nonlocal links
            if any(t not in INLINE for t in tags[k:]):
                flush()
            links -= tags[k:].count("a")
            del tags[k:], nodes[k:]

        while m := _TOKEN.search(source, at):
            if m.start() > at:
                run.append(source[at:m.start()])
                if links:
                    run_links += m.start() - at
            at = m.end()
            tag, named_by = (m[2] or m[5] or "").lower(), m[3] or m[6] or ""
            # The head shows no text beside its skipped elements, and may end without a tag.
            if not tag or tag == "head":
                continue
            if m[1] or m[4]:
                if tag in tags[1:]:
                    close(len(tags) - 1 - tags[::-1].index(tag))
                continue
            if tag in SKIPPED:
                if (tag == "svg" and named_by.endswith("/")) or tag in never_closed:
                    continue
                if end := _END[tag].search(source, at):
                    at = end.end()
                elif tag in OPEN_ENDED:
                    at = len(source)
                else:
                    never_closed.add(tag)
                continue
            if tag in VOID:
                run.append(" ")
                continue
            if tag in INLINE:
                tags.append(tag)
                nodes.append(nodes[-1])
                links += tag == "a"
                continue
            if "p" in tags:
                close(len(tags) - 1 - tags[::-1].index("p"))
            for other in CLOSES.get(tag, "").split():
                # Only within the innermost list or table.
                inner = max((k for k, t in enumerate(tags) if t in ("ul", "ol", "dl", "table", "select")), default=0)
                if other in tags[inner:]:
                    close(len(tags) - 1 - tags[::-1].index(other))
            flush()
            named = {w.lower() for v in _NAMED.findall(named_by) for w in _WORDS.findall(v)}
            nodes.append(add(KIND.get(tag, KIND["div"]), tuple(int(bool(named & p)) for p in PURPOSES)))
            tags.append(tag)
        if at < len(source):
            run.append(source[at:])
        flush()

    def features(self) -> np.ndarray:
        """One row a node: its subtree's text and links, its place, and what it
        and the elements around it are."""
        n = len(self.parent)
        parent, kind = np.array(self.parent), np.array(self.kind)
        own = np.array([len(t) for t in self.text], float)
        sums = np.stack([own, np.array(self.linked, float), np.ones(n),
                         np.array([t.count(".") + t.count(",") for t in self.text], float)], axis=1)
        before = np.cumsum(own) - own
        depth, order, size = np.zeros(n), np.zeros(n), np.zeros(n)
        for i in range(n - 1, 0, -1):
            sums[parent[i]] += sums[i]
            size[parent[i]] += 1
        seen = np.zeros(n)
        around = np.zeros((n, len(KINDS) + len(PURPOSES)), bool)
        around[np.arange(n), kind] = True
        around[:, len(KINDS):] = np.array(self.purpose, bool)
        plain = around.copy()
        for i in range(1, n):
            p = parent[i]
            depth[i], order[i] = depth[p] + 1, seen[p]
            seen[p] += 1
            around[i] |= around[p]
        text, linked, parts, marks = sums.T
        whole, up = max(text[0], 1), np.maximum(parent, 0)
        shape = np.stack([
            depth, np.log1p(text), linked / np.maximum(text, 1), np.log1p(text / parts), text / whole,
            text / np.maximum(text[up], 1), order / np.maximum(size[up], 1), np.log1p(size[up]), before / whole,
            marks / np.maximum(text, 1)], axis=1)
        return np.hstack([shape, plain, around])

    def choose(self, chance: np.ndarray) -> list[int]:
        """Text runs of the most likely choice in which nothing is kept inside
        something that is not."""
        chance = np.clip(chance, 1e-4, 1 - 1e-4)
        keep, drop = np.log(chance).tolist(), np.log(1 - chance).tolist()
        for i in range(len(keep) - 1, 0, -1):
            keep[self.parent[i]] += max(keep[i], drop[i])
            drop[self.parent[i]] += drop[i]
        kept = [True] * len(keep)
        for i in range(1, len(keep)):
            kept[i] = kept[self.parent[i]] and keep[i] > drop[i]
        return [i for i, t in enumerate(self.text) if t and kept[i]]


def _draw_page(rng: np.random.Generator) -> tuple[str, str]:
    """A made-up page of a common layout, and its article text."""
    kept: list[str] = []

    def words(low: int, high: int) -> str:
        letters = rng.choice(list("aeiounrstl"), (int(rng.integers(low, high)), 5))
        return " ".join("".join(w[:rng.integers(1, 6)]) for w in letters).capitalize() + "."

    def pick(*options: str) -> str:
        return options[rng.integers(len(options))]

    def box(tag: str, inner: str, *names: str) -> str:
        named = f' {pick("class", "id")}="{pick(*names)}"' if names and rng.random() < 0.9 else ""
        return f"<{tag}{named}>{inner}</{tag}>"

    def menu(n: int) -> str:
        if rng.random() < 0.3:
            return pick(" ", " | ").join(f'<a href="#">{words(1, 4)}</a>' for _ in range(int(rng.integers(1, n + 1))))
        return "<ul>" + "".join(f'<li><a href="#">{words(1, 4)}</a></li>' for _ in range(n)) + "</ul>"

    def article() -> str:
        parts = []
        for k in range(int(rng.integers(1, 14))):
            text = words(2, 12) if k == 0 or rng.random() < 0.15 else words(1, 90)
            kept.append(text)
            tag = "h1" if k == 0 else pick("p", "p", "p", "p", "h2", "blockquote", "div", "li")
            parts.append(f"<ul><li>{text}</li></ul>" if tag == "li" else f"<{tag}>{text}</{tag}>")
        inner = "".join(parts)
        if rng.random() < 0.7:
            return f"<{(tag := pick('article', 'main'))}>{inner}</{tag}>"
        return box("div", inner, "content", "post-content", "entry", "article-body", "main")

    def talk() -> str:
        inner = "".join(box("div", f"<b>{words(1, 3)}</b><p>{words(3, 60)}</p>", "comment", "reply")
                        for _ in range(int(rng.integers(1, 6))))
        return f'<{(tag := pick("div", "section"))} {pick("class", "id")}="comments">{inner}</{tag}>'

    top = [lambda: box("nav", menu(int(rng.integers(2, 9))), "menu", "nav"),
           lambda: f'<div class="{pick("menu", "navbar", "breadcrumb")}">{menu(int(rng.integers(2, 9)))}</div>',
           lambda: f"<header>{pick('<h1>', '<p>')}{words(1, 9)}</header>",
           lambda: f'<div class="{pick("ad", "ads", "advert", "banner", "promo", "cookie-notice")}">{words(2, 40)}</div>']
    side = [*top[3:], lambda: f'<aside>{words(2, 40)}{menu(3)}</aside>',
            lambda: f'<div class="{pick("sidebar", "related", "widget")}"><p>{words(2, 30)}</p>{menu(4)}</div>',
            lambda: f"<form><p>{words(2, 12)}</p><label>{words(1, 4)}</label><button>{words(1, 3)}</button></form>", talk]
    end = [lambda: f"<footer>{words(2, 30)}</footer>", lambda: f'<div class="footer"><p>{words(2, 30)}</p></div>']
    some = lambda options, most: "".join(options[k]() for k in rng.integers(0, len(options), int(rng.integers(0, most))))
    before, main = some(top, 4), article()
    if rng.random() < 0.3:
        # Adverts, forms and comments also stand inside the article's own element.
        cut = main.rindex("</")
        main = main[:cut] + some(side, 3) + main[cut:]
    inner = before + main + some(side, 4) + some(end, 3)
    if rng.random() < 0.3:
        inner = box("div", inner, "page", "wrapper", "container")
    return f"<html><head><title>x</title></head><body>{inner}</body></html>", "\n".join(kept)


@lru_cache(maxsize=1)
def layout_trees(n_pages: int = 400, seed: int = 5) -> Trees:
    """Trees fitted on ``n_pages`` drawn pages; an element counts as article if
    any article text lies in it."""
    rng, rows, labels = np.random.default_rng(seed), [], []
    for _ in range(n_pages):
        source, article = _draw_page(rng)
        page, wanted = Page(source), set(article.split("\n"))
        y = [t in wanted for t in page.text]
        for i in range(len(y) - 1, 0, -1):
            y[page.parent[i]] |= y[i]
        rows.append(page.features())
        labels.append(y)
    return fit_trees(np.vstack(rows), np.concatenate(labels).astype(float))


def main_texts(sources: list[str | None], trees: Trees) -> list[str]:
    """Article text of each page: blocks in page order, one a line."""
    pages = [Page(s or "") for s in sources]
    rows = [p.features() for p in pages]
    chance = trees.chance(np.vstack(rows)) if rows else np.zeros(0)
    ends = np.cumsum([0, *map(len, rows)])
    return ["\n".join(p.text[i] for i in p.choose(chance[a:b]))
            for p, a, b in zip(pages, ends[:-1], ends[1:], strict=True)]


def extract_text(pages: DataFrame, trees: Trees | None = None, batch: int = 256) -> DataFrame:
    """Replace ``html`` by ``text``, the page's main text, and its length ``n_chars``.

    The whole page is read. A null or empty page, and one without an article,
    has an empty text. Columns of these names are replaced; all others are kept.
    """
    pages = pages.drop("text", "n_chars")
    others = [f for f in pages.schema.fields if f.name != "html"]
    schema = T.StructType([*others, T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])
    trees = trees or layout_trees()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for at in range(0, len(rows), batch):
                part = rows.slice(at, batch)
                texts = main_texts(part.column("html").to_pylist(), trees)
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(f.name) for f in others], pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())], names=schema.names)

    return pages.mapInArrow(extract, schema)

"""Main text of web pages: flat text blocks, kept or dropped by a small decision tree.

A page is cut into text blocks at block-level tags. Each block is described by its number of words, its link density
(share of words inside links), the same of the blocks before and after it, and whether it lies in the article that the
page marks, outside it, or in an element that holds something else. A decision tree grown on a small labelled table decides. A page's markup
is read with one regular expression, in time proportional to its length, and need not be well formed.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("aside", "outside", "article", "links", "words", "links_before", "links_after", "words_before", "words_after")

#: Labelled blocks, made up from common page layouts: the FEATURES in order, then 1 for main text.
EXAMPLES = (
    # Articles: headings, long and very short paragraphs, paragraphs with links, list items.
    (0, 0, 1, 0.0, 7, 1.0, 0.0, 4, 60, 1),
    (0, 0, 1, 0.0, 60, 0.0, 0.0, 7, 45, 1),
    (0, 0, 1, 0.0, 1, 0.0, 0.0, 60, 80, 1),
    (0, 0, 1, 1.0, 3, 0.0, 0.1, 40, 35, 1),
    (0, 0, 1, 0.3, 25, 0.0, 1.0, 50, 9, 1),
    (0, 0, 1, 1.0, 2, 1.0, 1.0, 3, 2, 1),
    (0, 0, 1, 0.0, 2, 1.0, 0.0, 3, 6, 1),
    (0, 0, 1, 0.0, 90, 1.0, 0.0, 1, 0, 1),
    # Menus, adverts, notices, forms, comments and footers, in an article or beside it.
    (1, 1, 0, 1.0, 1, 1.0, 1.0, 1, 1, 0),
    (1, 1, 0, 0.0, 12, 1.0, 0.0, 1, 7, 0),
    (1, 0, 1, 0.0, 45, 0.0, 0.0, 30, 20, 0),
    (1, 0, 1, 0.0, 80, 0.0, 0.0, 60, 12, 0),
    (1, 0, 1, 0.0, 3, 0.0, 0.0, 60, 70, 0),
    (1, 1, 0, 0.2, 9, 0.0, 0.0, 70, 0, 0),
    (1, 0, 0, 0.0, 30, 1.0, 0.0, 5, 60, 0),
    (1, 0, 0, 0.0, 70, 0.0, 0.0, 50, 40, 0),
    (1, 0, 0, 0.0, 4, 0.0, 0.0, 6, 3, 0),
    (1, 0, 0, 0.0, 25, 0.0, 0.0, 40, 0, 0),
    # Blocks outside the article of a page that marks its article.
    (0, 1, 0, 0.0, 15, 0.0, 1.0, 60, 4, 0),
    (0, 1, 0, 0.0, 50, 1.0, 0.0, 3, 7, 0),
    (0, 1, 0, 0.0, 6, 0.0, 0.0, 30, 40, 0),
    (0, 1, 0, 1.0, 2, 1.0, 0.0, 2, 30, 0),
    # Pages that mark no article: text stands among text, link lists among links.
    (0, 0, 0, 0.0, 40, 0.0, 0.1, 8, 35, 1),
    (0, 0, 0, 0.1, 90, 1.0, 0.0, 3, 50, 1),
    (0, 0, 0, 0.0, 8, 1.0, 0.0, 4, 60, 1),
    (0, 0, 0, 0.0, 5, 0.0, 0.0, 40, 30, 1),
    (0, 0, 0, 0.0, 2, 0.0, 0.0, 0, 0, 1),
    (0, 0, 0, 0.2, 20, 0.0, 0.0, 0, 0, 1),
    (0, 0, 0, 1.0, 2, 1.0, 1.0, 2, 2, 0),
    (0, 0, 0, 0.9, 6, 0.0, 1.0, 40, 3, 0),
    (0, 0, 0, 0.8, 12, 1.0, 0.0, 2, 50, 0),
)

_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<svg\b[^>]*/>|<(script|style|noscript|template|svg|textarea|select|iframe|object|title)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr img".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ASIDE_TAGS = frozenset("nav footer aside header menu button dialog".split())
_ARTICLE_TAGS = frozenset(("article", "main"))
_ROLE = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsored sponsor promo banner nav navbar navigation menu breadcrumb breadcrumbs "
    "sidebar widget related recommended footer masthead cookie cookies consent gdpr notice alert popup modal overlay "
    "newsletter subscribe signup login search share sharing social comment comments discussion disqus reply replies respond "
    "pagination pager copyright legal complementary contentinfo dialog form".split()
)
_HEAD_WORDS = frozenset("header meta tags byline".split())  # of the site, unless they stand in the article
_WITH = frozenset("has no with without is".split())  # "has-sidebar" doesn't name a sidebar
_BLANK = re.compile(r"[\s\x1c-\x1f\x85\xa0]+")


class Block(NamedTuple):
    text: str
    links: float
    article: int  # which of the page's outermost articles it is in, counted from 1
    aside: bool


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds something else than the article, by its tag, class, id or role."""
    if tag in _ASIDE_TAGS:
        return not (tag == "header" and in_article)  # an article's own header holds its title
    if not attributes or tag in ("body", "html", "main", "form"):
        return False
    for found in _ROLE.findall(attributes):
        for name in "".join(found).lower().split():
            words = re.split(r"[^a-z0-9]+", name)
            ends = {words[0], words[-1]}
            if words[0] not in _WITH and (ends & _ASIDE_WORDS or not in_article and ends & _HEAD_WORDS):
                return True
    return False


def text_blocks(page: str) -> list[Block]:
    """The blocks with text, in page order; character references are decoded, blanks joined and trimmed.

    A form is an aside, unless it is wrapped around an article or most of the page's text.
    """
    blocks: list[Block] = []
    block_forms: list[int] = []  # which form each block is in, counted from 1
    wrappers: set[int] = set()  # forms around an article
    parts: list[str] = []
    linked = 0  # words of the open block that stand in links
    open_tags: list[tuple[str, bool, bool]] = []  # block-level tags: name, starts an aside, starts an article
    asides = articles = anchors = at = 0
    article_number = forms = form = 0

    def close() -> None:
        nonlocal linked
        if parts:
            text = _BLANK.sub(" ", html.unescape("".join(parts))).strip()
            if text:
                blocks.append(Block(text, min(1.0, linked / (text.count(" ") + 1)), article_number if articles else 0, asides > 0))
                block_forms.append(form)
            parts.clear()
        linked = 0

    for found in _MARKUP.finditer(page):
        if found.start() > at:
            piece = page[at : found.start()]
            parts.append(piece)
            if anchors:
                linked += len(piece.split())
        at = found.end()
        tag = found[3]
        if not tag:
            continue
        tag, ends = tag.lower(), bool(found[2])
        if tag == "a":
            anchors = 0 if ends else 1
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag in _INLINE and not (not ends and _is_aside(tag, found[4], articles > 0)) and not any(t == tag for t, _, _ in open_tags[-1:]):
            continue
        close()
        anchors = 0 if tag not in _INLINE else anchors
        if not ends:
            if tag in _VOID or found[4].endswith("/"):
                continue
            aside, article = _is_aside(tag, found[4], articles > 0), tag in _ARTICLE_TAGS
            if tag == "form" and not form:
                forms += 1
                form = forms
            if article and not articles:
                article_number += 1
                if form and not asides and not aside:
                    wrappers.add(form)
            if aside or article or form or open_tags:
                open_tags.append((tag, aside, article))
                asides, articles = asides + aside, articles + article
        elif any(t == tag for t, _, _ in open_tags):
            while open_tags:  # tags left open inside end here as well
                name, aside, article = open_tags.pop()
                asides, articles = asides - aside, articles - article
                form = 0 if name == "form" else form
                if name == tag:
                    break
    parts.append(page[at:])
    close()
    unlinked = [0.0] * (forms + 1)
    for block, inside in zip(blocks, block_forms, strict=True):
        unlinked[inside] += 0 if block.aside else _unlinked(block)
    wrappers |= {k for k in range(1, forms + 1) if 2 * unlinked[k] > sum(unlinked)}
    return [b._replace(aside=b.aside or k > 0 and k not in wrappers) for b, k in zip(blocks, block_forms, strict=True)]


def _unlinked(block: Block) -> float:
    """How many words of a block stand outside links."""
    return (1 - block.links) * (block.text.count(" ") + 1)


def _marks_article(blocks: list[Block]) -> bool:
    """Whether the page's articles hold its main text: one has as many words as there are outside of articles and asides.

    Otherwise they are teasers or comments beside a text that isn't marked.
    """
    sizes: dict[int, float] = {}
    for b in blocks:
        if not b.aside:
            sizes[b.article] = sizes.get(b.article, 0.0) + _unlinked(b)
    outside = sizes.pop(0, 0.0)
    return bool(sizes) and max(sizes.values()) >= outside


def block_features(blocks: list[Block]) -> np.ndarray:
    """One row of FEATURES for each block; beyond the page's ends there are blocks without words."""
    words = np.array([0, *(b.text.count(" ") + 1 for b in blocks), 0], float)
    links = np.array([0.0, *(b.links for b in blocks), 0.0])
    aside = np.array([b.aside for b in blocks], float)
    marked = _marks_article(blocks)
    article = np.array([marked and b.article > 0 for b in blocks], float)
    outside = (article == 0) & marked
    return np.stack([aside, outside, article, links[1:-1], words[1:-1], links[:-2], links[2:], words[:-2], words[2:]], axis=1)


class Node(NamedTuple):
    """A question (feature at most `bound`?) with its two branches, or an answer if `feature` is negative."""

    feature: int
    bound: float
    yes: object
    no: object


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> Node:
    """A decision tree by least Gini impurity; ties go to the earlier feature and the smaller bound."""
    good = labels.mean() if len(labels) else 0.0
    if depth == 0 or good in (0.0, 1.0):
        return Node(-1, float(good), None, None)
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for bound in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= bound
            impurity = sum(m.sum() * labels[m].mean() * (1 - labels[m].mean()) for m in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, feature, bound, low)
    if best is None:
        return Node(-1, float(good), None, None)
    _, feature, bound, low = best
    return Node(feature, float(bound), grow_tree(rows[low], labels[low], depth - 1), grow_tree(rows[~low], labels[~low], depth - 1))


def is_main(tree: Node, rows: np.ndarray) -> np.ndarray:
    """Whether the tree takes each row for main text."""
    if tree.feature < 0:
        return np.full(len(rows), tree.bound > 0.5)
    low = rows[:, tree.feature] <= tree.bound
    out = np.empty(len(rows), bool)
    out[low], out[~low] = is_main(tree.yes, rows[low]), is_main(tree.no, rows[~low])
    return out


def main_text(page: str | None, tree: Node) -> str:
    """The page's main blocks, joined by line feeds; empty for a null page and one without main text."""
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    return "\n".join(b.text for b, kept in zip(blocks, is_main(tree, block_features(blocks)), strict=True) if kept)


def extract_text(pages: DataFrame, page: str = "html", keep: tuple[str, ...] = ("page_id", "url"),
                 examples: tuple[tuple[float, ...], ...] = EXAMPLES) -> DataFrame:
    """The columns `keep` and `text`, the main text of each page. `examples` are labelled blocks like EXAMPLES."""
    table = np.array(examples, float)
    tree = grow_tree(table[:, :-1], table[:, -1])
    rows = pages.select(*keep, F.col(page).alias("_page"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py(), tree) for x in batch["_page"]], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[k] for k in keep), texts], [*keep, "text"])

    kept = [f"`{name}` {rows.schema[name].dataType.simpleString()}" for name in keep]
    return rows.mapInArrow(read, ", ".join([*kept, "text string"]))

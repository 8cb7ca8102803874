"""Extract the main text of web pages with boosted trees over the page's elements.

Every block element is scored from its tag, the words in its class and id,
its depth, the density of text and links below it and its place among its
siblings. The scores are decoded from the leaves up: an element is kept only
inside kept ones, and the choice with the largest likelihood for the whole
page wins, so an element never contradicts what surrounds it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from math import log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickwatch.llm.boosting import BoostedTrees, train_trees
from tickwatch.llm.html_tree import Node, parse_page
from tickwatch.llm.sample_pages import MARK, PageMaker
from tickwatch.llm.text_arrays import with_text_columns


@dataclass(frozen=True)
class PageModel:
    """Boosted trees and the log-odds of main text for each tag and each class or id word."""

    trees: BoostedTrees
    tags: dict[str, float]
    words: dict[str, float]


def describe(nodes: list[Node], tags: dict[str, float], words: dict[str, float]) -> list[list[float]]:
    """The features of each element; ``nodes`` is in page order, so that children follow their parents."""
    n = len(nodes)
    place = {id(node): i for i, node in enumerate(nodes)}
    parent = [-1] + [place[id(node.parent)] for node in nodes[1:]]
    length, linked, stops, below, parts = [0] * n, [0] * n, [0] * n, [1] * n, [0] * n
    for i in range(n - 1, -1, -1):
        for _, text, in_link in nodes[i].texts:
            size = len(text)
            length[i] += size
            linked[i] += size * in_link
            stops[i] += text.count(". ") + text.count(", ")
        parts[i] += length[i] > 1
        if i:
            for total in (length, linked, stops, below, parts):
                total[parent[i]] += total[i]
    depth, named, before, rank, out = [0] * n, [0.0] * n, 0, [0] * n, []
    for i, node in enumerate(nodes):
        own = sum(words.get(w, 0.0) for w in node.tokens)
        up = parent[i]
        if i:
            depth[i], named[i] = depth[up] + 1, named[up]
            for k, child in enumerate(node.children):
                rank[place[id(child)]] = k
        siblings = len(nodes[up].children) if i else 1
        out.append([
            tags.get(node.tag, 0.0), own, named[i], tags.get(nodes[up].tag, 0.0) if i else 0.0, depth[i],
            log1p(length[i]), linked[i] / (length[i] + 1), log1p(length[i] / below[i]), stops[i] / (length[i] + 1),
            length[i] / (length[up] + 1) if i else 1.0, length[i] / (length[0] + 1), before / (length[0] + 1),
            rank[i] / siblings, siblings, log1p(length[i] / max(parts[i], 1)),
        ])
        named[i] += own
        before += sum(len(text) for _, text, _ in node.texts)
    return out


@lru_cache(maxsize=1)
def train_page_model(n_pages: int = 500, seed: int = 0) -> PageModel:
    """Learn from composed pages; half of them give the log-odds of tags and words, the other half the trees."""
    maker = PageMaker(seed)
    pages = [parse_page(maker.page(), MARK) for _ in range(n_pages)]
    counts: tuple[dict, dict] = ({}, {})
    for node in (node for page in pages[::2] for node in page):
        for table, names in zip(counts, ([node.tag], node.tokens), strict=True):
            for name in names:
                table.setdefault(name, Counter())[node.marked] += 1
    tags, words = ({k: log((c[True] + 0.5) / (c[False] + 0.5)) for k, c in table.items()} for table in counts)
    rows, kept = [], []
    for page in pages[1::2]:
        rows += describe(page, tags, words)
        kept += [node.marked or node.parent is None for node in page]
    return PageModel(train_trees(np.array(rows), np.array(kept, float)), tags, words)


def keep_elements(nodes: list[Node], log_odds: list[float]) -> list[bool]:
    """The likeliest choice of elements in which every kept one, other than the root, has a kept parent."""
    place = {id(node): i for i, node in enumerate(nodes)}
    drop, keep = [0.0] * len(nodes), [0.0] * len(nodes)
    for i in range(len(nodes) - 1, -1, -1):
        odds = min(max(log_odds[i], -30.0), 30.0)
        drop[i] -= log1p(np.exp(odds))
        keep[i] -= log1p(np.exp(-odds))
        if i:
            up = place[id(nodes[i].parent)]
            drop[up] += drop[i]
            keep[up] += max(keep[i], drop[i])
    kept = [True] * len(nodes)
    for i in range(1, len(nodes)):
        kept[i] = kept[place[id(nodes[i].parent)]] and keep[i] > drop[i]
    return kept


def block_text(nodes: list[Node], kept: list[bool]) -> str:
    """The kept text: blocks in page order with one space for any white space, joined by an empty line."""
    blocks: dict[int, list[tuple[int, str]]] = {}
    for node, keep in zip(nodes, kept, strict=True):
        if keep:
            for block, text, _ in node.texts:
                blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(blocks[b]).split()) for b in sorted(blocks))
    return "\n\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, model: PageModel | None = None, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the page's main text from the whole HTML.

    Null and empty pages, and pages without main text, give an empty text.
    Broken HTML is read as far as it makes sense. A column named text is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or train_page_model())

    def prepare() -> Callable[[pa.Array], list]:
        def extract(texts: pa.Array) -> list:
            trained = shared.value
            trees = [parse_page(html or "") for html in texts.to_pylist()]
            rows = [row for nodes in trees for row in describe(nodes, trained.tags, trained.words)]
            odds, at, out = trained.trees.log_odds(np.array(rows)).tolist() if rows else [], 0, []
            for nodes in trees:
                out.append(block_text(nodes, keep_elements(nodes, odds[at:at + len(nodes)])))
                at += len(nodes)
            return [out]

        return extract

    return with_text_columns(pages, html_col, "text string", prepare)

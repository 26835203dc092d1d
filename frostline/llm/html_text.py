"""Main text of web pages by boosted trees over the nodes of the page.

Every element is described by its tag, its attribute words, its depth, the
density of text and links below it and its place among its siblings. The trees
say how likely the element belongs to the article. Decoding then picks the best
consistent choice for the whole page: dropping an element drops all below it,
so no text is kept inside a dropped part. The model is trained on pages that
``html_samples`` lays out, since they come with the right answer.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.boosting import BoostedTrees, fit_trees
from frostline.llm.html_samples import DROPPED, sample_pages

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|title|textarea|iframe|svg)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>"
    r"|<[!?][^>]*+>",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"(?:\b(?:class|id|role|itemprop|aria-label)\s*=\s*)(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
ATTRIBUTE_WORD = re.compile(r"[a-z]+")
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# Open elements that the start of another one closes; every block closes an open paragraph.
CLOSED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"},
}
# Elements inside which such a closing stops.
SCOPES = {"ul", "ol", "dl", "table", "select", "body", "html"}


@dataclass
class Page:
    """Elements in page order; ``pieces`` holds (element, text), with None where a block starts or ends."""

    tags: list[str] = field(default_factory=lambda: ["#page"])
    parents: list[int] = field(default_factory=lambda: [-1])
    attributes: list[str] = field(default_factory=lambda: [""])
    pieces: list[tuple[int, str | None]] = field(default_factory=list)


def parse(source: str | None) -> Page:
    """Read HTML as browsers forgive it: unknown ends are ignored, missing ends implied."""
    page, source, at, open_nodes = Page(), source or "", 0, [0]

    def close(names: set[str], stop: set[str]) -> None:
        for k in range(len(open_nodes) - 1, 0, -1):
            tag = page.tags[open_nodes[k]]
            if tag in names:
                del open_nodes[k:]
                return
            if tag in stop:
                return

    for token in TOKEN.finditer(source):
        if token.start() > at:
            page.pieces.append((open_nodes[-1], source[at : token.start()]))
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            page.pieces.append((open_nodes[-1], None))
        elif name == "br":
            page.pieces.append((open_nodes[-1], " "))
        if token[2]:
            close({name}, set())
            continue
        if name not in INLINE:
            close({"p"}, SCOPES)
        if name in CLOSED_BY:
            close(CLOSED_BY[name], SCOPES)
        if name not in VOID:
            page.tags.append(name)
            page.parents.append(open_nodes[-1])
            page.attributes.append(token[4])
            open_nodes.append(len(page.tags) - 1)
    if at < len(source):
        page.pieces.append((open_nodes[-1], source[at:]))
    return page


@dataclass(frozen=True)
class ArticleModel:
    """Log odds of tags and attribute words to lie in an article, and the trees that weigh them with the rest."""

    tags: dict[str, float]
    words: dict[str, float]
    trees: BoostedTrees | None = None

    def describe(self, page: Page) -> np.ndarray:
        """One row of features per element."""
        size, parents = len(page.tags), page.parents
        text, links, marks, below, children = [0] * size, [0] * size, [0] * size, [1] * size, [0] * size
        for node, piece in page.pieces:
            if piece:
                text[node] += len(piece)
                marks[node] += piece.count(".") + piece.count(",")
        depth, order, in_link = [0] * size, [0] * size, [False] * size
        worst, best = [0.0] * size, [0.0] * size
        for k in range(1, size):
            parent = parents[k]
            depth[k], order[k] = depth[parent] + 1, children[parent]
            children[parent] += 1
            in_link[k] = in_link[parent] or page.tags[k] == "a"
            if in_link[k]:
                links[k] = text[k]
            if page.attributes[k]:
                words = {w for values in ATTRIBUTE.findall(page.attributes[k]) for w in ATTRIBUTE_WORD.findall("".join(values).lower())}
                odds = [self.words[w] for w in words if w in self.words]
                if odds:
                    worst[k], best[k] = min(odds), max(odds)
        for k in range(size - 1, 0, -1):
            parent = parents[k]
            text[parent] += text[k]
            links[parent] += links[k]
            marks[parent] += marks[k]
            below[parent] += below[k]
        total = max(1, text[0])
        rows = np.zeros((size, 13))
        for k in range(size):
            parent, own = max(parents[k], 0), max(1, text[k])
            rows[k] = (
                self.tags.get(page.tags[k], 0.0), worst[k], best[k], depth[k], np.log1p(text[k]), text[k] / below[k], links[k] / own,
                marks[k] / own, text[k] / total, text[k] / max(1, text[parent]), order[k] / max(1, children[parent]), children[parent],
                self.tags.get(page.tags[parent], 0.0),
            )
        return rows


def choose(parents: list[int], odds: np.ndarray) -> list[bool]:
    """Elements to keep, such that the kept log odds add up to the most and nothing is kept below a dropped element."""
    value = odds.tolist()
    value[0] = max(value[0], 0.0)
    for k in range(len(parents) - 1, 0, -1):
        if value[k] > 0:
            value[parents[k]] += value[k]
    keep = [True] * len(parents)
    for k in range(1, len(parents)):
        keep[k] = keep[parents[k]] and value[k] > 0
    return keep


def blocks_of(page: Page, keep: list[bool]) -> str:
    """Kept text: references decoded, white space inside a block as one space, one line per block."""
    blocks, now = [], []
    for node, piece in [*page.pieces, (0, None)]:
        if piece is None:
            block = " ".join(html.unescape("".join(now)).split())
            if block:
                blocks.append(block)
            now = []
        elif keep[node]:
            now.append(piece)
    return "\n".join(blocks)


def _log_odds(seen: dict[str, list[int]]) -> dict[str, float]:
    return {name: float(np.log((kept + 1) / (dropped + 1))) for name, (dropped, kept) in seen.items()}


def train_article_model(pages: int = 500, seed: int = 11) -> ArticleModel:
    """Train on ``pages`` generated pages, whose unwanted parts carry a marking attribute."""
    parsed = [parse(source) for source in sample_pages(pages, seed)]
    tags: dict[str, list[int]] = {}
    words: dict[str, list[int]] = {}
    labels = []
    for page in parsed:
        wanted = [True] * len(page.tags)
        for k in range(1, len(page.tags)):
            root = DROPPED in page.attributes[k]
            wanted[k] = wanted[page.parents[k]] and not root
            if root or wanted[k]:
                tags.setdefault(page.tags[k], [0, 0])[wanted[k]] += 1
                for values in ATTRIBUTE.findall(page.attributes[k]):
                    for word in ATTRIBUTE_WORD.findall("".join(values).lower()):
                        words.setdefault(word, [0, 0])[wanted[k]] += 1
        labels.append(wanted)
    model = ArticleModel(_log_odds(tags), _log_odds(words))
    values = np.concatenate([model.describe(page) for page in parsed])
    return ArticleModel(model.tags, model.words, fit_trees(values, np.concatenate(labels).astype(float)))


def extract_text(source: str | None, model: ArticleModel) -> str:
    """Main text of one page; empty for null or empty HTML."""
    page = parse(source)
    return blocks_of(page, choose(page.parents, model.trees.log_odds(model.describe(page))))


def extract_pages(pages: DataFrame, model: ArticleModel, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """Add the main text of every whole page, empty where there is none; an existing ``text_column`` is replaced."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.value
        for sources in batches:
            texts = []
            for k in range(0, len(sources), 256):
                parsed = [parse(s) for s in sources.iloc[k : k + 256]]
                odds = model.trees.log_odds(np.concatenate([model.describe(p) for p in parsed]))
                ends = np.cumsum([len(p.tags) for p in parsed])[:-1]
                texts += [blocks_of(p, choose(p.parents, o)) for p, o in zip(parsed, np.split(odds, ends))]
            yield pd.Series(texts, dtype="object")

    return pages.withColumn(text_column, extracted(F.col(html_column)))

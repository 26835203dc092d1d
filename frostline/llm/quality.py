"""Text quality by a generalised additive model with pairwise interactions.

Each text is described by a few counts and shares. Boosting visits the features
in turn, and each visit fits a tree of three leaves to what is still wrong and
adds it to that feature's lookup table. The pairs of features that explain most
of the rest then get tables of their own in the same way. A score is the sum of
one entry per table, so a batch is scored by a few vectorised lookups, and every
table can be read as the effect of its feature.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.samples import labelled_texts

FEATURES = [
    "log_chars", "log_words", "word_length", "letters", "upper", "digits", "marks", "symbols", "blanks", "line_ends",
    "non_ascii", "distinct_words", "commonest_word", "repeats", "distinct_lines", "words_per_line", "marked_words", "stop_share",
]
BINS, COARSE = 64, 12
ROUNDS, PAIR_ROUNDS, RATE = 150, 60, 0.15
PAIRS = 8
# Labelled documents that training reads at most.
MAX_DOCUMENTS = 20_000
# A document below this score is rejected.
THRESHOLD = 0.3

_KINDS = np.zeros((7, 256), dtype=np.int64)
for _row, _bytes in enumerate([
    range(97, 123), range(65, 91), range(48, 58), b".,;:?'\"()-", b"!#$%&*+/<=>@[\\]^_`{|}~", b" \t", range(128, 256),
]):
    _KINDS[_row, list(_bytes)] = 1


def describe(text: str | None) -> list[float]:
    """The values of ``FEATURES`` for a whole text; a null text counts as empty."""
    text = text or ""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    size = max(1, len(data))
    seen = np.bincount(data, minlength=256)
    lower, upper, digits, marks, symbols, blanks, wide = (_KINDS @ seen / size).tolist()
    words, lines = text.split(), text.split("\n")
    count = max(1, len(words))
    often = Counter(words)
    common = often.most_common(10)
    return [
        np.log1p(len(data)), np.log1p(len(words)), size / count, lower + upper + wide, upper / max(1e-9, lower + upper), digits,
        marks, symbols, blanks, int(seen[10]) / size, wide, len(often) / count, common[0][1] / count if common else 1.0,
        sum(map(eq, words, words[1:])) / count, len(set(lines)) / len(lines), np.log1p(count / len(lines)),
        (marks + symbols) * size / count, sum(n for _, n in common) / count,
    ]


@dataclass(frozen=True)
class QualityModel:
    """Bin edges and lookup tables by feature, and tables of coarse bins by pair of features."""

    edges: list[np.ndarray]
    tables: np.ndarray
    coarse: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray
    base: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self.base)
        for k, edges in enumerate(self.edges):
            total += self.tables[k][np.searchsorted(edges, features[:, k])]
        for table, (a, b) in zip(self.pair_tables, self.pairs):
            total += table[np.searchsorted(self.coarse[a], features[:, a]), np.searchsorted(self.coarse[b], features[:, b])]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient**2 / (weight + 1.0)


def _three_leaves(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Best tree of up to three leaves over ordered bins: the step of each bin."""
    def cut(a: int, b: int) -> tuple[float, int]:
        g, w = np.cumsum(gradient[a:b]), np.cumsum(weight[a:b])
        if b - a < 2:
            return 0.0, b
        gains = _gain(g[:-1], w[:-1]) + _gain(g[-1] - g[:-1], w[-1] - w[:-1]) - _gain(g[-1], w[-1])
        best = int(np.argmax(gains))
        return float(gains[best]), a + best + 1

    size = len(gradient)
    _, first = cut(0, size)
    second = max(cut(0, first), cut(first, size))[1]
    step = np.zeros(size)
    for a, b in zip([0, *sorted((first, second))], [*sorted((first, second)), size]):
        if a < b:
            step[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + 1.0)
    return step


def _four_corners(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Best pair of cuts, one per axis, over a grid of bins: its gain and the step of each cell."""
    g, w = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    corner = lambda t: (t[:-1, :-1], t[:-1, -1:] - t[:-1, :-1], t[-1:, :-1] - t[:-1, :-1], t[-1, -1] - t[:-1, -1:] - t[-1:, :-1] + t[:-1, :-1])
    gains = sum(_gain(a, b) for a, b in zip(corner(g), corner(w))) - _gain(g[-1, -1], w[-1, -1])
    x, y = np.unravel_index(int(np.argmax(gains)), gains.shape)
    step = np.empty_like(gradient)
    for rows in (slice(0, x + 1), slice(x + 1, None)):
        for cols in (slice(0, y + 1), slice(y + 1, None)):
            step[rows, cols] = gradient[rows, cols].sum() / (weight[rows, cols].sum() + 1.0)
    return float(gains[x, y]), step


def fit_quality(features: np.ndarray, good: np.ndarray) -> QualityModel:
    """Train on described texts. Without both labels every text gets the same score."""
    good = np.asarray(good, dtype=float)
    share = (good.sum() + 1) / (len(good) + 2)
    base = float(np.log(share / (1 - share)))
    width = features.shape[1]
    edges = [np.unique(np.quantile(features[:, k], np.linspace(0, 1, BINS)[1:-1])) if len(good) else np.empty(0) for k in range(width)]
    coarse = [e[np.unique(np.linspace(0, len(e) - 1, COARSE - 1).astype(int))] if len(e) else e for e in edges]
    tables = np.zeros((width, BINS))
    if not 0 < good.sum() < len(good):
        return QualityModel(edges, tables, coarse, [], np.zeros((0, COARSE, COARSE)), base)
    bins = [np.searchsorted(edges[k], features[:, k]) for k in range(width)]
    total = np.full(len(good), base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return good - p, p * (1 - p)

    for _ in range(ROUNDS):
        for k in range(width):
            gradient, weight = slopes()
            size = len(edges[k]) + 1
            step = RATE * _three_leaves(np.bincount(bins[k], gradient, size), np.bincount(bins[k], weight, size))
            tables[k, :size] += step
            total += step[bins[k]]
    wide = [np.searchsorted(coarse[k], features[:, k]) for k in range(width)]

    def grid(a: int, b: int) -> tuple[float, np.ndarray]:
        gradient, weight = slopes()
        cell = wide[a] * COARSE + wide[b]
        return _four_corners(*(np.bincount(cell, v, COARSE**2).reshape(COARSE, COARSE) for v in (gradient, weight)))

    pairs = sorted(combinations(range(width), 2), key=lambda p: -grid(*p)[0])[:PAIRS]
    pair_tables = np.zeros((len(pairs), COARSE, COARSE))
    for _ in range(PAIR_ROUNDS):
        for k, (a, b) in enumerate(pairs):
            step = RATE * grid(a, b)[1]
            pair_tables[k] += step
            total += step[wide[a], wide[b]]
    return QualityModel(edges, tables, coarse, pairs, pair_tables, base)


def _described(labelled: DataFrame, text_column: str, label_column: str) -> DataFrame:
    @F.pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        return texts.map(describe)

    rows = labelled.where(F.col(label_column).isNotNull())
    return rows.select(F.col(label_column).cast("int").alias("good"), described(text_column).alias("values"), F.xxhash64(text_column).alias("place"))


def _fit_described(found: pd.DataFrame) -> QualityModel:
    values = np.array([list(v) for v in found["values"]]).reshape(len(found), len(FEATURES))
    return fit_quality(values, found["good"].to_numpy(dtype=float))


def train_quality(labelled: DataFrame, text_column: str, label_column: str, max_documents: int = MAX_DOCUMENTS) -> QualityModel:
    """Train on at most ``max_documents`` different labelled texts, chosen by a hash; copies of a text count once."""
    rows = _described(labelled, text_column, label_column)
    return _fit_described(rows.dropDuplicates(["good", "place"]).orderBy("place", "good").limit(max_documents).toPandas())


def train_from_labels(docs: DataFrame, labels: DataFrame, label_column: str, max_documents: int = MAX_DOCUMENTS) -> QualityModel:
    """The same from ``docs`` (doc_id, text) and ``labels`` (doc_id, label); only the sample's texts are described."""
    sample = labelled_texts(docs, labels, label_column, max_documents)
    found = _described(sample, "text", label_column).toPandas()
    return _fit_described(found.drop_duplicates(["good", "place"]).sort_values(["place", "good"]))


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """Add the quality of every whole text, from 0 to 1; a null text scores like an empty one.

    An existing column named ``score_column`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.array([describe(t) for t in texts], dtype=float).reshape(len(texts), len(FEATURES))
            yield pd.Series(shared.value.probability(values))

    return docs.withColumn(score_column, score(F.col(text_column)))

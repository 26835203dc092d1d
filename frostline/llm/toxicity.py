"""Toxic documents by a subsequence string kernel and a support vector machine.

Two words are alike when they share ordered triples of characters, gaps
allowed; each gap makes a triple count less. An insult with characters put in
between, or spelled with single letters apart, therefore stays close to its
plain form. The kernel is approximated from a few hundred landmark words
(Nystroem), and a linear support vector machine is trained on top. Only whole
documents carry labels, so training picks the most suspicious words of each
toxic document, fits, and picks again. A document is as toxic as its worst word.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.samples import labelled_texts
from frostline.session import materialize

SPAN = 6  # characters from the first to the last of a triple, at most
DECAY = 0.7  # weight per character of a triple's span
LANDMARKS = 256
ROUNDS = 3
SYMBOL = 63
# Limits on what a task holds at once, in words, texts and characters.
CACHED_WORDS = 200_000
TEXTS_AT_ONCE = 256
CHARACTERS_AT_ONCE = 40_000
# Longer words, as in scripts without blanks, are read in pieces of this many characters.
LONGEST_WORD = 200
# Labelled documents per class that training reads at most.
MAX_DOCUMENTS_PER_CLASS = 1000
# A document at this score or above is rejected.
THRESHOLD = 0.7

EDGES = re.compile(r"^[\W_]+|[\W_]+$")
SPELLED = re.compile(r"(?<!\S)\S(?:[^\S\n]+\S(?!\S)){3,}")


def words_of(text: str | None) -> set[str]:
    """Distinct lower-case words; letters spelled apart by blanks also count as one word."""
    text = (text or "").lower()
    words = set(text.split())
    words.update("".join(run.split()) for run in SPELLED.findall(text))
    for word in [w for w in words if len(w) > LONGEST_WORD]:
        words.remove(word)
        words.update(word[k : k + LONGEST_WORD] for k in range(0, len(word) - SPAN, LONGEST_WORD - SPAN))
    return words


def _parts(words: list[str]) -> Iterator[list[str]]:
    """The words in order, cut into lists of a bounded number of characters."""
    part, size = [], 0
    for word in words:
        if part and size + len(word) > CHARACTERS_AT_ONCE:
            yield part
            part, size = [], 0
        part.append(word)
        size += len(word)
    if part:
        yield part


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters of all words as numbers below 64, a zero before and after each word; starts and ends of the words.

    Latin letters keep their own numbers, other letters and digits share the rest, and all ASCII symbols count as one.
    """
    joined = "\0" + "\0".join(EDGES.sub("", w) for w in words) + "\0"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
    codes = np.where((points >= 97) & (points <= 122), points - 96, 27 + points * 7919 % 36)
    codes[(points < 97) & ((points < 48) | (points > 57))] = SYMBOL
    codes[points == 0] = 0
    edges = np.flatnonzero(points == 0)
    return codes, edges[:-1], edges[1:]


def _triples(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Per gap pattern: the word and the triple number at each position, and the pattern's weight."""
    codes, starts, ends = _codes(words)
    word = np.repeat(np.arange(len(words)), ends - starts)
    room = np.repeat(ends, ends - starts) - np.arange(len(word))
    for last in range(2, SPAN + 1):
        at = np.flatnonzero(room >= last)
        for middle in range(1, last):
            yield word[at], codes[at] * 4096 + codes[at + middle] * 64 + codes[at + last], DECAY**last


def _norms(words: list[str]) -> np.ndarray:
    """Length of every word's triple vector, in which a triple that occurs again adds up."""
    parts = [(word * 64**3 + triple, weight) for word, triple, weight in _triples(words)]
    if not parts:
        return np.ones(len(words))
    keys = np.concatenate([p[0] for p in parts])
    weights = np.repeat([p[1] for p in parts], [len(p[0]) for p in parts])
    order = np.argsort(keys, kind="stable")
    keys, weights = keys[order], weights[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, dtype=np.int64)
    sums = np.add.reduceat(weights, first) if len(first) else np.empty(0)
    total = np.bincount(keys[first] // 64**3, sums**2, minlength=len(words))
    return np.sqrt(np.maximum(total, 1e-12))


def _disguised(words: list[str], rng: np.random.Generator) -> list[str]:
    """Each word with a symbol put in at one place, and with symbols between all its letters."""
    cuts = [int(rng.integers(1, max(2, len(w)))) for w in words]
    return [w[:c] + "." + w[c:] for w, c in zip(words, cuts)] + [".".join(w) for w in words]


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of every character triple: the landmarks' triples, weighted by the support vector machine."""

    triples: np.ndarray
    bias: float
    slope: float
    middle: float

    def word_margins(self, words: list[str]) -> np.ndarray:
        """Signed distance of every word from the border; above it lie insults."""
        parts = [self._margins(part) for part in _parts(words)]
        return np.concatenate(parts) if parts else np.empty(0)

    def _margins(self, words: list[str]) -> np.ndarray:
        total = np.zeros(len(words))
        for word, triple, weight in _triples(words):
            total += np.bincount(word, self.triples[triple], minlength=len(words)) * weight
        return total / _norms(words) + self.bias

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (margins - self.middle) + np.log(THRESHOLD / (1 - THRESHOLD)), -30, 30)))


def _kernel_features(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Normalised kernel of every word with every landmark."""
    parts = list(_triples(words))
    word = np.concatenate([p[0] for p in parts])
    triple = np.concatenate([p[1] for p in parts])
    weight = np.concatenate([np.full(len(p[0]), p[2]) for p in parts])
    out = np.empty((len(words), len(landmarks)))
    table = np.zeros(64**3)
    for k, landmark in enumerate(landmarks):
        for _, t, w in _triples([landmark]):
            np.add.at(table, t, w)
        out[:, k] = np.bincount(word, weight * table[triple], minlength=len(words))
        for _, t, _w in _triples([landmark]):
            table[t] = 0
    return out / _norms(words)[:, None] / _norms(landmarks)[None, :]


def _train_svm(features: np.ndarray, signs: np.ndarray, weights: np.ndarray, penalty: float = 0.02) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss, by Newton steps on the support vectors."""
    x = np.hstack([features, np.ones((len(features), 1))])
    w = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(25):
        inside = signs * (x @ w) < 1
        xs, ws = x[inside], weights[inside]
        new = np.linalg.solve((xs * ws[:, None]).T @ xs + np.diag(ridge), xs.T @ (ws * signs[inside]))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w[:-1], float(w[-1])


def _witness_scores(documents: list[list[str]], toxic: np.ndarray, vocabulary: dict[str, int]) -> np.ndarray:
    """First guess for every word: the best log odds, over toxic and clean documents, of a piece of four characters."""
    pieces: dict[str, int] = {}
    flat, ends = array("i"), [0]
    for word in vocabulary:
        flat.extend({pieces.setdefault(f" {word} "[k : k + 4], len(pieces)) for k in range(max(1, len(word) - 1))})
        ends.append(len(flat))
    of_word = np.split(np.frombuffer(flat, dtype=np.int32), ends[1:-1])
    seen = np.zeros((2, len(pieces)))
    for words, label in zip(documents, toxic):
        if words:
            seen[int(label), np.unique(np.concatenate([of_word[vocabulary[w]] for w in words]))] += 1
    rate = (seen + 0.1) / (np.array([[np.sum(~toxic)], [np.sum(toxic)]]) + 1.0)
    odds = np.log(rate[1] / rate[0]) * np.sqrt(seen[1])
    return np.maximum.reduceat(odds[np.frombuffer(flat, dtype=np.int32)], ends[:-1])


def _most_suspicious(scores: np.ndarray, level: float, most: int = 4000) -> np.ndarray:
    """Places of the highest scores from ``level`` on, at most ``most`` of them."""
    order = np.argsort(-scores, kind="stable")[:most]
    return order[scores[order] >= level]


def fit_toxicity(documents: list[list[str]], toxic: np.ndarray, seed: int = 7) -> ToxicityModel:
    """Train on the distinct words of labelled documents. Without both labels nothing is toxic."""
    toxic = np.asarray(toxic, dtype=bool)
    if toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(64**3), 0.0, 1.0, 1.0)
    cleaned = [sorted({EDGES.sub("", w) for w in words} - {""}) for words in documents]
    vocabulary = {w: k for k, w in enumerate(sorted({w for words in cleaned for w in words}))}
    if not vocabulary:
        return ToxicityModel(np.zeros(64**3), 0.0, 1.0, 1.0)
    names = np.array(list(vocabulary), dtype=object)
    inside = [np.array([vocabulary[w] for w in words], dtype=np.int64) for words in cleaned]
    clean_words = np.zeros(len(names), dtype=bool)
    for ids, label in zip(inside, toxic):
        if not label:
            clean_words[ids] = True
    scores = _witness_scores(cleaned, toxic, vocabulary)
    rng = np.random.default_rng(seed)
    for _ in range(ROUNDS):
        suspects = np.where(clean_words, -np.inf, scores)
        best = [ids[np.argmax(suspects[ids])] for ids, label in zip(inside, toxic) if label and len(ids)]
        best = np.unique([b for b in best if np.isfinite(suspects[b])]).astype(np.int64)
        if not len(best):
            break
        # Words as suspicious as the picked ones are insults too.
        level = np.quantile(suspects[best], 0.25)
        bad = np.union1d(best, _most_suspicious(suspects, level))
        good = np.flatnonzero(clean_words)
        hard = good[np.argsort(-scores[good], kind="stable")[:2000]]
        good = np.union1d(hard, rng.choice(good, min(len(good), 3000), replace=False))
        disguised = _disguised(names[rng.choice(bad, min(len(bad), 600), replace=False)].tolist(), rng)
        half = LANDMARKS // 2
        marks = np.concatenate([rng.choice(bad, min(len(bad), half), replace=False), hard[: half // 2], rng.choice(good, min(len(good), half // 2), replace=False)])
        landmarks = names[np.unique(marks)].tolist() + disguised[:: max(1, len(disguised) * 4 // LANDMARKS)]
        among = _kernel_features(landmarks, landmarks)
        values, vectors = np.linalg.eigh((among + among.T) / 2)
        keep = values > 1e-3
        whiten = vectors[:, keep] / np.sqrt(values[keep])
        rows = np.concatenate([bad, good])
        strings = names[rows].tolist() + disguised
        signs = np.concatenate([np.ones(len(bad)), -np.ones(len(good)), np.ones(len(disguised))])
        weights = np.where(signs > 0, len(good) / (signs > 0).sum() / 4, 1.0)
        coefficients, bias = _train_svm(_kernel_features(strings, landmarks) @ whiten, signs, weights)
        share = whiten @ coefficients / _norms(landmarks)
        triples = np.zeros(64**3)
        for landmark, amount in zip(landmarks, share):
            for _word, triple, weight in _triples([landmark]):
                np.add.at(triples, triple, weight * amount)
        model = ToxicityModel(triples, bias, 1.0, 0.0)
        scores = model.word_margins(names.tolist())
    margins = np.array([scores[ids].max() if len(ids) else -1.0 for ids in inside])
    # The cut with the fewest errors, both classes weighing the same, in the middle of its gap.
    order = np.argsort(margins, kind="stable")
    wrong = np.cumsum(toxic[order]) / toxic.sum() - np.cumsum(~toxic[order]) / (~toxic).sum()
    best = np.flatnonzero(wrong <= wrong.min() + 1e-12)
    low = margins[order[best[0]]]
    high = margins[order[min(best[-1] + 1, len(order) - 1)]]
    return ToxicityModel(triples, bias, 6.0, float((low + high) / 2))


def train_toxicity(labelled: DataFrame, text_column: str, label_column: str, max_per_class: int = MAX_DOCUMENTS_PER_CLASS) -> ToxicityModel:
    """Train on at most ``max_per_class`` different texts of each label, chosen by a hash; copies of a text count once."""
    rows = labelled.where(F.col(label_column).isNotNull()).select(
        F.col(label_column).cast("boolean").alias("toxic"), F.coalesce(text_column, F.lit("")).alias("text"), F.xxhash64(text_column).alias("place")
    )
    texts = rows.select("toxic", "place").distinct()
    chosen = [texts.where(side).orderBy("place").limit(max_per_class) for side in (F.col("toxic"), ~F.col("toxic"))]
    sample = rows.join(F.broadcast(chosen[0].unionByName(chosen[1])), ["toxic", "place"]).dropDuplicates(["toxic", "place"])

    @F.pandas_udf("array<string>")
    def words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(words_of(t)))

    found = sample.select("toxic", "place", words("text").alias("words")).toPandas().sort_values(["toxic", "place"])
    return fit_toxicity([list(w) for w in found["words"]], found["toxic"].to_numpy(dtype=bool))


def train_from_labels(docs: DataFrame, labels: DataFrame, label_column: str, max_per_class: int = MAX_DOCUMENTS_PER_CLASS) -> ToxicityModel:
    """Train on a bounded sample of ``docs`` (doc_id, text) that ``labels`` (doc_id, label) marks."""
    sample = labelled_texts(docs, labels, label_column, max_per_class, per_label=True)
    return train_toxicity(materialize(docs.sparkSession, sample, "toxicity-sample"), "text", label_column, max_per_class)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """Add the toxicity of every whole text, from 0 to 1; a null, empty or wordless text scores as clean.

    An existing column named ``score_column`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model, known = shared.value, {}
        for texts in batches:
            worst = []
            for start in range(0, len(texts), TEXTS_AT_ONCE):
                documents = [words_of(t) for t in texts.iloc[start : start + TEXTS_AT_ONCE]]
                if len(known) > CACHED_WORDS:
                    known = {}
                new = list({w for words in documents for w in words if w not in known})
                known.update(zip(new, model.word_margins(new).tolist()))
                worst += [max((known[w] for w in words), default=-1.0) for words in documents]
            yield pd.Series(model.probability(np.array(worst)))

    return docs.withColumn(score_column, score(F.col(text_column)))

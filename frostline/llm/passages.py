"""Remove passages that already stand earlier in the corpus.

A window is a run of so many consecutive words. It repeats when the same words
also start earlier: in a document with a smaller id, or further up in the same
one. Every word under a repeating window goes.

Each window has an anchor, the run of six words in it with the smallest hash,
so equal windows have equal anchors wherever they stand. Only windows whose
anchor occurs again are looked at. They travel as passages to the shard of
their anchor, where a suffix automaton takes them in order and tells which of
their windows it has read before.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, groupby, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.streams import map_rows
from frostline.session import materialize

ANCHOR_WORDS = 6
# An anchor with this many places is too common for one automaton; its windows are compared one by one.
CROWDED = 5_000
CACHED_WORDS = 300_000
# Distinct passages a partition holds back to leave out later copies.
HELD_PASSAGES = 50_000
PLACE = np.uint64(0xFFFFFFFF)


class SuffixAutomaton:
    """All runs of the word sequences added so far, as a graph of states."""

    def __init__(self) -> None:
        self.edges, self.length, self.link = [{}], [0], [0]

    def _state(self, edges: dict, length: int, link: int) -> int:
        self.edges.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.edges) - 1

    def _target(self, state: int, word: bytes) -> int:
        """Where ``word`` leads from ``state``, split off if longer runs lead there too."""
        target = self.edges[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        twin = self._state(dict(self.edges[target]), self.length[state] + 1, self.link[target])
        self.link[target] = twin
        while self.edges[state].get(word) == target:
            self.edges[state][word] = twin
            if state == 0:
                break
            state = self.link[state]
        return twin

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            if word in self.edges[last]:
                last = self._target(last, word)
                continue
            new, state = self._state({}, self.length[last] + 1, 0), last
            while word not in self.edges[state]:
                self.edges[state][word] = new
                if state == 0:
                    break
                state = self.link[state]
            else:
                self.link[new] = self._target(state, word)
            last = new

    def matching_statistics(self, words: list[bytes]) -> Iterator[int]:
        """For every word, the length of the longest known run that ends with it."""
        state = matched = 0
        for word in words:
            while state and word not in self.edges[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.edges[state]:
                state, matched = self.edges[state][word], matched + 1
            yield matched


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def _anchored_runs(words: list[bytes], window: int, hashes: _WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive windows that share an anchor: the first window, the one after the last, the anchor's hash."""
    size = min(ANCHOR_WORDS, window)
    windows = len(words) - window + 1
    if windows < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    if len(hashes) > CACHED_WORDS:
        hashes.clear()
    single = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    count = len(words) - size + 1
    mixed = np.zeros(count, np.uint64)
    for k in range(size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + single[k : k + count]
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    # The smallest hash of each window; of equal ones, the first.
    lowest, width, span = (mixed & ~PLACE) | np.arange(count, dtype=np.uint64), 1, window - size + 1
    while width < span:
        step = min(width, span - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    at = (lowest & PLACE).astype(np.int64)
    cuts = np.flatnonzero(at[1:] != at[:-1]) + 1
    firsts = np.concatenate(([0], cuts))
    return firsts, np.concatenate((cuts, [windows])), mixed[at[firsts]].view(np.int64)


def _words(text: str | None) -> list[bytes]:
    # Splitting bytes takes the six ASCII white space characters only.
    return (text or "").encode("utf-8", "surrogatepass").split()


def _passages(repeated: DataFrame, window: int) -> DataFrame:
    """The passages of every document that lie around repeated anchors, each with its place.

    Around a crowded anchor every window is a passage with a key of its own. Of
    equal passages in a partition only the first in the corpus goes on, so a
    common one reaches its shard about once per partition.
    """
    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        hashes, held = _WordHashes(), {}
        for doc_id, row, text, anchors, crowded in rows:
            words, anchors, crowded = _words(text), set(anchors), set(crowded)
            for first, end, key in zip(*(part.tolist() for part in _anchored_runs(words, window, hashes))):
                if key not in anchors:
                    continue
                pieces = [(first, end + window - 1)] if key not in crowded else [(start, start + window) for start in range(first, end)]
                for start, stop in pieces:
                    passage = b" ".join(words[start:stop])
                    place = (doc_id is not None, doc_id, row, start)
                    known = held.get(passage)
                    if known is None or place < known[1]:
                        held[passage] = (key if key not in crowded else xxhash.xxh64_intdigest(passage) - (1 << 63), place)
            if len(held) > HELD_PASSAGES:
                yield from ((key, passage, *place[1:]) for passage, (key, place) in held.items())
                held = {}
        yield from ((key, passage, *place[1:]) for passage, (key, place) in held.items())

    return map_rows(repeated, cut, {"key": "long", "passage": "binary", "doc_id": "long", "row": "long", "start": "int"})


def _new_windows(passages: DataFrame, window: int) -> DataFrame:
    """Runs (row, first, end) of windows that stand nowhere earlier, by one automaton for each key."""
    def read(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(rows, key=lambda row: row[0]):
            automaton, known = None, set()
            for _, passage, row, start in group:
                if passage in known:
                    continue
                words = passage.split()
                stop = start + len(words) - window + 1
                if not known:
                    yield row, start, stop
                else:
                    if automaton is None:  # most keys have one passage, which needs no automaton
                        automaton = SuffixAutomaton()
                        automaton.add(next(iter(known)).split())
                    lengths = islice(automaton.matching_statistics(words), window - 1, None)
                    for new, run in groupby(enumerate(lengths, start), key=lambda at: at[1] < window):
                        if new:
                            run = list(run)
                            yield row, run[0][0], run[-1][0] + 1
                    automaton.add(words)
                known.add(passage)

    ordered = passages.repartition("key").sortWithinPartitions("key", "doc_id", "row", "start")
    return map_rows(ordered.select("key", "passage", "row", "start"), read, {"row": "long", "first": "int", "end": "int"})


def _covered(words: list[bytes], window: int, anchors: set[int], new: list[dict], hashes: _WordHashes) -> np.ndarray:
    """Which words lie under a window that has a repeated anchor and is not new."""
    repeats = np.zeros(max(0, len(words) - window + 1), dtype=bool)
    for first, end, key in zip(*(part.tolist() for part in _anchored_runs(words, window, hashes))):
        if key in anchors:
            repeats[first:end] = True
    for run in new:
        repeats[run["first"] : run["end"]] = False
    steps = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.flatnonzero(repeats)
    steps[starts] += 1
    steps[starts + window] -= 1
    return np.cumsum(steps)[:-1] > 0


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, id_column: str = "doc_id", text_column: str = "text", crowded: int = CROWDED
) -> DataFrame:
    """Return (id, n_words, n_removed, kept) for every document; ``kept`` joins the remaining words by one space.

    Words are runs of anything but ASCII white space, compared as written. Ids
    are whole numbers; a null id comes before all others. Null, empty and blank
    texts have no words. A row repeated with the same id and text stands in the
    same place as its copy, so neither is earlier; different texts under one id
    count as different documents in a fixed order. Other columns are ignored.
    """
    spark = docs.sparkSession

    @F.pandas_udf("array<long>")
    def anchors(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = _WordHashes()
        for texts in batches:
            yield pd.Series([_anchored_runs(_words(t), window, hashes)[2] for t in texts], dtype=object)

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    texts = texts.withColumn("row", F.xxhash64("doc_id", "text"))
    found = materialize(spark, texts.select("row", anchors("text").alias("anchors")), "passage-anchors")
    places = found.select("row", F.explode("anchors").alias("anchor"))
    again = places.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    of_row = places.join(again.hint("merge"), "anchor").groupBy("row").agg(
        F.collect_set("anchor").alias("anchors"), F.collect_set(F.when(F.col("n") >= crowded, F.col("anchor"))).alias("crowded")
    )
    # Both uses of this join read the same shuffled texts.
    known = texts.join(of_row.hint("merge"), "row", "left").select("doc_id", "row", "text", "anchors", "crowded")
    new = _new_windows(_passages(known.where("anchors is not null"), window), window)
    new = new.groupBy("row").agg(F.collect_list(F.struct("first", "end")).alias("new"))

    def keep(rows: Iterator[tuple]) -> Iterator[tuple]:
        hashes = _WordHashes()
        for doc_id, text, anchors, new in rows:
            words = _words(text)
            removed = 0
            if anchors is not None:
                covered = _covered(words, window, set(anchors), new or [], hashes)
                removed = int(covered.sum())
                words = list(compress(words, (~covered).tolist()))
            yield doc_id, removed + len(words), removed, b" ".join(words).decode("utf-8", "surrogatepass")

    placed = known.join(new.hint("merge"), "row", "left").select("doc_id", "text", "anchors", "new")
    return map_rows(placed, keep, {id_column: "long", "n_words": "long", "n_removed": "long", "kept": "string"})

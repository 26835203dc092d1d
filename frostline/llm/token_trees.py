"""Token counts that follow edits without tokenising the whole text again.

A text is cut into leaves of some hundred characters, always where a blank
follows a word, since no token spans that place. A segment tree keeps the number
of characters and tokens below every node. An edit tokenises only the leaves it
touches and one more on each side, whose outer borders it cannot have moved,
cuts that region into leaves again and updates the sums from there to the root.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.tokens import encode, load_encoding, read_vocabulary

LEAF_CHARS = 128
BORDER = re.compile(r"(?<=\S)(?=[ \n])")
TREE_TYPE = "array<array<int>>"
EDIT_TYPE = "array<struct<start:int,deleted:int,inserted:string>>"


def _leaves(text: str, encoding) -> np.ndarray:
    """Characters (row 0) and tokens (row 1) of each leaf; an empty text is one empty leaf."""
    cuts, at = [0], LEAF_CHARS
    while (found := BORDER.search(text, at)) and found.start() < len(text):
        cuts.append(found.start())
        at = found.start() + LEAF_CHARS
    cuts.append(len(text))
    return np.array([(b - a, len(encode(encoding, text[a:b]))) for a, b in zip(cuts, cuts[1:])], dtype=np.int64).T


def _sums_over(leaves: np.ndarray) -> np.ndarray:
    size = 1 << max(0, leaves.shape[1] - 1).bit_length()
    sums = np.zeros((2, 2 * size), dtype=np.int64)
    sums[:, size : size + leaves.shape[1]] = leaves
    while size > 1:
        sums[:, size // 2 : size] = sums[:, size : 2 * size : 2] + sums[:, size + 1 : 2 * size : 2]
        size //= 2
    return sums


class TokenTree:
    """Heap-ordered sums: node 1 is the root, ``k`` has the children ``2k`` and ``2k + 1``; row 0 counts characters, row 1 tokens."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums

    @classmethod
    def build(cls, text: str, encoding) -> TokenTree:
        return cls(_sums_over(_leaves(text, encoding)))

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def _leaf_at(self, place: int) -> tuple[int, int]:
        """Leaf that holds the character at ``place``, and where the leaf starts."""
        node, start, size = 1, 0, self.sums.shape[1] // 2
        while node < size:
            node *= 2
            if place >= start + self.sums[0, node] and self.sums[0, node + 1]:
                start += int(self.sums[0, node])
                node += 1
        return node, start

    def edit(self, text: str, start: int, deleted: int, inserted: str, encoding) -> tuple[str, int]:
        """Replace ``deleted`` characters from ``start``; returns the new text and the number of characters tokenised."""
        start = min(max(start, 0), len(text))
        stop = min(start + max(deleted, 0), len(text))
        _, low = self._leaf_at(start)
        first, low = self._leaf_at(max(low - 1, 0))
        last, high = self._leaf_at(stop)
        last, high = self._leaf_at(min(high + int(self.sums[0, last]), max(len(text) - 1, 0)))
        high += int(self.sums[0, last])
        region = text[low:start] + inserted + text[stop:high]
        leaves, size = _leaves(region, encoding), self.sums.shape[1] // 2
        if leaves.shape[1] > last - first + 1:  # more leaves than before: the tree is laid out anew, without tokenising the rest
            every = np.hstack([self.sums[:, size:first], leaves, self.sums[:, last + 1 :]])
            self.sums = _sums_over(every[:, every[0] > 0])
            return text[:start] + inserted + text[stop:], len(region)
        self.sums[:, first : last + 1] = 0
        self.sums[:, first : first + leaves.shape[1]] = leaves
        while first > 1:
            first, last = first // 2, last // 2
            below = self.sums[:, 2 * first : 2 * last + 2]
            self.sums[:, first : last + 1] = below[:, ::2] + below[:, 1::2]
        return text[:start] + inserted + text[stop:], len(region)


def plant_trees(docs: DataFrame, vocabulary_path: str, text_column: str = "text", tree_column: str = "tree") -> DataFrame:
    """Add the token tree of every text; its second row starts with 0 and the token count. A null text counts as empty."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @F.pandas_udf(TREE_TYPE)
    def trees(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = load_encoding(vocabulary.value)
        for texts in batches:
            yield pd.Series([TokenTree.build(t or "", encoding).sums.tolist() for t in texts], dtype="object")

    return docs.withColumn(tree_column, trees(F.col(text_column)))


def recount_tokens(
    docs: DataFrame, vocabulary_path: str, id_column: str = "doc_id", text_column: str = "text",
    tree_column: str = "tree", edits_column: str = "edits",
) -> DataFrame:
    """Apply each row's edits in order; returns (id, text, tree, n_tokens_before, n_tokens, tokenised_chars).

    ``edits_column`` has the type ``EDIT_TYPE``, positions counting from 0 in
    the text as the edits before left it; positions outside the text are moved
    to its nearest end, and null edits or a null list change nothing.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(tree_column).alias("tree"), F.col(edits_column).alias("edits"))
    kind = source.schema["id"].dataType.simpleString()

    def edited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(vocabulary.value)
        for batch in batches:
            out = []
            for doc, text, sums, edits in batch.itertuples(index=False):
                tree, text, tokenised = TokenTree(np.array([list(row) for row in sums])), text or "", 0
                before = tree.tokens
                for edit in edits if edits is not None else ():
                    if edit is not None:
                        text, chars = tree.edit(text, edit["start"] or 0, edit["deleted"] or 0, edit["inserted"] or "", encoding)
                        tokenised += chars
                out.append((doc, text, tree.sums.tolist(), before, tree.tokens, tokenised))
            yield pd.DataFrame(out, columns=["id", "text", "tree", "n_tokens_before", "n_tokens", "tokenised_chars"])

    result = source.mapInPandas(edited, f"id {kind}, text string, tree {TREE_TYPE}, n_tokens_before long, n_tokens long, tokenised_chars long")
    return result.withColumnRenamed("id", id_column)

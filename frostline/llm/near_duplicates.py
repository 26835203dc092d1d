"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Every pair of fingerprints within the radius is found. Fingerprints are cut
into blocks, and two that differ in at most ``r`` bits agree on all but ``r``
blocks; so each fingerprint joins one shard per choice of agreeing blocks, and
each shard holds a BK-tree of its own. A tree keeps children by their integer
distance to the parent, and a search follows only edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import re
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.components import connect
from frostline.session import materialize

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile("[^\x20\x09-\x0d]+")
HASH_SEED = 42
# Bits of a fingerprint added up at once, so that a very long text needs little memory.
HASHES_AT_ONCE = 1 << 16
# A shard above this many fingerprints is dealt anew by finer blocks.
SHARD_LIMIT = 4096


def simhash(text: str | None, shingle: int) -> int:
    """64-bit SimHash over word shingles, repeats included; a bit is set when over half the hashes set it.

    Words are runs of anything but ASCII white space, A-Z lower-cased. Fewer
    words than ``shingle`` form one shingle; no word at all gives zero.
    """
    words = WORD.findall((text or "").translate(ASCII_LOWER))
    if not words:
        return 0
    joined = " ".join(words).encode("utf-8", "surrogatepass")
    count = max(1, len(words) - shingle + 1)
    ends = np.cumsum([len(w.encode("utf-8", "surrogatepass")) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[: count - 1] + 1)).tolist()
    ends = ends[-count:].tolist()
    digest = xxhash.xxh64_intdigest
    total = np.zeros(64, dtype=np.int64)
    for k in range(0, count, HASHES_AT_ONCE):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[k : k + HASHES_AT_ONCE], ends[k : k + HASHES_AT_ONCE])], dtype=">u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(total * 2 > count).tobytes(), "big", signed=True)


def _distance(a: int, b: int) -> int:
    """Bits in which two signed 64-bit numbers differ."""
    return ((a ^ b) & 0xFFFFFFFFFFFFFFFF).bit_count()


class BKTree:
    """Fingerprints as a tree whose edges carry the Hamming distance between child and parent."""

    def __init__(self, root: int):
        self.root = (root, {})

    def search_and_add(self, value: int, radius: int) -> list[int]:
        """All stored values within ``radius`` of ``value``, which is then added."""
        found, open_nodes, place = [], [self.root], None
        node = self.root
        while place is None:
            distance = _distance(node[0], value)
            child = node[1].get(distance)
            if child is None:
                place = (node[1], distance)
            else:
                node = child
        while open_nodes:
            stored, children = open_nodes.pop()
            distance = _distance(stored, value)
            if distance <= radius:
                found.append(stored)
            open_nodes.extend(child for edge, child in children.items() if distance - radius <= edge <= distance + radius)
        place[0][place[1]] = (value, {})
        return found


def _tree_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect the values within the radius: each value and one of every cluster it touches."""
    parent = {values[0]: values[0]}

    def top(v: int) -> int:
        while parent[v] != v:
            parent[v] = v = parent[parent[v]]
        return v

    tree, links = BKTree(values[0]), []
    for value in values[1:]:
        parent[value] = value
        for near in tree.search_and_add(value, radius):
            a, b = top(near), top(value)
            if a != b:
                parent[b] = a
                links.append((near, value))
    return links


def _block_masks(blocks: int, radius: int) -> list[int]:
    """Bit masks of every choice of ``blocks - radius`` of ``blocks`` nearly equal blocks, as signed numbers."""
    cuts = [round(64 * k / blocks) for k in range(blocks + 1)]
    masks = [(1 << cuts[k + 1]) - (1 << cuts[k]) for k in range(blocks)]
    chosen = [sum(c) for c in combinations(masks, blocks - radius)]
    return [m - (1 << 64) if m >> 63 else m for m in chosen]


def _in_shards(fingerprints: DataFrame, blocks: int, radius: int) -> DataFrame:
    """One row per fingerprint and shard it belongs to; shards of one member are left out."""
    keys = [F.struct(F.lit(k).alias("choice"), F.col("fp").bitwiseAND(F.lit(mask)).alias("part")) for k, mask in enumerate(_block_masks(blocks, radius))]
    return fingerprints.select("fp", F.explode(F.array(*keys)).alias("key")).select("key.*", "fp")


def _linked_in_shards(dealt: DataFrame, radius: int) -> DataFrame:
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, members = None, []

        def closed() -> list[tuple[int, int]]:
            return _tree_links(members, radius) if len(members) > 1 else []

        for batch in batches:
            out = []
            for choice, part, fp in zip(batch["choice"].tolist(), batch["part"].tolist(), batch["fp"].tolist()):
                if (choice, part) != key:
                    out += closed()
                    key, members = (choice, part), []
                members.append(fp)
            yield pd.DataFrame(out, columns=["a", "b"], dtype="int64")
        yield pd.DataFrame(closed(), columns=["a", "b"], dtype="int64")

    sorted_shards = dealt.repartition("choice", "part").sortWithinPartitions("choice", "part", "fp")
    return sorted_shards.mapInPandas(links, "a long, b long")


def link_fingerprints(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``fp`` within ``radius`` bits of each other.

    A shard above ``SHARD_LIMIT`` members, which a dense group of near copies
    can fill, is dealt anew by blocks of four bits. Members of such a shard
    differ only in ``radius`` blocks, so it has at most ``16 ** radius`` of them.
    """
    spark = fingerprints.sparkSession
    dealt = materialize(spark, _in_shards(fingerprints, radius + 2, radius), "fingerprint-shards")
    sizes = dealt.groupBy("choice", "part").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    sizes = materialize(spark, sizes, "shard-sizes")
    usual = dealt.join(sizes.where(F.col("members") <= SHARD_LIMIT).drop("members"), ["choice", "part"])
    links = _linked_in_shards(usual, radius)
    large = sizes.where(F.col("members") > SHARD_LIMIT).drop("members")
    if large.isEmpty():
        return links
    crowded = dealt.join(large, ["choice", "part"], "left_semi").select("fp").distinct()
    return links.union(_linked_in_shards(_in_shards(crowded, 16, radius), radius))


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, radius: int = 3, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Return (id, fp, component_id) for every document.

    Documents link when their fingerprints differ in at most ``radius`` bits,
    and ``component_id`` is the smallest id reachable over links, the document's
    own included. Texts that are null, empty or blank have fingerprint zero and
    link like any other. Ids must be numbers and unique; other columns of
    ``docs`` are ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    prints = materialize(spark, docs.select(F.col(id_column).alias("id"), fingerprint(F.col(text_column)).alias("fp")), "fingerprints")
    distinct = materialize(spark, prints.groupBy("fp").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    links = materialize(spark, link_fingerprints(distinct.select("fp"), radius), "fingerprint-links")
    first = distinct.select(F.col("fp").alias("a"), F.col("first_id").alias("id_a"))
    second = distinct.select(F.col("fp").alias("b"), F.col("first_id").alias("id_b"))
    by_id = links.join(first, "a").join(second, "b").select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    roots = connect(by_id)
    groups = distinct.join(roots, distinct["first_id"] == roots["node"], "left").select(
        "fp", F.coalesce("root", "first_id").alias("component_id")
    )
    return prints.join(groups, "fp").select(F.col("id").alias(id_column), "fp", "component_id")

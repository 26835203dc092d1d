"""Shared beginnings of conversations as a trie, with totals for every subtree.

Every distinct sequence of first turns is a node. Subtree totals come from
parallel tree contraction. The turns that only one conversation has form a
chain whose totals are known, so it is cut to its top at once. On the rest,
each round rakes: a node whose children all have totals gets its own. It also
compresses: a node with one open child points past it to where the chain goes
on, which halves all chains. A node that was skipped this way gets its total
when the end of its chain has one, so the rounds grow with the logarithm of the
number of nodes, however deep the trie is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.streams import map_rows
from frostline.session import materialize

ROOT = hashlib.sha256(b"").digest()[:16]


def turn_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and number of first turns: conv_id, depth, node, parent, words, last.

    ``node`` is a digest of the roles and texts so far, ``words`` counts those of
    the latest text, and ``last`` marks the whole conversation.
    """
    def chain(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, key=lambda row: row[0]):
            depth, parent, node, words = 0, None, ROOT, 0
            for _, content, count in group:
                if content is None:  # the row that stands for the conversation itself
                    continue
                yield conv_id, depth, node, parent, words, 0
                depth, parent, words = depth + 1, node, count
                node = hashlib.sha256(node + content).digest()[:16]
            yield conv_id, depth, node, parent, words, 1

    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.unhex(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256))
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.struct(role, F.substring(text, 1, 32), content).alias("tie"),
        content.alias("content"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    ids = conversations.select(F.col("conv_id").cast("long")).distinct()
    ordered = rows.unionByName(ids, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "tie")
    columns = {"conv_id": "long", "depth": "long", "node": "binary", "parent": "binary", "words": "long", "last": "int"}
    return map_rows(ordered.select("conv_id", "content", "words"), chain, columns)


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node, in ascending order with commas between; ids stream through one by one."""
    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        for node, group in groupby(rows, key=lambda row: row[0]):
            total, comma = hashlib.sha256(), ""
            for _, conv_id in group:
                total.update(f"{comma}{conv_id}".encode())
                comma = ","
            yield node, total.hexdigest()

    ordered = ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    return map_rows(ordered, digest, {"node": "binary", "ends_sha256": "string"})


def _look_ahead(chained: DataFrame, ahead: DataFrame) -> DataFrame:
    """Add to each node the share of its goal and go on to the goal's own; a goal without one has its total."""
    found = ahead.select(
        F.struct("conv_id", "depth").alias("goal"), F.col("open").alias("_open"), F.col("leaves").alias("_leaves"), F.col("saved").alias("_saved"), F.col("goal").alias("_goal")
    )
    return chained.join(found, "goal", "left").select(
        "conv_id", "depth", "parent_conv_id", (F.col("leaves") + F.coalesce("_leaves", F.lit(0))).alias("leaves"), (F.col("saved") + F.coalesce("_saved", F.lit(0))).alias("saved"),
        F.coalesce("_open", "open").alias("open"), "children", F.when(F.col("_open").isNull(), F.col("goal")).otherwise(F.col("_goal")).alias("goal"),
    )


def _contract(tree: DataFrame) -> DataFrame:
    """Totals (conv_id, depth, leaves, saved) of every node of ``tree``.

    ``tree`` has a node's key (conv_id, depth), its parent_conv_id, its own share
    of leaves and saved, and its open children: their number and the exclusive
    or of their conv_id. With one left, that is the child itself. ``goal`` is
    where a node's chain goes on: total of node = its share + total of goal.
    """
    spark = tree.sparkSession
    goal = F.when(F.col("open") == 1, F.struct(F.col("children").alias("conv_id"), (F.col("depth") + 1).alias("depth")))
    state = materialize(spark, tree.withColumn("goal", goal), "trie-round")
    done = []
    while True:
        # Open nodes only; those that got their totals in this round are kept aside.
        ready = state.where("open = 0")
        done.append(ready.select("conv_id", "depth", "leaves", "saved"))
        waiting = state.where("open > 0")
        if waiting.isEmpty():
            break
        # Rake: nodes that wait for several children take in those that are ready.
        raked = ready.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
            F.count(F.lit(1)).alias("_n"), F.bit_xor("conv_id").alias("_children"), F.sum("leaves").alias("_leaves"), F.sum("saved").alias("_saved")
        )
        branching = waiting.where("goal is null").join(raked, ["conv_id", "depth"], "left").fillna(0, ["_n", "_children", "_leaves", "_saved"]).select(
            "conv_id", "depth", "parent_conv_id", (F.col("leaves") + F.col("_leaves")).alias("leaves"), (F.col("saved") + F.col("_saved")).alias("saved"),
            (F.col("open") - F.col("_n")).alias("open"), F.col("children").bitwiseXOR(F.col("_children")).alias("children"),
        ).withColumn("goal", goal)
        # A chain whose goal is ready has its total; the others compress, taking over their goal's share and goal.
        chained = _look_ahead(waiting.where("goal is not null"), ready)
        moving = chained.where("open > 0")
        chained = chained.where("open = 0").unionByName(_look_ahead(moving, moving))
        state = materialize(spark, branching.unionByName(chained), "trie-round")
    totals = done[0]
    for part in done[1:]:
        totals = totals.unionByName(part)
    return totals


def build_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every node of the trie of ``turns`` (conv_id, turn, role, text), the empty beginning included.

    Returns per node: conv_id, the smallest that starts with it; depth;
    parent_conv_id, null for the root; n_convs that start with it; n_children;
    n_leaves below it, itself included; saved_tokens, the words that need not be
    computed again below it when shared turns are read once; and ends_sha256, a
    digest of the ids that end there. (conv_id, depth) is a node's key.

    ``conversations`` lists all conv_id, so that those without any turn count
    too. Turns are ordered by number, nulls first, ties by role and text. A null
    role or text counts as empty. Other columns are ignored, and without
    conversations there is no node.
    """
    spark = turns.sparkSession
    prefixes = materialize(spark, turn_prefixes(turns, conversations), "turn-prefixes")
    nodes = prefixes.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *[F.max(c).alias(c) for c in ("depth", "parent", "words")]
    )
    nodes = materialize(spark, nodes, "trie-nodes")
    shared = F.col("n_convs") > 1
    below = nodes.groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"), F.count_if(shared).alias("open"), F.bit_xor(F.when(shared, F.col("conv_id"))).alias("children")
    )
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    placed = nodes.join(below, "node", "left").fillna(0, ["n_children", "open", "children"]).join(above, "parent", "left").drop("parent")
    placed = materialize(spark, placed, "trie-places")
    own_leaves = F.greatest(F.col("n_children") - F.col("open"), (F.col("n_children") == 0).cast("long"))
    tree = placed.where(shared).select(
        "conv_id", "depth", "parent_conv_id", own_leaves.alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"), "open", "children"
    )
    totals = _contract(tree)
    ends = _end_digests(prefixes.where("last = 1"))
    return placed.join(totals, ["conv_id", "depth"], "left").join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.coalesce("leaves", F.lit(1)).alias("n_leaves"),
        F.coalesce("saved", F.lit(0)).alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )

"""Conversation tries against a plain tree walk. All turns are made up for the tests."""

import hashlib
import random

from frostline.llm.turn_tries import build_trie


def walked_trie(conversations):
    """All nodes by sequences of first turns; totals by looking at every node below."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    out = set()
    parents = {node[:-1] for node in members if node}
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = sorted(i for i in ids if len(conversations[i]) == len(node))
        out.add((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
            sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode().split()) for n in below if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return out


def trie_of(spark, conversations):
    rows = [(c, k, role, text, 9) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return {tuple(r) for r in build_trie(turns, ids).collect()}


def test_trie_equals_a_plain_walk(spark):
    rng = random.Random(11)
    conversations = {}
    for c in range(60):
        start = conversations[rng.choice(list(conversations))] if conversations and rng.random() < 0.8 else []
        start = start[: rng.randint(0, len(start))]
        conversations[c * 3] = start + [(rng.choice("ua"), rng.choice(["yes", "no way", "", "a b\tc", "é 日本"])) for _ in range(rng.randint(0, 3))]
    # A long chain with a branch near its end, and copies of it.
    chain = [("u", f"turn {k}") for k in range(70)]
    conversations |= {500: chain, 501: chain, 502: chain[:60], 503: chain[:65] + [("a", "end")] * 2, 504: chain[:65] + [("a", "end")] * 2}
    assert trie_of(spark, conversations) == walked_trie(conversations)


def test_nulls_repeated_rows_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, None, None, "a"), (1, 0, "u", None), (2, 5, "", "a"), (2, 6, "u", ""), (2, 6, "u", "")], "conv_id long, turn long, role string, text string")
    ids = turns.select("conv_id")
    rows = {(r.conv_id, r.depth, r.n_convs, r.n_leaves, r.saved_tokens) for r in build_trie(turns, ids).collect()}
    assert rows == {(1, 0, 2, 1, 1), (1, 1, 2, 1, 1), (1, 2, 2, 1, 0), (2, 3, 1, 1, 0)}
    assert build_trie(turns.limit(0), ids.limit(0)).count() == 0
    assert [tuple(r)[:7] for r in build_trie(turns.limit(0), ids).collect()] == [(1, 0, None, 2, 0, 1, 0)]

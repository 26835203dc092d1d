"""Removal of repeated passages against a plain comparison of all windows. All texts are made up for the tests."""

import random

import pytest

from frostline.llm.passages import SuffixAutomaton, remove_repeated_passages


def plain_removal(texts, window):
    """Words, removed words and kept text of each text, by a table of all windows seen so far."""
    seen, out = set(), []
    for text in texts:
        words = (text or "").encode().split()
        gone = set()
        for k in range(len(words) - window + 1):
            run = tuple(words[k : k + window])
            if run in seen:
                gone.update(range(k, k + window))
            seen.add(run)
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        out.append((len(words), len(gone), kept))
    return out


def made_up_texts(seed):
    rng = random.Random(seed)
    many = [f"w{k}" for k in range(400)]
    passages = [" ".join(rng.choices(many, k=rng.randint(10, 70))) for _ in range(8)]
    texts = [None, "", " \n", "one", "a " * 3000, "b " * 15, "a b " * 40, "nb sp\x1ctail " * 12]
    for _ in range(150):
        parts = [" ".join(rng.choices(many, k=rng.randint(0, 50))), rng.choice(passages), " ".join(rng.choices("xyz", k=30)), rng.choice(passages)]
        rng.shuffle(parts)
        texts.append("\t ".join(parts))
    return texts + texts[8:40] + ["日本語 ñ 😀 " * 30] * 2


def test_matching_statistics_by_brute_force():
    rng = random.Random(3)
    for _ in range(200):
        known = [rng.choices("abc", k=rng.randint(0, 12)) for _ in range(3)]
        automaton = SuffixAutomaton()
        for words in known:
            automaton.add(words)
        runs = {tuple(w[a:b]) for w in known for a in range(len(w)) for b in range(a, len(w) + 1)} | {()}
        query = rng.choices("abcd", k=15)
        expected = [max(n for n in range(end + 1) if tuple(query[end - n : end]) in runs) for end in range(1, 16)]
        assert list(automaton.matching_statistics(query)) == expected


@pytest.mark.parametrize("crowded", [5000, 3])
def test_repeated_passages_are_removed_as_by_comparing_all_windows(spark, crowded):
    texts = made_up_texts(crowded)
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], "doc_id long, text string, row string, n long").repartition(5)
    rows = remove_repeated_passages(docs, crowded=crowded).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == plain_removal(texts, 20)


def test_null_ids_repeated_rows_and_empty_tables(spark):
    text = " ".join(f"w{k}" for k in range(25))
    docs = spark.createDataFrame([(5, text), (5, text), (None, "z " + text), (7, text)], "doc_id long, text string")
    rows = remove_repeated_passages(docs.where("doc_id is not null")).collect()
    assert sorted((r.doc_id, r.n_removed) for r in rows) == [(5, 0), (5, 0), (7, 25)]
    rows = remove_repeated_passages(docs).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 0), (5, 25), (5, 25), (7, 25)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0

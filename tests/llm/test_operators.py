"""Corpus operators against brute force, exact round trips and held-out rows. All texts are made up for the tests."""

import collections
import itertools
import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from frostline.llm import decontamination, fingerprints, html_text, jobs, near_duplicates, packing, quality, sharding, token_trees, toxicity, urls
from frostline.llm.html_samples import DROPPED, sample_pages
from frostline.llm.tokens import default_tokenizer, encode, load_encoding, read_vocabulary

SYLLABLES = ["ra", "ten", "lo", "mi", "sor", "ka", "ve", "du", "pen", "ist"]
# Texts that any column may hold: null, empty, blank, one word, repeated, very long, without blanks, other scripts.
ODD = [None, "", " \n\t", "word", "word", "a " * 30_000, "x" * 5_000, "日本語 текст ñandú 😀", "it's 12,5%\r\n\x1c end ", "<|endoftext|> as text"]


def prose(seed, words=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def documents(spark, texts):
    """A document table with columns that clash with names the operators use."""
    rows = [(k, t, "x", "y", "z") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, size string, id string")


def test_minimax_capacity_is_the_smallest_by_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(60):
        sizes, parts = rng.integers(1, 30, rng.integers(1, 9)), int(rng.integers(1, 5))
        best = min(
            max(sum(sizes[a:b]) for a, b in zip([0, *cuts], [*cuts, len(sizes)]))
            for cuts in itertools.combinations_with_replacement(range(len(sizes) + 1), parts - 1)
        )
        ends = sharding.minimax_cuts(sizes, parts)
        assert len(ends) == parts and ends[-1] == len(sizes) and ends == sorted(ends)
        assert max(sum(sizes[a:b]) for a, b in zip([0, *ends], ends)) == best


def test_shards_hold_every_document_once_and_copies_together(spark):
    texts = [prose(k) for k in range(300)] + [prose(0)] * 100 + ODD
    rows = sharding.shard_by_bytes(documents(spark, texts), 8).toPandas()
    assert sorted(rows["doc_id"]) == list(range(len(texts)))
    assert rows.groupby("text_crc32")["shard"].nunique().max() == 1
    for _, slots in rows.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert rows.set_index("doc_id")["size"][len(texts) - 3] == 16 + len(ODD[-3].encode())
    assert sharding.shard_by_bytes(documents(spark, []), 8).count() == 0


def plain_simhash(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, linked):
    root = list(range(len(values)))
    for a in range(len(values)):
        for b in range(a):
            if linked(values[a], values[b]):
                x, y = root[a], root[b]
                root = [min(x, y) if r in (x, y) else r for r in root]
    return root


def test_near_duplicates_equal_brute_force(spark):
    texts = []
    for k in range(25):
        base = prose(k, 200).split()
        texts += [" ".join(base), " ".join(base), " ".join(base[:-1] + ["changed"]), " ".join(base[3:])]
    texts += ODD
    rows = near_duplicates.near_duplicate_groups(documents(spark, texts)).toPandas().sort_values("doc_id")
    expected = [plain_simhash(t) for t in texts]
    assert [v % (1 << 64) for v in rows["fp"]] == expected
    assert rows["component_id"].tolist() == components(expected, lambda a, b: (a ^ b).bit_count() <= 3)
    assert near_duplicates.near_duplicate_groups(documents(spark, [])).count() == 0


def test_crowded_shards_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SHARD_LIMIT", 5)
    rng = random.Random(3)
    values = sorted({sum(1 << b for b in rng.sample(range(12), rng.randint(0, 6))) for _ in range(150)} | {1 << 62, (1 << 62) + 15})
    frame = spark.createDataFrame([(v,) for v in values], "fp long")
    links = [tuple(r) for r in near_duplicates.link_fingerprints(frame, 2).collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    at = {v: k for k, v in enumerate(values)}
    pairs = {(at[a], at[b]) for a, b in links} | {(at[b], at[a]) for a, b in links}
    assert components(range(len(values)), lambda a, b: (a, b) in pairs) == components(values, lambda a, b: (a ^ b).bit_count() <= 2)


def test_packing_is_a_round_trip(spark):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(default_tokenizer())
    texts = [prose(k, 5 + 7 * k) for k in range(60)] + [prose(5, 40)] * 30 + ["one  <|endoftext|>\n two<|endoftext|><|endoftext|>"] + ODD
    rows = packing.pack_documents(documents(spark, texts), default_tokenizer(), capacity=256).toPandas()
    for doc, pieces in rows.sort_values("piece").groupby("doc_id"):
        ids = np.array([*plain.encode(texts[doc] or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert pieces["length"].sum() == len(ids) and (pieces["length"][1:] == 256).all()
        for piece in pieces.itertuples():
            assert zlib.crc32(ids[piece.start : piece.start + piece.length].tobytes()) == piece.ids_crc32
    for _, placed in rows.sort_values("offset").groupby("sequence_id"):
        ends = (placed["offset"] + placed["length"]).tolist()
        assert placed["offset"].tolist() == [0, *ends[:-1]] and ends[-1] <= 256
    room = []
    for length in sorted(rows["length"], reverse=True):
        fits = [k for k, free in enumerate(room) if free >= length]
        if not fits:
            room.append(256)
        room[fits[0] if fits else -1] -= length
    assert rows["sequence_id"].nunique() <= len(room), "first fit, longest first, needs no fewer sequences"
    assert packing.pack_documents(documents(spark, []), default_tokenizer()).count() == 0


def test_urls_follow_the_longest_rule_then_the_blocklist(spark):
    rules = {("com", "/"): "allow", ("example.com", "/en/"): "block", ("www.example.com", "/en/"): "allow"}
    cases = {
        "http://a.com/x": ("com/", "allow"), "http://a.com": (None, "allow"), "HTTP://EXAMPLE.com/en/1?q": ("example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com/en/", "allow"), "https://notexample.com/en/": ("com/", "allow"),
        "http://bad.org/x": (None, "block"), "http://sub.bad.org": (None, "block"), "bad.org/x": (None, "allow"), None: (None, "allow"), "": (None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string").withColumn("host", F.lit(1))
    rows = {r.page_id: (r.rule, r.verdict) for r in urls.judge_urls(pages, rules, [("bad.org", "")]).collect()}
    assert [rows[k] for k in range(len(cases))] == list(cases.values())


def test_equal_digests_are_told_apart_by_their_strings(spark, monkeypatch):
    monkeypatch.setattr(urls, "_digest", lambda text: len(text))
    monkeypatch.setattr(urls.xxhash, "xxh64_intdigest", lambda data: len(data))
    listed = urls.DigestList.publish(spark, [("bad.org", ""), ("mad.org", "")]).open()
    assert listed.longest(["mad.org", "sad.org", "bad.org"], ["", "", ""]) == ["mad.org", None, "bad.org"]


def test_benchmark_passages_are_found_and_clean_texts_left(spark):
    items = [(k, prose(100 + k, 30)) for k in range(10)] + [(10, "two words"), (11, None), (12, ""), (3, prose(103, 30))]
    edged = " ".join([*prose(100, 30).split()[:-2], "other", "end"])
    texts = [
        prose(1) + " " + prose(101, 30).upper().replace(" ", ", ") + " " + prose(2), edged, prose(3), "say two words now",
        " ".join(prose(105, 30).split()[:12]), prose(103, 30) + " " + prose(103, 30), *ODD,
    ]
    found = decontamination.find_benchmark_passages(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    rows = {(r.doc_id, r.item_id): round(r.similarity, 3) for r in found.collect()}
    assert rows == {(0, 1): 1.0, (1, 0): round(24 / 28, 3), (3, 10): 1.0, (5, 3): 1.0}
    assert decontamination.find_benchmark_passages(documents(spark, []), spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_benchmark_passages_are_found_in_any_order(spark):
    items = [prose(200 + k, 57).split() for k in range(12)]
    around = [prose(300 + k, 40).split() for k in range(24)]
    moved = [w[cut:] + w[:cut] for w, cut in zip(items, range(3, 57, 5))]
    texts = [around[2 * k] + m + around[2 * k + 1] for k, m in enumerate(moved)]

    def shingles(words):
        return collections.Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))

    expected = {}
    for k, (words, text) in enumerate(zip(items, texts)):
        a = shingles(words)
        likeness = [sum((a & b).values()) / sum((a | b).values()) for b in (shingles(text[s : s + 57]) for s in range(len(text) - 56))]
        if max(likeness) >= 0.8:
            expected[k, k] = round(max(likeness), 6)
    table = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string")
    found = decontamination.find_benchmark_passages(documents(spark, [" ".join(t) for t in texts]), table).collect()
    assert len(expected) > 8 and {(r.doc_id, r.item_id): round(r.similarity, 6) for r in found} == expected


def test_fingerprints_estimate_weighted_similarity(spark):
    texts, pairs = [], []
    for k in range(60):
        words = prose(k, 200).split()
        other = words[: 20 + 3 * k] + prose(900 + k, 180 - 3 * k).split()
        a, b = collections.Counter(words), collections.Counter(other)
        pairs.append(sum((a & b).values()) / sum((a | b).values()))
        texts += [" ".join(words), " ".join(other)]
    rows = fingerprints.sample_texts(documents(spark, texts + ODD), ["doc_id"])
    prints = dict(rows.collect())
    likeness = spark.createDataFrame([(k, prints[2 * k], prints[2 * k + 1]) for k in range(60)], "k int, a string, b string")
    got = dict(likeness.select("k", fingerprints.likeness(F.col("a"), F.col("b"))).collect())
    errors = np.array([got[k] - pairs[k] for k in range(60)])
    assert abs(errors.mean()) < 0.02 and np.abs(errors).mean() < 0.045 and np.abs(errors).max() < 0.16
    at = len(texts)
    assert prints[at] == prints[at + 1] == prints[at + 2] != prints[at + 3] == prints[at + 4]


def test_token_trees_count_as_a_full_encoding_does():
    encoding, rng = load_encoding(read_vocabulary(default_tokenizer())), random.Random(5)
    for start in [t or "" for t in ODD] + [prose(k, 400) for k in range(6)]:
        text, tree = start, token_trees.TokenTree.build(start, encoding)
        assert tree.tokens == len(encode(encoding, text))
        for _ in range(12):
            a, n = rng.randint(0, len(text)), rng.choice([0, 1, 9, 700])
            put = rng.choice(["", " ", "  \n ", "x", "'s", "<|endoftext|>", prose(rng.randint(0, 99), 60)])
            expected = text[:a] + put + text[a + n :]
            text, tokenised = tree.edit(text, a, n, put, encoding)
            assert text == expected and tree.tokens == len(encode(encoding, text))


def test_the_last_edit_at_one_place_costs_as_little_as_the_first():
    encoding = load_encoding(read_vocabulary(default_tokenizer()))
    text = prose(3, 15_000)
    tree, costs = token_trees.TokenTree.build(text, encoding), []
    for k in range(200):
        text, tokenised = tree.edit(text, 50_000 + k, 0, "x "[k % 2], encoding)
        costs.append(tokenised)
    assert tree.tokens == len(encode(encoding, text))
    assert max(costs) < 3 * costs[0]


def test_recount_table_with_null_edits(spark):
    docs = documents(spark, [prose(1), None, ""]).withColumn("edits", F.lit(None).cast(token_trees.EDIT_TYPE))
    rows = token_trees.recount_tokens(token_trees.plant_trees(docs, default_tokenizer()), default_tokenizer()).collect()
    assert all(r.n_tokens == r.n_tokens_before and r.tokenised_chars == 0 for r in rows) and len(rows) == 3


def test_toxicity_on_held_out_and_disguised_words(spark):
    insults, rng = ["grumbold", "fiztwick", "snarvex"], random.Random(2)
    rows = []
    for k in range(400):
        words = prose(k, 60).split()
        if k % 4 == 0:
            words[rng.randrange(60)] = insults[k // 4 % 3]
        rows.append((k, " ".join(words), int(k % 4 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(frame.where("doc_id < 280"), "text", "toxic")
    scored = toxicity.score_toxicity(frame.where("doc_id >= 280"), model).collect()
    assert np.mean([(r.score >= toxicity.THRESHOLD) == r.toxic for r in scored]) > 0.97
    disguised = ["you grum.bold", "s-n-a-r-v-e-x", "a f i z t w i c k here"]
    scores = [r.score for r in toxicity.score_toxicity(documents(spark, disguised + ODD), model).orderBy("doc_id").collect()]
    assert min(scores[:3]) >= toxicity.THRESHOLD and all(0 <= s < toxicity.THRESHOLD for s in scores[3:])
    nothing = toxicity.train_toxicity(frame.where("toxic = 0"), "text", "toxic")
    assert max(r.score for r in toxicity.score_toxicity(frame, nothing).collect()) < toxicity.THRESHOLD


def test_most_suspicious_words_are_taken_by_score():
    scores = np.array([0.5, 0.6, -np.inf, 0.1, 0.9, 0.8])
    assert toxicity._most_suspicious(scores, 0.5, most=2).tolist() == [4, 5]
    assert sorted(toxicity._most_suspicious(scores, 0.5)) == [0, 1, 4, 5]


def test_quality_on_held_out_rows(spark):
    junk = lambda k: [prose(k, 3) * 40, prose(k, 80).upper() + "!!", " ".join(w + "$$$" for w in prose(k, 80).split())][k % 3]
    rows = [(k, junk(k) if k % 5 == 0 else prose(k, 40 + k % 90), int(k % 5 > 0)) for k in range(500)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train_quality(frame.where("doc_id < 350"), "text", "quality")
    scored = quality.score_quality(frame.where("doc_id >= 350"), model).collect()
    assert np.mean([(r.score >= quality.THRESHOLD) == r.quality for r in scored]) > 0.97
    odd = quality.score_quality(documents(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd) and odd[0].score == odd[1].score


def test_copies_of_a_text_do_not_fill_the_training_sample(spark, monkeypatch):
    rows = [(prose(k, 10 + k), k % 2) for k in range(12)] * 20
    frame = spark.createDataFrame(rows, "text string, label int")
    monkeypatch.setattr(toxicity, "fit_toxicity", lambda documents, toxic: list(zip(map(tuple, documents), toxic)))
    monkeypatch.setattr(quality, "fit_quality", lambda values, good: list(zip(map(tuple, values), good)))
    sample = toxicity.train_toxicity(frame, "text", "label", max_per_class=5)
    assert len(sample) == len(set(sample)) == 10 and sum(toxic for _, toxic in sample) == 5
    sample = quality.train_quality(frame, "text", "label", max_documents=9)
    assert len(sample) == len(set(sample)) == 9


def test_extraction_on_unseen_layouts(spark):
    model, exact = html_text.train_article_model(), 0
    sources = sample_pages(200, seed=77)
    for source in sources:
        page = html_text.parse(source)
        wanted = [True] * len(page.tags)
        for k in range(1, len(wanted)):
            wanted[k] = wanted[page.parents[k]] and DROPPED not in page.attributes[k]
        exact += html_text.blocks_of(page, wanted) == html_text.extract_text(source, model)
    assert exact >= 0.85 * len(sources)
    page = """<html><script>var a = "<p>no</p>";</script><nav><a href=/>Menu</a></nav><article><h1>A &amp; B</h1><p>One
      <b>two</b><br>three<p>Four &lt; five</article><div class="comments"><p>Me too</p></div></html>"""
    odd = spark.createDataFrame([(0, page, 1), (1, None, 1), (2, "", 1), (3, "<p>" * 3000, 1)], "page_id long, html string, text int")
    texts = [r.text for r in html_text.extract_pages(odd, model).orderBy("page_id").collect()]
    assert texts == ["A & B\nOne two three\nFour < five", "", "", ""]


@pytest.mark.parametrize("job", [jobs.shard_corpus, jobs.judge_page_urls, jobs.extract_page_texts, jobs.pack_corpus, jobs.find_leaked_items])
def test_jobs_accept_odd_tables(spark, job):
    assert job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")).count() > 0


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.schema == docs.schema and 0 < kept.count() <= docs.count()
        assert kept.exceptAll(docs).isEmpty()
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() > docs.count() // 2


def test_fingerprints_keep_the_smallest_occurrence_without_costly_functions(spark):
    texts = ["tick", "tick tick tick", "tock tick tick"]
    rows = fingerprints.sample_texts(documents(spark, texts), ["doc_id"])
    # A logarithm per word and sample took most of the time on large corpora.
    assert "ln(" not in rows._jdf.queryExecution().optimizedPlan().toString().lower()
    prints, signed = dict(rows.collect()), lambda n: n - (1 << 64) if n >> 63 else n
    number = lambda value, size: (value & ((1 << 8 * size) - 1)).to_bytes(size, "little")
    for k, text in enumerate(texts):
        counts = collections.Counter(text.split())
        words = {w: xxhash.xxh64_intdigest(w.encode(), 42) for w in counts}
        units = [xxhash.xxh64_intdigest(number(n, 4), xxhash.xxh64_intdigest(number(words[w], 8), 42)) for w in counts for n in range(1, counts[w] + 1)]
        least = [min(signed(xxhash.xxh64_intdigest(number(s, 4), xxhash.xxh64_intdigest(number(u, 8), 42))) for u in units) for s in range(fingerprints.SAMPLES)]
        assert prints[k] == "".join(f"{v & 0xFFFFFFFF:08x}" for v in least)

"""Benchmark passages inside documents, by SimHash windows as long as the items.

Documents and items are compared by shingles of five words, in lower case and
without punctuation. A document's window can only reach the wanted similarity
with an item if it holds enough of the item's shingles, in whatever order, so
item-sized windows are placed wherever that many lie close enough together.
Each window gets a SimHash fingerprint and meets the
items of its length through blocks of that fingerprint: with one block more than
the radius, two fingerprints within the radius agree on at least one block, so
none is missed. The windows found are then compared with the item exactly.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.operators.joins import fits_broadcast
from frostline.session import materialize

SHINGLE = 5
SIMILARITY = 0.8
# Two texts at a similarity of 0.8 differ in about 10 of 64 bits; 20 leaves room for all but one pair in thousands.
RADIUS = 20
# Pairs of counters kept in one number while fingerprint bits are added up.
LANES = 0x0000000100000001
# Documents with windows, at most, that are sent to every executor.
BROADCAST_DOCUMENTS = 200_000


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits, in order."""
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    return F.filter(F.split(plain, " "), lambda w: w != "")


def _hashes(words: Column, size: int) -> Column:
    """Hash of every shingle of ``size`` words, in order; none for shorter texts.

    The words go through a list of one element, so that they are a variable in
    the inner function and Spark does not split the text again for every shingle.
    """
    def shingles(w: Column) -> Column:
        places = F.when(F.size(w) >= size, F.sequence(F.lit(0), F.size(w) - size)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda k: F.xxhash64(*[F.get(w, k + j if j else k) for j in range(size)]))

    return F.transform(F.array(words), shingles)[0]


def _simhash(frame: DataFrame, keys: list[str]) -> DataFrame:
    """Fingerprint of each group of ``keys`` over the rows' ``hash``, weighted by ``weight``.

    Each of 32 sums counts two bits at once, one in each half of a number.
    """
    sums = [F.sum(F.shiftrightunsigned("hash", k).bitwiseAND(F.lit(LANES)) * F.col("weight")).alias(f"_s{k}") for k in range(32)]
    total = frame.groupBy(*keys).agg(F.sum("weight").alias("total"), *sums)
    print_ = F.lit(0).cast("long")
    for k in range(32):
        low, high = F.col(f"_s{k}").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(f"_s{k}", 32)
        for bit, count in ((k, low), (k + 32, high)):
            value = (1 << bit) - (1 << 64 if bit == 63 else 0)
            print_ = print_.bitwiseOR(F.when(count * 2 > F.col("total"), F.lit(value)).otherwise(F.lit(0)).cast("long"))
    return total.select(*keys, "total", print_.alias("fp"))


def _blocks(radius: int) -> Column:
    """Each block of the fingerprint ``fp`` with its number; one block more than ``radius``."""
    cuts = [round(64 * k / (radius + 1)) for k in range(radius + 2)]
    return F.explode(F.array(*[
        F.struct(F.lit(k).alias("block"), F.shiftrightunsigned("fp", a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("value"))
        for k, (a, b) in enumerate(zip(cuts, cuts[1:]))
    ]))


def _crowded_starts(places: Column, needed: Column, span: Column) -> Column:
    """Starts of the windows of ``span`` shingles that end at one of the sorted ``places`` and hold ``needed`` of them.

    Among the windows most like an item, the first ends at one of its shingles:
    otherwise the window before it would be as good. So none is missed.
    """
    def starts(p: Column) -> Column:
        ends = F.filter(F.sequence(needed - 1, F.size(p) - 1), lambda k: F.get(p, k) - F.get(p, k - needed + 1) < span)
        return F.transform(ends, lambda k: F.greatest(F.lit(0), F.get(p, k) - span + 1))

    return F.transform(F.array(places), starts)[0]


def _place_windows(hits: DataFrame, similarity: float) -> DataFrame:
    """Return (doc, windows): where item-sized windows start in a text, from the places of the items' shingles.

    A window that shingles name by their own place in the item has them as
    ``votes``; of equally similar windows, the one with most votes is reported.
    """
    span = F.col("length") - F.col("size") + 1
    pair = ["doc", "item", "length", "size", "count"]
    start = F.greatest(F.lit(0), F.least(F.col("place") - F.col("at"), F.col("count") - span))
    named = hits.groupBy(*pair, start.alias("start")).agg(F.collect_set("place").alias("places"), F.count(F.lit(1)).alias("votes"))
    pairs = named.groupBy(*pair).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("places")))).alias("places"), F.collect_list(F.struct("start", "votes")).alias("named")
    )
    # Shared shingles that a window and an item of these sizes need for the similarity.
    needed = F.ceil((F.least(span, F.col("count")) + span) * F.lit(similarity / (1 + similarity)) - F.lit(1e-9)).cast("int")
    pairs = pairs.withColumn("needed", F.greatest(F.lit(1), needed)).where("size(places) >= needed")
    pairs = pairs.withColumn("crowded", _crowded_starts(F.col("places"), F.col("needed"), span)).where("size(crowded) > 0")
    unnamed = F.transform("crowded", lambda s: F.struct(s.alias("start"), F.lit(0).cast("long").alias("votes")))
    starts = pairs.select("doc", "size", "length", F.explode(F.concat("named", unnamed)).alias("w")).select("doc", "size", "length", "w.*")
    starts = starts.groupBy("doc", "size", "length", "start").agg(F.max("votes").alias("votes"))
    return starts.groupBy("doc").agg(F.collect_list(F.struct("size", "length", "start", "votes")).alias("windows"))


def find_benchmark_passages(
    docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY, radius: int = RADIUS,
    id_column: str = "doc_id", text_column: str = "text", item_id_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """Return (id, item id, start_word, similarity): the best window of every item in every document.

    The similarity is the weighted Jaccard similarity of word shingles, each
    weighing as often as it occurs; pairs below ``similarity`` are left out.
    Items of fewer than five words are looked for as one shingle of all their
    words. Null, empty and wordless texts match nothing. Items with equal words
    are compared once and all reported; repeated (id, text) rows count once.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    words = items.select(F.col(item_id_column).alias("item_id"), words_of(F.col(item_text_column)).alias("words")).where("size(words) > 0")
    texts = words.groupBy("words").agg(F.collect_set("item_id").alias("item_ids")).select(
        "item_ids", F.xxhash64("words").alias("item"), F.size("words").alias("length"), F.least(F.size("words"), F.lit(SHINGLE)).alias("size"), "words"
    )
    texts = materialize(spark, texts, "benchmark-items")
    sizes = sorted(row[0] for row in texts.select("size").distinct().collect())
    if not sizes:
        return docs.select(F.col(id_column), F.lit(None).alias("item_id"), F.lit(0).alias("start_word"), F.lit(0.0).alias("similarity")).limit(0)
    item_rows = None
    for size in sizes:
        part = texts.where(F.col("size") == size).select("item", "length", "size", F.posexplode(_hashes(F.col("words"), size)).alias("at", "hash"))
        item_rows = part if item_rows is None else item_rows.union(part)
    item_rows = materialize(spark, item_rows, "benchmark-shingles")
    item_weights = item_rows.groupBy("item", "length", "size", "hash").agg(F.count(F.lit(1)).alias("weight"))
    seeds = item_rows
    if fits_broadcast(seeds):
        seeds = F.broadcast(seeds)

    texts_of = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("doc"))
    hits = None
    for size in sizes:
        hashed = texts_of.select("doc", _hashes(words_of(F.col("text")), size).alias("hashes"))
        rows = hashed.select("doc", F.size("hashes").alias("count"), F.posexplode("hashes").alias("place", "hash"))
        part = rows.join(seeds.where(F.col("size") == size), "hash").drop("hash")
        hits = part if hits is None else hits.unionByName(part)
    placed = materialize(spark, _place_windows(hits, similarity), "window-places")
    if fits_broadcast(placed, BROADCAST_DOCUMENTS):
        placed = F.broadcast(placed)
    split = texts_of.join(placed, "doc").select("id", "windows", words_of(F.col("text")).alias("words"))
    windows = None
    for size in sizes:
        hashed = split.select("id", F.filter("windows", lambda w: w["size"] == size).alias("windows"), "words").where("size(windows) > 0")
        hashed = hashed.select("id", "windows", _hashes(F.col("words"), size).alias("hashes"))
        part = hashed.select("id", "hashes", F.explode("windows").alias("w")).select("id", "w.*", "hashes")
        part = part.withColumn("hashes", F.slice("hashes", F.col("start") + 1, F.col("length") - size + 1))
        windows = part if windows is None else windows.unionByName(part)
    windows = materialize(spark, windows.withColumn("window", F.xxhash64("hashes")), "windows")

    # Equal windows of many documents are compared with the items once.
    distinct = windows.groupBy("window", "length", "size").agg(F.first("hashes").alias("hashes"))
    shingles = distinct.select("window", "length", "size", F.explode("hashes").alias("hash"))
    shingles = shingles.groupBy("window", "length", "size", "hash").agg(F.count(F.lit(1)).alias("weight"))
    shingles = materialize(spark, shingles, "window-shingles")
    left = _simhash(shingles, ["window", "length"]).select("window", "length", "total", "fp", _blocks(radius).alias("b")).select("*", "b.*").drop("b")
    right = _simhash(item_weights, ["item", "length"]).select(
        "item", "length", F.col("total").alias("item_total"), F.col("fp").alias("item_fp"), _blocks(radius).alias("b")
    ).select("*", "b.*").drop("b")
    near = left.join(right, ["length", "block", "value"]).where(F.bit_count(F.col("fp").bitwiseXOR(F.col("item_fp"))) <= radius)
    near = near.select("window", "length", "item", "total", "item_total").distinct()
    both = near.join(shingles, ["window", "length"]).join(
        item_weights.select("item", "hash", F.col("weight").alias("item_weight")), ["item", "hash"]
    ).groupBy("window", "length", "item", "total", "item_total").agg(F.sum(F.least("weight", "item_weight")).alias("shared"))
    alike = both.withColumn("similarity", F.col("shared") / (F.col("total") + F.col("item_total") - F.col("shared")))
    alike = alike.where(F.col("similarity") >= similarity).select("window", "length", "item", "similarity")
    best = windows.join(alike, ["window", "length"]).groupBy("id", "item").agg(
        F.max_by(F.struct("start", "similarity"), F.struct("similarity", "votes", -F.col("start"))).alias("best")
    )
    return best.join(texts.select("item", "item_ids"), "item").select(
        F.col("id").alias(id_column), F.explode("item_ids").alias("item_id"), F.col("best.start").alias("start_word"), "best.similarity"
    )

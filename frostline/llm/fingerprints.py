"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often they occur. As these weights are
whole numbers, a word of weight 3 is three units: its first, second and third
occurrence. Each of the samples gives every unit a value fixed by the word, the
occurrence and the sample's number, and keeps the unit with the smallest. So a
word is drawn in proportion to its weight, and a heavier weight keeps the draws
of a lighter one unless a new unit is smaller. Two texts keep the same unit in a
share of the samples that is, on average, their generalised Jaccard similarity:
shared weight over joint weight. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# With 128 samples the standard error of a likeness is at most 0.045.
SAMPLES = 128
# Samples drawn in one aggregation. Fewer mean more rows to group, more mean generated code so long that it runs slower.
SAMPLES_AT_ONCE = 32


def _weighted_words(text: Column) -> Column:
    """Distinct words as hashes, each with its number of occurrences.

    The hashes are sorted, so that a word's occurrences are a run and its number
    is the distance between the ends of two runs.
    """
    def runs(h: Column) -> Column:
        ends = F.filter(F.sequence(F.lit(1), F.size(h)), lambda k: (k == F.size(h)) | (F.get(h, k - 1) != F.get(h, k)))
        return F.transform(F.array(ends), lambda e: F.transform(
            e, lambda end, k: F.struct(F.get(h, end - 1).alias("word"), (end - F.coalesce(F.get(e, k - 1), F.lit(0))).alias("count"))
        ))[0]

    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")
    hashes = F.sort_array(F.transform(words, lambda w: F.xxhash64(w)))
    # An empty text has one word of its own, so that empty texts are alike.
    return F.transform(F.array(hashes), lambda h: runs(F.when(F.size(h) > 0, h).otherwise(F.array(F.lit(0).cast("long")))))[0]


def sample_texts(texts: DataFrame, keys: list[str], text_column: str = "text", samples: int = SAMPLES) -> DataFrame:
    """Return the ``keys`` and ``fingerprint``, eight hexadecimal digits per sample, for every text.

    ``keys`` identify a row. Equal texts have equal fingerprints; words are what
    white space separates, as written. Null, empty and blank texts are alike.
    Texts that are already partitioned by some of the ``keys`` are not shuffled.
    """
    words = texts.select(*keys, F.explode(_weighted_words(F.col(text_column))).alias("_w"))
    units = words.select(*keys, F.col("_w.word").alias("_word"), F.explode(F.sequence(F.lit(1), F.col("_w.count"))).alias("_occurrence"))
    units = units.select(*keys, F.xxhash64("_word", "_occurrence").alias("_unit"))
    starts = F.array(*[F.lit(k) for k in range(0, samples, SAMPLES_AT_ONCE)])
    units = units.select("*", F.explode(starts).alias("_start"))
    at_once = range(min(samples, SAMPLES_AT_ONCE))
    kept = units.groupBy(*keys, "_start").agg(*[F.min(F.xxhash64("_unit", F.col("_start") + k)).alias(f"_m{k}") for k in at_once])
    digits = [F.lpad(F.hex(F.col(f"_m{k}").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0") for k in at_once]
    parts = kept.select(*keys, F.struct("_start", F.lower(F.concat(*digits)).alias("digits")).alias("_part"))
    whole = F.concat_ws("", F.transform(F.array_sort(F.collect_list("_part")), lambda p: p["digits"]))
    return parts.groupBy(*keys).agg(F.substring(whole, 1, 8 * samples).alias("fingerprint"))


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """Share of equal samples of two fingerprints: an estimate of the texts' generalised Jaccard similarity."""
    # Bytes are cut at any place at once; a string is walked through from its start.
    a, b = a.cast("binary"), b.cast("binary")
    equal = [F.when(F.substring(a, 8 * k + 1, 8) == F.substring(b, 8 * k + 1, 8), 1.0).otherwise(0.0) for k in range(samples)]
    return sum(equal[1:], equal[0]) / F.lit(float(samples))

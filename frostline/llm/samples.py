"""Bounded samples of labelled texts, chosen without moving the other texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.session import materialize


def labelled_texts(docs: DataFrame, labels: DataFrame, label_column: str, most: int, per_label: bool = False) -> DataFrame:
    """Return (label, text) for at most ``most`` different labelled texts, or as many of each label.

    The texts with the smallest hashes are taken, so a table always gives the
    same sample. ``docs`` has doc_id and text, ``labels`` doc_id and the label.
    Only ids, labels and hashes are shuffled; the sample's texts are picked
    where they lie. Rows without a label or id are left out; a row that is
    repeated with its id comes as often as it stands in ``docs``.
    """
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("place"))
    known = labels.where(F.col(label_column).isNotNull()).select("doc_id", label_column)
    places = hashed.select("doc_id", "place").join(known, "doc_id").groupBy(label_column, "place").agg(F.min("doc_id").alias("doc_id"))
    places = materialize(docs.sparkSession, places, "labelled-places")
    sizes = {row[0]: row[1] for row in places.groupBy(label_column).count().collect()}
    groups = [(F.col(label_column) == label, size) for label, size in sizes.items()] if per_label else [(F.lit(True), sum(sizes.values()))]
    chosen = places.limit(0)
    for rows, size in groups:
        # Hashes spread evenly: a range that holds a few more than wanted keeps the sort for the exact cut small.
        share = min(1.0, 1.2 * (most + 100) / max(1, size))
        near = places.where(rows & (F.col("place") <= F.lit(int(-(2**63) + share * (2**64 - 2**11)))))
        chosen = chosen.unionByName(near.orderBy("place", label_column).limit(most))
    return hashed.join(F.broadcast(chosen), ["doc_id", "place"]).select(label_column, "text")

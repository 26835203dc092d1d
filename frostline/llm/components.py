"""Connected components of a link table, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.session import materialize


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
    return tuple(row)


def connect(links: DataFrame) -> DataFrame:
    """Return (node, root): the smallest node reachable from every node that has a smaller one.

    ``links`` has the columns ``a`` and ``b``. Each round first hangs the larger
    neighbours of every node on its smallest neighbour, then does the same with
    the smaller ones, until nothing changes; the number of rounds grows with the
    logarithm of a component's size. Every round is stored, so lost executors
    cost no earlier round, and nothing but two numbers reaches the driver.
    """
    spark = links.sparkSession
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    edges = materialize(spark, edges, "links")
    state = _fingerprint(edges)
    while state[0]:
        both = edges.select(F.explode(F.array(
            F.struct(F.col("node").alias("x"), F.col("root").alias("y")),
            F.struct(F.col("root").alias("x"), F.col("node").alias("y")),
        )).alias("e")).select("e.*")
        smallest = both.groupBy("x").agg(F.min(F.least("x", "y")).alias("m"))
        larger = both.where("y > x").join(smallest, "x").select(F.col("y").alias("node"), F.col("m").alias("root")).distinct()
        larger = materialize(spark, larger, "links")
        smallest = larger.groupBy("node").agg(F.min("root").alias("m"))
        rehung = larger.join(smallest, "node").where("root <> m").select(F.col("root").alias("node"), F.col("m").alias("root"))
        edges = materialize(spark, rehung.union(smallest.select("node", F.col("m").alias("root"))).distinct(), "links")
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    return edges

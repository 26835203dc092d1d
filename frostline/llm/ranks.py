"""Gapless row numbers inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(frame: DataFrame, groups: list[str], order: str, name: str, cells: int = 256) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each combination of ``groups``, without gaps.

    A group may hold most of the table, so it is dealt into ``cells`` by a hash
    of ``order``; rows are numbered inside each cell and start after the rows
    of the cells before it. The order of the numbers is therefore arbitrary but
    repeatable. ``frame`` is read twice: pass a stored table. The broadcast
    table has at most one row per group and cell, so groups must be few.
    """
    dealt = frame.withColumn("_cell", F.pmod(F.xxhash64(order), F.lit(cells)).cast("int"))
    before = Window.partitionBy(*groups).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(*groups, "_cell")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(*groups, "_cell", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    inside = F.row_number().over(Window.partitionBy(*groups, "_cell").orderBy(order))
    return (
        dealt.withColumn("_inside", inside)
        .join(F.broadcast(starts), [*groups, "_cell"])
        .withColumn(name, (F.col("_start") + F.col("_inside") - 1).cast("long"))
        .drop("_cell", "_inside", "_start")
    )

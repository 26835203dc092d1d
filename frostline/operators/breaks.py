"""Breaks in temperature series: stations whose thermometer was moved or replaced.

Weather reaches neighbouring stations alike, so the difference between a station
and its neighbours is steady until something changes at the station itself. The
standard normal homogeneity test finds the month after which the differences
lie on another level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHORTEST_SERIES = 10
LEAST_STATISTIC = 9.0
# Differences nearer than this are equal but for rounding: values are whole tenths of a degree and neighbours few.
EQUAL = 1e-6


def neighbour_differences(values: DataFrame, neighbours: DataFrame) -> DataFrame:
    """``station_id, year, month, difference``: each monthly value minus the mean of its neighbours' in that month."""
    seen = neighbours.select(F.col("station_id").alias("station"), F.col("neighbour_id").alias("station_id"))
    around = values.join(seen, "station_id").groupBy(F.col("station").alias("station_id"), "year", "month").agg(
        (F.sum("value") / F.count(F.lit(1))).alias("usual")
    )
    return values.join(around, ["station_id", "year", "month"]).select("station_id", "year", "month", (F.col("value") - F.col("usual")).alias("difference"))


def find_breaks(
    values: DataFrame, neighbours: DataFrame, shortest: int = SHORTEST_SERIES, least: float = LEAST_STATISTIC
) -> DataFrame:
    """The strongest break of each station that has one: ``station_id, year, month, jump, statistic``.

    ``year`` and ``month`` are the last before the break, ``jump`` is how much
    higher the differences lie after it. ``values`` has one row per station and
    month, so a station's window is as long as its history.
    """
    station = Window.partitionBy("station_id")
    so_far = station.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = F.col("difference")
    series = neighbour_differences(values, neighbours).select(
        "station_id", "year", "month", F.count(F.lit(1)).over(so_far).alias("k"), F.count(F.lit(1)).over(station).alias("n"),
        F.sum(d).over(so_far).alias("first"), F.sum(d).over(station).alias("all"), F.var_pop(d).over(station).alias("variance"),
        (F.max(d).over(station) - F.min(d).over(station)).alias("range"),
    )
    cuts = series.where((F.col("k") < F.col("n")) & (F.col("n") >= shortest) & (F.col("range") > EQUAL))
    before, after, mean = F.col("first") / F.col("k"), (F.col("all") - F.col("first")) / (F.col("n") - F.col("k")), F.col("all") / F.col("n")
    spread = F.col("k") * F.pow(before - mean, 2) + (F.col("n") - F.col("k")) * F.pow(after - mean, 2)
    tested = cuts.select("station_id", "year", "month", "k", (after - before).alias("jump"), (spread / F.col("variance")).alias("statistic"))
    tested = tested.withColumn("top", F.max("statistic").over(station)).where(F.col("top") > least)
    # Equal statistics may differ by rounding; the earliest of them counts.
    first = F.min_by(F.struct("year", "month", "jump", "statistic"), "k").alias("found")
    return tested.where(F.col("statistic") >= F.col("top") * (1 - 1e-9)).groupBy("station_id").agg(first).select("station_id", "found.*")


def adjust(values: DataFrame, breaks: DataFrame) -> DataFrame:
    """Add ``adjusted``: values up to a station's break are moved to the level after it."""
    ends = breaks.select("station_id", F.struct("year", "month").alias("_end"), "jump")
    old = F.struct("year", "month") <= F.col("_end")
    return values.join(ends, "station_id", "left").select(
        "station_id", "year", "month", "value", (F.col("value") + F.when(old, F.col("jump")).otherwise(F.lit(0.0))).alias("adjusted")
    )

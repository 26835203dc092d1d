"""Approximate summaries cheap enough for the whole archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions import layout, rules
from frostline.operators import monthly
from frostline.sources.observations import well_formed_lines

# Relative standard deviation of the distinct-station sketch (HyperLogLog++).
STATIONS_RSD = 0.01
# Rank accuracy of the median sketch: the rank error is at most n / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 10_000


def approx_stations_per_year(lines: DataFrame, elements: tuple[str, ...] = ("SNOW", "TAVG")) -> DataFrame:
    """Approximate number of distinct reporting stations per element and year."""
    records = well_formed_lines(monthly.filter_elements(lines.select("line"), elements)).select(
        layout.element().alias("element"), layout.year().alias("year"), layout.station_id().alias("station_id")
    )
    return records.groupBy("element", "year").agg(
        F.approx_count_distinct("station_id", STATIONS_RSD).cast("double").alias("stations")
    )


def approx_median_monthly_snowfall(lines: DataFrame) -> DataFrame:
    """Per year: the exact number of snowfall records and an approximate median of their monthly totals."""
    values = monthly.monthly_values(lines.select("line"), rules.SNOW)
    return values.groupBy("year").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("value", 0.5, MEDIAN_ACCURACY).cast("long").alias("median"),
    )

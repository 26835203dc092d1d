"""The fixed-width station catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from frostline.functions import layout
from frostline.sources.archive import read_text_lines


def parse_stations(station_lines: DataFrame, line: str = "line") -> DataFrame:
    """Catalog lines to ``station_id, latitude, longitude, state``, one row per line.

    The ID is kept exactly as written; coordinates are trimmed and cast (a value
    that is not a number fails the job); the state is trimmed, empty when blank.
    Characters past position 40 are never read.
    """
    return station_lines.select(
        layout.catalog_station_id(line).alias("station_id"),
        layout.latitude(line).alias("latitude"),
        layout.longitude(line).alias("longitude"),
        layout.state(line).alias("state"),
    )


def scan_stations(spark: SparkSession, path: str, text: bool = False) -> DataFrame:
    """Read a catalog: a Parquet table with a ``line`` column or, with ``text``, plain text files."""
    frame = read_text_lines(spark, path) if text else spark.read.parquet(path).select("line")
    return parse_stations(frame)

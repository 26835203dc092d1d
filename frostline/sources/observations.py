"""Monthly observation record lines: header scan, validation, quarantine and decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions import layout
from frostline.sources.archive import read_text_lines

DELIVERY_COLUMNS = ("file_name", "line_no", "ingested_at")


def _delivery(frame: DataFrame) -> list[str]:
    return [c for c in DELIVERY_COLUMNS if c in frame.columns]


def read_lines(spark: SparkSession, path: str, text: bool = False) -> DataFrame:
    """Delivered record lines with their delivery columns, from a Parquet table or, with ``text``, plain text files.

    A text file gives its path as ``file_name``; its line numbers and landing times are unknown.
    """
    if not text:
        return spark.read.parquet(path).select(*DELIVERY_COLUMNS, "line")
    return read_text_lines(spark, path).select(
        F.col("_metadata.file_path").alias("file_name"), F.lit(None).cast("int").alias("line_no"),
        F.lit(None).cast("timestamp").alias("ingested_at"), "line",
    )


def scan_observations(lines: DataFrame) -> DataFrame:
    """Extract the raw record header; nothing is trimmed, parsed or rejected.

    Fields of a line that ends early come out shorter or empty.
    """
    return lines.select(
        *_delivery(lines),
        layout.station_id().alias("station_id"),
        layout.year_text().alias("year_text"),
        layout.month().alias("month"),
        layout.element().alias("element"),
        "line",
    )


def with_reason(lines: DataFrame) -> DataFrame:
    return lines.withColumn("reason", layout.malformed_reason())


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot be decoded, with the first reason that applies.

    ``short`` (under 269 code points), ``bad_year`` (characters 12-15 not an
    integer once trimmed of blanks) or ``bad_value`` (some value slot not an integer).
    """
    return with_reason(lines).where(F.col("reason").isNotNull())


def well_formed_lines(lines: DataFrame, malformed: str | None = None) -> DataFrame:
    """Lines that can be decoded; with ``malformed``, the others stay too, each with a number of its own in that column."""
    if malformed is None:
        return lines.where(layout.is_well_formed())
    return lines.withColumn(malformed, F.when(layout.is_well_formed(), F.lit(None)).otherwise(F.monotonically_increasing_id()))


def decode_records(lines: DataFrame) -> DataFrame:
    """Well-formed lines to typed monthly records with 31-slot day arrays.

    Characters past 269 are ignored. Flags are kept exactly as written (blank,
    letter or NUL); validity is decided later by the day rules.
    """
    return well_formed_lines(lines).select(
        *_delivery(lines),
        layout.station_id().alias("station_id"),
        layout.year().alias("year"),
        layout.month().alias("month"),
        layout.element().alias("element"),
        layout.value_array().alias("day_values"),
        layout.mflag_array().alias("mflags"),
        layout.qflag_array().alias("qflags"),
        layout.sflag_array().alias("sflags"),
    )


def header(lines: DataFrame, *extra: str) -> DataFrame:
    """Typed header of well-formed lines plus the raw line, for operators that read slots directly."""
    return well_formed_lines(lines).select(
        *extra,
        layout.station_id().alias("station_id"),
        layout.year().alias("year"),
        layout.month().alias("month"),
        layout.element().alias("element"),
        "line",
    )

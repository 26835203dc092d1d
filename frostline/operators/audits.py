"""Data-quality audits of the catalog and the delivered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions import layout, rules
from frostline.operators import joins
from frostline.operators.monthly import filter_elements, passed_days
from frostline.sources.observations import well_formed_lines


def records_per_file(lines: DataFrame) -> DataFrame:
    """Per delivered file: rows received, distinct line numbers, malformed rows, first landing time."""
    malformed = F.when(layout.malformed_reason().isNotNull(), F.lit(1)).otherwise(F.lit(0))
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("line_no").alias("lines"),
        F.sum(malformed).cast("long").alias("malformed"),
        F.min("ingested_at").alias("first_ingested_at"),
    )


def duplicate_records(lines: DataFrame) -> DataFrame:
    """Records (station, year, month, element) delivered more than once, and their distinct versions.

    Versions are told apart by the SHA-256 digest of their first 269 characters:
    32 bytes instead of the text in the shuffle, with no practical chance of
    two different versions sharing a digest.
    """
    records = well_formed_lines(lines).select(
        layout.station_id().alias("station_id"),
        layout.year().alias("year"),
        layout.month().alias("month"),
        layout.element().alias("element"),
        F.unhex(F.sha2(F.substring("line", 1, layout.RECORD_LENGTH), 256)).alias("version"),
    )
    return (
        records.groupBy("station_id", "year", "month", "element")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("version").alias("versions"))
        .where(F.col("rows") >= 2)
    )


def duplicate_station_lines(stations: DataFrame) -> DataFrame:
    """Station IDs listed more than once, with how many positions and states their lines give."""
    return (
        stations.groupBy("station_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("latitude", "longitude").alias("positions"),
            F.countDistinct("state").alias("states"),
        )
        .where(F.col("lines") >= 2)
    )


def orphan_observations(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Stations with well-formed lines but no catalog entry: line count and year range.

    Lines are summed per station first, so the anti-join compares one row per station.
    """
    per_station = (
        well_formed_lines(lines)
        .select(layout.station_id().alias("station_id"), layout.year().alias("year"))
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    )
    return joins.drop_listed(per_station, stations.select("station_id"))


def _present_sql(days: str) -> str:
    return f"aggregate({days}, 0, (total, day) -> total + if(day != {layout.MISSING}, 1, 0))"


def station_record_coverage(lines: DataFrame) -> DataFrame:
    """Per station and element: records, period of record, present days and quality-passed present days."""
    days = passed_days(lines, f"{layout.values_sql()} AS present")
    records = days.selectExpr("station_id", "element", "year", f"{_present_sql('present')} AS present", f"{_present_sql('passed')} AS passed")
    return records.groupBy("station_id", "element").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.sum("present").cast("long").alias("days_present"),
        F.sum("passed").cast("long").alias("days_passed"),
    )


def quality_flag_profile(lines: DataFrame) -> DataFrame:
    """Per element and quality flag character: how many present day values carry it."""
    records = well_formed_lines(lines).select(layout.element().alias("element"), layout.value_array().alias("value"), layout.qflag_array().alias("qflag"))
    days = records.select("element", F.inline(F.arrays_zip("value", "qflag")))
    return (
        days.where(F.col("value") != layout.MISSING)
        .groupBy("element", "qflag")
        .agg(F.count(F.lit(1)).alias("days"))
    )


def empty_month_share(lines: DataFrame) -> DataFrame:
    """Per report element and year: records, and records with no usable day (which count as 0)."""
    days = passed_days(filter_elements(lines, rules.REPORT_ELEMENTS))
    records = rules.usable_days(days, "element", "element", "year")
    return records.groupBy("element", "year").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(F.col("usable") == 0, F.lit(1)).otherwise(F.lit(0))).cast("long").alias("empty"),
    )

"""Yearly rollups of monthly values, and report-shaped projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions import rules, text


def yearly_totals(monthly: DataFrame, *keys: str) -> DataFrame:
    """Per key and year: 64-bit sum of monthly values and the number of records; null values count nowhere.

    Spark aggregates partially on each partition before the shuffle, so a hot
    station or year sends one row per partition, not its records.
    """
    return monthly.groupBy(*keys, "year").agg(
        F.sum("value").cast("long").alias("total"), F.count("value").alias("n_months")
    ).where("n_months > 0")


def yearly_mean(totals: DataFrame, *keys: str) -> DataFrame:
    """Total over record count, truncated toward zero."""
    return totals.select(*keys, "year", rules.trunc_div(F.col("total"), F.col("n_months")).alias("value"))


def yearly_report(monthly: DataFrame, *keys: str) -> DataFrame:
    return yearly_mean(yearly_totals(monthly, *keys), *keys)


def sort_by_year(report: DataFrame) -> DataFrame:
    """The report in ascending numeric year order."""
    return report.orderBy("year")


def format_report(report: DataFrame) -> DataFrame:
    """Each report row rendered as ``year,value``."""
    return report.select(text.year_value_line(F.col("year"), F.col("value")).alias("line"))


def report_line_count(report: DataFrame) -> DataFrame:
    """One row: the number of report lines (years with data)."""
    return report.agg(F.count(F.lit(1)).alias("lines"))


def year_over_year(report: DataFrame) -> DataFrame:
    """Each year beside the previous year present in the report; gaps are not filled.

    The window has no partition key, so its rows meet in one task; a report has
    at most one row per year, which bounds that task at a few thousand rows.
    """
    previous = Window.orderBy("year")
    return report.select(
        "year",
        "value",
        F.lag("year").over(previous).alias("prev_year"),
        F.lag("value").over(previous).alias("prev_value"),
    ).withColumn("change", F.col("value") - F.col("prev_value"))

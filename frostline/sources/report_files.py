"""Report text files: one headerless part file of ``year,value`` lines per report folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.operators import yearly


def report_folder(out_dir: str, element: str, scope: str) -> str:
    return f"{out_dir.rstrip('/')}/{element}/{scope}"


def write_report_lines(report: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``year, value`` rows to ``path`` as one text file in ascending year order.

    A report has at most one row per year, so one task writes it. The default
    mode fails without writing when the folder exists; an empty report gives
    one empty file.
    """
    lines = yearly.format_report(report.repartition(1).sortWithinPartitions("year"))
    lines.write.mode(mode).text(path)


def write_report(report: DataFrame, out_dir: str, element: str, scope: str) -> str:
    path = report_folder(out_dir, element, scope)
    write_report_lines(report, path)
    return path


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report folder back as ``year INT, value BIGINT``."""
    parts = F.split(F.col("value"), ",")
    return spark.read.text(path).select(
        parts.getItem(0).cast("int").alias("year"), parts.getItem(1).cast("long").alias("value")
    )

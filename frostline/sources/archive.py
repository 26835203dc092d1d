"""Table locations inside an archive folder.

An archive folder holds three Parquet tables: ``station_lines`` (catalog lines),
``dly_lines`` (delivered monthly record lines) and ``report_requests``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STATION_LINES = "station_lines"
DLY_LINES = "dly_lines"
REPORT_REQUESTS = "report_requests"

DLY_LINES_SCHEMA = "file_name STRING, line_no INT, ingested_at TIMESTAMP, line STRING"


def table_path(archive_dir: str, table: str) -> str:
    return f"{archive_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, archive_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(archive_dir, table))


def read_station_lines(spark: SparkSession, archive_dir: str) -> DataFrame:
    return read_table(spark, archive_dir, STATION_LINES)


def read_dly_lines(spark: SparkSession, archive_dir: str) -> DataFrame:
    return read_table(spark, archive_dir, DLY_LINES)


def read_report_requests(spark: SparkSession, archive_dir: str) -> DataFrame:
    return read_table(spark, archive_dir, REPORT_REQUESTS)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of plain text files as ``line``, without their ending (LF, CR LF or CR) and a leading byte-order mark."""
    return spark.read.text(path).withColumn("line", F.regexp_replace("value", "^\ufeff", ""))


def stream_dly_lines(spark: SparkSession, archive_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``dly_lines`` as a stream, whether the table is one file or a folder into which files land."""
    reader = spark.readStream.schema(DLY_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream's path must be a folder or a pattern; this pattern matches the table's own name only.
    return reader.parquet(f"{archive_dir.rstrip('/')}/{DLY_LINES}[.]parquet")

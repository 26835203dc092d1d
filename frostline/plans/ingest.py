"""Batch ingest: delivered lines to the typed record table and the quarantine table, in one pass.

Both tables are written by one job as two partitions of one folder
(``status=record`` and ``status=quarantine``), so the lines are read and
validated once. Record rows carry the decoded header and day arrays; quarantine
rows carry the raw line and the reason it could not be decoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline import session
from frostline.functions import layout

RECORD_COLUMNS = (
    "file_name",
    "line_no",
    "ingested_at",
    "station_id",
    "year",
    "month",
    "element",
    "day_values",
    "mflags",
    "qflags",
    "sflags",
)
QUARANTINE_COLUMNS = ("file_name", "line_no", "ingested_at", "line", "reason")
RECORD, QUARANTINE = "record", "quarantine"
# Records found in damaged lines after the ingest (see ``recovery``).
RECOVERED = "recovered"
# Partitions that one task writes to: records and quarantine.
STATUSES = 2


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its status and the columns of the table it belongs to (others null)."""
    reason = layout.malformed_reason()
    tagged = lines.select("file_name", "line_no", "ingested_at", "line", reason.alias("reason"))
    good = F.col("reason").isNull()

    def keep(expr, name):
        return F.when(good, expr).alias(name)

    return tagged.select(
        "file_name",
        "line_no",
        "ingested_at",
        keep(layout.station_id(), "station_id"),
        keep(layout.year(), "year"),
        keep(layout.month(), "month"),
        keep(layout.element(), "element"),
        keep(layout.value_array(), "day_values"),
        keep(layout.mflag_array(), "mflags"),
        keep(layout.qflag_array(), "qflags"),
        keep(layout.sflag_array(), "sflags"),
        F.when(~good, F.col("line")).alias("line"),
        "reason",
        F.when(good, F.lit(RECORD)).otherwise(F.lit(QUARANTINE)).alias("status"),
    )


def write_ingest(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    with session.open_partitions(lines.sparkSession, STATUSES):
        classify_lines(lines).write.mode(mode).partitionBy("status").parquet(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    frame = spark.read.parquet(path)
    return frame.where(F.col("status").isin(RECORD, RECOVERED)).select(*RECORD_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    frame = spark.read.parquet(path)
    return frame.where(F.col("status") == QUARANTINE).select(*QUARANTINE_COLUMNS)

"""The archive as clean text files, one per station, rebuilt from all deliveries."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline import session
from frostline.functions import layout
from frostline.operators import versions


RECORD, QUARANTINE = "record", "quarantine"


def station_file_lines(lines: DataFrame) -> DataFrame:
    """``station_id, line_no, line``: each record once, in its latest version, in order of year, month and element.

    A station's lines are bounded by the months of its history, however often
    they were delivered, since only the latest versions are numbered.
    """
    return _number(versions.latest_records(lines))


def _number(latest: DataFrame, *apart: str) -> DataFrame:
    """Number each station's lines; rows that differ in the columns ``apart`` are numbered separately."""
    # Months have two characters, so both texts in one sort as they would one after the other, in a shorter row.
    order = Window.partitionBy("station_id", *apart).orderBy("year", F.concat("month", "element"))
    return latest.select(
        "station_id", F.row_number().over(order).cast("long").alias("line_no"), F.substring("line", 1, layout.RECORD_LENGTH).alias("line"), *apart
    )


def _sort_out(lines: DataFrame) -> DataFrame:
    """The lines of the station files and, as ``malformed``, the malformed lines, told apart by ``status``: all in one pass."""
    latest = versions.latest_records(lines, malformed=True)
    is_record = F.length("element") == layout.ELEMENT_LEN
    # Its element numbers a malformed line, so each is a group of its own; many under one station, or none, do not meet in one task.
    malformed = F.when(~is_record, F.struct("element", "file_name", "line_no", "ingested_at", "line")).alias("malformed")
    numbered = _number(latest.select(*versions.RECORD_KEY, F.when(is_record, F.col("line")).alias("line"), malformed), "malformed")
    return numbered.withColumn("status", F.when(F.col("malformed").isNull(), RECORD).otherwise(QUARANTINE))


def publish_station_files(spark: SparkSession, lines: DataFrame, folder: str, quarantine: Callable[[DataFrame], object] | None = None) -> DataFrame:
    """Write a text file under ``<folder>/station_id=<ID>/`` for every station and return the numbered lines.

    All files are written aside and appear at once, so a stopped run leaves
    none behind and can simply be started again. A folder that is already
    published is refused. ``quarantine`` is called with the malformed lines
    before any file is written.
    """
    if session.path_exists(spark, folder):
        raise FileExistsError(f"station files are already published: {folder}")
    with session.open_partitions(spark, len((RECORD, QUARANTINE))):
        stored = session.materialize(spark, _sort_out(lines), "station-file-lines", by="status")
    if quarantine:
        quarantine(stored.where(F.col("status") == QUARANTINE).select("malformed.*").drop("element"))
    numbered = stored.where(F.col("status") == RECORD).select("station_id", "line_no", "line")
    staged = f"{folder.rstrip('/')}-staging-{uuid.uuid4().hex}"
    # Without nulls, Spark keeps the order within a station instead of sorting by station again.
    named = numbered.select(F.coalesce("station_id", F.lit("")).alias("station_id"), "line_no", "line")
    ordered = named.repartition("station_id").sortWithinPartitions("station_id", "line_no")
    ordered.select("station_id", "line").write.partitionBy("station_id").text(staged)
    if not session.publish(spark, staged, folder):
        raise FileExistsError(f"station files appeared while this run wrote them: {folder}")
    return numbered

"""Recover records from lines that were damaged on their way.

Lines arrive run together, stripped of their trailing blanks or shifted by a
byte-order mark, and then fail the checks of the ingest. Their records are still
there: without the mark and a carriage return at the end, such a line is a row
of pieces as long as a record, of which the last may lack up to three blanks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline import session
from frostline.functions import layout
from frostline.plans import ingest

# Blanks that a record's last flags may have lost.
LOST_BLANKS = 3
SOURCE = ("file_name", "line_no", "ingested_at")
# What tells one recovered record from another.
KEY = ("file_name", "line_no", "piece", "line")


def _pieces(line: str) -> F.Column:
    """The repaired line cut into pieces of a record's length, each with its position from 1; no shorter rest."""
    length, shortest = layout.RECORD_LENGTH, layout.RECORD_LENGTH - LOST_BLANKS
    rest = F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), r"\r\z", "")
    count = F.floor((F.length(rest) + LOST_BLANKS) / length).cast("int")
    places = F.when(F.length(rest) >= shortest, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda k: F.struct(k.alias("piece"), F.rpad(F.substring(rest, (k - 1) * length + 1, F.lit(length)), length, " ").alias("line")))


def recovered_pieces(lines: DataFrame) -> DataFrame:
    """Well-formed records inside damaged lines: the delivery columns, ``piece`` and the piece as ``line``.

    The first piece of a line that is well-formed as delivered is left out,
    since the ingest has loaded it. Repeated rows give repeated records.
    """
    sound = layout.is_well_formed()
    # Only a line with room for a second piece can hold more than the ingest reads.
    longer = F.length("line") >= 2 * layout.RECORD_LENGTH - LOST_BLANKS
    damaged = lines.select(*SOURCE, "line", sound.alias("sound")).where(~F.col("sound") | longer)
    pieces = damaged.select(*SOURCE, "sound", F.explode(_pieces("line")).alias("p")).select(*SOURCE, "sound", "p.*")
    return pieces.where(~(F.col("sound") & (F.col("piece") == 1))).where(sound).drop("sound")


def recover_lines(spark: SparkSession, table: str, lines: DataFrame) -> DataFrame:
    """Add the records recovered from ``lines`` to the record table ``table`` and return all it has recovered.

    Records that an earlier run has added are not added again. New ones are
    written aside and moved into the table in one step.
    """
    root = table.rstrip("/")
    folder, run = f"{root}/status={ingest.RECOVERED}", uuid.uuid4().hex
    found = recovered_pieces(lines)
    runs = lambda: [f"{folder}/{name}" for name in session.list_names(spark, folder)]
    if runs():
        known = spark.read.parquet(*runs()).select(*[F.col(c).alias(f"_{c}") for c in KEY]).distinct()
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in KEY]
        found = found.join(known, same, "left_anti")
    days = {"day_values": layout.value_array(), "mflags": layout.mflag_array(), "qflags": layout.qflag_array(), "sflags": layout.sflag_array()}
    typed = {"station_id": layout.station_id(), "year": layout.year(), "month": layout.month(), "element": layout.element()} | days
    staged = f"{root}/_staging/{run}"
    found.select(*SOURCE, "piece", *[field.alias(name) for name, field in typed.items()], "line", F.lit(None).cast("string").alias("reason")).write.parquet(staged)
    stored = spark.read.parquet(staged)
    if not stored.isEmpty():
        session.publish(spark, staged, f"{folder}/{run}")
    if runs():
        stored = spark.read.parquet(*runs())
    return stored.select(*SOURCE, "piece", "station_id", "year", "month", "element", "line")


def remaining_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Quarantined lines of the record table that hold no record even when repaired."""
    bad = ingest.read_quarantine(spark, table).withColumn("pieces", _pieces("line"))
    return bad.where(f"pieces IS NULL OR NOT exists(pieces, p -> {layout.well_formed_sql('p.line')})").drop("pieces")

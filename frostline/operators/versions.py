"""Record versions: the latest delivery of each station-month-element record.

A record is often delivered more than once. The latest version has the greatest
``ingested_at`` (lines of the initial load have none and count as earliest),
then the greatest file name, then the greatest line number. The choice is an
aggregate (``max`` of an ordering struct), so Spark reduces each key on every
partition before the shuffle: a record re-delivered thousands of times still
sends one candidate per partition.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions import layout
from frostline.sources.observations import well_formed_lines

RECORD_KEY = ("station_id", "year", "month", "element")


def version_order(*payload: str) -> F.Column:
    return F.struct(
        F.col("ingested_at").isNotNull().alias("_has_time"),
        F.col("ingested_at"),
        F.col("file_name"),
        F.col("line_no"),
        *[F.col(p) for p in payload],
    )


def pick_latest(frame: DataFrame, key: tuple[str, ...] = RECORD_KEY, payload: tuple[str, ...] = (), among: F.Column | None = None) -> DataFrame:
    """One row per key: the latest version, carrying ``payload`` columns; they are null where no row is ``among`` the candidates."""
    order = version_order(*payload)
    chosen = frame.groupBy(*key).agg(F.max(order if among is None else F.when(among, order)).alias("_latest"))
    fields = ["ingested_at", "file_name", "line_no", *payload]
    return chosen.select(*key, *[F.col(f"_latest.{f}").alias(f) for f in fields])


def keyed_records(lines: DataFrame, *extra, malformed: bool = False) -> DataFrame:
    """Well-formed lines with their record key; with ``malformed``, the others too, each under a key of its own.

    A malformed line has a number of twenty digits as its ``element``, which no record has.
    """
    element = layout.element()
    if malformed:
        element = F.coalesce(F.lpad(F.col("_malformed").cast("string"), 20, "0"), element)
    return well_formed_lines(lines, "_malformed" if malformed else None).select(
        "file_name",
        "line_no",
        "ingested_at",
        "line",
        layout.station_id().alias("station_id"),
        layout.year().alias("year"),
        layout.month().alias("month"),
        element.alias("element"),
        *extra,
    )


def latest_records(lines: DataFrame, malformed: bool = False) -> DataFrame:
    """Latest version of every well-formed record: key, delivery columns and its line.

    With ``malformed``, all malformed lines come too, under the keys that ``keyed_records`` gives them.
    """
    latest = pick_latest(keyed_records(lines, malformed=malformed), payload=("line",))
    return latest.select(*RECORD_KEY, "file_name", "line_no", "ingested_at", "line")


def delivered_before(lines: DataFrame, cutoff: datetime | str) -> DataFrame:
    """Lines that had landed before ``cutoff``; lines of the initial load (no time) always had.

    A text ``cutoff`` should carry its zone (``2025-07-01T00:00:00Z``); without one
    it is read in the session time zone.
    """
    stamp = F.lit(cutoff).cast("timestamp") if isinstance(cutoff, str) else F.lit(cutoff)
    return lines.where(F.col("ingested_at").isNull() | (F.col("ingested_at") < stamp))


def records_as_of(lines: DataFrame, cutoff: datetime | str) -> DataFrame:
    """Point-in-time view: the latest version of every record among lines landed before ``cutoff``."""
    return latest_records(delivered_before(lines, cutoff))

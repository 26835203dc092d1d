"""Joins against small key tables, broadcast only behind a size check.

The key tables here (station IDs, station-to-region memberships) come from the
station catalog. They are normally tiny, but nothing bounds them, so each join
first proves the bound with a capped count and falls back to a shuffle join,
where adaptive execution splits any hot key, when the table is larger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest key table sent to every executor: about 2 million short rows (~100 MB).
BROADCAST_ROW_LIMIT = 2_000_000


def fits_broadcast(table: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``table`` has at most ``limit`` rows; reads at most ``limit + 1`` of them."""
    return table.limit(limit + 1).count() <= limit


def keep_listed(frame: DataFrame, keys: DataFrame, on: str = "station_id", limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Left semi-join: rows of ``frame`` whose key appears in ``keys``; duplicate keys add nothing."""
    keys = keys.select(on).distinct()
    if fits_broadcast(keys, limit):
        return frame.join(F.broadcast(keys), on, "left_semi")
    return frame.join(keys, on, "left_semi")


def drop_listed(frame: DataFrame, keys: DataFrame, on: str = "station_id", limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Left anti-join: rows of ``frame`` whose key is absent from ``keys``."""
    keys = keys.select(on).distinct()
    if fits_broadcast(keys, limit):
        return frame.join(F.broadcast(keys), on, "left_anti")
    return frame.join(keys, on, "left_anti")

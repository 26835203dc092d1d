"""Stations by distance: nearest neighbours, and temperatures on a regular grid.

Two places are compared only when they lie in the same or touching cells of a
grid laid through space, so the work grows with how many stations lie around
each place, not with their number squared. Cells in space have no edges at the
poles or the date line, as cells of latitude and longitude would.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline import session
from frostline.functions import layout, rules
from frostline.operators import joins, versions

EARTH_RADIUS_KM = 6371.0
REACH_KM = 100.0
NEIGHBOURS = 10
# Cells of the finest grid are some ten metres wide, as exact as the catalog's positions.
FINEST_CELL_KM = 0.0125
CALENDAR_MONTH = "^(0[1-9]|1[0-2])$"


def station_positions(station_lines: DataFrame) -> DataFrame:
    """Distinct (station_id, latitude, longitude) of the catalog; lines without two numbers there are left out."""
    def number(position: int, length: int) -> Column:
        text = F.expr(f"trim(substring(line, {position}, {length}))")
        return F.when(text.rlike(layout.DECIMAL_FIELD), text.try_cast("double"))

    places = station_lines.select(
        layout.catalog_station_id().alias("station_id"),
        number(layout.LATITUDE_POS, layout.LATITUDE_LEN).alias("latitude"),
        number(layout.LONGITUDE_POS, layout.LONGITUDE_LEN).alias("longitude"),
    )
    return places.dropna(subset=["latitude", "longitude"]).distinct()


def _distance_km() -> Column:
    """Great-circle distance between (latitude, longitude) and (latitude_b, longitude_b)."""
    north, north_b = F.radians("latitude"), F.radians("latitude_b")
    half = lambda a, b: F.pow(F.sin((a - b) / 2), 2)
    part = half(north, north_b) + F.cos(north) * F.cos(north_b) * half(F.radians("longitude"), F.radians("longitude_b"))
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(part)))


def _cell(size_km: Column) -> Column:
    """Cell of (latitude, longitude) in a grid of cubes laid through space."""
    north, east = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(north) * F.cos(east), F.cos(north) * F.sin(east), F.sin(north))
    return F.struct(*[F.floor(axis * EARTH_RADIUS_KM / size_km).alias(f"c{k}") for k, axis in enumerate(axes)])


def near_places(places: DataFrame, stations: DataFrame, reach_km: float) -> DataFrame:
    """Every pair of a place and a station at most ``reach_km`` apart, with ``distance_km``.

    Both have latitude and longitude; the stations' other columns get a ``_b``.
    """
    north, east = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(north) * F.cos(east), F.cos(north) * F.sin(east), F.sin(north))
    # A straight line is never longer than the way over ground; the margin covers rounding.
    cells = [F.floor(axis * F.lit(EARTH_RADIUS_KM / (reach_km * 1.001))) for axis in axes]
    around = F.array(*[F.struct(*[(cell + step).alias(f"c{k}") for k, (cell, step) in enumerate(zip(cells, steps))]) for steps in product((-1, 0, 1), repeat=3)])
    keyed = stations.select(*[F.col(c).alias(f"{c}_b") for c in stations.columns], F.explode(around).alias("cell"))
    own = F.struct(*[cell.alias(f"c{k}") for k, cell in enumerate(cells)])
    pairs = places.withColumn("cell", own).join(keyed, "cell").drop("cell")
    return pairs.withColumn("distance_km", _distance_km()).where(F.col("distance_km") <= reach_km)


def close_pairs(members: DataFrame, enough: int, reach_km: float) -> DataFrame:
    """Pairs of a position and a station in reach that hold each position's ``enough`` nearest stations.

    ``members`` has station_id, latitude and longitude. Where stations stand
    close together, the search stays close as well: grids get finer by halves, and
    a position looks around in the grid above the finest one whose cell holds
    enough stations. These lie nearer than that grid's cells are wide, so the
    nearest ones are in the cells around.
    """
    place = ("latitude", "longitude")
    levels = max(0, math.ceil(math.log2(reach_km / FINEST_CELL_KM)))
    size = F.lit(reach_km * 1.001) / F.pow(F.lit(2.0), F.col("level"))
    in_cells = members.select("*", F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level")).withColumn("cell", _cell(size))
    full = in_cells.groupBy("level", "cell").agg(F.count_distinct("station_id").alias("stations")).where(F.col("stations") >= enough)
    finest = in_cells.select(*place, "level", "cell").distinct().join(full, ["level", "cell"]).groupBy(*place).agg(F.max("level").alias("finest"))
    # No two places in a cell are further apart than its corners. Half a metre and more, for distances that round down.
    corners = F.lit(reach_km * 1.001 * 1.001 * math.sqrt(3)) / F.pow(F.lit(2.0), F.col("finest")) + 0.001
    searches = members.select(*place).distinct().join(finest, list(place), "left").select(
        *place, F.greatest(F.col("finest") - 1, F.lit(0)).alias("level"), F.least(corners, F.lit(reach_km + 0.0005)).alias("within")
    )
    around = searches.withColumn("own", _cell(size))
    for k in range(3):
        around = around.withColumn(f"c{k}", F.explode(F.array(*[F.col(f"own.c{k}") + step for step in (-1, 0, 1)])))
    around = around.select(*place, "level", "within", F.struct("c0", "c1", "c2").alias("cell"))
    candidates = in_cells.select("level", "cell", *[F.col(c).alias(f"{c}_b") for c in ("station_id", *place)])
    # Few rows make many pairs, so both sides are dealt by cell instead of broadcast.
    pairs = around.join(candidates.hint("merge"), ["level", "cell"]).withColumn("distance_km", _distance_km())
    return pairs.where("distance_km <= within").select(*place, "station_id_b", "distance_km")


def station_neighbours(station_lines: DataFrame, most: int = NEIGHBOURS, reach_km: float = REACH_KM) -> DataFrame:
    """The nearest other stations of each station: station_id, neighbour_id, distance_m, rank.

    A station listed with several positions is as near as the nearest of them.
    Distances are whole metres; equal ones go by the neighbour's ID. Positions are
    searched once, and of the stations at one position only the first by ID can count.
    """
    def nearest(found: DataFrame, keys: tuple[str, ...], count: int) -> DataFrame:
        once = found.groupBy(*keys, "neighbour_id").agg(F.min("distance_m").alias("distance_m"))
        order = Window.partitionBy(*keys).orderBy("distance_m", "neighbour_id")
        return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    # One more than asked for, since a station is among those at its own position.
    enough, place = most + 1, ("latitude", "longitude")
    positions = session.materialize(station_lines.sparkSession, station_positions(station_lines), "station-positions")
    by_id = Window.partitionBy(*place).orderBy("station_id")
    members = positions.withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= enough).drop("n")
    metres = F.round(F.col("distance_km") * 1000).cast("long").alias("distance_m")
    reached = close_pairs(members, enough, reach_km).select(*place, F.col("station_id_b").alias("neighbour_id"), metres)
    of_places = nearest(reached.where(F.col("distance_m") <= int(reach_km * 1000)), place, enough).drop("rank")
    others = positions.join(of_places, list(place)).where("station_id <> neighbour_id")
    return nearest(others, ("station_id",), most).select("station_id", "neighbour_id", "distance_m", "rank")


def monthly_temperatures(lines: DataFrame, element: str = "TAVG") -> DataFrame:
    """station_id, year, month and value of the latest version of each temperature record with a usable day."""
    wanted = lines.where((layout.element() == element) & layout.month().rlike(CALENDAR_MONTH))
    passed = versions.keyed_records(wanted, F.expr(layout.passed_values_sql()).alias("passed"))
    total, days = rules.temperature_parts()
    records = passed.select("file_name", "line_no", "ingested_at", *versions.RECORD_KEY, total.alias("total"), days.alias("days"))
    latest = versions.pick_latest(records, payload=("total", "days")).where("days > 0")
    return latest.select("station_id", "year", "month", rules.trunc_div(F.col("total"), F.col("days").cast("long")).alias("value"))


def temperature_grid(
    lines: DataFrame, station_lines: DataFrame, latitudes: tuple[float, float] = (37.0, 41.0), longitudes: tuple[float, float] = (-109.0, -102.0),
    step: float = 0.25, reach_km: float = REACH_KM,
) -> DataFrame:
    """Monthly mean temperatures at the points of a grid: latitude, longitude, year, month, stations, value.

    Each point takes the records of all stations within reach, weighted by one
    over the squared distance, which counts as a kilometre at least.
    """
    def axis(ends: tuple[float, float]) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(round((ends[1] - ends[0]) / step))), lambda k: F.lit(ends[0]) + k * F.lit(step))

    points = lines.sparkSession.range(1).select(F.explode(axis(latitudes)).alias("latitude")).select("latitude", F.explode(axis(longitudes)).alias("longitude"))
    near = near_places(points, station_positions(station_lines), reach_km).groupBy("latitude", "longitude", F.col("station_id_b").alias("station_id"))
    weights = near.agg((1 / F.pow(F.greatest(F.min("distance_km"), F.lit(1.0)), 2)).alias("weight"))
    points_of = weights.groupBy("station_id").agg(F.collect_list(F.struct("latitude", "longitude", "weight")).alias("points"))
    points_of = F.broadcast(points_of) if joins.fits_broadcast(points_of, joins.BROADCAST_ROW_LIMIT // 100) else points_of
    spread = monthly_temperatures(lines).join(points_of, "station_id").select("year", "month", "value", F.inline("points"))
    return spread.groupBy("latitude", "longitude", "year", "month").agg(
        F.count(F.lit(1)).alias("stations"), (F.sum(F.col("value") * F.col("weight")) / F.sum("weight")).alias("value")
    )

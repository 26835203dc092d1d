"""Station selection: by state, by latitude/longitude box, or by named region."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Box:
    """A latitude/longitude rectangle; both bounds of each axis are excluded."""

    south: float
    north: float
    west: float
    east: float

    def contains(self, latitude: Column, longitude: Column) -> Column:
        return (
            (latitude > F.lit(self.south))
            & (latitude < F.lit(self.north))
            & (longitude > F.lit(self.west))
            & (longitude < F.lit(self.east))
        )


# Named regions of the study. "co" is the state of Colorado by its catalog code;
# the other four are boxes in decimal degrees (south, north, west, east), bounds excluded.
STATE_SCOPES = {"co": "CO"}
BOX_SCOPES = {
    "fr": Box(38.644019, 40.671869, -105.445208, -104.729490),  # Front Range
    "rm": Box(39.119314, 40.705538, -106.919242, -105.473954),  # Rocky Mountains
    "gp": Box(36.994665, 40.991869, -105.232388, -102.047930),  # Great Plains
    "fc": Box(40.471282, 40.621286, -105.155840, -104.974364),  # Fort Collins
}
SCOPES = ("co", "fr", "rm", "gp", "fc")


def scope_predicate(scope: str, latitude: Column | None = None, longitude: Column | None = None, state: Column | None = None) -> Column:
    """Catalog-line predicate of a named region. Boxes ignore the state; ``co`` ignores coordinates."""
    latitude = F.col("latitude") if latitude is None else latitude
    longitude = F.col("longitude") if longitude is None else longitude
    state = F.col("state") if state is None else state
    if scope in STATE_SCOPES:
        return state == F.lit(STATE_SCOPES[scope])
    if scope in BOX_SCOPES:
        return BOX_SCOPES[scope].contains(latitude, longitude)
    raise ValueError(f"unknown scope {scope!r}; expected one of {', '.join(SCOPES)}")


def stations_in_state(stations: DataFrame, state: str) -> DataFrame:
    """Distinct IDs with some catalog line of exactly this state code (case-sensitive)."""
    return stations.where(F.col("state") == F.lit(state)).select("station_id").distinct()


def stations_in_box(stations: DataFrame, box: Box) -> DataFrame:
    """Distinct IDs with some catalog line strictly inside ``box``, whatever the state."""
    return stations.where(box.contains(F.col("latitude"), F.col("longitude"))).select("station_id").distinct()


def stations_in_scope(stations: DataFrame, scope: str) -> DataFrame:
    """Distinct station IDs of a named region."""
    return stations.where(scope_predicate(scope)).select("station_id").distinct()


def station_scope_membership(stations: DataFrame, scopes: tuple[str, ...] = SCOPES) -> DataFrame:
    """``station_id, scope`` for every region a station belongs to, in one pass over the catalog.

    Regions overlap, so a station can have several rows; a station listed twice
    belongs to a region if either of its lines does.
    """
    labels = F.array(*[F.when(scope_predicate(s), F.lit(s)) for s in scopes])
    return (
        stations.select("station_id", F.explode(labels).alias("scope"))
        .where(F.col("scope").isNotNull())
        .distinct()
    )


def station_state_membership(stations: DataFrame) -> DataFrame:
    """``station_id, state`` for every non-empty state any catalog line of the station gives."""
    return stations.where(F.col("state") != "").select("station_id", "state").distinct()

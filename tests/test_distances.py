"""The nearest stations where many stand close together."""

import math
import random

from frostline.operators import distances


def kilometres(a, b):
    (north, east), (north_b, east_b) = [tuple(map(math.radians, p)) for p in (a, b)]
    part = math.sin((north - north_b) / 2) ** 2 + math.cos(north) * math.cos(north_b) * math.sin((east - east_b) / 2) ** 2
    return 2 * distances.EARTH_RADIUS_KM * math.asin(min(1, math.sqrt(part)))


def test_dense_stations_meet_only_those_around_them(spark):
    rng = random.Random(3)
    # Made up for the test: a dense town, stations at one place, and a few far out.
    places = [(40 + rng.random() / 5, -105 + rng.random() / 5) for _ in range(600)] + [(40.5, -105.0)] * 30 + [(40.9, -104.5), (10.0, 10.0)]
    stations = {f"T{k:010d}": (round(a, 4), round(b, 4)) for k, (a, b) in enumerate(places)}
    members = spark.createDataFrame([(k, *p) for k, p in stations.items()], "station_id string, latitude double, longitude double")
    assert distances.close_pairs(members, 11, 100.0).count() < len(places) ** 2 / 3

    lines = spark.createDataFrame([(f"{k} {a:8.4f} {b:9.4f}  100.0",) for k, (a, b) in stations.items()], "line string")
    got = {}
    for r in distances.station_neighbours(lines).orderBy("station_id", "rank").collect():
        got.setdefault(r.station_id, []).append((r.distance_m, r.neighbour_id))
    for station, place in stations.items():
        near = sorted((round(1000 * kilometres(place, p)), other) for other, p in stations.items() if other != station)
        assert got.get(station, []) == [n for n in near if n[0] <= 100_000][:10]

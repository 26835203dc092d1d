"""Small hand-made archive: ten catalog lines and eighteen monthly records, all invented for the tests."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

NUL = "\x00"


def station_id(n: int) -> str:
    return f"USC{n:08d}"


# (station number, latitude, longitude, state); station 1 is listed twice on purpose.
STATIONS = [
    (1, 40.55, -105.08, "CO"),
    (1, 40.55, -105.08, "CO"),
    (2, 39.75, -105.35, "CO"),
    (3, 39.60, -106.35, "CO"),
    (4, 38.05, -103.50, "CO"),
    (5, 39.06, -108.55, "CO"),
    (6, 41.14, -104.82, "WY"),
    (7, 38.50, -102.049, "KS"),
    (8, 40.6718, -105.30, "CO"),
    (9, 40.6719, -105.30, "CO"),
]


def station_line(n: int, lat: float, lon: float, state: str) -> str:
    return f"{station_id(n):11s} {lat:8.4f} {lon:9.4f} {0.0:6.1f} {state:2s}"


def record_line(station: int, year: int, month: int, element: str, days: dict) -> str:
    """``days`` maps a day to a value or to (value, mflag, qflag, sflag)."""
    out = f"{station_id(station):11s}{year:4d}{month:02d}{element:4s}"
    for day in range(1, 32):
        entry = days.get(day)
        if entry is None:
            out += f"{-9999:5d}   "
        else:
            value, m, q, s = entry if isinstance(entry, tuple) else (entry, " ", " ", " ")
            out += f"{value:5d}{m}{q}{s}"
    return out


RECORDS = [
    ("R1", 1, 2000, 1, "SNOW", {1: 10, 2: 20, 3: 0, 4: -5, 5: (100, " ", "X", " ")}),
    ("R2", 1, 2000, 2, "SNOW", {}),
    ("R3", 2, 2000, 1, "SNOW", {1: (7, "T", " ", "7"), 31: 4}),
    ("R4", 3, 2001, 2, "SNOW", {1: 200, 30: 51}),
    ("R5", 7, 2000, 1, "SNOW", {1: 100}),
    ("R6", 6, 2000, 1, "SNOW", {1: 999}),
    ("R7", 99, 2000, 1, "SNOW", {1: 999}),
    ("R8", 4, 2001, 1, "SNOW", {1: (8, " ", NUL, " ")}),
    ("R9", 4, 2001, 1, "SNOW", {1: (8, " ", NUL, " ")}),
    ("R10", 1, 2000, 1, "TAVG", {1: -3, 2: -4}),
    ("R11", 1, 2000, 2, "TAVG", {1: (500, " ", "I", " ")}),
    ("R12", 2, 2000, 1, "TAVG", {1: -10, 2: -10, 3: -13}),
    ("R13", 3, 2001, 7, "TAVG", {1: 100, 2: 101, 3: 0}),
    ("R14", 3, 2001, 8, "TAVG", {1: 200}),
    ("R15", 4, 2002, 1, "TAVG", {1: -9998}),
    ("R16", 1, 2000, 1, "TMIN", {1: -101, 2: -100}),
    ("R17", 1, 2000, 1, "TMAX", {1: 55, 2: 56}),
    ("R18", 1, 2000, 1, "PRCP", {1: 77}),
]

# Reports worked out by hand from the rows above.
EXPECTED_REPORTS = {
    ("snow", "co"): [(2000, 13), (2001, 89)],
    ("snow", "fr"): [(2000, 13)],
    ("snow", "rm"): [(2001, 251)],
    ("snow", "gp"): [(2000, 43), (2001, 8)],
    ("snow", "fc"): [(2000, 15)],
    ("tavg", "co"): [(2000, -4), (2001, 133), (2002, -9998)],
    ("tavg", "fr"): [(2000, -4)],
    ("tavg", "rm"): [(2001, 133)],
    ("tavg", "gp"): [(2000, -1), (2002, -9998)],
    ("tavg", "fc"): [(2000, -1)],
    ("tmin", "co"): [(2000, -100)],
    ("tmax", "co"): [(2000, 55)],
}


def record_rows(records=RECORDS):
    return [(f"archive/s00/{name}.dly", 1, None, record_line(*spec)) for name, *spec in records]


def write_archive(spark: SparkSession, folder: str, records=None, stations=None, extra_lines=()) -> str:
    """Write a hand-made archive folder with the three tables; returns the folder."""
    rows = record_rows(records or RECORDS) + list(extra_lines)
    spark.createDataFrame(rows, "file_name STRING, line_no INT, ingested_at TIMESTAMP, line STRING").write.parquet(
        os.path.join(folder, "dly_lines.parquet")
    )
    lines = [(station_line(*s),) for s in (stations or STATIONS)]
    spark.createDataFrame(lines, "line STRING").write.parquet(os.path.join(folder, "station_lines.parquet"))
    spark.createDataFrame(
        [], "request_id BIGINT, element STRING, scope STRING, out_path STRING, requested_at TIMESTAMP"
    ).write.parquet(os.path.join(folder, "report_requests.parquet"))
    return folder

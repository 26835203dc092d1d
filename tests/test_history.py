"""Gaps, revisions, anomalies and the snow-temperature relation on small archives worked out by hand; all rows are made up."""

import datetime as dt
import os

import pytest

from frostline import jobs
from frostline.operators import trends
from frostline.sources import archive as tables
from frostline.streaming import jobs as streams
from tests import fixtures

JUNE = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
JULY = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def _rows(frame):
    return sorted(tuple(r) for r in frame.collect())


def test_gaps_cross_year_ends_and_ignore_repeats(spark, tmp_path):
    months = [(1999, 10), (1999, 10), (1999, 11), (2000, 2), (2002, 2)]
    records = [(f"G{k}", 1, y, m, "SNOW", {}) for k, (y, m) in enumerate(months)] + [("G9", 1, 1999, 12, "TAVG", {})]
    folder = fixtures.write_archive(spark, str(tmp_path), records)
    station = fixtures.station_id(1)
    assert _rows(jobs.record_gaps(spark, folder)) == [(station, "SNOW", 1999, 12, 2), (station, "SNOW", 2000, 3, 23)]


def test_revisions_compare_each_version_with_the_one_before(spark, tmp_path):
    line = lambda days: fixtures.record_line(2, 2000, 1, "SNOW", days)
    versions = [
        ("feed/a", 1, JUNE, line({1: 10, 2: (5, " ", "X", " ")})),
        ("feed/a", 1, JUNE, line({1: 10, 2: (5, " ", "X", " ")})),
        ("feed/b", 1, JULY, line({1: 12, 2: 5})),
        # A changed source flag alone is no revision.
        ("feed/c", 1, JULY, line({1: (12, " ", " ", "7"), 2: 5})),
        ("archive/z", 1, None, line({1: 10, 2: (5, " ", "X", " ")})),
    ]
    folder = fixtures.write_archive(spark, str(tmp_path), extra_lines=versions)
    changes = jobs.record_revisions(spark, folder).where("station_id = 'USC00000002' AND file_name LIKE 'feed/%'")
    got = _rows(changes.select("day", "file_name", "old_value", "new_value", "old_passed", "new_passed"))
    assert got == [(1, "feed/b", 10, 12, True, True), (2, "feed/b", 5, 5, False, True)]


def test_anomaly_is_measured_against_each_stations_own_month(spark, tmp_path):
    records = [
        ("A1", 1, 2000, 1, "TAVG", {1: 10, 2: 20}),  # normal of January: 15
        ("A2", 1, 2024, 1, "TAVG", {1: 25, 2: 26, 3: (900, " ", "X", " ")}),
        ("A3", 1, 2024, 7, "TAVG", {1: 300}),  # July has no normal
        ("A4", 3, 2010, 1, "TAVG", {1: -100}),
        ("A5", 3, 2024, 1, "TAVG", {1: -103}),
    ]
    folder = fixtures.write_archive(spark, str(tmp_path), records)
    colorado = jobs.temperature_anomaly_by_scope(spark, folder).where("scope = 'co'")
    # 2024: (25 - 15) + (26 - 15) + (-103 + 100) = 18 over three days.
    assert _rows(colorado) == [("co", 2000, 2, 0), ("co", 2010, 1, 0), ("co", 2024, 3, 6)]


def test_relation_of_constant_and_short_series(spark):
    rows = [("line", 1, 5), ("line", 2, 3), ("line", 3, 1), ("flat y", 1, 4), ("flat y", 2, 4), ("flat x", 1, 4), ("flat x", 1, 5), ("one", 1, 1)]
    got = {r[0]: tuple(r)[1:] for r in trends.relation(spark.createDataFrame(rows, "k STRING, x INT, y INT"), "x", "y", "k").collect()}
    assert got["line"] == (3, pytest.approx(-1), pytest.approx(-2))
    assert got["flat y"] == (2, None, 0.0)
    assert got["flat x"] == (2, None, None) and got["one"] == (1, None, None)


def test_all_reports_stream_adds_up_over_restarts(spark, tmp_path):
    rows = fixtures.record_rows()
    folder = fixtures.write_archive(spark, str(tmp_path / "all"))
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)
    for part in (rows[:6], rows[6:] + [("feed/short", 1, None, "USC00000001")], []):
        if part:
            spark.createDataFrame(part, tables.DLY_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{landing}/dly_lines.parquet")
        stations = jobs._stations(spark, folder)
        lines = tables.stream_dly_lines(spark, landing)
        streams.start_all_reports(lines, stations, f"{out}/table", f"{out}/checkpoint", f"{out}/quarantine").awaitTermination()
    got = {}
    for r in streams.read_all_reports(spark, f"{out}/table").collect():
        got.setdefault((r.element, r.scope), []).append((r.year, r.value))
    assert {k: sorted(got.get(k, [])) for k in fixtures.EXPECTED_REPORTS} == fixtures.EXPECTED_REPORTS
    assert spark.read.parquet(f"{out}/quarantine").count() == 1


def test_outliers_lie_beyond_the_quartiles_of_their_calendar_month(spark, tmp_path):
    januaries = [(f"J{y}", 1, y, 1, "TMAX", {1: 10, 2: 20, 3: 30, 4: 40}) for y in (2000, 2001)]
    records = januaries + [
        ("J2", 1, 2002, 1, "TMAX", {1: 101, 2: -50, 3: (9000, " ", "X", " ")}),
        ("J2", 1, 2002, 1, "TMAX", {1: 101, 2: -50, 3: (9000, " ", "X", " ")}),  # delivered twice, counts once
        ("F1", 1, 2000, 2, "TMAX", {1: 5, 2: 5, 3: 5, 4: 6}),
        ("M1", 1, 2000, 3, "TMAX", {1: (7, " ", "X", " ")}),  # no valid day
        ("M2", 1, 2000, 4, "TMAX", {}),
        ("M3", 1, 2000, 5, "TMAX", {1: 800}),
    ]
    found = jobs.outlier_days(spark, fixtures.write_archive(spark, str(tmp_path), records)).where("element = 'TMAX'")
    # January: -50 10 10 20 20 30 30 40 40 101, quartiles 10 and 40.
    february = (fixtures.station_id(1), 2000, "02", "TMAX", 4, 6, 5, 5)
    assert _rows(found) == [february]
    wider = records + [("J3", 1, 2003, 1, "TMAX", {1: 131, 2: -81, 3: 20, 4: 30})]
    found = jobs.outlier_days(spark, fixtures.write_archive(spark, str(tmp_path / "wider"), wider)).where("month = '01' AND element = 'TMAX'")
    assert _rows(found.select("year", "day", "value", "low", "high")) == [(2003, 1, 131, -80, 130), (2003, 2, -81, -80, 130)]

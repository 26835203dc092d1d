"""Every job checked against its DuckDB statement on the small and the odd archive."""

import pytest

from frostline import jobs
from frostline.sql import APPROXIMATE, statements
from frostline.sql.compare import differences, duckdb_rows, multiset
from tests.conftest import archive

EXACT = sorted(statements())
ARCHIVES = ["sf0.001", "odd"]


@pytest.mark.parametrize("name", EXACT)
@pytest.mark.parametrize("folder", ARCHIVES)
def test_job_equals_statement(spark, name, folder):
    where = archive(folder)
    frame = getattr(jobs, name)(spark, where)
    columns, rows = duckdb_rows(where, statements()[name])
    assert frame.columns == columns
    expected, actual = multiset(rows), multiset(tuple(r) for r in frame.collect())
    assert actual == expected, differences(expected, actual)


def test_sorted_report_keeps_year_order(spark):
    rows = jobs.sort_by_year(spark, archive("odd")).collect()
    years = [r.year for r in rows]
    assert years == sorted(years) and len(years) > 1


@pytest.mark.parametrize("folder", ARCHIVES)
def test_approximate_station_counts_within_five_percent(spark, folder):
    where = archive(folder)
    _, exact = duckdb_rows(where, statements(exact_only=False)["approx_stations_per_year"])
    got = {(r.element, r.year): r.stations for r in jobs.approx_stations_per_year(spark, where).collect()}
    assert set(got) == {(e, y) for e, y, _ in exact}
    for e, y, n in exact:
        assert abs(got[(e, y)] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ARCHIVES)
def test_approximate_median_rank_is_close(spark, folder):
    where = archive(folder)
    _, values = duckdb_rows(
        where,
        statements(exact_only=False)["monthly_snowfall"].replace(
            "SELECT file_name, line_no, station_id, year, month, value FROM monthly", "SELECT year, value FROM monthly"
        ),
    )
    by_year = {}
    for year, value in values:
        by_year.setdefault(year, []).append(value)
    for r in jobs.approx_median_monthly_snowfall(spark, where).collect():
        ordered = sorted(by_year[r.year])
        n = len(ordered)
        assert r.records == n
        target = -(-n // 2)
        ranks = [i + 1 for i, v in enumerate(ordered) if v == r.median]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("folder", ARCHIVES)
def test_trend_slopes(spark, folder):
    where = archive(folder)
    _, rows = duckdb_rows(where, statements(exact_only=False)["warming_trend_by_scope"])
    expected = {s: (y, slope) for s, y, slope in rows}
    got = {r.scope: (r.years, r.slope) for r in jobs.warming_trend_by_scope(spark, where).collect()}
    assert set(got) == set(expected) == {"co", "fr", "rm", "gp", "fc"}
    for scope, (years, slope) in expected.items():
        assert got[scope][0] == years
        if slope is None:
            assert got[scope][1] is None
        else:
            assert got[scope][1] == pytest.approx(slope, rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("folder", ARCHIVES)
def test_grid_temperatures(spark, folder):
    where = archive(folder)
    _, rows = duckdb_rows(where, statements(exact_only=False)["temperature_grid"])
    expected = {r[:4]: r[4:] for r in rows}
    got = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.temperature_grid(spark, where).collect()}
    assert set(got) == set(expected) and len(got) > 100
    for point, (stations, value) in expected.items():
        assert got[point][0] == stations
        assert got[point][1] == pytest.approx(value, rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("folder", ARCHIVES)
def test_homogenised_temperatures(spark, folder):
    where = archive(folder)
    _, rows = duckdb_rows(where, statements(exact_only=False)["homogenised_temperature"])
    expected = {r[:4]: r[4] for r in rows}
    got = {tuple(r)[:4]: r.adjusted for r in jobs.homogenised_temperature(spark, where).collect()}
    assert got == pytest.approx(expected, rel=1e-9, abs=1e-6) and len(got) > 50


def test_approximate_names_are_known():
    assert APPROXIMATE <= set(statements(exact_only=False))


@pytest.mark.parametrize("name", ["records_as_of", "snow_report_co_as_of", "streaming_ingest_counts_by_day"])
def test_time_cutoffs_ignore_session_time_zone(spark, name):
    where = archive("odd")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Denver")
    try:
        frame = getattr(jobs, name)(spark, where)
        rows = [tuple(r) for r in frame.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    _, expected = duckdb_rows(where, statements()[name])
    if name == "records_as_of":
        # Compare keys and chosen lines; timestamps render in the session zone.
        assert multiset((r[0], r[1], r[2], r[3], r[4], r[5], r[7]) for r in rows) == multiset(
            (r[0], r[1], r[2], r[3], r[4], r[5], r[7]) for r in expected
        )
    else:
        assert multiset(rows) == multiset(expected)

"""The shuffle fallbacks used for large station tables give the same rows as the broadcast paths."""

from frostline.operators import joins, reports, scopes
from frostline.sources import archive as tables
from frostline.sources.stations import parse_stations
from tests.conftest import archive


def _inputs(spark):
    where = archive("odd")
    return tables.read_table(spark, where, "dly_lines"), parse_stations(tables.read_station_lines(spark, where))


def _sorted(frame):
    return sorted(tuple(r) for r in frame.collect())


def test_size_check(spark):
    frame = spark.range(10)
    assert joins.fits_broadcast(frame, 10)
    assert not joins.fits_broadcast(frame, 9)


def test_semi_and_anti_join_fallbacks(spark):
    lines, stations = _inputs(spark)
    keyed = reports.with_station(lines.select("line"))
    ids = scopes.stations_in_scope(stations, "co")
    assert _sorted(joins.keep_listed(keyed, ids, limit=0)) == _sorted(joins.keep_listed(keyed, ids))
    assert _sorted(joins.drop_listed(keyed, ids, limit=0)) == _sorted(joins.drop_listed(keyed, ids))


def test_regional_means_fallback(spark):
    lines, stations = _inputs(spark)
    members = scopes.station_scope_membership(stations)
    broadcast = reports.regional_means(lines, members, "scope")
    shuffled = reports.regional_means(lines, members, "scope", limit=0)
    assert _sorted(shuffled) == _sorted(broadcast)


def test_one_pass_regional_run_quarantines_every_malformed_line(spark):
    from frostline.plans import report_job
    from frostline.sources import observations

    lines, stations = _inputs(spark)
    members = scopes.station_scope_membership(stations)
    expected = _sorted(observations.malformed_lines(lines.select("file_name", "line_no", "ingested_at", "line")))
    assert any(row[3] and row[3].startswith("\ufeff") for row in expected), "the odd archive has shifted lines"
    broadcast = report_job.run_regional_means(spark, lines, members, "scope")
    shuffled = report_job.run_regional_means(spark, lines, members, "scope", limit=0)
    assert _sorted(broadcast.quarantine) == expected == _sorted(shuffled.quarantine)
    assert _sorted(broadcast.means) == _sorted(shuffled.means) == _sorted(reports.regional_means(lines, members, "scope"))

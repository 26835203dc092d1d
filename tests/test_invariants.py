"""A report does not change when the input is repartitioned, a station is listed twice, or other rows are added."""

from pyspark.sql import functions as F

from frostline.operators import reports
from frostline.sources import archive as tables
from frostline.sources.stations import parse_stations
from tests.conftest import archive


def _inputs(spark):
    where = archive("odd")
    return tables.read_table(spark, where, "dly_lines"), parse_stations(tables.read_station_lines(spark, where))


def _report(lines, stations, element="snow", scope="co"):
    return sorted(tuple(r) for r in reports.climate_report(lines, stations, element, scope).collect())


def test_repartitioning_changes_nothing(spark):
    lines, stations = _inputs(spark)
    assert _report(lines.repartition(13), stations) == _report(lines, stations)


def test_double_listing_changes_nothing(spark):
    lines, stations = _inputs(spark)
    assert _report(lines, stations.unionByName(stations)) == _report(lines, stations)


def test_other_stations_and_elements_change_nothing(spark):
    lines, stations = _inputs(spark)
    others = lines.where(~F.substring("line", 18, 4).isin("SNOW")).union(
        lines.withColumn("line", F.concat(F.lit("ZZZ00000000"), F.substring("line", 12, 1000)))
    )
    assert _report(lines.unionByName(others), stations) == _report(lines, stations)

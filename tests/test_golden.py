import pytest
from pyspark.sql import functions as F

from frostline import jobs
from frostline.functions import layout
from frostline.operators import days, reports
from frostline.plans import report_job
from frostline.sources import archive as tables
from frostline.sources.stations import parse_stations
from tests import fixtures


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return fixtures.write_archive(spark, str(tmp_path_factory.mktemp("golden")))


def _lines(spark, folder):
    return tables.read_dly_lines(spark, folder)


def _stations(spark, folder):
    return parse_stations(tables.read_station_lines(spark, folder))


@pytest.mark.parametrize("element,scope", sorted(fixtures.EXPECTED_REPORTS))
def test_reports_match_hand_computed_values(spark, golden, element, scope):
    report = reports.climate_report(_lines(spark, golden), _stations(spark, golden), element, scope)
    assert sorted(tuple(r) for r in report.collect()) == fixtures.EXPECTED_REPORTS[(element, scope)]


def test_all_reports_in_one_pass_equal_single_reports(spark, golden):
    rows = reports.all_reports(_lines(spark, golden), _stations(spark, golden)).collect()
    got = {}
    for r in rows:
        got.setdefault((r.element, r.scope), []).append((r.year, r.value))
    for key, expected in fixtures.EXPECTED_REPORTS.items():
        assert sorted(got.get(key, [])) == expected
    assert sorted(got.get(("tmin", "rm"), [])) == []


def test_day_table_counts(spark, golden):
    table = days.day_table(_lines(spark, golden))
    assert table.count() == 18 * 31
    assert days.quality_passed_days(_lines(spark, golden)).count() == 556
    assert days.valid_snow_days(_lines(spark, golden)).count() == 11
    assert days.valid_temperature_days(_lines(spark, golden)).count() == 10


def test_day_lookup_defaults_outside_slots(spark, golden):
    r1 = _lines(spark, golden).where(F.col("file_name").endswith("/R1.dly"))
    got = {r.day: (r.value, r.qflag) for r in days.day_lookup(r1, [0, 1, 5, 31, 32, 33]).collect()}
    assert got[1] == (10, " ")
    assert got[5] == (100, "X")
    assert got[31] == (-9999, " ")
    for day in (0, 32, 33):
        assert got[day] == (-9999, fixtures.NUL)


def test_render_record(spark, golden):
    r1 = _lines(spark, golden).where(F.col("file_name").endswith("/R1.dly"))
    text = days.render_records(r1).collect()[0].text
    assert text.startswith("USC00000001 2000/01 SNOW: 10- -  20- -  0- -  -5- -  100- -X -9999- -")
    assert text.count("-9999") == 26


def test_job_writes_report_file_in_year_order(spark, golden, tmp_path):
    run = report_job.run_climate_report(
        spark,
        tables.table_path(golden, "dly_lines"),
        tables.table_path(golden, "station_lines"),
        str(tmp_path / "out"),
        " TAVG ",
        "Co",
    )
    assert run.lines == 3
    part = [p for p in (tmp_path / "out" / "tavg" / "co").iterdir() if p.name.startswith("part-")]
    assert len(part) == 1
    assert part[0].read_text().splitlines() == ["2000,-4", "2001,133", "2002,-9998"]


def test_empty_report_writes_one_empty_file(spark, golden, tmp_path):
    run = report_job.run_climate_report(
        spark, tables.table_path(golden, "dly_lines"), tables.table_path(golden, "station_lines"),
        str(tmp_path / "out"), "tmin", "rm",
    )
    assert run.lines == 0
    parts = [p for p in (tmp_path / "out" / "tmin" / "rm").iterdir() if p.name.startswith("part-")]
    assert len(parts) == 1 and parts[0].read_text() == ""


def test_existing_folder_fails_without_writing(spark, golden, tmp_path):
    target = tmp_path / "out" / "snow" / "co"
    target.mkdir(parents=True)
    (target / "keep.txt").write_text("x")
    with pytest.raises(FileExistsError):
        report_job.run_climate_report(
            spark, tables.table_path(golden, "dly_lines"), tables.table_path(golden, "station_lines"),
            str(tmp_path / "out"), "snow", "co",
        )
    assert sorted(p.name for p in target.iterdir()) == ["keep.txt"]


@pytest.mark.parametrize("element,scope", [("prcp", "co"), ("snow", "xx"), ("snow", "front range"), (None, "co")])
def test_bad_parameters_fail_before_reading(spark, tmp_path, element, scope):
    with pytest.raises(ValueError):
        report_job.run_climate_report(
            spark, str(tmp_path / "missing-lines"), str(tmp_path / "missing-stations"), str(tmp_path / "out"), element, scope
        )


def test_snowfall_sums_do_not_overflow(spark, tmp_path):
    # 693 invented records, every day at the 99999 spike value.
    spikes = [(f"S{i}", 1, 2000, 1, "SNOW", {d: 99999 for d in range(1, 32)}) for i in range(693)]
    folder = fixtures.write_archive(spark, str(tmp_path / "spikes"), records=spikes)
    report = reports.climate_report(_lines(spark, folder), _stations(spark, folder), "snow", "co")
    assert [tuple(r) for r in report.collect()] == [(2000, 3099969)]


def test_malformed_lines_are_skipped_or_quarantined(spark, tmp_path):
    good = fixtures.record_line(1, 2000, 1, "SNOW", {1: 10})
    bad_value = good[:21] + "  abc" + good[26:]
    out_of_scope = fixtures.record_line(6, 2000, 1, "SNOW", {1: 5})
    extra = [
        ("archive/s01/a.dly", 1, None, bad_value),
        ("archive/s01/b.dly", 1, None, good.rstrip()),
        ("archive/s01/c.dly", 1, None, out_of_scope[:21] + "  abc" + out_of_scope[26:]),
        # A byte-order mark shifts every field by one character.
        ("archive/s01/d.dly", 1, None, "\ufeff" + good),
    ]
    folder = fixtures.write_archive(spark, str(tmp_path / "bad"), extra_lines=extra)
    run = report_job.run_climate_report(
        spark, tables.table_path(folder, "dly_lines"), tables.table_path(folder, "station_lines"),
        str(tmp_path / "out"), "snow", "co",
    )
    assert sorted(tuple(r) for r in run.report.collect()) == fixtures.EXPECTED_REPORTS[("snow", "co")]
    reasons = sorted((r.file_name, r.reason) for r in run.quarantine.collect())
    assert reasons == [
        ("archive/s01/a.dly", "bad_value"), ("archive/s01/b.dly", "short"), ("archive/s01/c.dly", "bad_value"), ("archive/s01/d.dly", "bad_value"),
    ]


def test_reason_order_and_blank_rules(spark):
    good = fixtures.record_line(1, 2000, 1, "SNOW", {1: 10})
    cases = {
        "ok": good,
        "ok_left_aligned": good[:21] + "10   " + good[26:],
        "short": good[:268],
        "bad_year": good[:11] + "20x0" + good[15:],
        "bad_value": good[:21] + "  +10" + good[26:],
        "tab_value": good[:21] + "\t  10" + good[26:],
        "long_ok": good + good,
    }
    frame = spark.createDataFrame(list(cases.items()), "name STRING, line STRING")
    got = dict(frame.select("name", layout.malformed_reason().alias("r")).collect())
    assert got == {
        "ok": None,
        "ok_left_aligned": None,
        "short": "short",
        "bad_year": "bad_year",
        "bad_value": "bad_value",
        "tab_value": "bad_value",
        "long_ok": None,
    }


def test_station_catalog_rejects_non_numeric_coordinates(spark):
    frame = spark.createDataFrame([("USC00000001      abc -105.0800    0.0 CO",)], "line STRING")
    with pytest.raises(Exception, match="not a number"):
        parse_stations(frame).collect()


def test_snow_report_job_entry(spark, golden):
    assert sorted(tuple(r) for r in jobs.snow_report_co(spark, golden).collect()) == fixtures.EXPECTED_REPORTS[("snow", "co")]


def test_decoded_records_equal_the_record_table(spark):
    from frostline.sources import observations
    from frostline.sql import statements
    from frostline.sql.compare import duckdb_rows, multiset
    from tests.conftest import archive

    where = archive("odd")
    frame = observations.decode_records(tables.read_dly_lines(spark, where))
    _, expected = duckdb_rows(where, statements()["load_monthly_records"])
    assert multiset(tuple(r) for r in frame.collect()) == multiset(expected)


def test_report_file_round_trip(spark, golden, tmp_path):
    from frostline.sources import report_files

    report = reports.climate_report(_lines(spark, golden), _stations(spark, golden), "tavg", "gp")
    path = report_files.write_report(report, str(tmp_path / "out"), "tavg", "gp")
    assert sorted(tuple(r) for r in report_files.read_report(spark, path).collect()) == fixtures.EXPECTED_REPORTS[("tavg", "gp")]


def test_text_files_give_the_same_report_as_tables(spark, golden, tmp_path):
    tables.read_table(spark, golden, "dly_lines").select("line").write.text(str(tmp_path / "lines"))
    tables.read_table(spark, golden, "station_lines").select("line").write.text(str(tmp_path / "catalog"))
    run = report_job.run_climate_report(
        spark, str(tmp_path / "lines"), str(tmp_path / "catalog"), str(tmp_path / "out"), "snow", "co", text=True
    )
    assert sorted(tuple(r) for r in run.report.collect()) == fixtures.EXPECTED_REPORTS[("snow", "co")]


@pytest.mark.parametrize("text", ["NaN", "Infinity", "40.5d", "4e1", ""])
def test_coordinates_must_be_plain_decimals(spark, text):
    line = f"USC00000001 {text:>8} -105.0000 1500.0 CO"
    with pytest.raises(Exception, match="latitude is not a number"):
        parse_stations(spark.createDataFrame([(line,)], "line string")).collect()

"""Damaged lines, revised records, station files and feed stretches on small invented archives."""

import os
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from frostline.operators import breaks
from frostline.plans import ingest, recovery, station_archive
from frostline.sources import archive as tables
from frostline.sources import observations
from frostline.sources.stations import parse_stations
from frostline.streaming import jobs as streams
from tests import fixtures

LINES = "file_name STRING, line_no INT, ingested_at TIMESTAMP, line STRING"


def _record(station, value, month=1, year=2000):
    return fixtures.record_line(station, year, month, "SNOW", {1: value})


def test_records_in_damaged_lines_are_recovered_once(spark, tmp_path):
    # Damage made up for the test: a mark in front, blanks lost at the end, lines run together.
    whole = _record(1, 5)
    damaged = ["﻿" + whole, whole.rstrip(" "), _record(2, 6) + _record(3, 7).rstrip(" ") + "\r", whole, whole[:200], "", None]
    rows = [("a.dly", k, None, line) for k, line in enumerate(damaged)]
    lines, table = spark.createDataFrame(rows + rows[:1], LINES), str(tmp_path / "records")
    ingest.write_ingest(lines, table)
    before = ingest.read_records(spark, table).count()
    found = sorted((r.line_no, r.piece, r.station_id) for r in recovery.recover_lines(spark, table, lines).collect())
    one, three = fixtures.station_id(1), fixtures.station_id(3)
    assert found == [(0, 1, one), (0, 1, one), (1, 1, one), (2, 2, three)]
    assert recovery.recover_lines(spark, table, lines).count() == 4
    assert ingest.read_records(spark, table).count() == before + 4
    assert sorted(r.line_no for r in recovery.remaining_quarantine(spark, table).collect()) == [4, 5, 6]


def test_a_sound_table_recovers_nothing(spark, tmp_path):
    lines, table = spark.createDataFrame([("a.dly", 1, None, _record(1, 5))], LINES), str(tmp_path / "records")
    ingest.write_ingest(lines, table)
    assert recovery.recover_lines(spark, table, lines).count() == 0
    assert ingest.read_records(spark, table).count() == 1


def test_station_files_are_ordered_and_rebuild_themselves(spark, tmp_path):
    rows = [("b.dly", m, datetime(2025, 1, 1), _record(s, m, 1 + m % 12, 1900 + m // 12)) for m in range(400) for s in (1, 2)]
    rows += [("a.dly", m, None, _record(1, 9, 1 + m % 12, 1900 + m // 12) + "\r") for m in range(450)]
    folder = str(tmp_path / "files")
    numbered = station_archive.publish_station_files(spark, spark.createDataFrame(rows, LINES).repartition(5), folder)
    expected = {(r.station_id, r.line_no): r.line for r in numbered.collect()}
    assert len(expected) == 850
    for station in (fixtures.station_id(1), fixtures.station_id(2)):
        (file,) = [f for f in os.listdir(f"{folder}/station_id={station}") if f.endswith(".txt")]
        with open(f"{folder}/station_id={station}/{file}") as text:
            written = text.read().splitlines()
        assert written == [expected[station, k + 1] for k in range(len(written))] and len(written) >= 400
    again = station_archive.station_file_lines(observations.read_lines(spark, f"{folder}/*", text=True))
    assert {(r.station_id, r.line_no): r.line for r in again.collect()} == expected


def test_station_files_set_malformed_lines_aside_in_one_pass(spark, tmp_path):
    # Broken lines made up for the test; each delivery of one is kept, also under a station that has records.
    broken = [("a.dly", 7, None, _record(1, 5)[:200]), ("a.dly", 7, None, _record(1, 5)[:200]), ("b.dly", 1, datetime(2025, 1, 1), ""), (None, None, None, None)]
    rows = [("a.dly", 1, None, _record(1, 5, 2)), ("a.dly", 2, None, _record(1, 6)), ("b.dly", 2, datetime(2025, 1, 1), _record(1, 7))]
    read, aside = spark.sparkContext.accumulator(0), []
    seen = spark.sparkContext.parallelize(rows + broken, 2).map(lambda row: read.add(1) or row)
    lines = spark.createDataFrame(seen, LINES)
    numbered = station_archive.publish_station_files(spark, lines, str(tmp_path / "files"), quarantine=lambda bad: aside.extend(map(tuple, bad.collect())))
    assert sorted(map(tuple, numbered.collect())) == [(fixtures.station_id(1), 1, _record(1, 7)), (fixtures.station_id(1), 2, _record(1, 5, 2))]
    assert sorted(aside, key=str) == sorted(broken, key=str) and read.value == len(rows + broken)


def test_no_lines_give_no_station_files(spark, tmp_path):
    assert station_archive.publish_station_files(spark, spark.createDataFrame([], LINES), str(tmp_path / "files")).isEmpty()


def _landing(tmp_path, deliveries):
    """Write each delivery as a file of its own and return the archive folder and a function that lands file ``k``."""
    folder = str(tmp_path / "landing")
    os.makedirs(f"{folder}/dly_lines.parquet")
    schema = pa.schema([("file_name", pa.string()), ("line_no", pa.int32()), ("ingested_at", pa.timestamp("us", tz="UTC")), ("line", pa.string())])

    def land(k):
        columns = list(zip(*deliveries[k]))
        pq.write_table(pa.table([list(c) for c in columns], schema=schema), f"{folder}/dly_lines.parquet/part-{k}.parquet")

    return folder, land


def test_a_revised_record_replaces_its_share(spark, tmp_path):
    day = lambda d: datetime(2025, 3, d)
    deliveries = [
        [("a.dly", 1, None, _record(1, 10)), ("a.dly", 2, None, _record(2, 30)), ("a.dly", 3, None, "broken")],
        [("c.dly", 1, day(9), _record(1, 50)), ("c.dly", 1, day(9), _record(1, 50))],
        [("b.dly", 1, day(5), _record(1, 900))],
    ]
    folder, land = _landing(tmp_path, deliveries)
    stations = parse_stations(spark.createDataFrame([(fixtures.station_line(*s),) for s in fixtures.STATIONS], "line STRING"))
    out, seen = str(tmp_path / "out"), []
    for k in range(3):
        land(k)
        stream = tables.stream_dly_lines(spark, folder)
        streams.start_revised_reports(stream, stations, f"{out}/records", f"{out}/sums", f"{out}/cp", f"{out}/bad").awaitTermination()
        rows = {(r.element, r.scope, r.year): (r.records, r.value) for r in streams.read_revised_reports(spark, f"{out}/sums").collect()}
        seen.append(rows["snow", "co", 2000])
    assert seen == [(2, 20), (2, 40), (2, 40)]


def test_a_late_line_joins_two_stretches(spark, tmp_path):
    start = datetime(2025, 3, 1)
    at = lambda hours, extra=0: ("a.dly", 1, start + timedelta(hours=hours, microseconds=extra), _record(1, 1))
    folder, land = _landing(tmp_path, [[at(0), at(48), at(100), ("a.dly", 2, None, _record(1, 1))], [at(196), at(244, 1)], [at(148)]])
    out, seen = str(tmp_path / "out"), []
    for k in range(3):
        land(k)
        streams.start_feed_sessions(tables.stream_dly_lines(spark, folder), f"{out}/table", f"{out}/cp").awaitTermination()
        seen.append(sorted(r.lines for r in streams.read_feed_sessions(spark, f"{out}/table").collect()))
    assert seen == [[1, 2], [1, 1, 1, 2], [1, 2, 3]]


def test_a_moved_thermometer_is_found_and_corrected(spark):
    months = [(y, f"{m:02d}") for y in (2000, 2001) for m in range(1, 13)]
    rows = [("A", y, m, k % 3 + (100 if k < 9 else 130)) for k, (y, m) in enumerate(months)] + [("B", y, m, 100) for y, m in months[:23]]
    values = spark.createDataFrame(rows, "station_id STRING, year INT, month STRING, value BIGINT")
    near = spark.createDataFrame([("A", "B")], "station_id STRING, neighbour_id STRING")
    found = breaks.find_breaks(values, near)
    (row,) = found.collect()
    assert (row.station_id, row.year, row.month) == ("A", 2000, "09") and 29 < row.jump < 31
    moved = {(r.station_id, r.year, r.month): r.adjusted - r.value for r in breaks.adjust(values, found).collect()}
    assert len(moved) == 47 and sum(v != 0 for v in moved.values()) == 9
    # Equal differences are no break.
    assert breaks.find_breaks(values.where("station_id = 'B'").unionByName(values.where("station_id = 'B'").replace("B", "A", "station_id")), near).isEmpty()

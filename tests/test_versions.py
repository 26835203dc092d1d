"""The latest-record table: late versions never win, merges are idempotent; small tables are spread."""

from datetime import datetime

from frostline.plans import latest_table
from frostline.sources import archive as tables
from tests import fixtures


def _line(value):
    return fixtures.record_line(1, 2000, 1, "SNOW", {1: value})


def _frame(spark, rows):
    return spark.createDataFrame(rows, "file_name STRING, line_no INT, ingested_at TIMESTAMP, line STRING")


def test_late_versions_never_replace_newer_ones(spark, tmp_path):
    table = str(tmp_path / "latest")
    newer = ("feed/2025-03-01/s00/a.dly", 4, datetime(2025, 3, 1), _line(30))
    older = ("feed/2025-02-01/s00/a.dly", 9, datetime(2025, 2, 1), _line(20))
    initial = ("archive/s00/a.dly", 1, None, _line(10))
    latest_table.merge_lines(spark, table, _frame(spark, [newer]))
    latest_table.merge_lines(spark, table, _frame(spark, [older, initial]))
    rows = latest_table.read_latest(spark, table).collect()
    assert [(r.file_name, r.line_no) for r in rows] == [(newer[0], newer[1])]
    latest_table.merge_lines(spark, table, _frame(spark, [older, initial, newer]))
    again = latest_table.read_latest(spark, table).collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in rows]
    assert latest_table.snapshots(spark, table) == [1, 2, 3]


def test_ties_go_to_the_greatest_file_then_line(spark, tmp_path):
    table = str(tmp_path / "latest")
    at = datetime(2025, 5, 1)
    rows = [("feed/b.dly", 1, at, _line(1)), ("feed/a.dly", 7, at, _line(2)), ("feed/b.dly", 3, at, _line(3))]
    latest_table.merge_lines(spark, table, _frame(spark, rows))
    (row,) = latest_table.read_latest(spark, table).collect()
    assert (row.file_name, row.line_no) == ("feed/b.dly", 3)


def test_a_merge_leaves_other_buckets_alone(spark, tmp_path):
    table = str(tmp_path / "latest")
    first = [("archive/a.dly", k, None, "USC0000%04d" % k + _line(1)[11:]) for k in range(60)]
    latest_table.merge_lines(spark, table, _frame(spark, first))
    before = latest_table.bucket_folders(spark, table)
    latest_table.merge_lines(spark, table, _frame(spark, first[:1]))
    after = latest_table.bucket_folders(spark, table)
    assert set(before) == set(after)
    assert sum(before[b] != after[b] for b in before) == 1
    assert latest_table.read_latest(spark, table).count() == 60


def test_a_delivery_of_one_month_rewrites_one_year(spark, tmp_path):
    table = str(tmp_path / "latest")
    lines = [("archive/a.dly", y, None, fixtures.record_line(k, y, 1, "SNOW", {1: 5})) for k, y in enumerate(range(1990, 2010), start=1)]
    latest_table.merge_lines(spark, table, _frame(spark, lines))
    before = latest_table.bucket_folders(spark, table)
    update = [("feed/a.dly", k, datetime(2025, 5, 1), fixtures.record_line(k, 2009, 2, "SNOW", {1: 7})) for k in range(1, 101)]
    latest_table.merge_lines(spark, table, _frame(spark, update))
    after = latest_table.bucket_folders(spark, table)
    assert [b for b in before if before[b] != after[b]] == [2009]
    assert latest_table.unused_folders(spark, table) == [before[2009]]
    assert latest_table.read_latest(spark, table).count() == 120

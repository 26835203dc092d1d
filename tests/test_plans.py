"""Plan shape: the region join is a broadcast semi-join on raw lines, scans read only what they need."""

from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from frostline import jobs
from frostline.operators import reports
from frostline.plans import ingest, report_job
from frostline.sources import archive as tables
from frostline.sources.stations import parse_stations
from tests.conftest import archive


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_report_plan(spark):
    where = archive("sf0.001")
    lines = tables.read_table(spark, where, "dly_lines")
    stations = parse_stations(tables.read_station_lines(spark, where))
    plan = _plan(reports.climate_report(lines, stations, "snow", "co"))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "ReadSchema: struct<line:string>" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    semi_at = plan.index("BroadcastHashJoin")
    for work in ("try_cast(", "RLIKE"):
        assert 0 <= plan.find(work) and plan.rfind(work) < semi_at, f"{work} must sit above the semi-join"


def test_lines_of_other_regions_are_not_checked(spark):
    where = archive("sf0.001")
    for name in ("format_report", "report_line_count", "snow_report_co_latest", "monthly_series_by_scope", "temperature_anomaly_by_scope"):
        plan = _plan(getattr(jobs, name)(spark, where))
        # Below the join on lines stand only the scan and the filter on the element.
        scan = plan[: plan.index("ReadSchema: struct<" + ("file_name" if "latest" in name else "line:"))]
        assert "RLIKE" not in scan[scan.rindex("BroadcastHashJoin") :], name


def test_a_report_run_reads_the_lines_once(spark):
    lines = tables.read_table(spark, archive("sf0.001"), "dly_lines")
    regions = spark.createDataFrame([("USZ00000000", ["co"])], "station_id string, _regions array<string>")
    plan = _plan(report_job.counted_values(lines, regions, ("SNOW",), "file_name", "line_no", "ingested_at"))
    assert plan.count("FileScan") == 1


def test_partial_aggregation_before_shuffle(spark):
    where = archive("sf0.001")
    plan = _plan(jobs.yearly_snowfall(spark, where))
    assert "partial_sum" in plan and "partial_count" in plan


def test_latest_version_is_an_aggregate_not_a_window(spark):
    where = archive("sf0.001")
    plan = _plan(jobs.snow_report_co_latest(spark, where))
    assert "Window" not in plan
    assert "partial_max" in plan


def test_no_python_workers_in_any_batch_job(spark):
    where = archive("sf0.001")
    for name in ("all_reports_one_pass", "decode_day_slots", "render_records", "records_per_file", "duplicate_records"):
        plan = _plan(getattr(jobs, name)(spark, where))
        assert "Python" not in plan, name


OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def _watch_writers(monkeypatch, spark, owner, method):
    """The number of partitions a task may keep open, noted at each call; once it has so many open, the rest is sorted."""
    seen, original = [], getattr(owner, method)

    def noted(self, *args, **kwargs):
        seen.append(int(spark.conf.get(OPEN_WRITERS)))
        return original(self, *args, **kwargs)

    monkeypatch.setattr(owner, method, noted)
    return seen


def test_records_are_written_without_sorting_them(spark, monkeypatch):
    before, seen = spark.conf.get(OPEN_WRITERS), _watch_writers(monkeypatch, spark, DataFrameWriter, "parquet")
    assert jobs.load_monthly_records(spark, archive("odd")).count() > 0
    assert seen == [ingest.STATUSES + 1] and spark.conf.get(OPEN_WRITERS) == before


def test_recovery_loads_records_without_sorting_them(spark, monkeypatch):
    seen = _watch_writers(monkeypatch, spark, DataFrameWriter, "parquet")
    jobs.recover_damaged_lines(spark, archive("odd"))
    assert seen[0] == ingest.STATUSES + 1


def test_streamed_records_are_written_without_sorting_them(spark, monkeypatch):
    before, seen = spark.conf.get(OPEN_WRITERS), _watch_writers(monkeypatch, spark, DataStreamWriter, "start")
    assert jobs.streaming_load_records(spark, archive("odd")).count() > 0
    assert seen == [ingest.STATUSES + 1] and spark.conf.get(OPEN_WRITERS) == before


def test_day_tables_read_their_fields_once_not_once_per_day(spark):
    for name in ("decode_day_slots", "quality_passed_days"):
        plan = getattr(jobs, name)(spark, archive("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
        assert "posexplode" in plan and "named_struct" not in plan


def test_partitions_stay_open_until_the_stream_ends(spark, monkeypatch):
    # Spark looks the setting up as it writes each batch.
    seen = _watch_writers(monkeypatch, spark, StreamingQuery, "awaitTermination")
    jobs.streaming_load_records(spark, archive("odd"))
    assert seen == [ingest.STATUSES + 1]


def test_outliers_are_found_without_a_row_for_every_day(spark):
    plan = _plan(jobs.outlier_days(spark, archive("sf0.001")))
    # Only the outliers themselves become rows, and the records that hold them are not sorted.
    assert "explode(" not in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" in plan

"""Streaming jobs fed file by file, with a stop and restart between files, equal their batch versions."""

import os

from pyspark.sql import functions as F

from frostline import jobs
from frostline.plans import ingest, latest_table
from frostline.sources import archive as tables
from frostline.sources.stations import parse_stations
from frostline.streaming import epochs, jobs as streams
from tests.conftest import archive



def _land(spark, source, landing, parts):
    """Split the delivered lines into ``parts`` files and return a function that lands file ``k``."""
    import pyarrow.parquet as pq

    table = pq.read_table(tables.table_path(source, "dly_lines"))
    rows = table.num_rows

    def land(k):
        start, stop = rows * k // parts, rows * (k + 1) // parts
        pq.write_table(table.slice(start, stop - start), os.path.join(landing, f"dly_lines.parquet/part-{k:03d}.parquet"))

    return land


def _stream(spark, landing):
    return tables.stream_dly_lines(spark, landing)


def _rows(frame):
    from collections import Counter

    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in frame.collect())


def test_restarted_streams_equal_batch(spark, tmp_path):
    source = archive("odd")
    landing = str(tmp_path / "landing")
    os.makedirs(f"{landing}/dly_lines.parquet")
    land = _land(spark, source, landing, 3)
    stations = parse_stations(tables.read_station_lines(spark, source))
    out = str(tmp_path / "out")
    for k in range(3):
        land(k)
        stream = _stream(spark, landing)
        streams.start_load_records(stream, f"{out}/records", f"{out}/records-cp").awaitTermination()
        streams.start_latest_records(stream, f"{out}/latest", f"{out}/latest-cp", f"{out}/latest-q").awaitTermination()
        streams.start_snow_report(stream, stations, f"{out}/snow", f"{out}/snow-cp").awaitTermination()
        streams.start_ingest_counts(stream, f"{out}/counts", f"{out}/counts-cp").awaitTermination()
    # Restarting with nothing new adds nothing.
    stream = _stream(spark, landing)
    streams.start_load_records(stream, f"{out}/records", f"{out}/records-cp").awaitTermination()
    streams.start_snow_report(stream, stations, f"{out}/snow", f"{out}/snow-cp").awaitTermination()

    assert _rows(ingest.read_records(spark, f"{out}/records")) == _rows(jobs.load_monthly_records(spark, source))
    assert _rows(ingest.read_quarantine(spark, f"{out}/records")) == _rows(jobs.quarantine_bad_lines(spark, source))
    assert _rows(latest_table.read_latest(spark, f"{out}/latest")) == _rows(jobs.upsert_latest_records(spark, source))
    assert _rows(streams.read_snow_report(spark, f"{out}/snow")) == _rows(jobs.snow_report_co(spark, source))
    assert _rows(streams.read_ingest_counts(spark, f"{out}/counts")) == _rows(jobs.streaming_ingest_counts_by_day(spark, source))


def test_streams_read_a_table_stored_as_one_file_or_as_a_folder(spark, tmp_path):
    one = archive("sf0.001")
    folder = str(tmp_path / "folder")
    for name in ("station_lines", "report_requests"):
        tables.read_table(spark, one, name).write.parquet(f"{folder}/{name}.parquet")
    tables.read_table(spark, one, "dly_lines").repartition(3).write.parquet(f"{folder}/dly_lines.parquet")
    # A neighbour whose name starts alike is another table.
    tables.read_table(spark, one, "dly_lines").write.parquet(f"{folder}/dly_lines_old.parquet")
    for job in (jobs.streaming_ingest_counts_by_day, jobs.streaming_snow_report_co):
        rows = _rows(job(spark, one))
        assert rows and rows == _rows(job(spark, folder))


def test_watermarked_windows_drop_only_late_lines(spark, tmp_path):
    source = archive("sf0.001")
    rows = jobs.streaming_monthly_snowfall_watermarked(spark, source)
    assert rows.columns == ["window_start", "window_end", "station_id", "year", "month", "records", "total"]
    landed = jobs.monthly_snowfall(spark, source)
    assert rows.agg(F.sum("records")).first()[0] <= landed.count()


def test_watermark_drops_a_line_landing_too_late(spark, tmp_path):
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    from tests import fixtures

    landing = str(tmp_path / "landing")
    os.makedirs(f"{landing}/dly_lines.parquet")
    day = lambda d: dt.datetime(2025, 3, d, 12, 0, tzinfo=dt.timezone.utc)
    # Spark judges lateness against the watermark of the batch before, so the late
    # line lands two batches after the on-time one.
    deliveries = [
        ("feed/on-time.dly", day(10), fixtures.record_line(1, 2000, 1, "SNOW", {1: 10})),
        ("feed/later.dly", day(20), fixtures.record_line(3, 2000, 1, "SNOW", {1: 30})),
        ("feed/too-late.dly", day(1), fixtures.record_line(2, 2000, 1, "SNOW", {1: 20})),
        ("feed/latest.dly", day(30), fixtures.record_line(4, 2000, 1, "SNOW", {1: 40})),
    ]
    schema = pa.schema([("file_name", pa.string()), ("line_no", pa.int32()), ("ingested_at", pa.timestamp("us", tz="UTC")), ("line", pa.string())])
    for k, (name, at, line) in enumerate(deliveries):
        batch = pa.table({"file_name": [name], "line_no": [1], "ingested_at": [at], "line": [line]}, schema=schema)
        path = os.path.join(landing, f"dly_lines.parquet/part-{k:03d}.parquet")
        pq.write_table(batch, path)
        # The file source takes files in landing order, by modification time.
        os.utime(path, (1_700_000_000 + 60 * k, 1_700_000_000 + 60 * k))
    out = str(tmp_path / "out")
    stream = tables.stream_dly_lines(spark, landing, max_files_per_trigger=1)
    streams.start_windowed_snowfall(stream, f"{out}/windows", f"{out}/cp").awaitTermination()
    rows = {(r.station_id, r.total) for r in spark.read.parquet(f"{out}/windows").collect()}
    assert (fixtures.station_id(1), 10) in rows
    assert all(station != fixtures.station_id(2) for station, _ in rows)


def test_compacted_epochs_read_the_same(spark, tmp_path):
    table, schema = str(tmp_path / "counts"), "day INT, lines BIGINT"
    for epoch in range(6):
        rows = spark.createDataFrame([(epoch % 3, 10 * epoch), (9, epoch)], schema)
        epochs.write_epoch(rows, epoch, table)
    read = lambda: _rows(epochs.read_current(spark, table, schema, ("day",), ("lines",)))
    before = read()
    assert epochs.compact(spark, table, schema, ("day",), ("lines",), at_least=6)
    assert not epochs.compact(spark, table, schema, ("day",), ("lines",), at_least=6)
    assert len(epochs.committed_paths(spark, table)) == 1 and read() == before
    # A replayed old batch changes nothing, a new one counts.
    epochs.write_epoch(spark.createDataFrame([(9, 5)], schema), 5, table)
    assert read() == before
    epochs.write_epoch(spark.createDataFrame([(9, 77)], schema), 6, table)
    assert len(epochs.committed_paths(spark, table)) == 2 and read() != before


def test_batches_for_the_latest_records_are_not_cached(spark, monkeypatch):
    cached, merge = [], latest_table.merge_lines

    def merge_noted(session, table, batch):
        cached.append(batch.is_cached)
        return merge(session, table, batch)

    monkeypatch.setattr(latest_table, "merge_lines", merge_noted)
    assert jobs.streaming_latest_records(spark, archive("odd")).count() > 0
    assert cached and not any(cached)

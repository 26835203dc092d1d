"""The archive's standard jobs, one function per job, each taking ``(spark, archive_dir)``.

``archive_dir`` is a folder holding the ``station_lines``, ``dly_lines`` and
``report_requests`` Parquet tables. Jobs that write (report files, record
tables, quarantines, ledgers) write under a fresh folder inside the shared
folder named by the session's ``spark.checkpoint.dir`` and return what they
wrote, read back as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline import session
from frostline.functions import rules
from frostline.operators import approx, audits, breaks, days, distances, extremes, history, monthly, reports, scopes, trends, versions, yearly
from frostline.plans import ingest, latest_table, parameters, recovery, report_job, request_batch, station_archive
from frostline.sources import archive, observations, report_files
from frostline.sources.stations import parse_stations

# Point in time of the "as of" views: 2025-07-01 00:00 UTC (explicit zone, whatever the session's).
AS_OF = "2025-07-01T00:00:00Z"
# Days shown by the day lookup job: the edges of the 31 slots and one day on each side.
LOOKUP_DAYS = (0, 1, 29, 31, 32)


def _lines(spark: SparkSession, archive_dir: str) -> DataFrame:
    return archive.read_dly_lines(spark, archive_dir)


def _stations(spark: SparkSession, archive_dir: str) -> DataFrame:
    return parse_stations(archive.read_station_lines(spark, archive_dir).select("line"))


def _report_run(spark: SparkSession, archive_dir: str, element: str, scope: str) -> DataFrame:
    out_dir = session.new_work_folder(spark, "reports")
    run = report_job.run_climate_report(
        spark,
        archive.table_path(archive_dir, archive.DLY_LINES),
        archive.table_path(archive_dir, archive.STATION_LINES),
        out_dir,
        element,
        scope,
    )
    return run.report


def _write_quarantine(spark: SparkSession, lines: DataFrame, name: str) -> str:
    path = session.new_work_folder(spark, f"quarantine-{name}")
    observations.malformed_lines(lines.select(*report_job.QUARANTINE_COLUMNS[:-1])).write.parquet(path)
    return path


# Per-record values.


def monthly_snowfall(spark, archive_dir):
    """Each well-formed SNOW record's monthly total of quality-passed positive days (0 when none)."""
    return monthly.monthly_snowfall(_lines(spark, archive_dir))


def monthly_temperature(spark, archive_dir):
    """Each TAVG, TMIN and TMAX record's truncated mean of quality-passed, non-missing days (0 when none)."""
    return monthly.monthly_temperature(_lines(spark, archive_dir))


def yearly_totals_snow(spark, archive_dir):
    """Per year, the 64-bit sum of snowfall monthly totals and the record count behind the yearly mean."""
    values = monthly.monthly_values(_lines(spark, archive_dir).select("line"), rules.SNOW)
    return yearly.yearly_totals(values)


# Archive-wide yearly series (no region filter).


def yearly_snowfall(spark, archive_dir):
    """Yearly mean of station-month snowfall totals over every station, catalogued or not."""
    return reports.archive_report(_lines(spark, archive_dir), "snow")


def yearly_temperature_tavg(spark, archive_dir):
    """Yearly mean of station-month TAVG means over every station, truncated twice."""
    return reports.archive_report(_lines(spark, archive_dir), "tavg")


def yearly_temperature_tmin(spark, archive_dir):
    """Yearly mean of station-month TMIN means over every station, truncated twice."""
    return reports.archive_report(_lines(spark, archive_dir), "tmin")


def yearly_temperature_tmax(spark, archive_dir):
    """Yearly mean of station-month TMAX means over every station, truncated twice."""
    return reports.archive_report(_lines(spark, archive_dir), "tmax")


def empty_month_share(spark, archive_dir):
    """Per report element and year: records, and records with no usable day that enter the means as 0."""
    return audits.empty_month_share(_lines(spark, archive_dir))


# Regional reports: validated runs that quarantine, write and count.


def snow_report_co(spark, archive_dir):
    """The Colorado snow report: validated run that quarantines, writes snow/co and counts its lines."""
    return _report_run(spark, archive_dir, "snow", "co")


def snow_report_fr(spark, archive_dir):
    """The Front Range snow report, run and written like the Colorado one."""
    return _report_run(spark, archive_dir, "snow", "fr")


def snow_report_rm(spark, archive_dir):
    """The Rocky Mountains snow report, run and written like the Colorado one."""
    return _report_run(spark, archive_dir, "snow", "rm")


def snow_report_gp(spark, archive_dir):
    """The Great Plains snow report, run and written like the Colorado one."""
    return _report_run(spark, archive_dir, "snow", "gp")


def snow_report_fc(spark, archive_dir):
    """The Fort Collins snow report, run and written like the Colorado one."""
    return _report_run(spark, archive_dir, "snow", "fc")


def tavg_report_co(spark, archive_dir):
    """The Colorado TAVG temperature report, run and written under tavg/co."""
    return _report_run(spark, archive_dir, "tavg", "co")


def tavg_report_fr(spark, archive_dir):
    """The Front Range TAVG report, run and written under tavg/fr."""
    return _report_run(spark, archive_dir, "tavg", "fr")


def tavg_report_rm(spark, archive_dir):
    """The Rocky Mountains TAVG report, run and written under tavg/rm."""
    return _report_run(spark, archive_dir, "tavg", "rm")


def tavg_report_gp(spark, archive_dir):
    """The Great Plains TAVG report, run and written under tavg/gp."""
    return _report_run(spark, archive_dir, "tavg", "gp")


def tavg_report_fc(spark, archive_dir):
    """The Fort Collins TAVG report, run and written under tavg/fc."""
    return _report_run(spark, archive_dir, "tavg", "fc")


def tmin_report_co(spark, archive_dir):
    """The Colorado TMIN report: daily minima averaged, never minimised."""
    return _report_run(spark, archive_dir, "tmin", "co")


def tmax_report_co(spark, archive_dir):
    """The Colorado TMAX report: daily maxima averaged, never maximised."""
    return _report_run(spark, archive_dir, "tmax", "co")


def all_reports_one_pass(spark, archive_dir):
    """All 20 reports in one pass; malformed lines go to a quarantine table."""
    members = scopes.station_scope_membership(_stations(spark, archive_dir))
    run = report_job.run_regional_means(spark, _lines(spark, archive_dir), members, "scope")
    return run.means.select(F.lower("element").alias("element"), "scope", "year", "value")


def monthly_series_by_scope(spark, archive_dir):
    """Per region, element (SNOW, TAVG), year and calendar month: records and mean value, for seasonal views."""
    return reports.monthly_series_by_scope(_lines(spark, archive_dir), _stations(spark, archive_dir))


def snow_report_all_states(spark, archive_dir):
    """The yearly snow report for every non-empty state or province code in the catalog."""
    return reports.snow_report_all_states(_lines(spark, archive_dir), _stations(spark, archive_dir))


def station_yearly_snowfall(spark, archive_dir):
    """Per station and year: snowfall months, their total and truncated mean, for drill-down."""
    return reports.station_yearly(_lines(spark, archive_dir), "snow")


def station_yearly_temperature(spark, archive_dir):
    """Per station and year: TAVG months, their total and truncated mean, for drill-down."""
    return reports.station_yearly(_lines(spark, archive_dir), "tavg")


def station_monthly_climatology(spark, archive_dir):
    """Per station, element and calendar month over all years: records and mean value, the seasonal normal."""
    return reports.station_monthly_climatology(_lines(spark, archive_dir))


def warming_trend_by_scope(spark, archive_dir):
    """Least-squares trend of each region's TAVG report; a region with no report rows has 0 years."""
    lines, stations = _lines(spark, archive_dir), _stations(spark, archive_dir)
    series = reports.regional_means(lines, scopes.station_scope_membership(stations), "scope", elements=("TAVG",))
    fitted = trends.linear_trend(series, "scope")
    regions = spark.createDataFrame([(s,) for s in scopes.SCOPES], "scope STRING")
    return regions.join(fitted, "scope", "left").select(
        "scope", F.coalesce(F.col("years"), F.lit(0)).cast("long").alias("years"), "slope"
    )


def snow_temperature_relation_by_scope(spark, archive_dir):
    """How each region's yearly snowfall follows its yearly mean temperature: correlation and slope over their common years."""
    members = scopes.station_scope_membership(_stations(spark, archive_dir))
    means = reports.regional_means(_lines(spark, archive_dir), members, "scope", elements=("SNOW", "TAVG"))
    value = lambda element: F.max(F.when(F.col("element") == element, F.col("value")))
    years = means.groupBy("scope", "year").agg(value("SNOW").alias("snow"), value("TAVG").alias("tavg"))
    related = trends.relation(years.where("snow IS NOT NULL AND tavg IS NOT NULL"), "tavg", "snow", "scope")
    regions = spark.createDataFrame([(s,) for s in scopes.SCOPES], "scope STRING")
    return regions.join(related, "scope", "left").select(
        "scope", F.coalesce(F.col("years"), F.lit(0)).cast("long").alias("years"), "correlation", "slope"
    )


def temperature_anomaly_by_scope(spark, archive_dir):
    """Each region's yearly departure from its stations' own seasonal normals of 1991 to 2020."""
    return history.temperature_anomaly(_lines(spark, archive_dir), scopes.station_scope_membership(_stations(spark, archive_dir)))


def report_year_over_year(spark, archive_dir):
    """The Colorado snow report beside each previous report year, with the change."""
    report = reports.climate_report(_lines(spark, archive_dir), _stations(spark, archive_dir), "snow", "co")
    return yearly.year_over_year(report)


def temperature_spread_report_co(spark, archive_dir):
    """Colorado TMAX and TMIN reports side by side on their common years, with the spread."""
    lines, stations = _lines(spark, archive_dir), _stations(spark, archive_dir)
    high = reports.climate_report(lines, stations, "tmax", "co")
    low = reports.climate_report(lines, stations, "tmin", "co")
    return reports.spread(high, low)


def format_report(spark, archive_dir):
    """The Colorado snow report rendered as year,value lines, without writing them."""
    report = reports.climate_report(_lines(spark, archive_dir), _stations(spark, archive_dir), "snow", "co")
    return yearly.format_report(report)


def report_line_count(spark, archive_dir):
    """The number of lines of the Colorado snow report."""
    report = reports.climate_report(_lines(spark, archive_dir), _stations(spark, archive_dir), "snow", "co")
    return yearly.report_line_count(report)


def sort_by_year(spark, archive_dir):
    """The Colorado snow report in ascending year order, the order of its text file."""
    report = reports.climate_report(_lines(spark, archive_dir), _stations(spark, archive_dir), "snow", "co")
    return yearly.sort_by_year(report)


def write_report(spark, archive_dir):
    """Write the Colorado snow report as a text file and return the file's lines."""
    report = reports.climate_report(_lines(spark, archive_dir), _stations(spark, archive_dir), "snow", "co")
    out_dir = session.new_work_folder(spark, "reports")
    path = report_files.write_report(report, out_dir, "snow", "co")
    return spark.read.text(path).withColumnRenamed("value", "line")


# Versions of records.


def snow_report_co_latest(spark, archive_dir):
    """The Colorado snow report over the latest delivered version of each record; quarantines bad input."""
    lines, stations = _lines(spark, archive_dir), _stations(spark, archive_dir)
    _write_quarantine(spark, lines, "snow-co-latest")
    return reports.latest_climate_report(lines, stations, "snow", "co")


def snow_report_co_as_of(spark, archive_dir):
    """The latest-version Colorado snow report as it stood before 2025-07-01 00:00 UTC."""
    lines, stations = _lines(spark, archive_dir), _stations(spark, archive_dir)
    return reports.latest_climate_report(lines, stations, "snow", "co", cutoff=AS_OF)


def records_as_of(spark, archive_dir):
    """The latest version of every record among lines landed before 2025-07-01 00:00 UTC."""
    return versions.records_as_of(_lines(spark, archive_dir), AS_OF)


def upsert_latest_records(spark, archive_dir):
    """Merge the delivered lines into a fresh table of the latest version of each record."""
    table = session.new_work_folder(spark, "latest-records")
    lines = _lines(spark, archive_dir)
    _write_quarantine(spark, lines, "upsert")
    latest_table.merge_lines(spark, table, lines)
    return latest_table.read_latest(spark, table)


def station_record_coverage(spark, archive_dir):
    """Per station and element: records, period of record, present days and quality-passed days."""
    return audits.station_record_coverage(_lines(spark, archive_dir))


def duplicate_records(spark, archive_dir):
    """Records delivered more than once, with their number of distinct versions."""
    return audits.duplicate_records(_lines(spark, archive_dir))


# Approximate summaries.


def record_gaps(spark, archive_dir):
    """Stretches of months missing inside each station's record, per element."""
    return history.record_gaps(_lines(spark, archive_dir))


def record_revisions(spark, archive_dir):
    """Every day that a later delivery of the same record changed, with its old and new value."""
    return history.record_revisions(_lines(spark, archive_dir))


def approx_stations_per_year(spark, archive_dir):
    """Approximate distinct reporting stations per element (SNOW, TAVG) and year."""
    return approx.approx_stations_per_year(_lines(spark, archive_dir))


def approx_median_monthly_snowfall(spark, archive_dir):
    """Per year: exact snowfall record count and an approximate median monthly total."""
    return approx.approx_median_monthly_snowfall(_lines(spark, archive_dir))


# Day-level views.


def filter_element_snow(spark, archive_dir):
    """Well-formed records whose element code is exactly SNOW."""
    records = observations.header(monthly.filter_element(_lines(spark, archive_dir), rules.SNOW), "file_name", "line_no")
    return records.select("file_name", "line_no", "station_id", "year", "month")


def quality_passed_days(spark, archive_dir):
    """Every decoded day whose quality flag is blank or NUL, missing values included."""
    return days.quality_passed_days(_lines(spark, archive_dir))


def valid_snow_days(spark, archive_dir):
    """Snowfall days that count: quality-passed and positive."""
    return days.valid_snow_days(_lines(spark, archive_dir))


def valid_temperature_days(spark, archive_dir):
    """TAVG days that count: quality-passed and not missing."""
    return days.valid_temperature_days(_lines(spark, archive_dir))


def day_lookup(spark, archive_dir):
    """Value and flags of days 0, 1, 29, 31 and 32 of every record; defaults outside the 31 slots."""
    return days.day_lookup(_lines(spark, archive_dir), LOOKUP_DAYS, "file_name", "line_no")


def render_records(spark, archive_dir):
    """Each record as a readable dump line with its header and 31 day groups."""
    return days.render_records(_lines(spark, archive_dir), "file_name", "line_no")


def decode_day_slots(spark, archive_dir):
    """Every well-formed record as 31 typed day rows with value and three flags."""
    return days.day_table(_lines(spark, archive_dir), "file_name", "line_no")


def quality_flag_profile(spark, archive_dir):
    """Per element and quality flag character: how many present day values carry it."""
    return audits.quality_flag_profile(_lines(spark, archive_dir))


# Scans, ingest and quarantine.


def scan_stations(spark, archive_dir):
    """The station catalog parsed into ID, coordinates and state, one row per line."""
    return _stations(spark, archive_dir)


def scan_observations(spark, archive_dir):
    """Delivered lines with their raw header fields, nothing trimmed or rejected."""
    return observations.scan_observations(_lines(spark, archive_dir))


def quarantine_bad_lines(spark, archive_dir):
    """Lines that cannot be decoded, with the reason, written to their own table."""
    path = _write_quarantine(spark, _lines(spark, archive_dir), "bad-lines")
    return spark.read.parquet(path)


def load_monthly_records(spark, archive_dir):
    """One pass writing the typed record table (day arrays) and the quarantine; returns the records."""
    path = session.new_work_folder(spark, "records")
    ingest.write_ingest(_lines(spark, archive_dir), path)
    return ingest.read_records(spark, path)


def recover_damaged_lines(spark, archive_dir):
    """Loads the records, then adds those that damaged lines still hold: run together, cut short or shifted by a mark."""
    path = session.new_work_folder(spark, "records")
    lines = _lines(spark, archive_dir)
    ingest.write_ingest(lines, path)
    return recovery.recover_lines(spark, path, lines)


def publish_station_files(spark, archive_dir):
    """Writes one clean text file per station, each record once in its latest version; returns the numbered lines."""
    return station_archive.publish_station_files(
        spark, _lines(spark, archive_dir), session.new_work_folder(spark, "station-files"),
        quarantine=lambda malformed: _write_quarantine(spark, malformed, "station-files"),
    )


def records_per_file(spark, archive_dir):
    """Per delivered file: rows, distinct line numbers, malformed rows and first landing time."""
    return audits.records_per_file(_lines(spark, archive_dir))


# Stations and regions.


def stations_in_state_co(spark, archive_dir):
    """Distinct catalog stations listed in Colorado."""
    return scopes.stations_in_state(_stations(spark, archive_dir), "CO")


def stations_in_box_fr(spark, archive_dir):
    """Distinct catalog stations strictly inside the Front Range box, whatever their state."""
    return scopes.stations_in_box(_stations(spark, archive_dir), scopes.BOX_SCOPES["fr"])


def station_scope_membership(spark, archive_dir):
    """Every station and each of the five named regions it belongs to."""
    return scopes.station_scope_membership(_stations(spark, archive_dir))


def scope_observations_co(spark, archive_dir):
    """Raw delivered lines of Colorado stations, before any decoding."""
    lines = _lines(spark, archive_dir).select("file_name", "line_no", "ingested_at", "line")
    return reports.scope_observations(lines, scopes.stations_in_state(_stations(spark, archive_dir), "CO"))


def duplicate_station_lines(spark, archive_dir):
    """Station IDs listed more than once, with their distinct positions and states."""
    return audits.duplicate_station_lines(_stations(spark, archive_dir))


def orphan_observations(spark, archive_dir):
    """Stations with well-formed lines but no catalog entry: lines and year range."""
    return audits.orphan_observations(_lines(spark, archive_dir), _stations(spark, archive_dir))


# Report requests.


def validate_report_requests(spark, archive_dir):
    """Each report request's normalised element and region, and whether it is accepted."""
    return parameters.validate_report_requests(archive.read_report_requests(spark, archive_dir))


def run_report_requests(spark, archive_dir):
    """Runs every accepted request, writing each report folder once; returns each request's rows."""
    store = session.new_work_folder(spark, "report-store")
    batch = request_batch.run_requests(spark, archive_dir, store)
    return batch.rows


def resume_report_requests(spark, archive_dir):
    """Runs the request batch, stops it after five folders and restarts it in the same store; returns each request's rows."""
    store = session.new_work_folder(spark, "report-store")
    request_batch.run_requests(spark, archive_dir, store, resumable=True, stop_after=5)
    batch = request_batch.run_requests(spark, archive_dir, store, resumable=True)
    return batch.rows


# Streaming jobs: each runs over the lines available now and returns the table it keeps.


def _stream_folders(spark, name):
    root = session.new_work_folder(spark, name)
    return f"{root}/table", f"{root}/checkpoint", root


def streaming_load_records(spark, archive_dir):
    """Streams delivered lines into the record table and quarantine exactly once."""
    from frostline.streaming import jobs as streams

    table, checkpoint, _ = _stream_folders(spark, "stream-records")
    with session.open_partitions(spark, ingest.STATUSES):
        streams.start_load_records(archive.stream_dly_lines(spark, archive_dir), table, checkpoint).awaitTermination()
    return ingest.read_records(spark, table)


def streaming_latest_records(spark, archive_dir):
    """Streams delivered lines into the latest-record table, upserting each batch."""
    from frostline.streaming import jobs as streams

    table, checkpoint, root = _stream_folders(spark, "stream-latest")
    streams.start_latest_records(
        archive.stream_dly_lines(spark, archive_dir), table, checkpoint, f"{root}/quarantine"
    ).awaitTermination()
    return latest_table.read_latest(spark, table)


def streaming_snow_report_co(spark, archive_dir):
    """Keeps the Colorado snow report's yearly sums in streaming state; quarantines bad input."""
    from frostline.streaming import jobs as streams

    table, checkpoint, root = _stream_folders(spark, "stream-snow-co")
    lines = archive.stream_dly_lines(spark, archive_dir)
    stations = _stations(spark, archive_dir)
    quarantine = streams.start_quarantine(lines, f"{root}/quarantine", f"{root}/quarantine-checkpoint")
    streams.start_snow_report(lines, stations, table, checkpoint).awaitTermination()
    quarantine.awaitTermination()
    return streams.read_snow_report(spark, table)


def streaming_all_reports(spark, archive_dir):
    """Keeps all 20 regional reports up to date from one stream of lines; quarantines bad input."""
    from frostline.streaming import jobs as streams

    table, checkpoint, root = _stream_folders(spark, "stream-all-reports")
    lines = archive.stream_dly_lines(spark, archive_dir)
    streams.start_all_reports(lines, _stations(spark, archive_dir), table, checkpoint, f"{root}/quarantine").awaitTermination()
    return streams.read_all_reports(spark, table)


def reports_from_revisions(spark, archive_dir):
    """Keeps all 20 regional reports right while records are delivered again, each counted in its latest version."""
    from frostline.streaming import jobs as streams

    table, checkpoint, root = _stream_folders(spark, "stream-revised-reports")
    lines = archive.stream_dly_lines(spark, archive_dir)
    streams.start_revised_reports(
        lines, _stations(spark, archive_dir), f"{root}/records", table, checkpoint, f"{root}/quarantine"
    ).awaitTermination()
    return streams.read_revised_reports(spark, table)


def streaming_feed_sessions(spark, archive_dir):
    """Each station's deliveries in unbroken stretches, so that outages of the feed show as gaps."""
    from frostline.streaming import jobs as streams

    table, checkpoint, _ = _stream_folders(spark, "stream-sessions")
    streams.start_feed_sessions(archive.stream_dly_lines(spark, archive_dir), table, checkpoint).awaitTermination()
    return streams.read_feed_sessions(spark, table)


def streaming_ingest_counts_by_day(spark, archive_dir):
    """Running count of well-formed lines per UTC landing day and element code."""
    from frostline.streaming import jobs as streams

    table, checkpoint, _ = _stream_folders(spark, "stream-counts")
    streams.start_ingest_counts(archive.stream_dly_lines(spark, archive_dir), table, checkpoint).awaitTermination()
    return streams.read_ingest_counts(spark, table)


def streaming_monthly_snowfall_watermarked(spark, archive_dir):
    """Station-month snowfall per one-day landing window, final once a two-day watermark passes."""
    from frostline.streaming import jobs as streams

    table, checkpoint, _ = _stream_folders(spark, "stream-windowed")
    streams.start_windowed_snowfall(archive.stream_dly_lines(spark, archive_dir), table, checkpoint).awaitTermination()
    return spark.read.parquet(table)


def report_request_status(spark, archive_dir):
    """Runs every accepted request; per request, whether its folder was written or refused, and its report's number of lines."""
    store = session.new_work_folder(spark, "report-store")
    batch = request_batch.run_requests(spark, archive_dir, store)
    requests = parameters.validate_report_requests(archive.read_report_requests(spark, archive_dir))
    lines = batch.rows.groupBy("request_id").agg(F.count(F.lit(1)).alias("lines"))
    return batch.status.join(requests, "request_id").join(lines, "request_id", "left").select(
        "request_id", "element", "scope", "status", F.coalesce("lines", F.lit(0)).alias("lines")
    )


# Stations in space, seasons and extremes.


def station_neighbours(spark, archive_dir):
    """Each station's ten nearest others within 100 km, the basis for comparing its series."""
    return distances.station_neighbours(archive.read_station_lines(spark, archive_dir))


def temperature_grid(spark, archive_dir):
    """Monthly temperatures interpolated to a quarter-degree grid over Colorado, for maps and fair averages."""
    return distances.temperature_grid(_lines(spark, archive_dir), archive.read_station_lines(spark, archive_dir))


def outlier_days(spark, archive_dir):
    """Day values that passed the archive's checks but lie far outside their station's usual range for the month."""
    return extremes.outlier_days(_lines(spark, archive_dir))


def snow_season_by_station(spark, archive_dir):
    """When each winter's snow began and ended at every station, and how much fell."""
    return extremes.snow_season_by_station(_lines(spark, archive_dir))


def homogenised_temperature(spark, archive_dir):
    """Monthly temperatures with the jumps of moved or replaced thermometers taken out; the jumps go to their own table."""
    values, neighbours = distances.monthly_temperatures(_lines(spark, archive_dir)), distances.station_neighbours(archive.read_station_lines(spark, archive_dir))
    values = session.materialize(spark, values, "monthly-temperatures")
    found = session.materialize(spark, breaks.find_breaks(values, neighbours), "temperature-breaks")
    return breaks.adjust(values, found)

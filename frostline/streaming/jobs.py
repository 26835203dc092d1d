"""Streaming jobs over delivered lines: load, latest versions, running report, ingest monitor.

Each ``start_*`` function takes a streaming DataFrame of delivered lines
(``file_name, line_no, ingested_at, line``) and output and checkpoint folders,
and returns the started query. Progress, state and sink commits live under the
checkpoint folder, so a stopped query restarted with the same folders resumes
where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from frostline import session
from frostline.functions import layout, rules
from frostline.operators import joins, monthly, reports, scopes
from frostline.plans import ingest, latest_table, report_job
from frostline.sources import observations
from frostline.streaming import epochs

QUARANTINE_COLUMNS = ("file_name", "line_no", "ingested_at", "line", "reason")


MICROS_PER_DAY = 86_400_000_000


def utc_day(timestamp: F.Column) -> F.Column:
    """The UTC calendar day of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / F.lit(MICROS_PER_DAY)).cast("int"))


def _writer(frame: DataFrame, checkpoint: str, available_now: bool, mode: str = "append"):
    writer = frame.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def start_load_records(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every delivered line to the record table or the quarantine, exactly once.

    The file sink records each committed batch in the table's own log, so files
    of a batch cut short by a stop are never read, and a restart replays that
    batch from the checkpointed offsets.

    Spark looks up how many partitions a task may keep open when it writes a
    batch, not when the query starts. Run the query inside
    ``session.open_partitions(spark, ingest.STATUSES)``, or every task sorts its
    decoded lines by table.
    """
    return _writer(ingest.classify_lines(lines), checkpoint, available_now).format("parquet").partitionBy("status").start(table)


def start_quarantine(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append malformed lines, with their reason, to a quarantine table exactly once."""
    bad = observations.malformed_lines(lines.select("file_name", "line_no", "ingested_at", "line"))
    return _writer(bad, checkpoint, available_now).format("parquet").start(table)


def start_latest_records(lines: DataFrame, table: str, checkpoint: str, quarantine: str, available_now: bool = True) -> StreamingQuery:
    """Upsert each batch into the latest-record table.

    The merge keeps, per record, the greatest version, which is idempotent and
    order-free: a replayed batch changes nothing, and a line arriving late never
    replaces a version delivered later.
    """
    spark = lines.sparkSession

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # Not cached: a cached block holds a whole part of the input unpacked, which costs more than reading it twice.
        bad = observations.malformed_lines(batch.select("file_name", "line_no", "ingested_at", "line"))
        epochs.write_epoch(bad, batch_id, quarantine)
        latest_table.merge_lines(spark, table, batch)

    return _writer(lines, checkpoint, available_now).foreachBatch(upsert).start()


REPORT_SCHEMA = "year INT, total BIGINT, n_months BIGINT"


def start_snow_report(
    lines: DataFrame, stations: DataFrame, table: str, checkpoint: str, scope: str = "co", available_now: bool = True
) -> StreamingQuery:
    """Keep per-year totals and record counts of a region's snowfall across batches.

    The catalog is static; its station IDs join the stream (broadcast when small).
    Spark keeps the per-year sums in the checkpointed state store and emits the
    years a batch changed, which the epoch sink stores.
    """
    epochs.compact(lines.sparkSession, table, REPORT_SCHEMA, ("year",), ("total", "n_months"))
    scoped = reports.scope_observations(
        monthly.filter_element(lines.select("line"), rules.SNOW), scopes.stations_in_scope(stations, scope)
    )
    values = monthly.monthly_values(scoped, rules.SNOW, checked=False)
    totals = values.groupBy("year").agg(
        F.sum("value").cast("long").alias("total"), F.count("value").alias("n_months")
    )
    return (
        _writer(totals, checkpoint, available_now, mode="update")
        .foreachBatch(lambda batch, batch_id: epochs.write_epoch(batch, batch_id, table))
        .start()
    )


def read_snow_report(spark: SparkSession, table: str) -> DataFrame:
    current = epochs.read_current(spark, table, REPORT_SCHEMA, ("year",), ("total", "n_months")).where("n_months > 0")
    return current.select("year", rules.trunc_div(F.col("total"), F.col("n_months")).alias("value"))


ALL_REPORTS_SCHEMA = "scope STRING, element STRING, year INT, total BIGINT, n BIGINT"


def start_all_reports(
    lines: DataFrame, stations: DataFrame, table: str, checkpoint: str, quarantine: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the totals and record counts of every regional report, and set malformed lines aside, in one stream.

    Each batch adds its sums to those of the epoch before and stores the whole,
    a few thousand rows at most. A batch replayed after a stop starts from the
    same earlier epoch and the same lines, so nothing is lost or counted twice.
    """
    spark = lines.sparkSession
    regions = scopes.station_scope_membership(stations).groupBy("station_id").agg(F.collect_set("scope").alias("_regions"))
    regions = F.broadcast(regions) if joins.fits_broadcast(regions) else regions

    def add(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            epochs.write_epoch(observations.malformed_lines(batch.select(*QUARANTINE_COLUMNS[:-1])), batch_id, quarantine)
            new = report_job.regional_sums(batch, regions, "scope", rules.REPORT_ELEMENTS, ("year",))
            kept = epochs.read_newest(spark, table, ALL_REPORTS_SCHEMA, before=batch_id)
            totals = kept.unionByName(new).groupBy("scope", "element", "year").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
            epochs.write_epoch(totals, batch_id, table)
        finally:
            batch.unpersist()

    return _writer(lines, checkpoint, available_now).foreachBatch(add).start()


def read_all_reports(spark: SparkSession, table: str) -> DataFrame:
    """``element, scope, year, value`` of all reports as of the last finished batch."""
    totals = epochs.read_newest(spark, table, ALL_REPORTS_SCHEMA)
    return totals.select(F.lower("element").alias("element"), "scope", "year", rules.trunc_div(F.col("total"), F.col("n")).alias("value"))


COUNTS_SCHEMA = "day DATE, element STRING, lines BIGINT"


def start_ingest_counts(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running count of well-formed lines per landing day (UTC) and element code, late lines included."""
    epochs.compact(lines.sparkSession, table, COUNTS_SCHEMA, ("day", "element"), ("lines",))
    landed = observations.well_formed_lines(lines.where(F.col("ingested_at").isNotNull()))
    counts = landed.groupBy(utc_day(F.col("ingested_at")).alias("day"), layout.element().alias("element")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    return (
        _writer(counts, checkpoint, available_now, mode="update")
        .foreachBatch(lambda batch, batch_id: epochs.write_epoch(batch, batch_id, table))
        .start()
    )


def read_ingest_counts(spark: SparkSession, table: str) -> DataFrame:
    return epochs.read_current(spark, table, COUNTS_SCHEMA, ("day", "element"), ("lines",))


def start_windowed_snowfall(
    lines: DataFrame,
    table: str,
    checkpoint: str,
    window: str = "1 day",
    delay: str = "2 days",
    available_now: bool = True,
) -> StreamingQuery:
    """Station-month snowfall totals per landing-time window, final once the watermark passes.

    Lines without a landing time cannot be placed in a window and are left out;
    lines landing later than ``delay`` behind the newest landing time seen are
    dropped, which is what bounds the state. Spark judges a line late against the
    watermark of the batch before, so the cut takes effect one batch after the
    watermark moves.
    """
    landed = lines.where(F.col("ingested_at").isNotNull()).withWatermark("ingested_at", delay)
    values = monthly.monthly_values(landed, rules.SNOW, "ingested_at")
    totals = values.groupBy(F.window("ingested_at", window).alias("w"), "station_id", "year", "month").agg(
        F.count(F.lit(1)).alias("records"), F.sum("value").cast("long").alias("total")
    )
    flat = totals.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "station_id", "year", "month", "records", "total"
    )
    return _writer(flat, checkpoint, available_now).format("parquet").start(table)


REVISED_SCHEMA = "element STRING, scope STRING, year INT, records BIGINT, total BIGINT"


def start_revised_reports(
    lines: DataFrame, stations: DataFrame, records: str, table: str, checkpoint: str, quarantine: str, available_now: bool = True
) -> StreamingQuery:
    """Keep all regional reports right while records are delivered again: each counts once, in its latest version.

    ``records`` holds the monthly value of the latest version of each record,
    one bucket per year. A batch is merged into it, and the years it touched are
    summed anew. So a newer version takes the older one's place in the sums, an
    older one that comes late changes nothing, and a replayed batch gives the
    same sums again.
    """
    spark = lines.sparkSession
    epochs.compact(spark, table, REVISED_SCHEMA, ("element", "scope", "year"), ("records", "total"))
    regions = session.materialize(
        spark, scopes.station_scope_membership(stations).groupBy("station_id").agg(F.collect_set("scope").alias("_regions")), "station-regions"
    )
    delivery = QUARANTINE_COLUMNS[:-2]

    def merge(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumn("station", layout.station_id())
        values = session.materialize(
            spark, report_job.counted_values(keyed, regions, rules.REPORT_ELEMENTS, *delivery, "station"), "delivered-values"
        )
        epochs.write_epoch(values.where("reason IS NOT NULL").select(*QUARANTINE_COLUMNS), batch_id, quarantine)
        counted = values.where("reason IS NULL").withColumnRenamed("station", "station_id")
        if counted.isEmpty():
            return
        changed = spark.read.parquet(latest_table.merge_records(spark, records, counted, payload=("value",)))
        per_region = changed.join(F.broadcast(regions), "station_id").select("element", F.explode("_regions").alias("scope"), "year", "value")
        sums = per_region.groupBy("element", "scope", "year").agg(F.count(F.lit(1)).alias("records"), F.sum("value").alias("total"))
        epochs.write_epoch(sums, batch_id, table)

    return _writer(lines, checkpoint, available_now).foreachBatch(merge).start()


def read_revised_reports(spark: SparkSession, table: str) -> DataFrame:
    """``element, scope, year, records, value`` of all reports as of the last finished batch."""
    current = epochs.read_current(spark, table, REVISED_SCHEMA, ("element", "scope", "year"), ("records", "total"))
    return current.select(F.lower("element").alias("element"), "scope", "year", "records", rules.trunc_div(F.col("total"), F.col("records")).alias("value"))


SESSIONS_SCHEMA = "station_id STRING, first_at TIMESTAMP, last_at TIMESTAMP, lines BIGINT"


def start_feed_sessions(lines: DataFrame, table: str, checkpoint: str, pause_hours: int = 48, available_now: bool = True) -> StreamingQuery:
    """Split each station's deliveries into stretches without a pause longer than ``pause_hours``.

    Spark keeps one row of state per stretch. There is no watermark, so a line
    that lands late still counts and may join two stretches into one.
    """
    landed = observations.well_formed_lines(lines.where(F.col("ingested_at").isNotNull()))
    # A line that lands exactly when the gap is over still belongs to the session.
    stretch = F.session_window("ingested_at", f"{pause_hours} hours")
    stretches = landed.groupBy(layout.station_id().alias("station_id"), stretch).agg(
        F.min("ingested_at").alias("first_at"), F.max("ingested_at").alias("last_at"), F.count(F.lit(1)).alias("lines")
    )
    return (
        _writer(stretches.drop("session_window"), checkpoint, available_now, mode="complete")
        .foreachBatch(lambda batch, batch_id: epochs.write_epoch(batch, batch_id, table))
        .start()
    )


def read_feed_sessions(spark: SparkSession, table: str) -> DataFrame:
    return epochs.read_newest(spark, table, SESSIONS_SCHEMA)

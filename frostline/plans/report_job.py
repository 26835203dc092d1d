"""A report run: validate, read, set malformed lines aside, compute, write, count.

Every malformed line of the input goes to the quarantine table, whatever its
element or station: a line that lost or gained a character shows neither where
it belongs. The report itself decodes only the lines of its element and region.
One job reads the lines once and stores both: the malformed lines, and the
monthly value of each line the report counts. All else is made from those.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline import session
from frostline.functions import layout, rules
from frostline.operators import joins, monthly, reports, scopes
from frostline.plans.parameters import validate_parameters
from frostline.sources import observations, report_files
from frostline.sources.stations import scan_stations

QUARANTINE_COLUMNS = ("file_name", "line_no", "ingested_at", "line", "reason")


@dataclass
class ReportRun:
    element: str
    scope: str
    path: str
    quarantine_path: str
    lines: int
    report: DataFrame
    quarantine: DataFrame


def counted_values(lines: DataFrame, regions: DataFrame, elements: tuple[str, ...], *keep: str) -> DataFrame:
    """Lines of the elements in a region: ``_regions``, ``element``, ``year``, ``month`` and ``value``; and all malformed lines.

    ``regions`` lists each station's ``_regions`` and must fit a broadcast. A
    malformed line has its ``reason`` and null instead of regions and value.
    """
    asked = F.when(layout.element().isin(*elements), layout.station_id())
    known = lines.select(*keep, "line", asked.alias("station_id")).join(F.broadcast(regions), "station_id", "left")
    kept = known.where(F.col("_regions").isNotNull() | layout.malformed_reason().isNotNull())
    tagged = kept.select(*keep, "line", "_regions", layout.malformed_reason().alias("reason"))
    good = F.col("reason").isNull()
    fields = {"_regions": F.col("_regions"), "element": layout.element(), "year": layout.year(), "month": layout.month(), "passed": F.expr(layout.passed_values_sql())}
    records = tagged.select(*keep, F.when(~good, F.col("line")).alias("line"), "reason", *[F.when(good, field).alias(name) for name, field in fields.items()])
    return rules.with_monthly_value(records, elements, *keep, "line", "reason", "_regions", "element", "year", "month")


QUARANTINE_SCHEMA = "file_name STRING, line_no INT, ingested_at TIMESTAMP, line STRING, reason STRING, malformed BOOLEAN"


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The malformed lines that a run has set aside, with their reasons."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path).where("malformed").drop("malformed")


def run_climate_report(
    spark: SparkSession,
    observations_path: str,
    stations_path: str,
    out_dir: str,
    element: str,
    scope: str,
    quarantine_path: str | None = None,
    text: bool = False,
) -> ReportRun:
    """Run one report end to end and write it under ``<out_dir>/<element>/<scope>``.

    Element and scope are trimmed, lower-cased and checked before anything is
    read. With ``text``, both inputs are plain text files as the archive is
    downloaded, else Parquet tables. All malformed lines are written to
    ``quarantine_path``, by default a fresh folder that the result names; read
    them with :func:`read_quarantine`. The report is written in full under ``<out_dir>/_staging``
    and renamed into place in one step, so its folder is either absent or
    complete. The run fails, leaving the folder as it was, when the folder
    already exists.
    """
    element, scope = validate_parameters(element, scope)
    path = report_files.report_folder(out_dir, element, scope)
    if session.path_exists(spark, path):
        raise FileExistsError(f"report folder already exists: {path}")
    lines = observations.read_lines(spark, observations_path, text)
    stations = scan_stations(spark, stations_path, text)
    members = scopes.stations_in_scope(stations, scope).select("station_id", F.lit(scope).alias("scope"))
    run = run_regional_means(spark, lines, members, "scope", elements=(reports.element_code(element),), path=quarantine_path)
    report = run.means.select("year", "value")
    staged = f"{out_dir.rstrip('/')}/_staging/{element}-{scope}-{uuid.uuid4().hex}"
    report_files.write_report_lines(report, staged)
    if not session.publish(spark, staged, path):
        raise FileExistsError(f"report folder appeared while the run wrote it: {path}")
    written = spark.read.text(path).count()
    return ReportRun(element, scope, path, run.path, written, report, run.quarantine)


@dataclass
class RegionalRun:
    """Stored result of a regional run: the means, the quarantined lines of the input and their folder."""

    means: DataFrame
    quarantine: DataFrame
    path: str


def _sums(values: DataFrame, region: str, by: tuple[str, ...]) -> DataFrame:
    return values.select(F.explode("_regions").alias(region), "element", *by, "value").groupBy(region, "element", *by).agg(
        F.sum("value").cast("long").alias("total"), F.count(F.lit(1)).alias("n")
    )


def regional_sums(lines: DataFrame, regions: DataFrame, region: str, elements: tuple[str, ...], by: tuple[str, ...]) -> DataFrame:
    """``total`` and ``n`` of monthly values per region, element and ``by``; ``regions`` lists each station's ``_regions``."""
    return _sums(counted_values(lines, regions, elements), region, by)


def run_regional_means(
    spark: SparkSession,
    lines: DataFrame,
    membership: DataFrame,
    region: str,
    elements: tuple[str, ...] = rules.REPORT_ELEMENTS,
    by: tuple[str, ...] = ("year",),
    limit: int = joins.BROADCAST_ROW_LIMIT,
    path: str | None = None,
) -> RegionalRun:
    """Regional means, stored in the shared folder, and the quarantine of every malformed line, under ``path``.

    Each line of the elements in a region is decoded once and counted for every
    region of its station. Beyond the broadcast limit the means come from a
    shuffle join instead, and the lines are read a second time for it.
    """
    path = path or session.new_work_folder(spark, "regional-values")
    members = membership.select("station_id", region).distinct()
    regions = members.groupBy("station_id").agg(F.collect_set(region).alias("_regions"))
    small = joins.fits_broadcast(regions, limit)
    values = counted_values(lines, regions if small else regions.limit(0), elements, *QUARANTINE_COLUMNS[:-2])
    values.withColumn("malformed", F.col("reason").isNotNull()).write.partitionBy("malformed").parquet(path)
    schema = values.withColumn("malformed", F.lit(True)).schema
    stored = spark.read.schema(schema).parquet(path)  # an empty input leaves no file to read the columns from
    if small:
        sums = session.materialize(spark, _sums(stored.where("not malformed"), region, by), "regional")
        means = sums.select(region, "element", *by, F.col("n").alias("records"), rules.trunc_div(F.col("total"), F.col("n")).alias("value"))
    else:
        means = session.materialize(spark, reports.regional_means(lines, members, region, elements, by, limit), "regional")
    return RegionalRun(means, read_quarantine(spark, path), path)


def run_text_reports(
    spark: SparkSession, observations_path: str, stations_path: str, elements: tuple[str, ...] = ("SNOW", "TAVG")
) -> DataFrame:
    """``element, scope, year, value`` of every region's reports from plain text files, as the archive is downloaded.

    Malformed lines are set aside in a quarantine table in the shared folder.
    """
    members = scopes.station_scope_membership(scan_stations(spark, stations_path, text=True))
    run = run_regional_means(spark, observations.read_lines(spark, observations_path, text=True), members, "scope", elements)
    return run.means.select(F.lower("element").alias("element"), "scope", "year", "value")

"""The study's reports: yearly means of station-month values over a region.

A report keeps the records of the stations in a region (a broadcast semi-join
on the raw line, before any slot is decoded), computes each record's monthly
value, and averages those per year with integer division toward zero. Every
station-month weighs the same, empty months count 0, and repeated records each
count, exactly as the study defines its means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions import layout, rules
from frostline.operators import joins, monthly, scopes, yearly

# Report element names as users type them, and the element codes they select.
ELEMENT_CODES = {"snow": "SNOW", "tavg": "TAVG", "tmin": "TMIN", "tmax": "TMAX"}


def element_code(element: str) -> str:
    try:
        return ELEMENT_CODES[element]
    except KeyError:
        raise ValueError(f"unknown element {element!r}; expected one of {', '.join(ELEMENT_CODES)}") from None


def with_station(lines: DataFrame) -> DataFrame:
    return lines.withColumn("station_id", layout.station_id())


def scope_observations(lines: DataFrame, station_ids: DataFrame) -> DataFrame:
    """Raw lines of the listed stations, before any decoding; a station listed twice adds nothing."""
    return joins.keep_listed(with_station(lines), station_ids).drop("station_id")


def report_input(lines: DataFrame, stations: DataFrame, element: str, scope: str) -> DataFrame:
    """Raw lines a report reads: the element's lines of stations in the region."""
    code = element_code(element)
    return scope_observations(monthly.filter_element(lines, code), scopes.stations_in_scope(stations, scope))


def climate_report(lines: DataFrame, stations: DataFrame, element: str, scope: str) -> DataFrame:
    """``year, value``: the yearly mean of station-month values of ``element`` over ``scope``."""
    code = element_code(element)
    scoped = report_input(lines.select("line"), stations, element, scope)
    return yearly.yearly_report(monthly.monthly_values(scoped, code, checked=False))


def archive_report(lines: DataFrame, element: str) -> DataFrame:
    """The yearly report over every station in the archive, catalogued or not."""
    code = element_code(element)
    return yearly.yearly_report(monthly.monthly_values(lines.select("line"), code))


def regional_means(
    lines: DataFrame,
    membership: DataFrame,
    region: str,
    elements: tuple[str, ...] = rules.REPORT_ELEMENTS,
    by: tuple[str, ...] = ("year",),
    limit: int = joins.BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Yearly (or finer) means for many regions at once, in one pass over the lines.

    ``membership`` maps ``station_id`` to ``region``; regions may overlap. Lines of
    stations in no region are dropped before decoding. When the catalog is small,
    one row per station with its set of regions is broadcast and joined to the
    raw lines; each decoded record is then counted once per region it belongs
    to, before a single shuffle of partial sums. Otherwise records are first
    summed per station, which shrinks them to one row per station and key, and
    only those sums are shuffle-joined to the membership.
    """
    members = membership.select("station_id", region).distinct()
    keys = ("element", *by)
    regions = members.groupBy("station_id").agg(F.collect_set(region).alias("_regions"))
    if joins.fits_broadcast(regions, limit):
        listed = with_station(lines.select("line")).join(F.broadcast(regions), "station_id").drop("station_id")
        records = monthly.monthly_values_any(listed, elements, "_regions", checked=False)
        per_region = records.select(F.explode("_regions").alias(region), *keys, "value")
        totals = per_region.groupBy(region, *keys).agg(
            F.sum("value").cast("long").alias("total"), F.count("value").alias("records")
        )
    else:
        listed = joins.keep_listed(with_station(lines.select("line")), members, limit=limit).drop("station_id")
        records = monthly.monthly_values_any(listed, elements, checked=False)
        per_station = records.groupBy("station_id", *keys).agg(
            F.sum("value").cast("long").alias("total"), F.count("value").alias("records")
        )
        totals = (
            per_station.join(members, "station_id")
            .groupBy(region, *keys)
            .agg(F.sum("total").cast("long").alias("total"), F.sum("records").cast("long").alias("records"))
        )
    return totals.where("records > 0").select(
        region, *keys, "records", rules.trunc_div(F.col("total"), F.col("records")).alias("value")
    )


def all_reports(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Every report of the study (four elements, five regions) in one job: ``element, scope, year, value``."""
    membership = scopes.station_scope_membership(stations)
    means = regional_means(lines, membership, "scope")
    names = F.lower(F.col("element"))
    return means.select(names.alias("element"), "scope", "year", "value")


def monthly_series_by_scope(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Per region, element (SNOW, TAVG), year and calendar month: record count and mean value."""
    membership = scopes.station_scope_membership(stations)
    means = regional_means(lines, membership, "scope", elements=("SNOW", "TAVG"), by=("year", "month"))
    return means.select("scope", "element", "year", "month", "records", "value")


def snow_report_all_states(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """The yearly snow report for every non-empty state or province code in the catalog."""
    membership = scopes.station_state_membership(stations)
    means = regional_means(lines, membership, "state", elements=(rules.SNOW,))
    return means.select("state", "year", "value")


def station_yearly(lines: DataFrame, element: str) -> DataFrame:
    """Per station and year: months (records), total of monthly values and their truncated mean."""
    code = element_code(element)
    totals = yearly.yearly_totals(monthly.monthly_values(lines.select("line"), code), "station_id")
    return totals.select(
        "station_id",
        "year",
        F.col("n_months").alias("months"),
        "total",
        rules.trunc_div(F.col("total"), F.col("n_months")).alias("value"),
    )


def station_monthly_climatology(lines: DataFrame, elements: tuple[str, ...] = ("SNOW", "TAVG")) -> DataFrame:
    """Per station, element and calendar month: records over all years and their truncated mean value.

    The seasonal normal of each station, the baseline a month of a report is
    compared against. Partial sums per partition keep a hot station cheap.
    """
    values = monthly.monthly_values_any(lines.select("line"), elements)
    totals = values.groupBy("station_id", "element", "month").agg(
        F.sum("value").cast("long").alias("total"), F.count(F.lit(1)).alias("records")
    )
    return totals.select(
        "station_id", "element", "month", "records", rules.trunc_div(F.col("total"), F.col("records")).alias("value")
    )


def spread(high: DataFrame, low: DataFrame) -> DataFrame:
    """Two yearly reports side by side on the years both have, with their difference."""
    return (
        high.select("year", F.col("value").alias("tmax"))
        .join(low.select("year", F.col("value").alias("tmin")), "year")
        .withColumn("spread", F.col("tmax") - F.col("tmin"))
    )


def latest_climate_report(
    lines: DataFrame, stations: DataFrame, element: str, scope: str, cutoff=None
) -> DataFrame:
    """The report counting only the latest delivered version of each record.

    With ``cutoff``, only lines landed before it exist: the report as it stood then.
    The monthly value is computed on every candidate and carried through the
    version choice, so the shuffle moves a number, not the 269-character line.
    """
    from frostline.operators import versions

    code = element_code(element)
    delivered = lines.select("file_name", "line_no", "ingested_at", "line")
    if cutoff is not None:
        delivered = versions.delivered_before(delivered, cutoff)
    scoped = report_input(delivered, stations, element, scope)
    candidates = monthly.monthly_values(scoped, code, "file_name", "line_no", "ingested_at", checked=False).withColumn(
        "element", F.lit(code)
    )
    latest = versions.pick_latest(candidates, payload=("value",), among=F.col("value").isNotNull())
    return yearly.yearly_report(latest)

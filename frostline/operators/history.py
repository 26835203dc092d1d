"""How records change over time: gaps in a station's record, revised days, departures from the seasonal normal."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions import layout, rules
from frostline.operators import joins, monthly
from frostline.operators.reports import with_station
from frostline.operators.versions import RECORD_KEY
from frostline.sources.observations import header, well_formed_lines

CALENDAR_MONTHS = tuple(f"{m:02d}" for m in range(1, 13))
# Years whose days make up a station's seasonal normal, both included.
NORMAL_YEARS = (1991, 2020)


def record_gaps(lines: DataFrame) -> DataFrame:
    """Unbroken runs of absent months between two present months of a station and element.

    Returns ``station_id, element, start_year, start_month, months``. Repeated
    records are reduced to one row per month before the window, so a station
    meets there with at most one row for each month of its history.
    """
    present = (
        well_formed_lines(lines)
        .select(layout.station_id().alias("station_id"), layout.element().alias("element"), layout.year().alias("year"), layout.month().alias("month"))
        .where(F.col("month").isin(*CALENDAR_MONTHS))
        .select("station_id", "element", (F.col("year") * 12 + F.col("month").cast("int") - 1).alias("at"))
        .distinct()
    )
    history = Window.partitionBy("station_id", "element").orderBy("at")
    start = F.col("before") + 1
    return (
        present.withColumn("before", F.lag("at").over(history))
        .where(F.col("at") > start)
        .select(
            "station_id", "element", F.floor(start / 12).cast("int").alias("start_year"),
            (F.pmod(start, F.lit(12)) + 1).cast("int").alias("start_month"), (F.col("at") - start).cast("long").alias("months"),
        )
    )


def record_revisions(lines: DataFrame) -> DataFrame:
    """Every day whose value or quality verdict differs from the record's version just before.

    Versions are ordered by landing time (none is earliest), file name and line
    number. A copy of a line follows the line itself and so changes nothing.
    Only versions whose day slots changed are cut into days.
    """
    versions = header(lines, "file_name", "line_no", "ingested_at").withColumn("line", F.substring("line", 1, layout.RECORD_LENGTH))
    order = Window.partitionBy(*RECORD_KEY).orderBy(F.col("ingested_at").asc_nulls_first(), "file_name", "line_no", "line")
    names = [*RECORD_KEY, "file_name", "line_no", "ingested_at"]
    changed = versions.withColumn("before", F.lag("line").over(order)).where(F.col("before") != F.col("line"))
    cut = changed.selectExpr(*names, f"{layout.slots_sql('before')} AS old", f"{layout.slots_sql()} AS new")
    slots = cut.select(*names, F.posexplode(F.arrays_zip("old", "new")).alias("at", "slot"))
    days = slots.where("slot.old <> slot.new").selectExpr(
        *RECORD_KEY, "at + 1 AS day", "file_name", "line_no", "ingested_at",
        *[f"CAST(trim(substring(slot.{s}, 1, {layout.VALUE_LEN})) AS INT) AS {s}_value" for s in ("old", "new")],
        *[f"{rules.quality_passed_sql(f'substring(slot.{s}, {layout.QFLAG_OFFSET + 1}, 1)')} AS {s}_passed" for s in ("old", "new")],
    )
    return days.where("old_value <> new_value OR old_passed <> new_passed")


def temperature_anomaly(lines: DataFrame, membership: DataFrame, element: str = "TAVG", years: tuple[int, int] = NORMAL_YEARS) -> DataFrame:
    """Per region and year, how far daily temperatures lie from each station's own normal for the calendar month.

    Returns ``scope, year, days, anomaly``. A normal is the truncated mean of the
    station's valid days of that month in ``years``; days without one are left
    out. All days of a station and month share their normal, so sums per month
    are enough and no day is ever a row of its own.
    """
    members = membership.select("station_id", "scope").distinct()
    listed = joins.keep_listed(with_station(monthly.filter_element(lines.select("line"), element)), members).drop("station_id")
    total, count = rules.temperature_parts()
    records = monthly.passed_days(listed, checked=False).select("station_id", "year", "month", total.alias("total"), count.alias("days"))
    months = records.groupBy("station_id", "month", "year").agg(F.sum("total").alias("total"), F.sum("days").alias("days"))
    # Filtering the sums, not the records, keeps the 31-day expressions from being written out twice.
    months = months.where("days > 0")
    season = Window.partitionBy("station_id", "month")
    usual = F.col("year").between(*years)
    normal = rules.trunc_div(F.sum(F.when(usual, F.col("total"))).over(season), F.sum(F.when(usual, F.col("days"))).over(season))
    departures = months.withColumn("normal", normal).where("normal IS NOT NULL").groupBy("station_id", "year").agg(
        F.sum(F.col("total") - F.col("normal") * F.col("days")).alias("total"), F.sum("days").alias("days")
    )
    return departures.join(members, "station_id").groupBy("scope", "year").agg(
        F.sum("days").cast("long").alias("days"), rules.trunc_div(F.sum("total"), F.sum("days")).alias("anomaly")
    )

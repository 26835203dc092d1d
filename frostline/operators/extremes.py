"""Snow seasons and day values far outside a station's usual range, from the latest version of each record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions import layout, rules
from frostline.operators import monthly, versions
from frostline.session import materialize

CALENDAR_MONTH = "^(0[1-9]|1[0-2])$"
# First month of a winter's year.
WINTER_STARTS = 7
# A value is an outlier beyond this many times the distance between the quartiles.
FENCE = 3


def latest_valid_days(lines: DataFrame, elements: tuple[str, ...]) -> DataFrame:
    """The latest version of each record with ``days``, an array of its valid days: day and value."""
    latest = versions.latest_records(monthly.filter_elements(lines, elements))
    days = latest.select(*versions.RECORD_KEY, layout.value_array().alias("v"), layout.qflag_array().alias("q"))
    # Zipped first: a lambda that looks into another array would cut the line anew for every day.
    least = F.when(F.col("element") == rules.SNOW, 0).otherwise(layout.MISSING)

    def numbered(day: Column, place: Column) -> Column:
        return F.when(rules.quality_passed(day["q"]), F.struct((place + 1).alias("day"), day["v"].alias("value")))

    found = days.select(*versions.RECORD_KEY, least.alias("least"), F.array_compact(F.transform(F.arrays_zip("v", "q"), numbered)).alias("days"))
    return found.select(*versions.RECORD_KEY, F.filter("days", lambda day: day["value"] > F.col("least")).alias("days"))


def outlier_days(lines: DataFrame, elements: tuple[str, ...] = rules.REPORT_ELEMENTS) -> DataFrame:
    """Valid days far outside the range of their station, element and calendar month, with the bounds ``low`` and ``high``.

    The bounds lie three times the distance between the quartiles outside them.
    A season, one calendar month over all years, has one record a year, so the
    sorted values of its days stay a short list however large the archive is.
    """
    season = ["station_id", "element", "month"]
    records = materialize(lines.sparkSession, latest_valid_days(lines, elements), "valid-days")
    # Without the repartition each task would first sort its share of every season, which brings few months together.
    months = records.select(*season, F.col("days.value").alias("values")).repartition(*season)
    seasons = months.groupBy(*season).agg(F.sort_array(F.flatten(F.collect_list("values"))).alias("values"))

    def quartile(k: int) -> Column:
        """The least value with at least ``k`` quarters of the days at or below it; null without days."""
        return F.get("values", F.ceil(F.size("values") * k / 4).cast("int") - 1).cast("long")

    fences = seasons.select(*season, quartile(1).alias("q1"), quartile(3).alias("q3"), F.array_min("values").alias("least"), F.array_max("values").alias("most"))
    width = FENCE * (F.col("q3") - F.col("q1"))
    bounds = fences.select(*season, (F.col("q1") - width).alias("low"), (F.col("q3") + width).alias("high"), "least", "most")
    bounds = bounds.where("least < low OR most > high").drop("least", "most")
    outside = F.filter("days", lambda day: (day["value"] < F.col("low")) | (day["value"] > F.col("high")))
    # The bounds, one short row a season, are looked up in a hash table, so the far longer records need no sort.
    found = records.join(bounds.hint("shuffle_hash"), season)
    return found.select(*versions.RECORD_KEY, "low", "high", F.inline(outside)).select(*versions.RECORD_KEY, "day", "value", "low", "high")


def snow_season_by_station(lines: DataFrame) -> DataFrame:
    """Per station and winter (July to June, named after its first year): first and last snow day, their number and total.

    ``months`` counts the winter's monthly records, with or without snow. Values
    in slots past the end of the month are no days.
    """
    records = latest_valid_days(lines, (rules.SNOW,)).where(F.col("month").rlike(CALENDAR_MONTH) & F.col("year").between(1, 9999))
    first = F.make_date("year", F.col("month").cast("int"), F.lit(1))
    dated = records.select(
        "station_id", (F.col("year") - (F.month(first) < WINTER_STARTS).cast("int")).alias("winter"), first.alias("first"),
        F.filter("days", lambda day: day["day"] <= F.dayofmonth(F.last_day(first))).alias("days"),
    )
    months = dated.select(
        "station_id", "winter", F.date_add("first", F.array_min("days.day") - 1).alias("first_day"), F.date_add("first", F.array_max("days.day") - 1).alias("last_day"),
        F.size("days").alias("snow_days"), F.aggregate("days", F.lit(0).cast("long"), lambda total, day: total + day["value"]).alias("total"),
    )
    winters = months.groupBy("station_id", "winter").agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"), F.sum("snow_days").cast("long").alias("snow_days"),
        F.sum("total").cast("long").alias("total"), F.count(F.lit(1)).alias("months"),
    )
    return winters.where("snow_days > 0")

"""Per-record monthly values and element selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions import layout, rules
from frostline.sources.observations import well_formed_lines

HEADER_ITEMS = (
    f"{layout.station_sql()} AS station_id",
    f"{layout.year_sql()} AS year",
    f"{layout.month_sql()} AS month",
)


def filter_element(lines: DataFrame, element: str) -> DataFrame:
    """Lines whose element code (characters 18-21) is exactly ``element``; case-sensitive."""
    return lines.where(layout.element() == F.lit(element))


def filter_elements(lines: DataFrame, elements: tuple[str, ...]) -> DataFrame:
    return lines.where(layout.element().isin(*elements))


def passed_days(lines: DataFrame, *keep: str, checked: bool = True) -> DataFrame:
    """Record header and ``passed``, the values of the days that passed quality control.

    Malformed lines are left out. With ``checked`` false they stay, with a null
    ``passed``. Use that on lines that a region join has picked: a filter would
    be moved below the join and run on every line of the archive.
    """
    passed = layout.passed_values_sql()
    if checked:
        lines = well_formed_lines(lines)
    else:
        passed = f"CASE WHEN {layout.well_formed_sql()} THEN {passed} END"
    return lines.selectExpr(*keep, *HEADER_ITEMS, f"{layout.element_sql()} AS element", f"{passed} AS passed")


def monthly_values(lines: DataFrame, element: str, *keep: str, checked: bool = True) -> DataFrame:
    """Records of one element with their monthly value.

    Snowfall sums the quality-passed positive days; temperature averages the
    quality-passed non-missing days, truncated toward zero. A record with no
    such day is 0 and is kept, so it stays in every later denominator. A
    malformed line has no row or, with ``checked`` false, a null value.
    """
    records = passed_days(filter_element(lines, element), *keep, checked=checked)
    return rules.with_monthly_value(records, (element,), *keep, "station_id", "year", "month")


def monthly_snowfall(lines: DataFrame) -> DataFrame:
    return monthly_values(lines, rules.SNOW, "file_name", "line_no")


def monthly_values_any(lines: DataFrame, elements: tuple[str, ...], *keep: str, checked: bool = True) -> DataFrame:
    """Records of several report elements, each with the monthly value its element's rule gives (see monthly_values)."""
    records = passed_days(filter_elements(lines, elements), *keep, checked=checked)
    return rules.with_monthly_value(records, elements, *keep, "station_id", "year", "month", "element")


def monthly_temperature(lines: DataFrame, elements: tuple[str, ...] = rules.TEMPERATURE_ELEMENTS) -> DataFrame:
    values = monthly_values_any(lines, elements, "file_name", "line_no")
    return values.select("file_name", "line_no", "station_id", "year", "month", "element", "value")

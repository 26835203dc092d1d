"""Day-level views of monthly records: the day table, day lookup and a readable dump."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions import layout, rules
from frostline.sources.observations import well_formed_lines

HEADER_ITEMS = (
    f"{layout.station_sql()} AS station_id",
    f"{layout.year_sql()} AS year",
    f"{layout.month_sql()} AS month",
    f"{layout.element_sql()} AS element",
)


HEADER_NAMES = ("station_id", "year", "month", "element")


def _cut(lines: DataFrame, *keep: str) -> DataFrame:
    """Well-formed lines as header columns plus their 31 slots."""
    return well_formed_lines(lines).selectExpr(*keep, *HEADER_ITEMS, f"{layout.slots_sql()} AS {layout.SLOTS}")


def _day_struct_sql(i: int) -> str:
    return (
        f"named_struct('day', {i + 1}, 'value', {layout.slot_value_sql(i)}, 'mflag', {layout.slot_mflag_sql(i)}, "
        f"'qflag', {layout.slot_qflag_sql(i)}, 'sflag', {layout.slot_sflag_sql(i)})"
    )


_DAY_FIELDS = (
    "place + 1 AS day",
    f"{layout.value_in_slot_sql('slot')} AS value",
    f"{layout.flag_in_slot_sql('slot', layout.MFLAG_OFFSET)} AS mflag",
    f"{layout.flag_in_slot_sql('slot', layout.QFLAG_OFFSET)} AS qflag",
    f"{layout.flag_in_slot_sql('slot', layout.SFLAG_OFFSET)} AS sflag",
)


def day_table(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per well-formed record and day 1 to 31, with the value and three flags as written.

    Days past the month's end are kept; there is no calendar check. The slots
    become rows before their fields are read, so that a day's fields are read only
    if they are needed, by code short enough for the JVM to compile.
    """
    slots = _cut(lines, *keep).selectExpr(*keep, *HEADER_NAMES, f"posexplode({layout.SLOTS}) AS (place, slot)")
    return slots.selectExpr(*keep, *HEADER_NAMES, *_DAY_FIELDS)


def quality_passed_days(lines: DataFrame) -> DataFrame:
    """Decoded days whose quality flag is unset (blank or NUL), missing values included."""
    days = day_table(lines, "file_name", "line_no")
    return days.where(rules.quality_passed("qflag")).select(
        "file_name", "line_no", "station_id", "year", "month", "day", "value", "element"
    )


def valid_days(lines: DataFrame, element: str) -> DataFrame:
    """Days of one element that enter its monthly values."""
    days = day_table(lines.where(layout.element() == F.lit(element)), "file_name", "line_no")
    return days.where(rules.valid_day(element)).select(
        "file_name", "line_no", "station_id", "year", "month", "day", "value"
    )


def valid_snow_days(lines: DataFrame) -> DataFrame:
    return valid_days(lines, rules.SNOW)


def valid_temperature_days(lines: DataFrame, element: str = "TAVG") -> DataFrame:
    return valid_days(lines, element)


def day_lookup(lines: DataFrame, days: Iterable[int], *keep: str) -> DataFrame:
    """Value and flags of the requested 1-based days in every well-formed record.

    Days 1 to 31 give their slot as written; any other day gives -9999 and NUL flags.
    """
    none = layout.sql_literal(layout.NO_FLAG)
    picks = []
    for day in days:
        if 1 <= day <= layout.DAYS:
            picks.append(_day_struct_sql(day - 1))
        else:
            picks.append(
                f"named_struct('day', {int(day)}, 'value', {layout.MISSING}, 'mflag', {none}, "
                f"'qflag', {none}, 'sflag', {none})"
            )
    return _cut(lines, *keep).selectExpr(*keep, "inline(array(" + ", ".join(picks) + "))")


def _render_sql() -> str:
    parts = ["station_id", "' '", "CAST(year AS STRING)", "'/'", "month", "' '", "element", "': '"]
    for i in range(layout.DAYS):
        parts += [
            f"CAST({layout.slot_value_sql(i)} AS STRING)",
            "'-'",
            layout.slot_mflag_sql(i),
            "'-'",
            layout.slot_qflag_sql(i),
            layout.slot_sflag_sql(i),
        ]
    return "concat(" + ", ".join(parts) + ")"


_RENDER_SQL = _render_sql()


def render_records(lines: DataFrame, *keep: str) -> DataFrame:
    """Each record as ``<id> <year>/<month> <element>: `` followed by 31 ``<value>-<m>-<q><s>`` groups."""
    return _cut(lines, *keep).selectExpr(*keep, f"{_RENDER_SQL} AS text")

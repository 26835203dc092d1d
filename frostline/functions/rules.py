"""Which days count, and how monthly values are formed from them.

The day predicates serve the day table. The monthly values are sums over a
column ``passed``, the values of a record's days that passed quality control
(see ``layout.passed_values_sql``). A null ``passed`` gives a null value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame as DataFrame
from pyspark.sql import functions as F

from frostline.functions import layout

SNOW = "SNOW"
TEMPERATURE_ELEMENTS = ("TAVG", "TMIN", "TMAX")
REPORT_ELEMENTS = ("SNOW",) + TEMPERATURE_ELEMENTS

_PASSING = ", ".join(layout.sql_literal(q) for q in layout.PASSING_QFLAGS)


def quality_passed_sql(qflag: str) -> str:
    """A day passes quality control when its quality flag is a blank or NUL."""
    return f"({qflag} IN ({_PASSING}))"


def valid_snow_day_sql(value: str, qflag: str) -> str:
    """A snowfall day counts when it passed quality control and is positive."""
    return f"({quality_passed_sql(qflag)} AND {value} > 0)"


def valid_temperature_day_sql(value: str, qflag: str) -> str:
    """A temperature day counts when it passed quality control and is not missing."""
    return f"({quality_passed_sql(qflag)} AND {value} > {layout.MISSING})"


def valid_day_sql(element: str, value: str, qflag: str) -> str:
    if element == SNOW:
        return valid_snow_day_sql(value, qflag)
    if element in TEMPERATURE_ELEMENTS:
        return valid_temperature_day_sql(value, qflag)
    raise ValueError(f"no validity rule for element {element!r}")


def quality_passed(qflag: Column | str) -> Column:
    return F.col(qflag).isin(*layout.PASSING_QFLAGS) if isinstance(qflag, str) else qflag.isin(*layout.PASSING_QFLAGS)


def valid_day(element: str, value: str = "value", qflag: str = "qflag") -> Column:
    return F.expr(valid_day_sql(element, value, qflag))


def trunc_div(numerator: Column, denominator: Column) -> Column:
    """Integer division truncating toward zero (``-7 div 2 = -3``), typed BIGINT."""
    return F.call_function("div", numerator, denominator)


def _over_days(term: str, start: str) -> str:
    return f"aggregate(passed, {start}, (total, day) -> total + {term})"


SNOW_TOTAL_SQL = _over_days("if(day > 0, day, 0)", "0L")
SNOW_DAYS_SQL = _over_days("if(day > 0, 1, 0)", "0")
TEMPERATURE_SUM_SQL = _over_days(f"if(day > {layout.MISSING}, day, 0)", "0L")
TEMPERATURE_DAYS_SQL = _over_days(f"if(day > {layout.MISSING}, 1, 0)", "0")


def snow_total() -> Column:
    """Sum of a record's valid snowfall days; 0 when it has none."""
    return F.expr(SNOW_TOTAL_SQL)


def temperature_parts() -> tuple[Column, Column]:
    """Sum and number of a record's valid temperature days."""
    return F.expr(TEMPERATURE_SUM_SQL), F.expr(TEMPERATURE_DAYS_SQL)


def mean_or_zero(total: Column, days: Column) -> Column:
    """``total div days`` truncated toward zero, or 0 when there are no days."""
    return F.when(days == 0, F.lit(0).cast("long")).otherwise(trunc_div(total, days.cast("long")))


def with_monthly_value(records: DataFrame, elements: tuple[str, ...], *keep: str) -> DataFrame:
    """Replace ``passed`` by ``value``, each record's by its element's rule; ``element`` must be there for mixed elements."""
    if elements == (SNOW,):
        return records.select(*keep, snow_total().alias("value"))
    if not set(elements) <= set(REPORT_ELEMENTS):
        raise ValueError(f"no monthly rule for elements {elements!r}")
    total, days = temperature_parts()
    snow = [F.when(F.col("element") == SNOW, snow_total()).alias("_s")] if SNOW in elements else []
    parts = records.select(*keep, *snow, total.alias("_t"), days.alias("_d"))
    mean = mean_or_zero(F.col("_t"), F.col("_d"))
    return parts.select(*keep, (F.when(F.col("element") == SNOW, F.col("_s")).otherwise(mean) if snow else mean).alias("value"))


def usable_days(records: DataFrame, element_col: str, *keep: str) -> DataFrame:
    """Add ``usable``: how many days of each record enter its monthly value."""
    parts = records.select(*keep, F.expr(SNOW_DAYS_SQL).alias("_sd"), F.expr(TEMPERATURE_DAYS_SQL).alias("_td"))
    usable = F.when(F.col(element_col) == F.lit(SNOW), F.col("_sd")).otherwise(F.col("_td"))
    return parts.select(*keep, usable.alias("usable"))

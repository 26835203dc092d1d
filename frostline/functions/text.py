"""Text helpers for user-typed parameters and report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a typed parameter: U+0000 to U+0020.
_CONTROL_AND_BLANK = "[\\x{0000}-\\x{0020}]"


def normalise_parameter(text: Column) -> Column:
    """Lower-case, then strip leading and trailing characters at or below U+0020.

    Other characters (no-break spaces, full-width letters) stay, as does an inner blank.
    """
    return strip_blanks(F.lower(text))


def strip_blanks(text: Column) -> Column:
    """Strip leading and trailing characters at or below U+0020."""
    return F.regexp_replace(text, f"^{_CONTROL_AND_BLANK}+|{_CONTROL_AND_BLANK}+\\z", "")


def normalise_parameter_text(text: str) -> str:
    """Driver-side twin of :func:`normalise_parameter` for a single typed argument."""
    lowered = text.lower()
    start, end = 0, len(lowered)
    while start < end and ord(lowered[start]) <= 0x20:
        start += 1
    while end > start and ord(lowered[end - 1]) <= 0x20:
        end -= 1
    return lowered[start:end]


def year_value_line(year: Column, value: Column) -> Column:
    """Render a report row as ``year,value`` in plain decimal."""
    return F.concat_ws(",", year.cast("string"), value.cast("string"))

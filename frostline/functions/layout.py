"""Fixed-width layout of the archive's two line formats.

Positions are 1-based, as in Spark's ``substring``. Every field is sliced from
the raw ``line`` column with explicit expressions (no lambdas). The expressions
are generated as SQL text and parsed once by Spark, which is much cheaper to
build than thousands of nested ``Column`` calls and yields the same plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Monthly record line: header, then 31 day slots of 8 characters each.
RECORD_LENGTH = 269
DAYS = 31
STATION_POS, STATION_LEN = 1, 11
YEAR_POS, YEAR_LEN = 12, 4
MONTH_POS, MONTH_LEN = 16, 2
ELEMENT_POS, ELEMENT_LEN = 18, 4
SLOT_POS, SLOT_WIDTH, VALUE_LEN = 22, 8, 5
MFLAG_OFFSET, QFLAG_OFFSET, SFLAG_OFFSET = 5, 6, 7

# Value of a day slot that holds no reading.
MISSING = -9999
# Quality flags that mean "passed every check": a blank, or rarely a NUL character.
PASSING_QFLAGS = (" ", "\x00")
# Flag returned for a day outside the 31 slots.
NO_FLAG = "\x00"

# Station catalog line; only the first 40 characters are always present.
CATALOG_ID_POS, CATALOG_ID_LEN = 1, 11
LATITUDE_POS, LATITUDE_LEN = 13, 8
LONGITUDE_POS, LONGITUDE_LEN = 22, 9
STATE_POS, STATE_LEN = 39, 2

# A fixed-width integer field: optional blanks, an optional minus, digits, optional blanks.
INTEGER_FIELD = r"^ *-?[0-9]+ *\z"
# A plain decimal number, such as 39.7392, -105 or .5.
DECIMAL_FIELD = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"
# A whole line as nearly all are: a year of four digits and right-aligned values. One pass finds it well-formed.
_USUAL_VALUE = "(?> {4}[0-9]| {3}[-0-9][0-9]| {2}[-0-9][0-9]{2}| [-0-9][0-9]{3}|[-0-9][0-9]{4})"
USUAL_LINE = rf"(?s)^.{{11}}[0-9]{{4}}.{{6}}(?:{_USUAL_VALUE}.{{3}}){{31}}"
# The value of each day that passed its checks, found by its quality flag.
PASSED_VALUE = r"(?s)\G(?:.{6}[^ \x00].)*+(.{5}).[ \x00]."
# All 31 value fields of a line, each followed by '|' (see values_joined_sql).
ALL_VALUE_FIELDS = r"^(?: *-?[0-9]+ *\|){31}\z"


def sql_literal(text: str) -> str:
    """A SQL string literal; NUL and other control characters are written as escapes."""
    out = []
    for ch in text:
        if ch in ("'", "\\"):
            out.append("\\" + ch)
        elif ord(ch) < 0x20:
            out.append(f"\\u{ord(ch):04x}")
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def station_sql(line: str = "line") -> str:
    return f"substring({line}, {STATION_POS}, {STATION_LEN})"


def year_text_sql(line: str = "line") -> str:
    return f"substring({line}, {YEAR_POS}, {YEAR_LEN})"


def year_sql(line: str = "line") -> str:
    return f"try_cast(trim({year_text_sql(line)}) AS INT)"


def month_sql(line: str = "line") -> str:
    return f"substring({line}, {MONTH_POS}, {MONTH_LEN})"


def element_sql(line: str = "line") -> str:
    return f"substring({line}, {ELEMENT_POS}, {ELEMENT_LEN})"


SLOTS = "slots"


def slots_sql(line: str = "line") -> str:
    """The 31 eight-character day slots of a line as an array, cut in one regex pass.

    Reading a field from its slot (offsets 1 to 8) is much cheaper than slicing
    it from the whole line, where each ``substring`` walks the line from its start.
    """
    span = SLOT_WIDTH * DAYS
    return f"regexp_extract_all(substring({line}, {SLOT_POS}, {span}), '(?s)(.{{{SLOT_WIDTH}}})', 1)"


def slot_sql(i: int, slots: str = SLOTS) -> str:
    return f"get({slots}, {i})"


def value_in_slot_sql(slot: str) -> str:
    """The value of one day slot, given as eight characters."""
    return f"try_cast(trim(substring({slot}, 1, {VALUE_LEN})) AS INT)"


def flag_in_slot_sql(slot: str, offset: int) -> str:
    return f"substring({slot}, {offset + 1}, 1)"


def slot_value_sql(i: int, slots: str = SLOTS) -> str:
    return value_in_slot_sql(slot_sql(i, slots))


def slot_flag_sql(i: int, offset: int, slots: str = SLOTS) -> str:
    return flag_in_slot_sql(slot_sql(i, slots), offset)


def slot_mflag_sql(i: int, slots: str = SLOTS) -> str:
    return slot_flag_sql(i, MFLAG_OFFSET, slots)


def slot_qflag_sql(i: int, slots: str = SLOTS) -> str:
    return slot_flag_sql(i, QFLAG_OFFSET, slots)


def slot_sflag_sql(i: int, slots: str = SLOTS) -> str:
    return slot_flag_sql(i, SFLAG_OFFSET, slots)


def values_joined_sql(line: str = "line") -> str:
    """The 31 five-character value fields, each followed by '|', in one regex pass."""
    span = SLOT_WIDTH * DAYS
    return f"regexp_replace(substring({line}, {SLOT_POS}, {span}), '(?s)(.{{{VALUE_LEN}}}).{{{SLOT_WIDTH - VALUE_LEN}}}', '$1|')"


def short_sql(line: str = "line") -> str:
    return f"(coalesce(length({line}), 0) < {RECORD_LENGTH})"


def bad_year_sql(line: str = "line") -> str:
    return f"(NOT {year_text_sql(line)} RLIKE {sql_literal(INTEGER_FIELD)})"


def bad_value_sql(line: str = "line") -> str:
    return f"(NOT {values_joined_sql(line)} RLIKE {sql_literal(ALL_VALUE_FIELDS)})"


def usual_sql(line: str = "line") -> str:
    """True for most well-formed lines, at half the cost of the full check."""
    return f"({line} RLIKE {sql_literal(USUAL_LINE)})"


def reason_sql(line: str = "line") -> str:
    return (
        f"CASE WHEN {usual_sql(line)} THEN NULL WHEN {short_sql(line)} THEN 'short' WHEN {bad_year_sql(line)} THEN 'bad_year' "
        f"WHEN {bad_value_sql(line)} THEN 'bad_value' END"
    )


def well_formed_sql(line: str = "line") -> str:
    return f"({usual_sql(line)} OR (NOT {short_sql(line)} AND NOT {bad_year_sql(line)} AND NOT {bad_value_sql(line)}))"


def _slots_text_sql(line: str) -> str:
    return f"substring({line}, {SLOT_POS}, {SLOT_WIDTH * DAYS})"


def values_sql(line: str = "line") -> str:
    """All 31 day values as an array of integers."""
    pattern = f"(?s)(.{{{VALUE_LEN}}}).{{{SLOT_WIDTH - VALUE_LEN}}}"
    return f"try_cast(regexp_extract_all({_slots_text_sql(line)}, '{pattern}', 1) AS ARRAY<INT>)"


def flags_sql(offset: int, line: str = "line") -> str:
    """One of the three flags of all 31 days, as written."""
    pattern = f"(?s).{{{offset}}}(.).{{{SLOT_WIDTH - offset - 1}}}"
    return f"regexp_extract_all({_slots_text_sql(line)}, '{pattern}', 1)"


def passed_values_sql(line: str = "line") -> str:
    """The values of the days whose quality flag is a blank or NUL."""
    return f"try_cast(regexp_extract_all({_slots_text_sql(line)}, {sql_literal(PASSED_VALUE)}, 1) AS ARRAY<INT>)"


def catalog_station_sql(line: str = "line") -> str:
    return f"substring({line}, {CATALOG_ID_POS}, {CATALOG_ID_LEN})"


def _number_sql(pos: int, length: int, what: str, line: str) -> str:
    text = f"substring({line}, {pos}, {length})"
    message = f"concat('station catalog: {what} is not a number: ', {text})"
    # The pattern keeps out what a cast would take besides decimals, such as NaN, Infinity or 40.5d.
    number = f"CASE WHEN trim({text}) RLIKE {sql_literal(DECIMAL_FIELD)} THEN CAST(trim({text}) AS DOUBLE) END"
    return f"coalesce({number}, raise_error({message}))"


def latitude_sql(line: str = "line") -> str:
    """Catalog latitude; fails the job on text that is not a number."""
    return _number_sql(LATITUDE_POS, LATITUDE_LEN, "latitude", line)


def longitude_sql(line: str = "line") -> str:
    """Catalog longitude; fails the job on text that is not a number."""
    return _number_sql(LONGITUDE_POS, LONGITUDE_LEN, "longitude", line)


def state_sql(line: str = "line") -> str:
    """Two-letter state or province code; an empty string when blank."""
    return f"trim(substring({line}, {STATE_POS}, {STATE_LEN}))"


# Column forms of the expressions above.


def station_id(line: str = "line") -> Column:
    return F.expr(station_sql(line))


def year_text(line: str = "line") -> Column:
    return F.expr(year_text_sql(line))


def year(line: str = "line") -> Column:
    """The year as an integer; only meaningful on well-formed lines."""
    return F.expr(year_sql(line))


def month(line: str = "line") -> Column:
    return F.expr(month_sql(line))


def element(line: str = "line") -> Column:
    return F.expr(element_sql(line))


def malformed_reason(line: str = "line") -> Column:
    """Why a record line cannot be decoded: ``short``, ``bad_year`` or ``bad_value``; null when well-formed.

    Lengths count Unicode code points, so a byte-order mark is one character.
    """
    return F.expr(reason_sql(line))


def is_well_formed(line: str = "line") -> Column:
    return F.expr(well_formed_sql(line))


def value_array(line: str = "line") -> Column:
    return F.expr(values_sql(line))


def mflag_array(line: str = "line") -> Column:
    return F.expr(flags_sql(MFLAG_OFFSET, line))


def qflag_array(line: str = "line") -> Column:
    return F.expr(flags_sql(QFLAG_OFFSET, line))


def sflag_array(line: str = "line") -> Column:
    return F.expr(flags_sql(SFLAG_OFFSET, line))


def catalog_station_id(line: str = "line") -> Column:
    return F.expr(catalog_station_sql(line))


def latitude(line: str = "line") -> Column:
    return F.expr(latitude_sql(line))


def longitude(line: str = "line") -> Column:
    return F.expr(longitude_sql(line))


def state(line: str = "line") -> Column:
    return F.expr(state_sql(line))

"""Line validation and decoding checked against a plain-Python reading of the same rules, on seeded random lines."""

import re

import random

from frostline.functions import layout
from frostline.operators import days
from frostline.sources import observations

INTEGER = re.compile(r" *-?[0-9]+ *")


def expected_reason(line: str):
    if len(line) < 269:
        return "short"
    if not INTEGER.fullmatch(line[11:15]):
        return "bad_year"
    if not all(INTEGER.fullmatch(line[21 + 8 * i : 26 + 8 * i]) for i in range(31)):
        return "bad_value"
    return None


def expected_values(line: str):
    return [int(line[21 + 8 * i : 26 + 8 * i].strip(" ")) for i in range(31)]


# Field contents chosen to hit every edge of the integer rule; all invented for the test.
FIELD_TEXT = ["   12", "  -12", "12   ", " 1 2 ", "  +12", "\t  12", "   1\n", "-9999", "*****", "  N/A", "     ", "   -0", "00007", "--  1", "   \u0661\u0662"]
FLAGS = [" ", "X", "\x00", "T", "7"]
STATIONS = ["USZ00000001", "USZ00000002", "\ufeffUSZ0000000"]
YEARS = ["1999", " 999", "19x9", "-200", "2000", "20 0"]


def random_line(rng: random.Random) -> str:
    header = rng.choice(STATIONS) + rng.choice(YEARS) + rng.choice(["01", "12", "1 "]) + rng.choice(["SNOW", "TAVG", "snow"])
    # Mostly clean slots, so that many lines are well-formed.
    body = "".join(
        (rng.choice(FIELD_TEXT) if rng.random() < 0.02 else f"{rng.randint(-9999, 99999):5d}")
        + rng.choice(FLAGS) + rng.choice(FLAGS) + rng.choice(FLAGS)
        for _ in range(31)
    )
    line = header + body
    cut = rng.choice([None, None, None, 268, 200, 30, 269])
    tail = rng.choice(["", "", "\r", "  extra", line])
    return (line if cut is None else line[:cut]) + tail


def test_reason_and_values_match_the_rules(spark):
    rng = random.Random(20250701)
    lines = [random_line(rng) for _ in range(2000)]
    frame = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_no INT, line STRING")
    reasons = dict(frame.select("line_no", layout.malformed_reason().alias("r")).collect())
    expected = {i: expected_reason(line) for i, line in enumerate(lines)}
    assert reasons == expected
    assert {"short", "bad_year", "bad_value", None} <= set(expected.values())
    decoded = {r.line_no: list(r.day_values) for r in observations.decode_records(frame).collect()}
    good = {i: expected_values(line) for i, line in enumerate(lines) if expected[i] is None}
    assert decoded == good
    rows = days.day_table(frame, "line_no").collect()
    assert len(rows) == 31 * len(good)
    for r in rows:
        line = lines[r.line_no]
        start = 21 + 8 * (r.day - 1)
        assert (r.value, r.mflag, r.qflag, r.sflag) == (good[r.line_no][r.day - 1], line[start + 5], line[start + 6], line[start + 7])

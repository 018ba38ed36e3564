"""Tests for parsing string cells. The malformed values are synthetic."""

import datetime

import pytest

from swellcast.functions import cells
from swellcast.functions.formulas import finite_or_null
from tests.builders import column, table

DAY = datetime.date(2024, 5, 17)

MEASURE_CASES = {
    "1.5": 1.5,
    " \t-2e3\r\n": -2000.0,
    "+.5": 0.5,
    "7.": 7.0,
    "1e-999": 0.0,
    **dict.fromkeys(
        ["", ".", "-", "1e", "1e999", "inf", "NaN", "1d", "2f", "0x1p3", "1,234.50"]
    ),
    **dict.fromkeys(["$3.10", "1 2", "\xa01", "\x011", "١٢", "9" * 50_000 + "x", None]),
    **dict.fromkeys(
        ["1\x01", "1_000", "1.2.3", "1-2", "0.x1p3", "1d1", "1e+", "9" * 400]
    ),
}
DATE_CASES = {
    "2024-05-17": DAY,
    " 2024-05-17 ": DAY,
    "2024-05-17 00:00:00": DAY,
    "2024-05-17T23:59:59.999-05:00": DAY,
    "1582-10-10": datetime.date(1582, 10, 10),
    **dict.fromkeys(
        ["2023-02-30", "17/05/2022", "2024-5-17", "2024-05", "2024-05-17T", "tbd"]
    ),
    **dict.fromkeys(["2024-05-17T24:00:00", "2024-05-17 noon", "0000-01-01", "", None]),
}
TIMESTAMP_CASES = {
    "1970-01-02": 86_400_000,
    "1970-01-01 00:00:01": 1000,
    "1970-01-01T00:00:01.2509999999Z": 1250,
    " 1970-01-01T02:00:00+02:00\t": 0,
    "1969-12-31T19:00:00-05:00": 0,
    **dict.fromkeys(
        ["1970-01-01T00:00", "1970-01-01T00:00:60Z", "1970-01-01 00:00:00 UTC"]
    ),
    **dict.fromkeys(["1970-13-01T00:00:00Z", "now", "epoch", None]),
}
NAME_CASES = {
    **{name: name for name in ["Coin", " Coin\u3000", " NA", "na", "none", "\u200b"]},
    **dict.fromkeys(["", " \t\xa0\u3000", *cells.MISSING_MARKERS, None]),
}
STRIP_CASES = {"\u3000 a b\t\xa0": "a b", "\u200ba": "\u200ba", "\x1fa\x85": "\x1fa"}


@pytest.mark.parametrize(
    ("formula", "expected"),
    [
        pytest.param(
            finite_or_null(cells.parse_number("cell")), MEASURE_CASES, id="measures"
        ),
        pytest.param(cells.parse_date("cell"), DATE_CASES, id="dates"),
        pytest.param(
            f"unix_millis({cells.parse_timestamp('cell')})",
            TIMESTAMP_CASES,
            id="instants",
        ),
        pytest.param(cells.parse_name("cell"), NAME_CASES, id="names"),
        pytest.param(cells.stripped("cell"), STRIP_CASES, id="stripped"),
    ],
)
def test_parses_cells_strictly(spark, formula, expected):
    input_df = table(spark, "place int, cell string", enumerate(expected))
    parsed_values = column(
        input_df.selectExpr("place", f"{formula} AS value"), "value", "place"
    )
    assert dict(zip(expected, parsed_values)) == expected

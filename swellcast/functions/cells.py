"""Parse string values as numbers, dates, timestamps and names. Invalid values become null.

Spark's casts accept more than these formats (``1d``, ``0x1p3``, ``2021-1``), so each cast is
guarded by a regex. Possessive quantifiers make long malformed input fail in linear time.
"""

# Placeholder strings that represent missing values in exported data.
MISSING_MARKERS = [
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d++)?+"
_TIMEZONE_PATTERN = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))"


def _matches_pattern(expr: str, pattern: str) -> str:
    return rf"{expr} RLIKE r'\A\s*+{pattern}\s*+\z'"


def parse_number(expr: str) -> str:
    """Parse a decimal number with optional sign, fraction and exponent. May overflow to infinity."""
    return f"CASE WHEN {_matches_pattern(expr, _NUMBER_PATTERN)} THEN try_cast({expr} AS double) END"


def parse_date(expr: str) -> str:
    """Parse an ISO date. A trailing time or UTC offset does not shift the date."""
    is_valid = _matches_pattern(
        expr, f"{_DATE_PATTERN}(?:{_TIME_PATTERN}{_TIMEZONE_PATTERN}?+)?+"
    )
    return f"CASE WHEN {is_valid} THEN try_cast({expr} AS date) END"


def parse_timestamp(expr: str) -> str:
    """Parse an ISO timestamp, assuming UTC rather than the session zone if it has no offset."""
    naive_timestamp = f"try_cast({expr} AS timestamp_ntz)"
    epoch_micros = (
        f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01', {naive_timestamp})"
    )
    return f"""CASE
        WHEN {_matches_pattern(expr, _DATE_PATTERN + _TIME_PATTERN + _TIMEZONE_PATTERN)} THEN try_cast({expr} AS timestamp_ltz)
        WHEN {_matches_pattern(expr, f"{_DATE_PATTERN}(?:{_TIME_PATTERN})?+")} THEN timestamp_micros({epoch_micros})
    END"""


def stripped(expr: str) -> str:
    """Trim leading and trailing Unicode whitespace from ``expr``."""
    return f"btrim({expr}, '{WHITE_SPACE}')"


def parse_name(expr: str) -> str:
    """Return the name unchanged, or null if it is blank or a missing-value marker."""
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return rf"""CASE
        WHEN {expr} NOT IN ({markers}) AND {expr} RLIKE r'\P{{IsWhite_Space}}' THEN {expr}
    END"""

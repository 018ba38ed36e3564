"""Supported PII types, with their regex patterns, validation and format-preserving pseudonymization.

Each type's ``pseudonym`` function takes a string that matches its pattern. It returns null if the
string fails validation, and otherwise another valid value in the same format.
"""

import datetime
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    concat,
    conv,
    date_add,
    datediff,
    dayofmonth,
    format_string,
    left,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sequence,
    split,
    struct,
    substr,
    transform,
    try_to_date,
    when,
    year,
    zip_with,
)

from swellcast.llm.columns import let
from swellcast.llm.feistel import FeistelCipher, interleave


class PiiKind(NamedTuple):
    name: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, r"\D", "")


def _apply_original_format(
    original: Column, replacements: Column, char_pattern: str = r"\d"
) -> Column:
    """Replace each ``char_pattern`` match in ``original`` with the next replacement character."""
    return interleave(
        split(original, char_pattern), regexp_extract_all(replacements, lit("."), 0)
    )


def _permute_suffix(
    text: Column, prefix_length: Column, cipher: FeistelCipher, tweak: str
) -> Column:
    return concat(
        left(text, prefix_length),
        cipher.permute_text(substr(text, prefix_length + 1), tweak),
    )


def _luhn_checksum(digits: Column) -> Column:
    """Compute the Luhn checksum modulo 10, which is 0 for a valid card number."""

    def luhn_term(character: Column, index: Column) -> Column:
        weighted = character.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(regexp_extract_all(reverse(digits), lit("."), 0), luhn_term)
    return aggregate(terms, lit(0), lambda total, value: total + value) % 10


def _pseudonymize_card(text: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a card number, preserving its leading network digit and Luhn checksum.

    Preserving the checksum means valid and invalid numbers never map to each other. A 16-digit
    number is accepted even if its checksum fails: it is most likely a mistyped card or an account
    number, and just as sensitive as a valid one.
    """

    def pseudonymize(digits: Column) -> Column:
        checksum = _luhn_checksum(digits)
        payload = _permute_suffix(
            left(digits, length(digits) - 1), lit(1), cipher, "card"
        )

        def append_check_digit(prefix: Column) -> Column:
            check_digit = pmod(
                checksum - _luhn_checksum(concat(prefix, lit("0"))), lit(10)
            )
            return concat(prefix, check_digit.cast("string"))

        is_card = (checksum == 0) | (length(digits) == 16)
        return when(
            is_card, _apply_original_format(text, let(payload, append_check_digit))
        )

    return let(_extract_digits(text), pseudonymize)


def _modulo_97(chars: Column) -> Column:
    """Compute an alphanumeric string modulo 97, mapping the letters A to Z to 10 to 35."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    return aggregate(regexp_extract_all(chars, lit("."), 0), lit(0), update_remainder)


def _pseudonymize_iban(text: Column, cipher: FeistelCipher) -> Column:
    """Preserve the country code, permute the account number and recompute the check digits."""
    compact = replace(text, lit(" "), lit(""))
    country = left(compact, lit(2))
    account = substr(compact, lit(5))

    def build_iban(permuted: Column) -> Column:
        check_digits = 98 - _modulo_97(concat(permuted, country, lit("00")))
        return concat(country, lpad(check_digits.cast("string"), 2, "0"), permuted)

    pseudonym = let(cipher.permute_text(account, "iban"), build_iban)
    is_valid = _modulo_97(concat(account, left(compact, lit(4)))) == 1
    return when(is_valid, _apply_original_format(text, pseudonym, "[A-Z0-9]"))


def _pseudonymize_phone(text: Column, cipher: FeistelCipher) -> Column:
    """Preserve the calling code prefix, so a number maps consistently with and without +1."""
    digits = _extract_digits(text)
    prefix_length = (
        when(text.rlike(r"^\+[17]"), 1).when(text.startswith("+"), 2).otherwise(0)
    )
    permuted = _permute_suffix(digits, prefix_length, cipher, "phone")
    return when(length(digits).between(8, 15), _apply_original_format(text, permuted))


def _pseudonymize_ssn(text: Column, cipher: FeistelCipher) -> Column:
    """Permute an SSN within the valid ranges: area 1-899 except 666, group 1-99, serial 1-9999."""
    area, group, serial = (split(text, "-")[index].cast("int") for index in range(3))
    digits = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(parts: Column) -> Column:
        new_area = parts[0] + 1 + (parts[0] >= 665).cast("int")
        return format_string("%03d-%02d-%04d", new_area, parts[1] + 1, parts[2] + 1)

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(
        is_valid, let(cipher.permute(digits, lit([898, 99, 9999]), "ssn"), format_ssn)
    )


def _pseudonymize_ip_address(text: Column, cipher: FeistelCipher) -> Column:
    """Permute each octet within its range (0-9, 10-99 or 100-255) to preserve its width."""

    def select_by_width(
        octet: Column, one_digit: int, two_digits: int, three_digits: int
    ) -> Column:
        return (
            when(octet < 10, one_digit)
            .when(octet < 100, two_digits)
            .otherwise(three_digits)
        )

    def lower_bound(octet: Column) -> Column:
        return select_by_width(octet, 0, 10, 100)

    def format_octet(original: Column, offset: Column) -> Column:
        return lpad(
            (lower_bound(original.cast("int")) + offset).cast("string"),
            length(original),
            "0",
        )

    parts = split(text, r"\.")
    octets = parts.cast("array<int>")
    offsets = transform(octets, lambda octet: octet - lower_bound(octet))
    radices = transform(octets, lambda octet: select_by_width(octet, 10, 90, 156))
    permuted = zip_with(parts, cipher.permute(offsets, radices, "ip"), format_octet)
    return when(array_max(octets) <= 255, array_join(permuted, "."))


def _pseudonymize_email(text: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an email address, preserving its punctuation and top-level domain."""
    tld = regexp_extract(text, r"\.[^.]+$", 0)
    without_tld = left(text, length(text) - length(tld))
    return concat(cipher.permute_text(without_tld, "email"), tld)


_MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
# Supported formats as (regex, Spark date format) pairs. The first one that parses is used.
_DATE_FORMATS = (
    (r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
    (r"\d{4}/\d\d/\d\d", "yyyy/MM/dd"),
    (r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy"),
    (r"\d\d?\.\d\d?\.\d{4}", "d.M.yyyy"),
    (r"\d\d/\d\d/\d{4}", "MM/dd/yyyy"),
    (r"\d\d/\d\d/\d{4}", "dd/MM/yyyy"),
    (r"\d\d?/\d\d?/\d{4}", "M/d/yyyy"),
    (r"\d\d?/\d\d?/\d{4}", "d/M/yyyy"),
    (rf"\d\d? {_MONTH_PATTERN} \d{{4}}", "d MMMM yyyy"),
    (rf"{_MONTH_PATTERN} \d\d?, \d{{4}}", "MMMM d, yyyy"),
)
_MIN_DATE = datetime.date(1900, 1, 1)
# The years 1900 to 2099 have 17 * 4297 days.
_DAY_FACTORS = (17, 4297)
# About 60% of dates fall after the 12th, so a cycle walk this long fails about once in 10**25.
_MAX_CYCLE_WALK_STEPS = 64


def _date(text: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a date from 1900 to 2099, using the same permutation for every format.

    A slash-separated date is parsed as day-first only if its day is greater than 12. Cycle walking
    ensures the same holds for its pseudonym, which would otherwise be mistaken for the pseudonym
    of a month-first date.
    """

    def try_parse(pattern: str, date_format: str) -> Column:
        date = when(text.rlike(f"^{pattern}$"), try_to_date(text, date_format))
        is_in_range = year(date).between(1900, 2099)
        return when(
            is_in_range, struct(date.alias("day"), lit(date_format).alias("layout"))
        )

    def permute_date(date: Column) -> Column:
        day_offset = cipher.permute_number(
            datediff(date, lit(_MIN_DATE)), _DAY_FACTORS, "date"
        )
        return date_add(lit(_MIN_DATE), day_offset.cast("int"))

    def pseudonymize(parsed: Column) -> Column:
        def cycle_walk(date: Column, step: Column) -> Column:
            is_ambiguous = parsed["layout"].rlike("^d+/") & (dayofmonth(date) <= 12)
            return when((step == 0) | is_ambiguous, permute_date(date)).otherwise(date)

        def format_date(date: Column) -> Column:
            formats = (date_format for _, date_format in _DATE_FORMATS)
            return coalesce(
                *(
                    when(parsed["layout"] == fmt, F.date_format(date, fmt))
                    for fmt in formats
                )
            )

        steps = sequence(lit(0), lit(_MAX_CYCLE_WALK_STEPS))
        return when(
            parsed.isNotNull(), aggregate(steps, parsed["day"], cycle_walk, format_date)
        )

    return let(coalesce(*(try_parse(*spec) for spec in _DATE_FORMATS)), pseudonymize)


def _with_token_boundaries(*patterns: str) -> str:
    """Build a regex matching any of the patterns, except inside a longer word or dotted number."""
    return rf"(?<![A-Za-z0-9])(?<!\d\.)(?:{'|'.join(patterns)})(?=T\d\d:|(?![A-Za-z0-9]|\.\d))"


_EMAIL_LOCAL_CHAR_PATTERN = r"[\p{L}\d._%+-]"
_DOMAIN_PATTERN = r"(?:[\p{L}\d-]++\.){1,20}\p{L}{2,}"

# In priority order: if several types match at the same position, the first is tried.
PII_KINDS = (
    PiiKind(
        "email",
        f"(?<!{_EMAIL_LOCAL_CHAR_PATTERN}){_EMAIL_LOCAL_CHAR_PATTERN}++@{_DOMAIN_PATTERN}",
        _pseudonymize_email,
    ),
    PiiKind(
        "iban",
        _with_token_boundaries(
            r"[A-Z]{2}\d\d[A-Z0-9]{11,30}",
            r"[A-Z]{2}\d\d [A-Z0-9]{4}(?: (?=[A-Z]{0,3}\d)[A-Z0-9]{4}){1,6}(?: \d{1,3})?",
        ),
        _pseudonymize_iban,
    ),
    PiiKind(
        "card",
        _with_token_boundaries(
            r"\d{13,19}", r"\d{4}(?:[ -]\d{4}){3}", r"\d{4}[ -]\d{6}[ -]\d{4,5}"
        ),
        _pseudonymize_card,
    ),
    PiiKind("ssn", _with_token_boundaries(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    PiiKind(
        "ip",
        _with_token_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"),
        _pseudonymize_ip_address,
    ),
    PiiKind("date", _with_token_boundaries(*dict(_DATE_FORMATS)), _date),
    PiiKind(
        "phone",
        _with_token_boundaries(
            r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}",
            r"\+1(?:[ .-]?\d){10}",
            r"\+[2-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){6,12}",
        ),
        _pseudonymize_phone,
    ),
)

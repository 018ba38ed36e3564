"""Pseudonyms keep format, validity and equality. All personal data here is made up for the test."""

import datetime
import hashlib
import re

import pytest
from pyspark.sql.functions import col, lit

from swellcast.llm import queries
from swellcast.llm.feistel import ROUNDS, FeistelCipher
from swellcast.llm.pseudonyms import pseudonymize
from tests.llm.texts import make_df, make_random_text, uses_python_workers

SECRET = "made up for the test"
VALID_PII = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "4111111111111112": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "078-05-1120": "ssn",
    "192.168.001.7": "ip",
    "+1 (212) 555-0100": "phone",
    "212-555-0100": "phone",
    "+49 30 901820": "phone",
    "José.Doe42@mail.example.com": "email",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "February 29, 2024": "date",
}
INVALID_PII = (
    "2023-02-29 1850-01-01 256.1.1.1 1.2.3.4.5 666-12-3456 123-00-4567 1700000000001 "
    "GB00WEST12345698765432 ab4111111111111111cd version 4.0, 12345, @handle, +5 7"
)
DAYS = [datetime.date(2020, 1, 1) + datetime.timedelta(days) for days in range(366)]
SLASH_FORMAT_DATES = sorted(
    {day.strftime(fmt) for day in DAYS for fmt in ("%m/%d/%Y", "%d/%m/%Y")}
)


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-zà-þ]", "a", re.sub(r"\d", "9", text)))


def extract_digits(text):
    return re.sub(r"\D", "", text)


def luhn_checksum(text):
    weighted = (
        int(digit) * (1 + pos % 2)
        for pos, digit in enumerate(extract_digits(text)[::-1])
    )
    return sum(sum(divmod(term, 10)) for term in weighted) % 10


@pytest.fixture(scope="module")
def rewritten(spark):
    """Map each synthetic input text to its pseudonymized row."""
    long_text = f"{make_random_text(0, 50_000)} 078-05-1120."
    bodies = [
        *VALID_PII,
        *SLASH_FORMAT_DATES,
        INVALID_PII,
        "; ".join(VALID_PII),
        long_text,
        "",
        None,
    ]
    docs = make_df(spark, [(None, body, body) for body in bodies * 2]).withColumn(
        "n_pii", lit("x")
    )
    rows = pseudonymize(docs, SECRET).collect()
    assert len(rows) == 2 * len({str(row) for row in rows})
    return {row.source: row for row in rows}


def test_replaces_valid_pii_and_preserves_format(rewritten):
    for value, kind in VALID_PII.items():
        row = rewritten[value]
        assert (row.pii_kinds, row.n_pii) == ([kind], 1) and row.text != value
        assert shape(row.text) == shape(value) or "February" in value


def test_pseudonyms_preserve_validity(rewritten):
    for value, kind in VALID_PII.items():
        pseudonym = rewritten[value].text
        if kind == "card":
            assert (pseudonym[0], luhn_checksum(pseudonym)) == (
                value[0],
                luhn_checksum(value),
            )
        if kind == "iban":
            compact = pseudonym.replace(" ", "")
            assert (
                int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97
                == 1
            )
        if kind == "ip":
            assert max(map(int, pseudonym.split("."))) <= 255


def test_pseudonyms_are_consistent_across_documents_and_formats(rewritten):
    pseudonyms = {value: rewritten[value].text for value in VALID_PII}
    assert rewritten["; ".join(VALID_PII)].text == "; ".join(pseudonyms.values())
    assert (
        extract_digits(pseudonyms["4111 1111 1111 1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 (212) 555-0100"]) == "1" + extract_digits(
        pseudonyms["212-555-0100"]
    )
    day = datetime.date.fromisoformat(pseudonyms["2024-02-29"])
    assert (
        pseudonyms["29.02.2024"] == f"{day:%d.%m.%Y}"
        and pseudonyms["02/29/2024"] == f"{day:%m/%d/%Y}"
    )
    assert pseudonyms["February 29, 2024"] == f"{day:%B} {day.day}, {day.year}"


def test_month_first_and_day_first_dates_never_collide(rewritten):
    assert all(rewritten[text].n_pii == 1 for text in SLASH_FORMAT_DATES)
    assert len({rewritten[text].text for text in SLASH_FORMAT_DATES}) == len(
        SLASH_FORMAT_DATES
    )


def test_non_pii_text_is_unchanged(rewritten):
    for text in (INVALID_PII, "", None):
        assert (rewritten[text].text, rewritten[text].pii_kinds) == (text, [])
    long_text = make_random_text(0, 50_000)
    assert (
        rewritten[f"{long_text} 078-05-1120."].text
        == f"{long_text} {rewritten['078-05-1120'].text}."
    )


def test_cipher_is_an_invertible_keyed_permutation(spark):
    def decrypt(ciphertext):
        state = list(divmod(ciphertext, 11))
        key = hashlib.sha256(SECRET.encode()).hexdigest()
        for round_ in reversed(range(ROUNDS)):
            half = round_ % 2
            seed = f"{key}|test|{round_}|7|11|{state[1 - half]}|{half}"
            offset = int(hashlib.sha256(seed.encode()).hexdigest()[:15], 16)
            state[half] = (state[half] - offset) % (7, 11)[half]
        return state[0] * 11 + state[1]

    ciphers = [FeistelCipher(SECRET), FeistelCipher("another")]
    encrypted_cols = [
        cipher.permute_number(col("id"), (7, 11), "test") for cipher in ciphers
    ]
    ciphertexts, other_ciphertexts = zip(
        *spark.range(77).select(*encrypted_cols).collect()
    )
    assert list(map(decrypt, ciphertexts)) == sorted(ciphertexts) == list(range(77))
    assert ciphertexts != other_ciphertexts


def test_empty_input_returns_no_rows(spark):
    assert pseudonymize(make_df(spark, []), SECRET).collect() == []


def test_query_replaces_pii_and_preserves_other_text(spark, data_dir, stored_rows):
    pii_pattern = r"\b\d{16}\b|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+(?:\.\d+){3}\b|\S*@[\w.]+"
    result_df = queries.pseudonymized_documents(spark, data_dir)
    pseudonymized = {row.doc_id: row.text for row in result_df.collect()}
    for doc_id, text in stored_rows("documents", "doc_id", "text"):
        assert not any(
            value in pseudonymized[doc_id] for value in re.findall(pii_pattern, text)
        )
        assert re.sub(pii_pattern, "", pseudonymized[doc_id]) == re.sub(
            pii_pattern, "", text
        )
    assert not uses_python_workers(result_df)

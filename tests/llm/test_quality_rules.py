"""Test per-document quality metrics and removal of boilerplate lines repeated within a host."""

import re
from collections import Counter

from pyspark.sql.functions import lit

from swellcast.llm import queries
from swellcast.llm.quality_rules import QualityThresholds, apply_quality_rules
from tests.llm.texts import (
    make_df,
    make_random_text,
    uses_python_workers,
    words,
    find_repeated_positions,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def measures(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    num_repeated = len(find_repeated_positions([tokens], 3)[0])
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        num_repeated,
        len(tokens) < 50 or 100 * num_repeated > 50 * len(tokens),
    )


def make_alphabetic_text(seed, length):
    """Generate text without digits, because line comparison treats all digits as equal."""
    return make_random_text(seed, length).translate(
        str.maketrans("0123456789", "abcdefghij")
    )


def test_metrics_match_brute_force_on_edge_cases(spark):
    passage = make_random_text("half", 15)
    bodies = [
        *(None, "", " \n\t", "a", "a a a", "a a a a", "a b c a b c d", "ab c d a bc d"),
        *(
            "x\n\n\nx\nx \n x\nx\r\n",
            "😀 é <b> #$% |",
            make_random_text(1, 49),
            make_random_text(2, 50),
        ),
        f"{passage} {make_random_text(3, 30)} {passage}",
        f"{passage} {make_random_text(3, 29)} {passage}",
        make_random_text("long", 120_000, vocabulary=150),
    ]
    rows = [*enumerate(bodies), (None, "a b"), (0, None)]
    actual = (
        apply_quality_rules(make_df(spark, rows))
        .select("doc_id", *METRIC_COLUMNS)
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        (row[0], *measures(row[1])) for row in rows
    )


def test_removes_frequent_lines_and_rejects_mostly_boilerplate_documents(
    spark, no_broadcasts
):
    banner = make_alphabetic_text("banner", 60)
    duplicate_text = make_alphabetic_text("copied", 70)
    rows = [
        *(
            (n, f"{make_alphabetic_text(n, 60)}\n\n Page {n}\tOF  9\n{banner}", "busy")
            for n in range(3)
        ),
        (3, f"{banner}\n{make_alphabetic_text(3, 60)}", "busy"),
        *(
            (10 + n, f"{banner}\n{make_alphabetic_text(10 + n, 5)}", "at the limit")
            for n in range(2)
        ),
        *(
            (20 + n, f"{make_alphabetic_text(20 + n, 99)}\n{banner}", None)
            for n in range(3)
        ),
        *((30 + n % 2, duplicate_text, "busy") for n in range(4)),
        (None, None, None),
    ]
    docs = make_df(spark, rows).withColumns({"line": lit("mine"), "kept": lit("old")})
    actual = apply_quality_rules(
        docs, QualityThresholds(max_line_documents=2)
    ).collect()
    verdicts = [
        (r.doc_id, r.n_boilerplate_lines, r.n_boilerplate_words, r.kept) for r in actual
    ]
    assert Counter(verdicts) == Counter(
        [
            *((n, 2, 64, False) for n in range(3)),
            (3, 1, 60, True),
            *((10 + n, 0, 0, True) for n in range(2)),
            *((20 + n, 1, 60, True) for n in range(3)),
            *((30 + n % 2, 0, 0, True) for n in range(4)),
            (None, 0, 0, False),
        ]
    )
    cleaned = {row.doc_id: row.text for row in actual}
    assert (cleaned[0], cleaned[3], cleaned[None]) == (
        f"{make_alphabetic_text(0, 60)}\n",
        make_alphabetic_text(3, 60),
        None,
    )
    assert {row.line for row in actual} == {"mine"}


def test_boilerplate_line_must_also_exceed_max_line_share(spark):
    rows = [
        (n, f"{make_alphabetic_text(n, 60)}\n{'most' if n < 6 else 'some'}", "host")
        for n in range(10)
    ]
    thresholds = QualityThresholds(max_line_documents=2, max_line_share=0.4)
    stripped_df = apply_quality_rules(make_df(spark, rows), thresholds).filter(
        "n_boilerplate_lines > 0"
    )
    assert sorted(row.doc_id for row in stripped_df.collect()) == list(range(6))


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(make_df(spark, [])).collect() == []


def test_query_matches_brute_force_and_keeps_typical_documents(
    spark, data_dir, stored_rows
):
    result_df = queries.quality_verdicts(spark, data_dir)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    for doc_id, text in stored_rows("documents", "doc_id", "text"):
        assert tuple(rows_by_id[doc_id][name] for name in METRIC_COLUMNS) == measures(
            text
        )
    kept_flags = [row.kept for row in rows_by_id.values() if not row.base_failed]
    assert (
        sum(row.kept for row in rows_by_id.values())
        == sum(kept_flags)
        > 0.98 * len(kept_flags)
    )
    assert not uses_python_workers(result_df)

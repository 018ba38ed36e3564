"""Substring deduplication matches a brute-force reference that counts every sliding window."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from swellcast.llm import queries, repeats
from swellcast.llm.substring_dedup import remove_repeated_passages
from tests.llm.texts import make_df, make_random_text, words, find_repeated_positions


def get_dedup_results(rows, window):
    """Return the expected ``(doc_id, word count, removed word count, remaining text)`` per row."""
    token_lists = [words(row[1]) for row in rows]
    return [
        (
            row[0],
            len(tokens),
            len(removed),
            " ".join(w for pos, w in enumerate(tokens) if pos not in removed),
        )
        for row, tokens, removed in zip(
            rows, token_lists, find_repeated_positions(token_lists, window)
        )
    ]


def make_corpus_with_duplicates(window):
    rows = []
    for offset in range(window + 1):
        for length in (window - 1, window, 2 * window + 1):
            passage = make_random_text(f"{offset} {length}", length)
            for context_length in (offset, 3):
                context = [
                    make_random_text(f"{len(rows)} {side}", context_length)
                    for side in "ab"
                ]
                rows.append((len(rows), f"{context[0]} {passage}\n{context[1]}"))
    duplicate_text, intra_doc_text, frequent_text = (
        make_random_text(seed, window + 4) for seed in ("twice", "inner", "popular")
    )
    return [
        *rows,
        *(
            (1000 + n, f"{make_random_text(n, n % 7)} {frequent_text}")
            for n in range(150)
        ),
        (-1, f"{make_random_text('long', 40_000)} {frequent_text}"),
        (-2, f"{intra_doc_text} between {intra_doc_text}"),
        (-3, "ha " * (window + 1)),
        (-4, "ho " * window),
        (-5, frequent_text.upper()),
        *[(-6, duplicate_text)] * 2,
        (-6, make_random_text("same id", 3 * window)),
        *(
            (None, text)
            for text in (frequent_text, make_random_text("nameless", 99), None)
        ),
        *((-7, None), (-8, ""), (-9, " \t")),
    ]


@pytest.mark.parametrize("window", [1, 8, 35])
def test_dedup_matches_brute_force_with_shuffle_join(
    spark, no_broadcasts, monkeypatch, window
):
    monkeypatch.setattr(repeats, "CHUNK_KEYS", 150)
    rows = make_corpus_with_duplicates(window)
    actual = remove_repeated_passages(make_df(spark, rows), window).collect()
    summaries = [
        (r.doc_id, r.n_words, r.n_removed, " ".join(words(r.text))) for r in actual
    ]
    assert Counter(summaries) == Counter(get_dedup_results(rows, window))


def test_dedup_matches_brute_force_with_bloom_filtered_join(spark, filters_only):
    rows = make_corpus_with_duplicates(8)
    actual = remove_repeated_passages(make_df(spark, rows), 8).collect()
    summaries = [
        (r.doc_id, r.n_words, r.n_removed, " ".join(words(r.text))) for r in actual
    ]
    assert Counter(summaries) == Counter(get_dedup_results(rows, 8))


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "one\ntwo a b c d e\tthree\n\nfour"),
        (2, "a b c d e"),
        (3, None),
        (4, " as is "),
    ]
    docs = make_df(spark, rows).withColumns(
        {"key": lit("mine"), "n_removed": lit("old")}
    )
    actual = remove_repeated_passages(docs, window=3).orderBy("doc_id").collect()
    assert [row.text for row in actual] == [
        "one\ntwo three\n\nfour",
        "",
        None,
        " as is ",
    ]
    assert [list(map(tuple, row.removed_spans)) for row in actual] == [
        [(2, 7)],
        [(0, 5)],
        [],
        [],
    ]
    assert [(row.key, row.n_removed) for row in actual] == [
        ("mine", n) for n in (5, 5, 0, 0)
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir, stored_rows):
    expected = [
        (*fields, hashlib.sha256(remaining_text.encode()).hexdigest())
        for *fields, remaining_text in get_dedup_results(
            stored_rows("documents", "doc_id", "text"), 35
        )
    ]
    actual = queries.repeated_passages(spark, data_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)

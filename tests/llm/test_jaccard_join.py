"""Test that the Jaccard join finds the same components as a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import lit

from swellcast.llm import queries, verification
from swellcast.llm.components import connected_components
from swellcast.llm.jaccard_join import drop_near_duplicates, jaccard_components
from swellcast.llm.prefixes import PrefixScheme
from tests.llm import texts
from tests.llm.texts import apply_random_edits, make_df, make_random_text


def make_near_duplicate_corpus():
    """Build a corpus of large dense and sparse clusters, a chain, shared passages and edge cases."""
    base = make_random_text("base", 120)
    chain = make_random_text("chain", 400).split()
    passages = [make_random_text(f"passage {i}", 40) for i in range(5)]
    rng = random.Random(1)
    doc_texts = [
        *[base] * 30,
        *(
            apply_random_edits(base, 1 + seed % 7, seed, vocabulary=3)
            for seed in range(330)
        ),
        *(" ".join(chain[start : start + 100]) for start in range(0, 300, 8)),
        *(" ".join(rng.sample(passages, 3)) for _ in range(60)),
        *(make_random_text(seed, 1 + seed % 9, vocabulary=2) for seed in range(80)),
        make_random_text("long", 30_000),
        apply_random_edits(make_random_text("long", 30_000), 300, 0),
        make_random_text("long", 15_000),
        *("Mixed CASE", "mixed\tcase", "École", "école", None, None, "", " \n"),
    ]
    rng.shuffle(doc_texts)
    repeated = make_random_text("twice", 50)
    edge_cases = [
        (None, base),
        (None, make_random_text("nameless", 9)),
        (-5, repeated),
        (-5, repeated),
        (-5, chain[0]),
    ]
    return [(2**40 + 7 * i, text) for i, text in enumerate(doc_texts)] + edge_cases


def test_components_match_brute_force_with_shuffle_joins(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(verification, "BLOCK_TOKENS", 20_000)
    rows = make_near_duplicate_corpus()
    docs = make_df(spark, rows).withColumns({"key": lit(1), "component_id": lit("x")})
    actual = jaccard_components(docs, shingle_words=3, threshold=0.8).collect()
    assert Counter(map(tuple, actual)) == texts.brute_force_jaccard_groups(rows, 3, 80)


def test_near_duplicate_groups_query_matches_brute_force(spark, data_dir, stored_rows):
    actual = queries.near_duplicate_groups(spark, data_dir).collect()
    expected = texts.brute_force_jaccard_groups(
        stored_rows("documents", "doc_id", "text"), 3, 90
    )
    assert Counter(map(tuple, actual)) == expected
    assert any(row.component_id != row.doc_id for row in actual)


def test_keeps_one_row_per_component_with_inclusive_threshold(spark):
    rows = [
        (3, "a b c d e", "whole"),
        (2, "a b c d", "four fifths"),
        (1, "a b c", "three quarters"),
        (None, "a b c d e", "nameless copy"),
        *[(4, "x y", "repeated")] * 2,
        (5, None, "null"),
        (6, "", "empty"),
    ]
    docs = make_df(spark, rows).withColumn("first", lit("mine"))
    deduped_df = drop_near_duplicates(docs, shingle_words=1, threshold=0.8)
    assert deduped_df.columns == docs.columns
    assert sorted((row.doc_id, row.first) for row in deduped_df.collect()) == [
        (doc_id, "mine") for doc_id in (1, 2, 4, 5, 6)
    ]


def test_drops_near_duplicates_with_bloom_prefilter(spark, filters_only):
    base = make_random_text("near", 200)
    repeated = make_random_text("twice", 50)
    expected = [
        *((n, make_random_text(n, 30)) for n in range(20)),
        (20, base),
        (21, repeated),
        (22, None),
    ]
    duplicates = [
        (30, base),
        (31, apply_random_edits(base, 1, 0)),
        (None, base),
        (21, repeated),
        *[(32, repeated)] * 2,
    ]
    deduped_df = drop_near_duplicates(make_df(spark, expected + duplicates)).select(
        "doc_id", "text"
    )
    assert Counter(map(tuple, deduped_df.collect())) == Counter(expected)


@pytest.mark.parametrize("threshold", ["1/10", "1/2", "4/5", "9/10", "1"])
def test_sets_at_the_threshold_always_share_a_signature(threshold):
    scheme = PrefixScheme(Fraction(threshold))
    rng = np.random.default_rng(0)
    for union_size in [*range(1, 140), 500, 1023, 1100]:
        tokens = rng.integers(-(2**63), 2**63, union_size)
        weights = rng.dirichlet([0.4] * 3)
        frequencies = np.sort(rng.choice([2, 40, 999], union_size, p=weights))
        # Worst case: the tokens in the symmetric difference are the rarest.
        diff_size = union_size - scheme.least_overlap(union_size)
        owner = np.append(
            rng.random(diff_size) < rng.random(), np.full(union_size - diff_size, 2)
        )
        left_signatures, right_signatures = (
            scheme.signatures(int(mask.sum()), tokens[mask], frequencies[mask])
            for mask in (owner != 0, owner != 1)
        )
        assert np.intersect1d(left_signatures, right_signatures).size


def test_frequent_tokens_produce_bounded_multi_token_signatures():
    tokens = np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    scheme = PrefixScheme(Fraction(9, 10))
    rare, frequent = (
        scheme.signatures(20_000, tokens, np.full(20_000, n)) for n in (2, 5_000)
    )
    assert len(rare) == 2_001 and np.isin(rare.view(np.int64), tokens).all()
    assert len(frequent) < 20_000 and not np.isin(frequent.view(np.int64), tokens).any()


def test_connected_components_handles_path_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(nodes[:9], nodes[1:10]),
        *((nodes[20], leaf) for leaf in nodes[21:]),
        (7, 7),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    roots = {
        node: min(component)
        for node, component in enumerate(texts.components(60, edges))
    }
    assert dict(actual) == {node: root for node, root in roots.items() if node != root}


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError):
        jaccard_components(make_df(spark, []), threshold=0)

"""Lookup joins return the same rows with broadcast, Bloom-filtered and shuffle strategies."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr

from swellcast.llm.bloom import BlockedBloomFilter
from swellcast.llm.columns import row_key
from swellcast.llm.joins import BROADCAST_SETTING, lookup_join
from swellcast.llm.quality_rules import apply_quality_rules
from swellcast.runtime import materialize
from tests.llm.texts import make_df, make_random_text, uses_python_workers

ROWS = [
    *((n, make_random_text(n, 3)) for n in range(600)),
    (None, "nameless"),
    (None, None),
    *[(0, "")] * 2,
]


@pytest.fixture
def broadcast_limit(spark, request):
    spark.conf.set(BROADCAST_SETTING, str(request.param))
    yield
    spark.conf.unset(BROADCAST_SETTING)


def get_optimized_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("is_salted", [False, True])
@pytest.mark.parametrize(
    ("broadcast_limit", "is_screened"),
    [(1 << 20, False), (256, True), (64, False)],
    indirect=["broadcast_limit"],
)
def test_lookup_join_is_correct_at_any_broadcast_limit(
    spark, broadcast_limit, is_screened, is_salted
):
    docs = make_df(spark, ROWS)
    join_key = row_key("doc_id", "text")
    lookup_df = docs.filter("doc_id % 3 = 0").select(
        join_key.alias("key"), expr("doc_id DIV 3 AS third")
    )
    result_df = lookup_join(
        docs,
        join_key,
        materialize(lookup_df.distinct(), "thirds"),
        lambda match: {"source": match["third"]},
        spread=col("text") if is_salted else None,
        sparse=True,
    )
    expected = [
        (n, text, n // 3 if n is not None and n % 3 == 0 else None) for n, text in ROWS
    ]
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)
    assert ("LeftAnti" in get_optimized_plan(result_df)) == is_screened


def test_overloaded_bloom_filter_splits_rows_without_false_negatives(spark):
    bloom = BlockedBloomFilter.build(spark.range(64), col("id"), max_blocks=1)
    probe_df = spark.range(1_001).selectExpr("nullif(id, 1000) AS id")
    hits = [row.id for row in bloom.possible_hits(probe_df, col("id")).collect()]
    misses = [row.id for row in bloom.misses(probe_df, col("id")).collect()]
    assert misses and set(range(64)) < set(hits)
    assert Counter(hits + misses) == Counter([*range(1_000), None])


def test_bloom_filtered_quality_rules_compute_metrics_once(spark, filters_only):
    bodies = [make_random_text(n, 60) for n in range(20)]
    rows = [
        (n, body + "\nAll rights reserved" * (n % 2), "host")
        for n, body in enumerate(bodies)
    ]
    result_df = apply_quality_rules(materialize(make_df(spark, rows), "docs"))
    actual = result_df.select("doc_id", "text", "n_words", "kept").collect()
    expected = [(n, body, 60 + 3 * (n % 2), True) for n, body in enumerate(bodies)]
    assert sorted(map(tuple, actual)) == expected and not uses_python_workers(result_df)
    plan_nodes = re.findall("Generate|LeftSemi|LeftAnti", get_optimized_plan(result_df))
    assert plan_nodes == ["Generate", "LeftSemi", "LeftAnti"]

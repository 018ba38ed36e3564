"""Source mixing derives targets from weights, and sampling thresholds match a full sort."""

from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import expr, lit

from swellcast.llm import queries
from swellcast.llm.mixing import round_robin_weights, mix_sources, explode_copies
from tests.llm.texts import make_df


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


def test_round_robin_weights_use_code_point_order_with_nulls_last(spark):
    docs = make_df(
        spark, [(1, "x", source) for source in (None, "é", "a10", "a2", "B", "B")]
    )
    weights = dict(round_robin_weights(docs, (3, 1, 2)).collect())
    assert weights == {"B": 3, "a10": 1, "a2": 2, "é": 3, None: 1}


def test_redistributes_excess_from_capped_sources(spark, no_broadcasts):
    rows = [
        *((n, "w " * 10, "a") for n in range(10)),
        *((100 + n, "w " * 10, "b") for n in range(70)),
        *((200, None, "c"), (201, "", "c")),
        *[(None, "w " * 100, None)] * 2,
    ]
    docs = make_df(spark, rows).withColumns({"key": lit("mine"), "size": lit("old")})
    mixed_df = queries.mix_with_round_robin_weights(docs)
    totals = {
        source: (group[0].source_size, group[0].target, sum(row.taken for row in group))
        for source, group in group_by_source(mixed_df.collect()).items()
    }
    assert totals == {
        "a": (100, 200, 200),
        "b": (700, 900, 900),
        "c": (0, 0, 0),
        None: (200, 400, 400),
    }
    assert explode_copies(mixed_df).groupBy("key").sum("size").collect() == [
        ("mine", 1500)
    ]


def test_thresholds_match_full_sort_and_samples_are_nested(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "repeat('w ', if(id = 5, 50000, int(id % 13))) AS text",
        "if(id % 10 = 0, 'unweighed', 'hot') AS source",
    )
    docs = docs.withColumn(
        "draw", expr("shiftrightunsigned(xxhash64(42, doc_id, text), 8)")
    )
    weights = spark.createDataFrame(
        [("hot", 1.0), ("absent", 5.0)], "source string, weight double"
    )
    sampled_ids = []
    for fraction in (0.2, 0.7):
        groups = group_by_source(
            mix_sources(docs, weights, fraction).drop("text").collect()
        )
        assert not any(row.taken for row in groups["unweighed"])
        ordered = sorted(groups["hot"], key=lambda row: row.draw)
        cumulative_sizes = accumulate((row.size for row in ordered), initial=0)
        min_error = min(abs(total - ordered[0].target) for total in cumulative_sizes)
        assert abs(
            sum(row.taken for row in ordered) - ordered[0].target
        ) == pytest.approx(min_error)
        sampled_ids.append({row.doc_id for row in ordered if row.taken})
    assert sampled_ids[0] < sampled_ids[1]


def test_empty_input_returns_no_rows(spark):
    assert queries.mix_with_round_robin_weights(make_df(spark, [])).collect() == []


def test_query_meets_every_source_target(spark, data_dir):
    rows = queries.source_mix(spark, data_dir).collect()
    groups = group_by_source(rows).values()
    assert sum(group[0].target for group in groups) == pytest.approx(
        1.5 * sum(r.size for r in rows)
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    for group in groups:
        assert (
            abs(sum(row.taken for row in group) - group[0].target)
            <= max(r.size for r in group) / 2
        )

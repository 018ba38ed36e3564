"""Tests that the code paths for large or skewed tables match the default paths.

Size thresholds are lowered so that small test tables trigger these paths.
"""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import desc

from swellcast.operators import ordering, quantiles, skew, trials
from swellcast.operators.cleaning import cast_bar_columns
from swellcast.operators.quote_returns import QuoteSeries
from swellcast.sources import tables
from tests.builders import column, quote, random_walk, make_raw_bars, table
from tests.comparison import assert_same_rows
from tests.settings import configured


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame of 600 randomly ordered ids, over half of which have key 0."""
    ids = random.Random(0).sample(range(600), 600)
    return table(spark, "id bigint, key bigint", [(n, n % 2 * (n % 7)) for n in ids])


def test_row_numbers_and_running_sums_are_global_across_partitions(lopsided):
    numbered_df = ordering.with_global_row_number(
        lopsided, [desc("id")], "position", start=1
    )
    assert column(numbered_df, "position", "id") == list(range(600, 0, -1))
    sums_df = ordering.with_running_sums(lopsided, ["id"], ["key"])
    assert column(sums_df, "key", "id") == list(
        itertools.accumulate(column(lopsided, "key", "id"))
    )


def test_detects_skew_only_for_keys_above_row_threshold(lopsided):
    assert skew.detect_skewed_keys(lopsided, ["key"]) is None
    skewed_df = lopsided.where(
        skew.detect_skewed_keys(lopsided, ["key"], task_rows=100)
    )
    assert set(column(skewed_df, "key")) == {0}


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_rows", [2, 3])
def test_salted_and_broadcast_joins_match_plain_join(
    spark, lopsided, how, broadcast_rows
):
    lookup_df = table(
        spark, "key bigint, name string", [(0, "hot"), (3, "cold"), (9, "unused")]
    )
    actual_df = skew.broadcast_or_salted_join(
        lopsided, lookup_df, ["key"], "id", how, broadcast_rows
    )
    assert_same_rows(
        actual_df.toArrow(), lopsided.join(lookup_df, "key", how).toArrow()
    )


def test_skew_handling_preserves_candidate_ranking(spark, data_dir):
    trials_df = tables.search_trials(spark, data_dir)
    actual_df = trials.rank_candidates(trials_df, task_rows=20)
    assert_same_rows(actual_df.toArrow(), trials.rank_candidates(trials_df).toArrow())


@pytest.mark.parametrize("slices", [3, 40])
def test_splitting_skewed_series_preserves_returns_and_volatility(spark, slices):
    closes = [*random_walk(50), *[None] * 40, *random_walk(30, seed=1), 0, None, 5]
    quotes = [
        quote(asset, 0, close) for close in closes for asset in ("Busy", "Busy too")
    ]
    quotes += [quote("Quiet", i, close) for i, close in enumerate(random_walk(12))]
    typed_df = cast_bar_columns(
        make_raw_bars(spark, [quote("Busy", 0, 3, date=None), *quotes])
    )
    unsplit_series = QuoteSeries(typed_df)
    with configured(spark, {"spark.sql.shuffle.partitions": str(slices)}):
        split_series = QuoteSeries(typed_df, task_rows=20)
    assert_same_rows(
        split_series.log_returns().toArrow(), unsplit_series.log_returns().toArrow()
    )
    assert_same_rows(
        split_series.trailing_volatility().toArrow(),
        unsplit_series.trailing_volatility().toArrow(),
    )


@pytest.mark.parametrize("share", [0, 0.5, 0.8, 1])
def test_quantiles_are_exact_with_small_collect_limit(spark, share):
    rng, size = random.Random(3), 20_000
    columns = {
        "spread": [rng.lognormvariate(0, 5) for _ in range(size)],
        "tied": [rng.choice([0.0, 0.0, 1.0, rng.random()]) for _ in range(size)],
        "halves": [float(i % 2) for i in range(size)],
        "lone": [7.0, math.nan, math.inf] + [None] * (size - 3),
        "empty": [None] * size,
    }
    df = table(
        spark, ", ".join(f"{name} double" for name in columns), zip(*columns.values())
    )
    actual = quantiles.exact_quantiles(df, list(columns), share, listed_values=5)
    expected = {
        name: np.quantile(columns[name], share) for name in ("spread", "tied", "halves")
    }
    assert actual.pop("empty") is None
    assert actual == pytest.approx({**expected, "lone": 7.0}, rel=1e-12)


def test_quantile_is_exact_when_sketch_is_inaccurate(lopsided, monkeypatch):
    grids = iter(
        [
            [0.0] * (quantiles.GRID_STEPS + 1),
            quantiles.even_shares(quantiles.GRID_STEPS),
        ]
    )
    monkeypatch.setattr(quantiles, "even_shares", lambda steps: next(grids))
    assert quantiles.exact_quantile(lopsided, "id", 0.5) == 299.5


def test_two_stage_sketch_merge_preserves_accuracy(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "DIRECT_MERGE_WIDTH", 3)
    size = 500_000
    estimates_df = quantiles.approximate_percentiles(
        spark.range(size), ["id"], range(1, 100), 0.001
    )
    for row in estimates_df.collect():
        assert row.value_count == size
        assert row.quantile_value / size == pytest.approx(row.percent / 100, abs=0.001)


@pytest.mark.parametrize("margin", [0.02, 0])
def test_quantiles_are_exact_when_large_columns_are_prefiltered(
    spark, monkeypatch, margin
):
    monkeypatch.setattr(quantiles, "UNCUT_VALUES", 0)
    monkeypatch.setattr(quantiles, "CUT_MARGIN", margin)
    calls = []
    original_column_values = quantiles.column_values
    monkeypatch.setattr(
        quantiles,
        "column_values",
        lambda *args: calls.append(args) or original_column_values(*args),
    )
    df = spark.range(80_000, numPartitions=2).selectExpr(
        "exp(5 * randn(1)) AS spread",
        "id % 500 AS tied",
        "id % 2 AS halves",
        "if(id = 9, 7D, NULL) AS lone",
        "double(NULL) AS empty",
    )
    actual = quantiles.exact_quantiles(df, df.columns, 0.5, listed_values=100)
    assert actual.pop("empty") is None
    assert actual == pytest.approx(
        df.drop("empty").toPandas().median().to_dict(), rel=1e-12
    )
    # With no margin, the prefilter misses the quantile and the search falls back to a full scan.
    assert (len(calls) == 2) == bool(margin)

"""Steps on a store hold and shuffle only what they need. All rows are made up for the tests."""

import re

import pytest
from swellcast.operators import quantiles
from swellcast.operators.features import drop_older_rows
from swellcast.runtime import materialize
from swellcast.schema import ASSET, LABEL
from tests.builders import table
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def rows(spark):
    synthetic_df = spark.range(1200, numPartitions=2).selectExpr(
        f"string(id % 3) AS {ASSET}",
        "date_add(DATE'2021-01-01', int(id DIV 3)) AS date",
        "double(id) AS close",
        "double(id * 53 % 89) AS signal",
        f"signal / 1000 AS {LABEL}",
    )
    return materialize(synthetic_df, "examples")


def test_drop_older_rows_keeps_ties_and_null_keys(spark):
    days_by_asset = {
        "tied": [1, 2, 2, 3],
        None: [1, 2, 3],
        "undated": [5, None, None],
        "short": [1],
    }
    keys = [(asset, day) for asset, days in days_by_asset.items() for day in days]
    store_df = table(spark, f"{ASSET} string, date int", keys)
    expected_df = store_df.where(f"NOT date <=> 1 OR {ASSET} = 'short'")
    assert_same_rows(drop_older_rows(store_df, 2).toArrow(), expected_df.toArrow())


def test_values_near_median_are_materialized_without_grouping(
    rows, monkeypatch, capsys
):
    def explain_and_materialize(counts_df, label):
        counts_df.explain()
        return materialize(counts_df, label)

    monkeypatch.setattr(quantiles, "UNCUT_VALUES", 0)
    monkeypatch.setattr(quantiles, "materialize", explain_and_materialize)
    medians = quantiles.exact_quantiles(rows, ["close", "signal"], 0.5)
    assert medians == rows.select("close", "signal").toPandas().median().to_dict()
    (shuffle_keys,) = re.findall(
        r"Exchange hashpartitioning\((.*?)\)", capsys.readouterr().out
    )
    assert shuffle_keys.count("#") == 2

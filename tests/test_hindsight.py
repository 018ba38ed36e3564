"""Tests for point-in-time correctness and lookahead bias."""

import datetime

import pytest
from pyspark.sql.functions import col

from swellcast.operators import hindsight, portfolio
from swellcast.operators.cleaning import clean_bars, cast_bar_columns
from swellcast.operators.features import compute_current_features
from swellcast.operators.labels import compute_bar_labels
from swellcast.queries import datasets, inputs, monitoring
from swellcast.schema import BAR_KEY, LABEL
from swellcast.sources import tables
from tests.builders import (
    make_clean_bars,
    day,
    quote,
    random_walk,
    make_raw_bars,
    table,
)
from tests.comparison import assert_same_rows


def _at(day_offset, hour=23):
    return datetime.datetime.combine(day(day_offset), datetime.time(hour), datetime.UTC)


def test_audit_treats_imputed_values_as_unknown_until_next_quote(spark):
    quotes = [quote("A", i, 1 + i) for i in range(27)]
    for i in range(2, 18):
        quotes[i]["volume"] = "0"
    for i in (8, 9, 26):
        quotes[i]["close"] = "oops"
    quotes += [quote("A", 8, 5), quote("A", 0, 5, date=None)]
    audit = (
        hindsight.audit_lookahead(cast_bar_columns(make_raw_bars(spark, quotes)))
        .orderBy("date")
        .collect()
    )
    assert [row.subset for row in audit] == ["train"] * 16 + ["test"] * 4
    assert [row.inputs_known_on for row in audit] == list(
        map(day, [0, 1, *[18] * 17, 19])
    )
    assert [row.label_known_on for row in audit] == list(
        map(day, [7, 10, 10, *range(10, 27)])
    )
    assert [row.leaks for row in audit] == [False] * 2 + [True] * 14 + [False] * 4


def test_point_in_time_features_match_full_recompute_as_of_each_day(spark):
    all_quotes = [quote("A", *entry) for entry in enumerate(random_walk(125))]
    history = [
        *all_quotes[:100],
        *all_quotes[101:119],
        quote("A", 119, None),
        quote("Idle", 0, 1),
    ]
    feed = [
        (5, 120, all_quotes[120]),
        (6, 120, quote("A", 3, 99)),
        (9, 121, all_quotes[121]),
        (10, 121, quote("New", 121, 2)),
        (8, 123, quote("A", 121, 50)),
        (11, 123, all_quotes[100]),
        (12, 124, quote(None, 0, 1)),
        (13, 125, quote("A", 122, None)),
        (14, 126, quote("A", 0, 70, date="?")),
    ]
    updates = [
        {"update_id": n, "received_at": _at(arrival), **record}
        for n, arrival, record in feed * 2
    ]
    actual_df = hindsight.point_in_time_features(
        cast_bar_columns(make_raw_bars(spark, history)),
        cast_bar_columns(table(spark, tables.UPDATE_SCHEMA, updates)),
    )

    def get_quotes_as_of(as_of, prefix=""):
        quotes = history + [
            record for _, arrival, record in sorted(feed) if arrival <= as_of
        ]
        named_quotes = [record for record in quotes if record["crypto_name"]]
        return [
            {**record, "crypto_name": prefix + record["crypto_name"]}
            for record in named_quotes
        ]

    def build_bars(quotes):
        return clean_bars(cast_bar_columns(make_raw_bars(spark, quotes)))

    days = sorted({arrival for _, arrival, _ in feed})
    latest_df = compute_current_features(
        build_bars(
            [q for as_of in days for q in get_quotes_as_of(as_of, str(day(as_of)))]
        )
    )
    name_col = col("crypto_name")
    expected_df = latest_df.withColumns(
        {
            "as_of_day": name_col.substr(1, 10).cast("date"),
            "crypto_name": name_col.substr(11, 99),
        }
    ).join(compute_bar_labels(build_bars(get_quotes_as_of(days[-1]))), BAR_KEY, "left")
    columns = ["as_of_day", *latest_df.columns, LABEL]
    assert_same_rows(actual_df.toArrow(), expected_df.select(columns).toArrow())


def test_portfolio_uses_only_forecasts_scored_before_holding_day(spark):
    bars = make_clean_bars(
        spark, A=[100.0, 110.0, 99.0, 0.0, 5.0], B=[10.0, 12.0, 15.0, *[30.0] * 7]
    )
    forecasts = [
        ("A", day(0), _at(0), 0.001),
        ("A", day(1), _at(2, hour=0), 0.5),
        ("B", day(0), _at(0), 0.5),
        ("B", day(0), _at(0), 0.06),
        ("B", day(2), _at(2), float("nan")),
    ]
    columns = (
        "forecast_id",
        "crypto_name",
        "date",
        "scored_at",
        "predicted_volatility",
    )
    rows = [
        dict(zip(columns, (forecast_id, *row)))
        for forecast_id, row in enumerate(forecasts)
    ]
    holdings_df = portfolio.compute_holdings(
        bars, table(spark, tables.FORECAST_SCHEMA, rows * 2)
    )
    actual = portfolio.compute_cumulative_growth(holdings_df).orderBy("date").collect()
    assert [row.date for row in actual] == [day(1), day(2)]
    assert actual[0][1:] == pytest.approx((2, 0.125, 0.15, 1.125, 1.15))
    assert actual[1][1:] == pytest.approx(
        (2, -0.0125, 0.075, 1.125 * 0.9875, 1.15 * 1.075)
    )


def test_query_invariants_hold_on_edge_case_data(spark, odd_dir):
    audit = datasets.lookahead_audit(spark, odd_dir).toPandas()
    assert len(audit) == inputs.labels(spark, odd_dir).count()
    assert (audit.inputs_known_on >= audit.date).all()
    assert not audit[audit.subset == "test"].leaks.any()
    assert (audit.label_known_on >= audit.date + datetime.timedelta(7)).all()
    daily_features = datasets.point_in_time_features(spark, odd_dir).toPandas()
    assert not daily_features.duplicated(["as_of_day", "crypto_name"]).any()
    assert daily_features.groupby("as_of_day").size().is_monotonic_increasing
    backtest = (
        monitoring.rebalancing_backtest(spark, odd_dir).orderBy("date").toPandas()
    )
    assert list(backtest.equal_growth) == pytest.approx(
        list((1 + backtest.equal_return).cumprod())
    )

"""Tests for drawdowns and value-at-risk (VaR) backtests on series with known results."""

import math

import pytest

from swellcast.operators import losses
from tests.builders import make_clean_bars, day, table


def test_drawdown_spans_latest_peak_to_recovery(spark):
    closes = [8.0, 8.0, 4.0, 0.0, 6.0, 4.0, 8.0, 7.0, 16.0, 12.0]
    drawdowns_df = losses.find_drawdowns(
        make_clean_bars(spark, A=closes, Unpriced=[None, None])
    )
    assert sorted(drawdowns_df.drop("volatility").collect()) == [
        ("A", day(1), day(2), day(6), 3, 0.5),
        ("A", day(8), day(9), None, 1, 0.25),
    ]


def test_value_at_risk_is_miscalibrated_when_always_or_never_breached(spark):
    rows = [
        (name, 0.01, -0.02 if i < breaches else -0.01)
        for name, breaches in {"loose": 0, "right": 5, "tight": 100}.items()
        for i in range(100)
    ]
    schema = "name string, predicted_volatility double, next_return double"
    forecasts_df = table(spark, schema, [*rows, ("right", 0.0, -1.0)])
    backtest = (
        losses.backtest_value_at_risk(forecasts_df, ["name"], [0.95])
        .orderBy("name")
        .toPandas()
    )
    assert list(backtest.breach_rate) == [0, 0.05, 1]
    assert list(backtest.calibrated) == [False, True, False]
    expected_ratios = [-200 * math.log(0.95), 0, -200 * math.log(0.05)]
    assert list(backtest.likelihood_ratio) == pytest.approx(expected_ratios)

"""Tests for market beta, correlation and volatility estimators on series with known results."""

import math

import pytest

from swellcast.operators import market
from swellcast.operators.estimators import ESTIMATORS
from swellcast.operators.indicators import with_indicators
from tests.builders import TYPED_BAR_SCHEMA, column, day, random_walk, table


def test_beta_and_correlation_reflect_scaled_market_returns(spark):
    betas = {"Market": 1, "Double": 2, "Inverse": -1, "Still": 0}
    rows = [
        {
            "crypto_name": asset,
            "date": day(i),
            "close": close**beta,
            "market_cap": 1e9 if asset == "Market" else None,
        }
        for asset, beta in betas.items()
        for i, close in enumerate(random_walk(40))
    ]
    context = market.compute_market_context(
        table(spark, TYPED_BAR_SCHEMA, rows)
    ).toPandas()
    latest = context[context.date == day(39)].set_index("crypto_name").loc[list(betas)]
    assert list(latest.market_beta_30) == pytest.approx(list(betas.values()))
    assert list(latest.market_correlation_30) == pytest.approx(
        [1, 1, -1, math.nan], nan_ok=True
    )
    assert context.dropna(subset="market_beta_30").date.min() == day(10)


def test_daily_return_is_null_across_date_gap_or_zero_close(spark):
    closes = {0: 1.0, 1: math.e, 3: 5.0, 4: 0.0, 5: 2.0}
    rows = [
        {"crypto_name": "A", "date": day(n), "close": close}
        for n, close in closes.items()
    ]
    returns_df = market.daily_returns(table(spark, TYPED_BAR_SCHEMA, rows))
    assert column(returns_df, "daily_return", "date") == [None, 1, None, None, None]


def test_volatility_estimators_match_closed_form_despite_invalid_bar(spark):
    prices = {"open": 1.0, "high": math.exp(0.2), "low": math.exp(-0.1)}
    rows = [
        {
            "crypto_name": "A",
            "date": day(n),
            "close": math.exp(0.05 * (-1) ** n),
            **prices,
        }
        for n in range(40)
    ]
    rows[35]["low"] = 7.0
    latest = (
        with_indicators(table(spark, TYPED_BAR_SCHEMA, rows), ESTIMATORS)
        .orderBy("date")
        .tail(1)[0]
    )
    assert latest.exponential == pytest.approx(0.1)
    assert latest.parkinson == pytest.approx(0.3 / math.sqrt(math.log(16)))
    assert latest.garman_klass**2 == pytest.approx(
        0.3**2 / 2 - (math.log(4) - 1) * 0.05**2
    )

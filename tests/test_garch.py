"""Compare GARCH models computed from window sums with a recursive reference implementation."""

import itertools
import math
import random
import statistics

import pytest

from swellcast.models import garch
from swellcast.operators.indicators import with_indicators
from swellcast.schema import SCORE
from tests.builders import make_clean_bars, random_walk


def _simulate_garch_closes(length, alpha, beta):
    generator = random.Random(0)
    variance = 1e-3
    closes = [100.0]
    while len(closes) < length:
        log_return = generator.gauss(0, math.sqrt(variance))
        closes.append(closes[-1] * math.exp(log_return))
        variance = (1 - alpha - beta) * 1e-3 + alpha * log_return**2 + beta * variance
    return closes


CLOSES = {
    "Jumpy": _simulate_garch_closes(600, 0.25, 0.7),
    "Misquoted": [*random_walk(70), 0.0, *random_walk(70, seed=1)],
    "Young": random_walk(32),
    "Still": [3.0] * 120,
}


def _squared_log_returns(closes):
    prices = itertools.accumulate(
        closes, lambda last, close: close if close > 0 else last
    )
    return [
        math.log(current / previous) ** 2
        for previous, current in itertools.pairwise(prices)
    ]


def _forecast_variances(squared_returns, alpha, beta):
    """Yield the variance forecast for each successive bar after ``squared_returns``."""
    variance = long_run_variance = statistics.fmean(squared_returns)
    for squared_return in squared_returns:
        variance = (
            (1 - alpha - beta) * long_run_variance
            + alpha * squared_return
            + beta * variance
        )
    while True:
        yield variance
        variance = (1 - alpha - beta) * long_run_variance + (alpha + beta) * variance


def _loss(squared_returns, params):
    variances = (
        next(_forecast_variances(squared_returns[:end], *params))
        for end in range(1, len(squared_returns))
    )
    return sum(
        math.log(var) + squared_return / var
        for var, squared_return in zip(variances, squared_returns[1:])
    )


@pytest.fixture(scope="module")
def forecasts(spark):
    state_df = with_indicators(make_clean_bars(spark, **CLOSES), garch.STATE)
    return garch.fit(state_df).predict(state_df).orderBy("date").toPandas()


def test_fits_each_non_constant_asset_with_shrinkage_towards_pooled_fit(forecasts):
    squared_returns = {
        asset: _squared_log_returns(closes)
        for asset, closes in CLOSES.items()
        if asset != "Still"
    }
    losses = {
        (asset, p): _loss(squared_returns[asset], p)
        for asset in squared_returns
        for p in garch.GRID
    }
    return_counts = {
        asset: len(values) - 1 for asset, values in squared_returns.items()
    }

    def compute_pooled_loss(params):
        return sum(losses[asset, params] for asset in squared_returns) / sum(
            return_counts.values()
        )

    def find_best_params(asset):
        return min(
            garch.GRID,
            key=lambda p: losses[asset, p]
            + garch.PRIOR_RETURNS * compute_pooled_loss(p),
        )

    fits = forecasts.groupby("crypto_name")[["alpha", "beta", "fitted_returns"]].last()
    assert return_counts["Young"] == 30
    assert {asset: tuple(fit) for asset, fit in fits.iterrows()} == {
        **{
            asset: (*find_best_params(asset), return_counts[asset])
            for asset in squared_returns
        },
        "Still": (*min(garch.GRID, key=compute_pooled_loss), 0),
    }


@pytest.mark.parametrize("asset", CLOSES)
def test_forecast_uses_only_past_returns(forecasts, asset):
    asset_forecasts = forecasts[forecasts.crypto_name == asset]
    squared_returns = _squared_log_returns(CLOSES[asset])
    expected = [math.nan]
    for end in range(1, len(squared_returns) + 1):
        variances = _forecast_variances(
            squared_returns[:end],
            asset_forecasts.alpha.iloc[0],
            asset_forecasts.beta.iloc[0],
        )
        expected.append(math.sqrt(statistics.fmean(itertools.islice(variances, 7))))
    assert list(asset_forecasts[SCORE]) == pytest.approx(
        expected, rel=1e-9, nan_ok=True
    )

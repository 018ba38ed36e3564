"""Market context features: market volatility, and each asset's beta and correlation.

The feature store's indicators are computed per asset, but volatility tends to be correlated across
assets. These columns are numeric, so a model uses them as features once joined to its input.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellcast.functions.formulas import finite_or_null, with_formulas
from swellcast.operators.indicators import IndicatorFamily, with_indicators
from swellcast.operators.rolling import RollingWindows
from swellcast.operators.series import OVER_ASSET_BY_DATE, repartition_by_asset
from swellcast.runtime import broadcast_if_small, materialize
from swellcast.schema import BAR_KEY, DATE

CONTEXT_BARS = 30

_OWN, _MARKET, _BOTH = (
    RollingWindows(name, [CONTEXT_BARS]) for name in ("_own", "_market", "_both")
)


def _variance(window: RollingWindows) -> str:
    return f"power({window.deviation(CONTEXT_BARS)}, 2D)"


# Cov(X, Y) = (Var(X + Y) - Var(X) - Var(Y)) / 2
_COVARIANCE = f"({_variance(_BOTH)} - {_variance(_OWN)} - {_variance(_MARKET)}) / 2"
_DEVIATIONS = f"{_OWN.deviation(CONTEXT_BARS)} * {_MARKET.deviation(CONTEXT_BARS)}"


def build_market_indicators(min_returns: int) -> IndicatorFamily:
    """Define the rolling market indicators; null with fewer than ``min_returns`` returns."""
    stat_exprs = {
        "market_std_30": _MARKET.deviation(CONTEXT_BARS),
        "market_beta_30": f"try_divide({_COVARIANCE}, {_variance(_MARKET)})",
        "market_correlation_30": f"try_divide({_COVARIANCE}, {_DEVIATIONS})",
    }
    has_min_returns = f"{_BOTH.count(CONTEXT_BARS)} >= {min_returns}"
    return IndicatorFamily(
        inputs={
            "_own": "nvl2(market_return, daily_return, NULL)",
            "_market": "nvl2(daily_return, market_return, NULL)",
            "_both": "daily_return + market_return",
        },
        windows=[_OWN, _MARKET, _BOTH],
        columns={
            name: f"if({has_min_returns}, {expr}, NULL)"
            for name, expr in stat_exprs.items()
        },
    )


def daily_returns(bars: DataFrame) -> DataFrame:
    """Compute each bar's ``daily_return``, with the previous bar's market cap as ``weight``.

    The log return is null unless both closes are positive and on consecutive days, which keeps
    returns comparable across assets.
    """
    lag_exprs = {
        "last_date": f"lag({DATE}) {OVER_ASSET_BY_DATE}",
        "last_close": f"lag(close) {OVER_ASSET_BY_DATE}",
        "weight": f"lag(market_cap) {OVER_ASSET_BY_DATE}",
    }
    log_return = (
        f"if(datediff({DATE}, last_date) = 1, ln(close) - ln(last_close), NULL)"
    )
    return with_formulas(bars, lag_exprs).selectExpr(
        *BAR_KEY, f"{log_return} AS daily_return", "weight"
    )


def market_returns(returns: DataFrame) -> DataFrame:
    """Compute ``market_return`` per date as the weighted mean of :func:`daily_returns`."""
    weighted_mean = "sum(daily_return * weight) / sum(nvl2(daily_return, weight, NULL))"
    return returns.groupBy(DATE).agg(
        F.expr(f"{finite_or_null(weighted_mean)} AS market_return")
    )


def compute_market_context(bars: DataFrame, min_returns: int = 10) -> DataFrame:
    """Compute the asset return, market return and rolling market indicators per cleaned bar.

    The indicators are null unless at least ``min_returns`` of the last 30 bars have both returns.
    """
    returns = materialize(daily_returns(bars), "daily-returns")
    market_df = materialize(market_returns(returns), "market-returns")
    joined_df = returns.join(broadcast_if_small(market_df), DATE, "left")
    paired_returns = joined_df.select(*BAR_KEY, "daily_return", "market_return")
    return with_indicators(
        repartition_by_asset(paired_returns), build_market_indicators(min_returns)
    )

"""Backtest forecasts with an inverse-volatility weighted portfolio."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, product

from swellcast.functions.dates import utc_date
from swellcast.functions.formulas import double, with_formulas
from swellcast.operators.forecast_log import get_latest_forecasts_by_key
from swellcast.operators.series import OVER_ASSET_BY_DATE
from swellcast.runtime import broadcast_if_small, materialize
from swellcast.schema import ASSET, BAR_KEY, DATE, LABEL_HORIZON, SCORE

# Lower bound on forecasts, so that a single low-volatility asset cannot dominate the portfolio.
VOLATILITY_FLOOR = 0.02


def get_effective_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Return the prior week's latest forecast per asset and date, scored before that date."""
    holding_dates = (
        f"explode(sequence(date_add({DATE}, 1), date_add({DATE}, {LABEL_HORIZON})))"
    )
    eligible = with_formulas(forecast_log, {"held_on": holding_dates}).filter(
        f"{utc_date('scored_at')} < held_on"
    )
    return get_latest_forecasts_by_key(
        eligible, [ASSET, "held_on"], [SCORE]
    ).withColumnRenamed("held_on", DATE)


def compute_holdings(bars: DataFrame, forecast_log: DataFrame) -> DataFrame:
    """Weight the bars that have a ``daily_return`` and a forecast; weights sum to 1 per date."""
    return_expr = "if(close > 0 AND _previous > 0, close / _previous - 1, NULL)"
    returns = with_formulas(
        bars,
        {"_previous": f"lag(close) {OVER_ASSET_BY_DATE}"},
        {"daily_return": return_expr},
    )
    inverse_volatility = f"1 / greatest({SCORE}, {double(VOLATILITY_FLOOR)}) AS stake"
    holdings = returns.join(get_effective_forecasts(forecast_log), BAR_KEY).dropna(
        subset=["daily_return", SCORE]
    )
    raw_weights = materialize(
        holdings.selectExpr(*BAR_KEY, "daily_return", inverse_volatility), "stakes"
    )
    daily_totals = materialize(
        raw_weights.groupBy(DATE).agg(F.sum("stake").alias("total")), "daily-stakes"
    )
    weighted = raw_weights.join(broadcast_if_small(daily_totals), DATE)
    return weighted.selectExpr(*BAR_KEY, "daily_return", "stake / total AS weight")


def compute_cumulative_growth(holdings: DataFrame) -> DataFrame:
    """Compute daily return and cumulative growth for :func:`compute_holdings` and equal weights."""
    daily_returns = holdings.groupBy(DATE).agg(
        expr("count(*) AS asset_count"),
        expr("sum(weight * daily_return) AS weighted_return"),
        expr("avg(daily_return) AS equal_return"),
    )
    cumulative_window = Window.orderBy(DATE)
    return daily_returns.withColumns(
        {
            f"{strategy}_growth": product(1 + col(f"{strategy}_return")).over(
                cumulative_window
            )
            for strategy in ("weighted", "equal")
        }
    )

"""Downside risk: drawdown detection and value-at-risk (VaR) backtesting."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from swellcast.functions.formulas import double, with_formulas
from swellcast.operators.market import daily_returns
from swellcast.operators.series import (
    OVER_ASSET_BY_DATE,
    OVER_CUMULATIVE,
    last_non_null,
)
from swellcast.schema import ASSET, DATE, SCORE

# Minimum fractional decline from the running peak close that counts as a drawdown.
DRAWDOWN_DEPTH = 0.2

CONFIDENCE_LEVELS = (0.95, 0.99)

# Critical value for one degree of freedom at the 5% significance level.
CHI_SQUARED_CRITICAL_VALUE = 3.841


def find_drawdowns(bars: DataFrame, min_depth: float = DRAWDOWN_DEPTH) -> DataFrame:
    """Return each asset's drawdowns of at least ``min_depth``, with the volatility during each.

    A drawdown ends when the close regains its peak on ``recovery_date``, which is null until then.
    Bars without a positive close are ignored.
    """
    bars_with_peak = with_formulas(
        bars.filter("close > 0"),
        {
            "record": f"max(close) {OVER_CUMULATIVE}",
            "move": f"ln(close) - lag(ln(close)) {OVER_ASSET_BY_DATE}",
            "next_date": f"lead({DATE}) {OVER_ASSET_BY_DATE}",
        },
        {"peak_date": last_non_null(f"if(close = record, {DATE}, NULL)")},
    )
    return (
        bars_with_peak.filter("close < record")
        .groupBy(ASSET, "peak_date")
        .agg(
            expr(f"min_by({DATE}, struct(close, {DATE})) AS trough_date"),
            expr(f"max_by(next_date, {DATE}) AS recovery_date"),
            expr("count(*) AS bars"),
            expr("1 - min(close) / max(record) AS depth"),
            expr("stddev_samp(move) AS volatility"),
        )
        .filter(f"depth >= {double(min_depth)}")
    )


def compute_next_day_returns(bars: DataFrame) -> DataFrame:
    """Return the asset, date and ``next_return`` of every bar that has a next-day return."""
    returns = daily_returns(bars).filter("daily_return IS NOT NULL")
    return returns.selectExpr(
        ASSET, f"date_sub({DATE}, 1) AS {DATE}", "daily_return AS next_return"
    )


def backtest_value_at_risk(
    pairs: DataFrame,
    by: Sequence[str] = (),
    confidence_levels: Sequence[float] = CONFIDENCE_LEVELS,
) -> DataFrame:
    """Compute how often ``next_return`` breached the forecast VaR, per group and ``confidence``.

    VaR assumes normally distributed returns with the predicted volatility. ``likelihood_ratio`` is
    Kupiec's (1995) test statistic for the breach rate; ``calibrated`` is false if there are too
    many or too few breaches. Rows without a positive score are excluded.
    """
    stack_args = ", ".join(
        f"{double(confidence)}, {double(NormalDist().inv_cdf(confidence))} * {SCORE}"
        for confidence in confidence_levels
    )
    counts = (
        pairs.filter(f"{SCORE} > 0")
        .selectExpr(
            *by,
            "next_return",
            f"stack({len(confidence_levels)}, {stack_args}) AS (confidence, var)",
        )
        .groupBy(*by, "confidence")
        .agg(
            expr("count(*) AS n"),
            expr("avg(var) AS mean_limit"),
            expr("count_if(next_return < -var) AS breaches"),
        )
    )

    def build_log_ratio_term(observed: str, expected_rate: str) -> str:
        return f"if({observed} > 0, {observed} * ln({observed} / (n * {expected_rate})), 0D)"

    breach_term = build_log_ratio_term("breaches", "(1 - confidence)")
    non_breach_term = build_log_ratio_term("(n - breaches)", "confidence")
    return with_formulas(
        counts,
        {
            "breach_rate": "breaches / n",
            "likelihood_ratio": f"2 * ({breach_term} + {non_breach_term})",
        },
        {"calibrated": f"likelihood_ratio <= {double(CHI_SQUARED_CRITICAL_VALUE)}"},
    )

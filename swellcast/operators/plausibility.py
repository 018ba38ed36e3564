"""Plausibility checks for quotes that pass cleaning: internal consistency and reconciliation.

A single incorrect close affects eight labels and a month of indicators. These checks only report
findings; remediation is left to the data owner.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from swellcast.functions.formulas import double, with_formulas
from swellcast.operators.cleaning import drop_missing_dates
from swellcast.operators.series import (
    OVER_PRECEDING,
    repartition_by_asset,
    next_non_null,
    trailing_window,
)
from swellcast.schema import ASSET, BAR_KEY, DATE, PRICES

# A close is a spike if it is above, or below, both adjacent closes by more than this factor.
SPIKE_FACTOR = 3.0

# A close is stale once it is unchanged for this many consecutive bars.
STALE_BARS = 7

# Maximum relative difference at which values from two sources still match.
TOLERANCE = 0.001

# Input features that a scorer logs with each forecast.
LOGGED_INPUTS = ["close", "market_cap"]


def find_suspect_bars(
    quotes: DataFrame, spike_factor: float = SPIKE_FACTOR, stale_bars: int = STALE_BARS
) -> DataFrame:
    """Return one row per deduplicated quote and ``finding``, with its prices before imputation."""
    price = "if(close > 0, close, NULL)"
    factor = double(spike_factor)
    stale_window = trailing_window(stale_bars)
    window_exprs = {
        "before": f"last({price}, true) {OVER_PRECEDING}",
        "after": next_non_null(price),
        "unmoved": f"count(close) {stale_window} = {stale_bars} AND min(close) {stale_window} = max(close) {stale_window}",
    }
    rules = {
        "non_positive_price": f"least({', '.join(PRICES)}) <= 0",
        "inverted_range": "high < low",
        "outside_range": """high >= low
            AND (greatest(open, close) > high OR least(open, close) < low)""",
        "price_spike": f"""close > {factor} * before AND close > {factor} * after
            OR close > 0 AND {factor} * close < before AND {factor} * close < after""",
        "stale_close": "unmoved",
    }
    findings = ", ".join(f"if({rule}, '{name}', NULL)" for name, rule in rules.items())
    return (
        with_formulas(repartition_by_asset(drop_missing_dates(quotes)), window_exprs)
        .selectExpr(*BAR_KEY, f"explode(array({findings})) AS finding", *PRICES)
        .filter("finding IS NOT NULL")
    )


def _relative_difference(left: str, right: str) -> str:
    """Build SQL for the difference relative to the larger magnitude; null if either is null."""
    max_abs = f"greatest(abs({left}), abs({right}))"
    return f"if({left} = {right}, 0D, try_divide(abs({left} - {right}), {max_abs}))"


def reconcile_sources(
    primary: DataFrame, secondary: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Count the new days, backfillable closes and mismatches per asset in a secondary source.

    Expects deduplicated quotes. A gap is the difference of two closes relative to the larger one.
    """
    primary_closes = drop_missing_dates(primary).selectExpr(
        *BAR_KEY, "close AS our_close", "true AS shared"
    )
    relative_diff = _relative_difference("close", "our_close")
    is_mismatch = f"gap > {double(tolerance)}"
    return (
        with_formulas(
            drop_missing_dates(secondary).join(primary_closes, BAR_KEY, "left"),
            {"gap": relative_diff},
        )
        .groupBy(ASSET)
        .agg(
            expr("count(shared) AS shared_days"),
            expr("count_if(shared IS NULL) AS new_days"),
            expr(
                "count_if(shared AND our_close IS NULL AND close IS NOT NULL) AS mended_closes"
            ),
            expr("count(gap) AS compared_closes"),
            expr(f"count_if({is_mismatch}) AS differing_closes"),
            expr("max(gap) AS largest_gap"),
            expr(f"max(if({is_mismatch}, {DATE}, NULL)) AS last_differing_date"),
        )
    )


def compute_serving_skew(
    forecasts: DataFrame,
    bars: DataFrame,
    group_cols: Sequence[str] = (),
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compare the logged inputs of current forecasts with the cleaned bars, per group and feature.

    Models are trained on the bars, so test metrics only hold if the serving inputs match them.
    """
    stored_inputs = bars.selectExpr(
        *BAR_KEY, f"struct({', '.join(LOGGED_INPUTS)}) AS bar"
    )
    stack_args = ", ".join(f"'{name}', {name}, bar.{name}" for name in LOGGED_INPUTS)
    relative_diff = _relative_difference("served", "stored")
    return (
        forecasts.join(stored_inputs, BAR_KEY, "left")
        .selectExpr(
            *group_cols,
            "bar IS NULL AS unknown_bar",
            f"stack({len(LOGGED_INPUTS)}, {stack_args}) AS (feature, served, stored)",
        )
        .groupBy(*group_cols, "feature")
        .agg(
            expr("count(*) AS forecast_count"),
            expr("count_if(unknown_bar) AS unknown_bars"),
            expr(
                "count_if(served IS NULL AND stored IS NOT NULL) AS missing_when_served"
            ),
            expr(f"count({relative_diff}) AS compared_values"),
            expr(
                f"count_if({relative_diff} > {double(tolerance)}) AS differing_values"
            ),
            expr(f"max({relative_diff}) AS largest_gap"),
        )
    )

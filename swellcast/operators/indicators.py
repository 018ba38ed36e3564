"""Technical indicators for cleaned bars, declared in families.

Trailing windows allow partial history and ignore nulls. Division by zero and double overflow both
yield null.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import zip_longest

from pyspark.sql import DataFrame

from swellcast.functions.dates import calendar_fields, date_ordinal
from swellcast.functions.formulas import (
    to_select_exprs,
    double,
    merged,
    quoted,
    nullify_non_finite,
    with_formulas,
)
from swellcast.operators.rolling import RollingWindows
from swellcast.operators.series import OVER_ASSET_BY_DATE, trailing_window
from swellcast.operators.smoothing import (
    BAR_NUMBER,
    CARRIED_BAR_NUMBER,
    CARRY,
    DecayingSum,
    with_block_sums,
)
from swellcast.schema import DATE, LABEL, LABEL_HORIZON, ROLLING_WINDOW_SIZES

# Small constants that guard against log(0) and division by zero.
EPSILON = "1e-9D"
RANGE_EPSILON = "1e-6D"

# Exponential moving average (EMA) spans and relative strength index (RSI) period, in bars.
FAST_SPAN = 12
SLOW_SPAN = 26
RSI_BARS = 14

# Maximum number of preceding bars that a family's frames and windows may read.
LOOKBACK_BARS = max(ROLLING_WINDOW_SIZES) - 1


@dataclass(frozen=True, kw_only=True)
class IndicatorFamily:
    """SQL expressions for related indicators. Each field can reference names from earlier fields.

    Families are declared rather than chained because every window pass copies each row. Evaluating
    them together lets any number of families share the same few passes.
    """

    # Intermediate columns derived from the current bar or its neighbours.
    inputs: dict[str, str] = field(default_factory=dict)
    # Exponentially weighted sums over the full history.
    sums: Sequence[DecayingSum] = ()
    # Aggregates over short window frames.
    frames: dict[str, str] = field(default_factory=dict)
    # Rolling means and standard deviations.
    windows: Sequence[RollingWindows] = ()
    # Output columns.
    columns: dict[str, str]


def with_indicators(
    bars: DataFrame, *families: IndicatorFamily, tail: str | None = None
) -> DataFrame:
    """Add the columns of ``families`` to cleaned bars, replacing any of the same name.

    ``tail`` is a predicate that holds from some bar to the end of each series. Only matching bars
    are returned; their values are unaffected, but rolling windows skip unneeded history.
    Series with a ``CARRY`` column resume from that state; the column is dropped from the output.
    """
    inputs = merged(family.inputs for family in families)
    sums = [decaying_sum for family in families for decaying_sum in family.sums]
    steps = [[family.frames] for family in families]
    steps += [window.steps() for family in families for window in family.windows]
    columns = merged(family.columns for family in families)
    if CARRY in bars.columns:
        inputs |= CARRIED_BAR_NUMBER
        sums = [decaying_sum.continued() for decaying_sum in sums]

    df = with_formulas(bars, {**inputs, "_wanted": tail or "true"})
    if sums:
        df = with_block_sums(df, sums)
    if tail:
        lookback_flag = {
            "_needed": f"lead(_wanted, {LOOKBACK_BARS}, true) {OVER_ASSET_BY_DATE}"
        }
        df = with_formulas(df, lookback_flag).filter("_needed")
    df = with_formulas(df, *map(merged, zip_longest(*steps, fillvalue={}))).filter(
        "_wanted"
    )
    passthrough_cols = [
        quoted(name) for name in bars.columns if name not in (*columns, CARRY)
    ]
    return nullify_non_finite(
        df.selectExpr(*passthrough_cols, *to_select_exprs(columns)), columns
    )


def log_price(close: str) -> str:
    """Return SQL for the log price, flooring the price at ``EPSILON`` to keep it positive."""
    return f"ln(if({close} < {EPSILON}, {EPSILON}, {close}))"


def _lagged_closes(*offsets: int) -> dict[str, str]:
    return {
        f"_close_{offset}": f"lag(close, {offset}) {OVER_ASSET_BY_DATE}"
        for offset in offsets
    }


LOG_RETURN = {
    "_return": f"{log_price('close')} - lag({log_price('close')}) {OVER_ASSET_BY_DATE}"
}

# The log return, and the simple returns over 1, 3 and 7 bars.
RETURNS = IndicatorFamily(
    inputs=LOG_RETURN | _lagged_closes(1, 3, 7),
    columns={
        "log_return": "_return",
        "pct_change_close": "try_divide(close, _close_1) - 1",
        "momentum_3": "try_divide(close, _close_3) - 1",
        "momentum_7": "try_divide(close, _close_7) - 1",
    },
)

_CLOSES = RollingWindows("close", [*ROLLING_WINDOW_SIZES, 20])

# Moving averages and standard deviations of the close, and Bollinger bandwidth.
CLOSE_STATISTICS = IndicatorFamily(
    windows=[_CLOSES],
    columns={
        **{
            f"close_{name}_{window_size}": statistic(window_size)
            for window_size in ROLLING_WINDOW_SIZES
            for name, statistic in (("ma", _CLOSES.mean), ("std", _CLOSES.deviation))
        },
        "bollinger_bandwidth_20": (
            f"try_divide(4 * {_CLOSES.deviation(20)}, {_CLOSES.mean(20)} + {EPSILON})"
        ),
    },
)

_RETURNS = RollingWindows("_return", ROLLING_WINDOW_SIZES)

# Rolling standard deviations of log returns (not annualised), and the 7-bar to 30-bar ratio.
RETURN_VOLATILITY = IndicatorFamily(
    inputs=LOG_RETURN,
    windows=[_RETURNS],
    columns={
        **{
            f"return_std_{window_size}": _RETURNS.deviation(window_size)
            for window_size in ROLLING_WINDOW_SIZES
        },
        "volatility_ratio": f"{_RETURNS.deviation(7)} / ({_RETURNS.deviation(30)} + {EPSILON})",
    },
)

_VOLUMES = RollingWindows("volume", ROLLING_WINDOW_SIZES)

# Moving averages of volume, and its 7-bar rolling z-score.
VOLUME_STATISTICS = IndicatorFamily(
    windows=[_VOLUMES],
    columns={
        **{
            f"volume_ma_{window_size}": _VOLUMES.mean(window_size)
            for window_size in ROLLING_WINDOW_SIZES
        },
        "volume_zscore_7": f"(volume - {_VOLUMES.mean(7)}) / ({_VOLUMES.deviation(7)} + {EPSILON})",
    },
)

_PREVIOUS_CLOSE = f"lag(close) {OVER_ASSET_BY_DATE}"

# greatest() skips nulls, but true range requires all inputs to be non-null.
_TRUE_RANGE = f"""CASE WHEN high + low + {_PREVIOUS_CLOSE} IS NOT NULL
    THEN greatest(high - low, abs(high - {_PREVIOUS_CLOSE}), abs(low - {_PREVIOUS_CLOSE}))
END"""

# Price range, candle body, true range, and its 14-bar simple moving average (ATR).
RANGES = IndicatorFamily(
    inputs={"_true_range": _TRUE_RANGE},
    frames={"_atr_14": f"avg(_true_range) {trailing_window(14)}"},
    columns={
        "price_range": "high - low",
        "normalized_range": f"try_divide(high - low, close + {EPSILON})",
        "body_size": "close - open",
        "true_range": "_true_range",
        "atr_14": "_atr_14",
    },
)

# Volume-to-range ratio, turnover and its 5-bar moving average, and log market cap.
LIQUIDITY = IndicatorFamily(
    inputs={"_turnover": f"try_divide(volume, market_cap + {EPSILON})"},
    frames={"_turnover_5": f"avg(_turnover) {trailing_window(5)}"},
    columns={
        "liquidity_ratio": f"try_divide(volume, high - low + {RANGE_EPSILON})",
        "volume_to_market_cap": "_turnover",
        "liquidity_trend_5": "_turnover_5",
        "log_market_cap": f"ln(market_cap + {EPSILON})",
    },
)

# Calendar fields. Despite its name, days_since_listing counts the asset's earlier bars.
CALENDAR = IndicatorFamily(
    inputs=BAR_NUMBER,
    columns={
        "date_ordinal": date_ordinal(DATE),
        **calendar_fields(DATE),
        "days_since_listing": "_bar",
    },
)

_CLOSE_CHANGE = "(close - _close_1)"


def _ema_residual(span: int) -> DecayingSum:
    """Return the close minus its EMA, expressed as a decaying sum of price changes."""
    decay = 1 - 2 / (span + 1)
    return DecayingSum(
        f"_shortfall_{span}", f"{_CLOSE_CHANGE} * {double(decay)}", decay
    )


def _smoothed_gain(name: str, change_expr: str) -> DecayingSum:
    """Return the Wilder-smoothed positive part of ``change_expr``, seeded with its first value."""
    term = f"greatest({change_expr}, 0D) / if(_bar = 1, 1, {RSI_BARS})"
    return DecayingSum(name, term, 1 - 1 / RSI_BARS)


_FAST = _ema_residual(FAST_SPAN)
_SLOW = _ema_residual(SLOW_SPAN)

# Fast and slow EMAs seeded with the first close, and their difference (MACD). They are computed
# from price changes, so a constant price equals its EMA exactly and has a MACD of exactly 0.
EXPONENTIAL_AVERAGES = IndicatorFamily(
    inputs=BAR_NUMBER | _lagged_closes(1),
    sums=[_FAST, _SLOW],
    columns={
        "ema_12": f"close - {_FAST.value}",
        "ema_26": f"close - {_SLOW.value}",
        "macd": f"nvl2(close, {_SLOW.value} - {_FAST.value}, NULL)",
    },
)

_GAIN = _smoothed_gain("_gain", _CLOSE_CHANGE)
_LOSS = _smoothed_gain("_loss", f"-{_CLOSE_CHANGE}")

# RSI, which is null until 14 price changes are available.
RELATIVE_STRENGTH = IndicatorFamily(
    inputs=BAR_NUMBER | _lagged_closes(1),
    sums=[_GAIN, _LOSS],
    columns={"rsi_14": f"""CASE WHEN _bar >= {RSI_BARS} AND close IS NOT NULL
            THEN 100 - 100 / (1 + {_GAIN.value} / ({_LOSS.value} + {EPSILON}))
        END"""},
)


def forward_volatility(output_col: str, horizon: int) -> IndicatorFamily:
    """Define the sample stddev of the next ``horizon`` log returns; null if any is missing."""
    if horizon < 2:
        raise ValueError(f"horizon must be at least 2 bars, got {horizon}")
    window = RollingWindows("_return", [horizon], ahead=horizon)
    stddev_expr = (
        f"if({window.count(horizon)} = {horizon}, {window.deviation(horizon)}, NULL)"
    )
    return IndicatorFamily(
        inputs=LOG_RETURN, windows=[window], columns={output_col: stddev_expr}
    )


FORWARD_LABEL = forward_volatility(LABEL, LABEL_HORIZON)

# All families that produce model features.
INPUT_FAMILIES = (
    RETURNS,
    CLOSE_STATISTICS,
    RETURN_VOLATILITY,
    VOLUME_STATISTICS,
    EXPONENTIAL_AVERAGES,
    RELATIVE_STRENGTH,
    RANGES,
    LIQUIDITY,
    CALENDAR,
)

_CARRIED_SUMS = [
    decaying_sum for family in INPUT_FAMILIES for decaying_sum in family.sums
]
_CARRIED_VALUES = to_select_exprs(
    {decaying_sum.name: decaying_sum.value for decaying_sum in _CARRIED_SUMS}
)

# State needed to compute later bars' features without reading history beyond their windows.
CARRIED_STATE = IndicatorFamily(
    inputs=merged(family.inputs for family in INPUT_FAMILIES if family.sums),
    sums=_CARRIED_SUMS,
    columns={CARRY: f"struct(_bar, {', '.join(_CARRIED_VALUES)})"},
)

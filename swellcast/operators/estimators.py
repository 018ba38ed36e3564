"""Standard volatility estimators, used as baselines for trained models."""

from pyspark.sql import DataFrame

from swellcast.functions.formulas import double
from swellcast.operators.indicators import (
    LOG_RETURN,
    RETURN_VOLATILITY,
    IndicatorFamily,
)
from swellcast.operators.metrics import regression_metrics
from swellcast.operators.ordering import get_top_n
from swellcast.operators.series import trailing_window
from swellcast.operators.smoothing import BAR_NUMBER, DecayingSum
from swellcast.schema import LABEL, SCORE

RANGE_BARS = 14

# Decay factor of the exponentially weighted variance, per daily bar.
VARIANCE_DECAY = 0.94

_VARIANCE = DecayingSum(
    "_variance",
    f"_return * _return * if(_bar = 1, 1D, {double(1 - VARIANCE_DECAY)})",
    VARIANCE_DECAY,
)

# Range estimators skip bars with inconsistent OHLC prices.
_VALID_OHLC = "low > 0 AND open BETWEEN low AND high AND close BETWEEN low AND high"
_RANGE = "power(ln(high) - ln(low), 2D)"
_BODY = "power(ln(close) - ln(open), 2D)"

# Daily volatility estimated from closing prices, from the high-low range (Parkinson, 1980), and
# from the range and open-to-close return (Garman and Klass, 1980).
ESTIMATORS = IndicatorFamily(
    inputs={
        **LOG_RETURN,
        **BAR_NUMBER,
        "_from_range": f"if({_VALID_OHLC}, {_RANGE} / (4 * ln(2)), NULL)",
        "_from_bar": f"if({_VALID_OHLC}, {_RANGE} / 2 - (2 * ln(2) - 1) * {_BODY}, NULL)",
    },
    sums=[_VARIANCE],
    frames={
        "_parkinson": f"avg(_from_range) {trailing_window(RANGE_BARS)}",
        "_garman_klass": f"avg(_from_bar) {trailing_window(RANGE_BARS)}",
    },
    windows=RETURN_VOLATILITY.windows,
    columns={
        "last_week": RETURN_VOLATILITY.columns["return_std_7"],
        "last_month": RETURN_VOLATILITY.columns["return_std_30"],
        "exponential": f"nvl2(_return, sqrt({_VARIANCE.value}), NULL)",
        "parkinson": "sqrt(_parkinson)",
        "garman_klass": "sqrt(_garman_klass)",
    },
)


def rank_estimators(df: DataFrame) -> DataFrame:
    """Evaluate each estimator as a forecast of the label and rank by mean absolute error.

    Only rows with a label and every estimate are used, so all estimators are compared on the same
    data. ``skipped_rows`` is the number of rows excluded from the stored table ``df``.
    """
    names = list(ESTIMATORS.columns)
    long_df = df.dropna(subset=[LABEL, *names]).unpivot(
        LABEL, names, "estimator", SCORE
    )
    ranked_df = get_top_n(
        regression_metrics(long_df, ["estimator"]), ["mae", "estimator"], len(names)
    )
    return ranked_df.selectExpr("*", f"{df.count()}L - n AS skipped_rows")

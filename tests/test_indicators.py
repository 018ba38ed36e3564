"""Tests for indicators against hand-calculated and brute-force reference values."""

import math
import statistics

import pandas as pd
import pyarrow.compute as pc
import pytest

from swellcast.operators import features, indicators
from swellcast.operators.labels import find_restatements
from swellcast.operators.rolling import RollingWindows
from swellcast.operators.smoothing import BLOCK_BARS, DecayingSum
from swellcast.schema import LABEL, ROLLING_WINDOW_SIZES, STORE_COLUMNS
from tests.builders import make_clean_bars, day, random_walk, table
from tests.comparison import assert_same_rows

CLOSES = {
    "long": random_walk(3 * BLOCK_BARS + 7),
    "collapsed": [1e5] * 20 + [1e-9 * close for close in random_walk(2 * BLOCK_BARS)],
    "barely_moving": [1e5 + close * 1e-4 for close in random_walk(70)],
    "still": [0.1] * 70,
    "swinging": [1.0, 2.0] * 4 + [1.0],
    "rising": [*map(float, range(1, 15)), 13.0],
    "through_zero": [1.0, 0.0, 5.0],
    "huge": [1e308, -1e308] * 20,
    "unquoted": [None] * 20,
}


@pytest.fixture(scope="module")
def bars(spark):
    return make_clean_bars(spark, **CLOSES)


@pytest.fixture(scope="module")
def series(bars):
    """Return each asset's feature columns as lists in date order."""
    rows = features.compute_bar_features(bars).toArrow().sort_by("date")
    return {
        asset: rows.filter(pc.field("crypto_name") == asset).to_pydict()
        for asset in CLOSES
    }


def _approx(expected, rel_tol=1e-9):
    return pytest.approx(list(expected), rel=rel_tol, abs=0)


def test_zero_close_is_floored_for_log_return_and_nulls_next_pct_change(series):
    assert series["through_zero"]["log_return"][:2] == pytest.approx([None, -20.723266])
    assert series["through_zero"]["pct_change_close"] == [None, -1, None]


@pytest.mark.parametrize("asset", ["long", "collapsed", "barely_moving"])
@pytest.mark.parametrize("length", ROLLING_WINDOW_SIZES)
def test_pooled_rolling_stats_match_brute_force(series, asset, length):
    closes = CLOSES[asset]
    windows = [closes[max(end - length, 0) : end] for end in range(1, len(closes) + 1)]
    assert series[asset][f"close_ma_{length}"] == _approx(
        map(statistics.fmean, windows)
    )
    first, *rest = series[asset][f"close_std_{length}"]
    assert first is None
    assert rest == _approx(map(statistics.stdev, windows[1:]), 1e-6)


@pytest.mark.parametrize("ahead", [0, 16])
def test_custom_length_rolling_windows_skip_nulls(spark, ahead):
    closes = [
        None if n % 5 == 3 or 20 < n < 30 else x for n, x in enumerate(random_walk(60))
    ]
    rolling = RollingWindows("close", [16], ahead)
    stat_columns = {"mean": rolling.mean(16), "deviation": rolling.deviation(16)}
    family = indicators.IndicatorFamily(windows=[rolling], columns=stat_columns)
    df = indicators.with_indicators(make_clean_bars(spark, A=closes), family).orderBy(
        "date"
    )
    actual = df.toPandas()[: 60 - ahead]
    windows = pd.Series(closes).rolling(16, min_periods=1)
    assert list(actual["mean"]) == pytest.approx(list(windows.mean()[ahead:]))
    assert list(actual.deviation) == pytest.approx(
        list(windows.std()[ahead:]), nan_ok=True
    )


@pytest.mark.parametrize("asset", ["long", "collapsed"])
def test_ema_and_rsi_match_pandas_across_block_boundaries(series, asset):
    closes = pd.Series(CLOSES[asset])
    for span in (12, 26):
        assert series[asset][f"ema_{span}"] == _approx(
            closes.ewm(span=span, adjust=False).mean()
        )
    avg_gain, avg_loss = (
        (sign * closes.diff()).clip(lower=0).ewm(com=13, adjust=False).mean()
        for sign in (1, -1)
    )
    rsi = 100 * avg_gain / (avg_gain + avg_loss + 1e-9)
    assert series[asset]["rsi_14"] == pytest.approx(
        [None] * 14 + list(rsi[14:]), abs=1e-9
    )


def test_rsi_is_null_until_fourteen_price_changes(series):
    assert series["rising"]["rsi_14"] == pytest.approx([None] * 14 + [92.857143])


def test_constant_price_has_exactly_zero_volatility_and_momentum(series):
    constant = series["still"]
    assert set(constant["ema_26"]) == {0.1}
    for name in [
        "close_std_14",
        "close_std_30",
        "return_std_30",
        "macd",
        "rsi_14",
        LABEL,
    ]:
        assert set(constant[name]) - {None} == {0.0}, name


def test_label_requires_seven_forward_returns(series):
    assert series["swinging"][LABEL] == pytest.approx([0.741006] * 2 + [None] * 7)


def test_overflow_and_missing_closes_give_null(series):
    numbers = [
        x for values in series["huge"].values() for x in values if isinstance(x, float)
    ]
    assert all(map(math.isfinite, numbers))
    for name in [
        "log_return",
        "close_ma_30",
        "close_std_14",
        "ema_12",
        "macd",
        "rsi_14",
        LABEL,
    ]:
        assert set(series["unquoted"][name]) == {None}, name


def test_date_filtered_features_match_full_computation(bars):
    date_filter = "date >= DATE'2021-02-20'"
    expected_df = features.compute_bar_features(bars).where(date_filter)
    assert_same_rows(
        features.compute_bar_features(bars, date_filter).toArrow(),
        expected_df.toArrow(),
    )


def test_store_has_48_numeric_features_excluding_target_columns(store):
    assert store.columns == STORE_COLUMNS
    scored_df = store.selectExpr(
        "*", "1 AS high_volatility", "1D AS label_threshold", "2 AS extra"
    )
    assert len(features.get_numeric_feature_names(store)) == 48
    assert features.get_numeric_feature_names(scored_df) == [
        *features.get_numeric_feature_names(store),
        "extra",
    ]


def test_rejects_invalid_horizon_and_decay():
    with pytest.raises(ValueError, match="horizon"):
        indicators.forward_volatility("ahead", 1)
    with pytest.raises(ValueError, match="decay"):
        DecayingSum("fleeting", "close", 0.1)


def test_updated_and_deleted_labels_are_restatements(spark):
    def make_labels(*values):
        rows = [("A", day(i), value) for i, value in enumerate(values)]
        return table(spark, f"crypto_name string, date date, {LABEL} double", rows)

    restated_df = find_restatements(
        make_labels(0.01, 0.01, 0.01, 0.01), make_labels(0.01 + 1e-15, 0.015, 0.03)
    )
    actual = restated_df.orderBy("date").select(LABEL, "band_changed").collect()
    assert actual == [(0.015, False), (0.03, True), (None, True)]

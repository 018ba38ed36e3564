"""Technical indicator and label queries over all cleaned bars."""

from pyspark.sql import DataFrame, SparkSession

from swellcast.operators import features, indicators, labels, losses, market
from swellcast.queries import inputs
from swellcast.schema import BAR_KEY


def _compute_indicator_family(
    spark: SparkSession, data_dir: str, family: indicators.IndicatorFamily
) -> DataFrame:
    """Return the bar keys and one indicator family's columns. Unused input columns are pruned."""
    indicators_df = indicators.with_indicators(inputs.bars(spark, data_dir), family)
    return indicators_df.selectExpr(*BAR_KEY, *family.columns)


def returns_and_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's log return, simple return and 3- and 7-bar momentum."""
    return _compute_indicator_family(spark, data_dir, indicators.RETURNS)


def rolling_close_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages, rolling standard deviations and Bollinger bandwidth of the close."""
    return _compute_indicator_family(spark, data_dir, indicators.CLOSE_STATISTICS)


def rolling_return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing realised volatility over four windows, and the short-to-long ratio."""
    return _compute_indicator_family(spark, data_dir, indicators.RETURN_VOLATILITY)


def volume_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages of volume and each bar's deviation from typical volume."""
    return _compute_indicator_family(spark, data_dir, indicators.VOLUME_STATISTICS)


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow EMAs of the close, and their difference (MACD)."""
    return _compute_indicator_family(spark, data_dir, indicators.EXPONENTIAL_AVERAGES)


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI) of the close."""
    return _compute_indicator_family(spark, data_dir, indicators.RELATIVE_STRENGTH)


def range_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's range, candle body, true range and average true range (ATR)."""
    return _compute_indicator_family(spark, data_dir, indicators.RANGES)


def liquidity_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume relative to price range and to market cap, with a short-term trend."""
    return _compute_indicator_family(spark, data_dir, indicators.LIQUIDITY)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's calendar features and the time since the asset was listed."""
    return _compute_indicator_family(spark, data_dir, indicators.CALENDAR)


def market_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's asset and cap-weighted market returns, with their beta and correlation."""
    return market.compute_market_context(inputs.bars(spark, data_dir))


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each asset's drawdowns of 20% or more from its peak close, with their volatility."""
    return losses.find_drawdowns(inputs.bars(spark, data_dir))


def current_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's latest bar with all features, ready for scoring."""
    return features.compute_current_features(inputs.bars(spark, data_dir))


def forward_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realised volatility over the next seven bars, for bars with a full forward window."""
    return inputs.labels(spark, data_dir)


def multi_horizon_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward volatility over 3, 7, 14 and 30 bars."""
    return labels.compute_horizon_labels(inputs.bars(spark, data_dir))


def quantile_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all labels, flagging those in the top quintile as high volatility."""
    return inputs.labels_with_class(spark, data_dir)


def volatility_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize forward volatility by weekday, week, month and year."""
    return labels.compute_seasonality(inputs.labels_with_class(spark, data_dir))

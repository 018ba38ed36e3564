"""Column names and schemas shared by every job."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

ASSET = "crypto_name"
DATE = "date"
BAR_KEY = [ASSET, DATE]
# Calendar year of the date, used as the feature store's partition column.
YEAR = "year"

PRICES = ["open", "high", "low", "close"]
AMOUNTS = ["volume", "market_cap"]
MEASURES = [*PRICES, *AMOUNTS]
BAR_COLUMNS = [*MEASURES, "timestamp", ASSET, DATE]

LABEL = "future_volatility_7d"
LABEL_HORIZON = 7
CLASS = "high_volatility"
SCORE = "predicted_volatility"
PREDICTED_CLASS = "predicted_high"

ROLLING_WINDOW_SIZES = [3, 7, 14, 30]
CALENDAR_COLUMNS = [
    "date_ordinal",
    "day_of_week",
    "week_of_year",
    "month",
    YEAR,
    "days_since_listing",
]

# The feature store's columns, in stored order.
STORE_COLUMNS = [
    *BAR_COLUMNS,
    "log_return",
    "pct_change_close",
    "true_range",
    *(
        f"{statistic}_{window_size}"
        for window_size in ROLLING_WINDOW_SIZES
        for statistic in ("close_ma", "close_std", "return_std", "volume_ma")
    ),
    "ema_12",
    "ema_26",
    "macd",
    "rsi_14",
    "atr_14",
    "bollinger_bandwidth_20",
    "momentum_3",
    "momentum_7",
    "liquidity_ratio",
    "volume_to_market_cap",
    "volume_zscore_7",
    "price_range",
    "normalized_range",
    "body_size",
    "volatility_ratio",
    "liquidity_trend_5",
    LABEL,
    *CALENDAR_COLUMNS,
    "log_market_cap",
]


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str], context: str) -> None:
    """Raise :class:`MissingColumnsError` listing any ``columns`` missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingColumnsError(f"{context}: missing column(s) {', '.join(missing)}")

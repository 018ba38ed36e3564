"""DuckDB reference SQL for the queries in ``indicators``."""

from swellcast.queries.inputs_sql import CTES, expand_template
from swellcast.schema import (
    CALENDAR_COLUMNS,
    LABEL,
    ROLLING_WINDOW_SIZES,
    STORE_COLUMNS,
)


def _build_feature_query(columns: str) -> str:
    return f"{CTES} SELECT crypto_name, date, {columns} FROM features"


RETURNS_AND_MOMENTUM = _build_feature_query(
    "log_return, pct_change_close, momentum_3, momentum_7"
)

ROLLING_CLOSE_STATS = _build_feature_query(
    f"{expand_template('close_ma_$, close_std_$', ROLLING_WINDOW_SIZES)}, bollinger_bandwidth_20"
)

ROLLING_RETURN_VOLATILITY = _build_feature_query(
    f"{expand_template('return_std_$', ROLLING_WINDOW_SIZES)}, volatility_ratio"
)

VOLUME_INDICATORS = _build_feature_query(
    f"{expand_template('volume_ma_$', ROLLING_WINDOW_SIZES)}, volume_zscore_7"
)

EMA_MACD = _build_feature_query("ema_12, ema_26, macd")

RELATIVE_STRENGTH = _build_feature_query("rsi_14")

RANGE_INDICATORS = _build_feature_query(
    "price_range, normalized_range, body_size, true_range, atr_14"
)

LIQUIDITY_INDICATORS = _build_feature_query(
    "liquidity_ratio, volume_to_market_cap, liquidity_trend_5, log_market_cap"
)

CALENDAR_FEATURES = _build_feature_query(expand_template("$", CALENDAR_COLUMNS))

CURRENT_FEATURES = f"""{CTES}
SELECT {expand_template("$", [name for name in STORE_COLUMNS if name != LABEL])}
FROM features QUALIFY date = max(date) OVER (PARTITION BY crypto_name)
"""

FORWARD_VOLATILITY = f"{CTES} SELECT * FROM labels"

_HORIZON_TEMPLATE = """
SELECT crypto_name, date, $ AS horizon, stddev_samp(log_return) OVER next_$ AS future_volatility
FROM moves
WINDOW next_$ AS (PARTITION BY crypto_name ORDER BY date ROWS BETWEEN 1 FOLLOWING AND $ FOLLOWING)
QUALIFY count(log_return) OVER next_$ = $
"""
MULTI_HORIZON_LABELS = CTES + expand_template(
    _HORIZON_TEMPLATE, [3, 7, 14, 30], "UNION ALL"
)

QUANTILE_LABEL = f"{CTES} SELECT * FROM classes"

VOLATILITY_SEASONALITY = f"""{CTES},
dated AS (
    SELECT *, isodow(date) - 1 AS day_of_week, weekofyear(date) AS week_of_year,
        month(date) AS month, year(date) AS year
    FROM classes
)
SELECT calendar_field, CAST(field_value AS INT) AS field_value, count(*) AS row_count,
    count(DISTINCT crypto_name) AS asset_count, avg({LABEL}) AS mean_volatility,
    avg(high_volatility) AS share_high
FROM dated UNPIVOT (field_value FOR calendar_field IN (day_of_week, week_of_year, month, year))
GROUP BY ALL
"""

MARKET_CONTEXT = f"""{CTES},
daily AS (
    SELECT today.crypto_name, today.date,
        CASE WHEN today.close > 0 AND eve.close > 0 THEN ln(today.close) - ln(eve.close) END AS r,
        CASE WHEN r IS NOT NULL THEN eve.market_cap END AS cap
    FROM bars AS today
    LEFT JOIN bars AS eve ON eve.crypto_name = today.crypto_name AND eve.date = today.date - 1
),
beside AS (
    SELECT *, sum(r * cap) OVER day / sum(cap) OVER day AS m
    FROM daily WINDOW day AS (PARTITION BY date)
),
linked AS (
    SELECT *, count(r + m) OVER month >= 10 AS enough, covar_samp(r, m) OVER month AS joint,
        stddev_samp(r) FILTER (m IS NOT NULL) OVER month AS own,
        stddev_samp(m) FILTER (r IS NOT NULL) OVER month AS market
    FROM beside WINDOW month AS (PARTITION BY crypto_name ORDER BY date ROWS 29 PRECEDING)
)
SELECT crypto_name, date, r AS daily_return, m AS market_return,
    CASE WHEN enough THEN market END AS market_std_30,
    CASE WHEN enough THEN joint / nullif(market * market, 0) END AS market_beta_30,
    CASE WHEN enough THEN joint / nullif(own * market, 0) END AS market_correlation_30
FROM linked
"""

DRAWDOWN_EPISODES = f"""{CTES},
priced AS (
    SELECT crypto_name, date, close, ln(close) - ln(lag(close) OVER asset) AS move,
        close = max(close) OVER asset AS is_record
    FROM bars WHERE close > 0 WINDOW asset AS (PARTITION BY crypto_name ORDER BY date)
),
records AS (
    SELECT crypto_name, date, date AS peak_date, close AS record,
        lead(date) OVER (PARTITION BY crypto_name ORDER BY date) AS recovery_date
    FROM priced WHERE is_record
)
SELECT crypto_name, peak_date, first(date ORDER BY close, date) AS trough_date, recovery_date,
    count(*) AS bars, 1 - min(close) / record AS depth, stddev_samp(move) AS volatility
FROM priced ASOF JOIN records USING (crypto_name, date) WHERE NOT is_record
GROUP BY crypto_name, peak_date, recovery_date, record HAVING depth >= 0.2e0
"""

"""DuckDB reference SQL for the final output of the streaming queries in ``streams``."""

from swellcast.queries.inputs_sql import (
    HISTORY_THEN_FEED,
    CTES,
    risk_band,
    expand_template,
    typed,
    build_ctes,
)
from swellcast.schema import LABEL

STREAM_CSV_ARRIVALS = f"""{build_ctes("csv_cells")},
contents AS (
    SELECT file_id, count(*) AS row_count, count(DISTINCT crypto_name) AS asset_count,
        min(date) AS first_date, max(date) AS last_date
    FROM typed GROUP BY file_id
),
rejects AS (SELECT file_id, count(*) AS lines FROM csv_data WHERE NOT readable GROUP BY file_id)
SELECT file_id, file_id IN (SELECT file_id FROM csv_headers) AS accepted,
    coalesce(row_count, 0) AS row_count, coalesce(lines, 0) AS rejected_lines,
    coalesce(asset_count, 0) AS asset_count, first_date, last_date
FROM bar_files LEFT JOIN contents USING (file_id) LEFT JOIN rejects USING (file_id)
"""

STREAM_BAR_UPSERT = f"""{build_ctes(HISTORY_THEN_FEED)}
SELECT crypto_name, date, CASE row_id[1] WHEN 0 THEN 'history' ELSE 'update' END AS source,
    row_id[2] AS source_id, {expand_template("$")}
FROM first_quotes WHERE date IS NOT NULL
"""

STREAM_LIVE_INDICATORS = f"""{build_ctes(HISTORY_THEN_FEED)}
SELECT crypto_name, date, count(*) OVER (PARTITION BY crypto_name) AS bars, close, log_return,
    return_std_7, return_std_30, ema_12, ema_26, macd, rsi_14, atr_14
FROM features QUALIFY date = max(date) OVER (PARTITION BY crypto_name)
"""

STREAM_MATURED_LABELS = f"""
SELECT * FROM (
    {build_ctes(HISTORY_THEN_FEED)}
    SELECT crypto_name, date, {LABEL},
        lead(date, 7) OVER (PARTITION BY crypto_name ORDER BY date) AS matured_on
    FROM features QUALIFY {LABEL} IS NOT NULL
)
ANTI JOIN ({CTES} SELECT * FROM labels) USING (crypto_name, date)
"""

STREAM_FEED_HEALTH = f"""
WITH updates AS (
    SELECT *, CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS received_day
    FROM ({typed("(SELECT DISTINCT * FROM bar_updates)")})
)
SELECT received_day, count(*) AS update_count,
    count(*) FILTER (crypto_name IS NULL OR date IS NULL) AS unusable_count,
    count(*) FILTER ({expand_template("$ IS NULL", separator=" OR ")} OR volume <= 0 OR market_cap <= 0)
        AS damaged_count,
    count(*) FILTER (received_day - date > 1) AS late_count,
    CAST(max(received_day - date) AS INT) AS max_delay_days
FROM updates GROUP BY received_day
"""

STREAM_RISK_BOARD = f"""{CTES}
SELECT crypto_name, date, predicted_volatility, {risk_band("predicted_volatility")} AS risk_band,
    lag(date) OVER asset AS previous_date,
    lag(predicted_volatility) OVER asset AS previous_volatility,
    coalesce(predicted_volatility, 0) >= 0.05e0 AND coalesce(previous_volatility, 0) < 0.05e0
        AS new_breach
FROM standing WINDOW asset AS (PARTITION BY crypto_name ORDER BY date)
QUALIFY lead(date) OVER asset IS NULL
"""

STREAM_FORECAST_ERRORS = f"""{CTES},
errors AS (
    SELECT model_name, predicted_volatility - {LABEL} AS e,
        CAST(date_trunc('week', make_timestamp(epoch_us(scored_at))) AS DATE) AS week_start
    FROM finite_forecasts JOIN labels USING (crypto_name, date) WHERE e IS NOT NULL
)
SELECT model_name, week_start, count(*) AS n, avg(e) AS bias, avg(abs(e)) AS mae,
    sqrt(avg(e * e)) AS rmse
FROM errors GROUP BY ALL
"""

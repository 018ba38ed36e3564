"""DuckDB reference SQL for the queries in ``dashboard``."""

from swellcast.queries.inputs_sql import CTES, risk_band
from swellcast.schema import LABEL


def _band_icon(band_expr: str) -> str:
    return f"CASE {band_expr} WHEN 'Calm seas' THEN '🟢' WHEN 'Keep watch' THEN '🟡' ELSE '🔴' END"


def _median(expr: str) -> str:
    return f"(quantile_disc({expr}, 0.5) - quantile_disc(-{expr}, 0.5)) / 2"


_SNAPSHOT_AGGREGATES = f"""
    count(*) AS asset_count, avg(predicted_volatility) AS mean_volatility,
    max(predicted_volatility) AS max_volatility,
    {_median("predicted_volatility")} AS median_volatility,
    count(*) FILTER (predicted_volatility >= 0.05e0) / nullif(count(*), 0) AS share_high
"""

_CTES = f"""{CTES},
latest AS (
    SELECT crypto_name, date, model_name, close, market_cap, predicted_volatility,
        {risk_band("predicted_volatility")} AS risk_band, {_band_icon("risk_band")} AS risk_icon
    FROM standing QUALIFY date = max(date) OVER (PARTITION BY crypto_name)
),
focus AS (
    SELECT 'All assets' AS focus_mode, * FROM latest
    UNION ALL
    (SELECT 'Large caps', * FROM latest ORDER BY market_cap DESC NULLS LAST, crypto_name LIMIT 12)
    UNION ALL
    SELECT 'Smaller caps', * FROM latest
    WHERE market_cap <= (SELECT {_median("market_cap")} FROM latest)
),
history AS (
    SELECT crypto_name, date, store.close, predicted_volatility, {LABEL},
        row_number() OVER (PARTITION BY crypto_name ORDER BY date DESC) AS age
    FROM store LEFT JOIN standing USING (crypto_name, date)
)
"""

MOST_VOLATILE_NOW = f"""{CTES},
newest AS (
    SELECT crypto_name, date, return_std_30
    FROM features QUALIFY date = max(date) OVER (PARTITION BY crypto_name)
)
SELECT CAST(row_number() OVER (ORDER BY return_std_30 DESC, crypto_name) AS INT) AS rank, *,
    {risk_band("return_std_30")} AS risk_band
FROM newest WHERE return_std_30 IS NOT NULL QUALIFY rank <= 10
"""

LATEST_SCORES = f"{_CTES} SELECT * FROM latest"

MARKET_SNAPSHOT = f"""{_CTES}
SELECT {_SNAPSHOT_AGGREGATES},
    {_band_icon(risk_band("median_volatility"))} || ' ' || {risk_band("median_volatility")} AS mood,
    printf('%.4f', mean_volatility) AS mean_text, printf('%.4f', max_volatility) AS max_text,
    printf('%.1f%%', 100 * share_high) AS share_text
FROM latest
"""

FOCUS_SETS = f"{_CTES} SELECT focus_mode, crypto_name, market_cap, predicted_volatility FROM focus"

WATCHLIST = f"""{_CTES},
scaled AS (
    SELECT *, list_reduce(
        [{{amount: market_cap, suffix: suffix}} FOR suffix IN ['', 'K', 'M', 'B', 'T', 'P']],
        lambda cap, larger: CASE WHEN cap.amount >= 1000
            THEN {{amount: cap.amount / 1000, suffix: larger.suffix}} ELSE cap
        END
    ) AS cap
    FROM focus
)
SELECT focus_mode,
    CAST(row_number() OVER (
        PARTITION BY focus_mode ORDER BY predicted_volatility DESC NULLS LAST, crypto_name
    ) AS INT) AS rank,
    crypto_name, predicted_volatility, risk_band || ' ' || risk_icon AS risk_level,
    printf('%.3f', predicted_volatility) AS volatility_text,
    CASE WHEN market_cap > 0 THEN format('${{:,.1f}}{{}}', cap.amount, cap.suffix) ELSE '–' END
        AS market_cap_text
FROM scaled QUALIFY rank <= 10
"""

ALERT_BREACHES = f"""{_CTES}
SELECT focus_mode, crypto_name, predicted_volatility,
    count(*) OVER (PARTITION BY focus_mode) AS breach_count
FROM focus WHERE predicted_volatility >= 0.05e0
"""

VIEW_ALERT_COUNTS = f"""{_CTES}
SELECT view_id, threshold, focus_mode, count(crypto_name) AS focus_assets,
    count(*) FILTER (predicted_volatility >= threshold) AS breach_count,
    (
        SELECT avg(CAST(coalesce(latest.predicted_volatility >= threshold, false) AS INT))
        FROM latest
    ) AS share_high
FROM settings LEFT JOIN focus USING (focus_mode)
GROUP BY view_id, threshold, focus_mode
"""

ASSET_HISTORY = f"""{_CTES}
SELECT view_id, crypto_name, date, close, predicted_volatility, {LABEL}
FROM dashboard_views JOIN history USING (crypto_name)
WHERE age <= least(greatest(coalesce(horizon, 180), 60), 365)
"""

PREDICTED_VS_REALIZED = f"""{_CTES}
SELECT crypto_name, date, unnest(['{LABEL}', 'predicted_volatility']) AS series,
    unnest([{LABEL}, predicted_volatility]) AS volatility
FROM history WHERE age <= 180
"""

RECENT_SCORES = f"""{_CTES}
SELECT crypto_name, date,
    CAST(row_number() OVER (PARTITION BY crypto_name ORDER BY date) AS INT) AS position,
    close, predicted_volatility, {LABEL}
FROM history WHERE age <= 20
"""

DAILY_MARKET_SNAPSHOTS = f"""{CTES},
spans AS (
    SELECT date AS since, predicted_volatility,
        lead(date, 1, DATE 'infinity') OVER (PARTITION BY crypto_name ORDER BY date) AS until
    FROM standing
)
SELECT date, {_SNAPSHOT_AGGREGATES}
FROM (SELECT DISTINCT date FROM forecasts) JOIN spans ON since <= date AND date < until
GROUP BY date
"""

TURBULENCE_WINDOWS = f"""{CTES},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY crypto_name ORDER BY date DESC) AS age FROM standing
),
spells AS (
    SELECT *, age - row_number() OVER (PARTITION BY crypto_name ORDER BY age) AS spell
    FROM numbered WHERE predicted_volatility >= 0.05e0
)
SELECT crypto_name, min(date) AS start_date, max(date) AS end_date, count(*) AS forecast_count,
    max(predicted_volatility) AS peak_volatility,
    first(date ORDER BY predicted_volatility DESC, date) AS peak_date, min(age) = 1 AS ongoing
FROM spells GROUP BY crypto_name, spell
"""

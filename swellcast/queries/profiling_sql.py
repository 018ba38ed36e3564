"""DuckDB reference SQL for the queries in ``profiling``."""

from swellcast.queries.inputs_sql import CTES, expand_template
from swellcast.schema import BAR_COLUMNS, MEASURES

_CTES = f"""{CTES},
summary AS (
    SELECT count(*) AS row_count, count(DISTINCT crypto_name) AS asset_count,
        min(date) AS first_date, max(date) AS last_date
    FROM typed
),
nulls AS (
    SELECT count(*) AS total, unnest(
        [{expand_template("{column_name: '$', missing_rows: count(*) - count($)}", BAR_COLUMNS)}],
        recursive := true
    )
    FROM typed
),
percentages AS (
    SELECT *, 10000 * missing_rows // total AS whole, 2 * (10000 * missing_rows % total) AS rest,
        (whole + CAST(rest > total OR (rest = total AND whole % 2 = 1) AS INT)) / 100 AS missing_pct
    FROM nulls WHERE total > 0
),
missing AS (
    SELECT CAST(row_number() OVER (ORDER BY missing_pct DESC, column_name) AS INT) AS rank,
        column_name, missing_rows, missing_pct
    FROM percentages QUALIFY rank <= 5
),
quotes AS (
    SELECT *, row_number() OVER in_order AS place,
        last_value(close IGNORE NULLS) OVER in_order AS last_close,
        lag(close) OVER in_order AS previous_close
    FROM typed WHERE crypto_name IS NOT NULL
    WINDOW in_order AS (PARTITION BY crypto_name ORDER BY date NULLS LAST, row_id)
),
changes AS (
    SELECT *, last_close / nullif(lag(last_close) OVER in_order, 0) - 1 AS change
    FROM quotes WINDOW in_order AS (PARTITION BY crypto_name ORDER BY place)
),
deviations AS (
    SELECT crypto_name, stddev_samp(change) OVER seven AS deviation
    FROM changes WINDOW seven AS (PARTITION BY crypto_name ORDER BY place ROWS 6 PRECEDING)
    QUALIFY count(change) OVER seven = 7
),
most_volatile AS (
    SELECT CAST(row_number() OVER (ORDER BY avg(deviation) DESC, crypto_name) AS INT) AS rank,
        crypto_name, avg(deviation) AS mean_volatility, count(*) AS window_count
    FROM deviations GROUP BY crypto_name QUALIFY rank <= 5
),
last_caps AS (
    SELECT crypto_name, arg_max(market_cap, place) AS market_cap
    FROM quotes WHERE market_cap IS NOT NULL GROUP BY ALL
),
largest AS (
    SELECT CAST(row_number() OVER (ORDER BY market_cap DESC, crypto_name) AS INT) AS rank, *
    FROM last_caps QUALIFY rank <= 5
),
quote_returns AS (
    SELECT ln(greatest(close, 1e-9)) - ln(greatest(previous_close, 1e-9)) AS r
    FROM quotes WHERE close IS NOT NULL AND previous_close IS NOT NULL
)
"""

DATASET_SUMMARY = f"{_CTES} SELECT * FROM summary"

MISSING_PROFILE = f"{_CTES} SELECT * FROM missing"

TOP_MEAN_VOLATILITY = f"{_CTES} SELECT * FROM most_volatile"

TOP_MARKET_CAPS = f"{_CTES} SELECT * FROM largest"

TOP_ASSET_PRICES = f"""{_CTES}
SELECT crypto_name, date, avg(close) AS mean_close, count(*) AS quote_count
FROM typed
WHERE crypto_name IN (SELECT crypto_name FROM largest) AND date IS NOT NULL AND close IS NOT NULL
GROUP BY ALL
"""

EDA_REPORT = f"""{_CTES}
SELECT 'summary' AS section, unnest([1, 2, 3, 4]) AS position,
    unnest(['row_count', 'asset_count', 'first_date', 'last_date']) AS item,
    CAST(unnest([row_count, asset_count, NULL, NULL]) AS DOUBLE) AS number_value,
    unnest([NULL, NULL, first_date, last_date]) AS date_value
FROM summary
UNION ALL SELECT 'missing', rank, column_name, missing_pct, NULL FROM missing
UNION ALL SELECT 'volatility', rank, crypto_name, mean_volatility, NULL FROM most_volatile
"""

RETURN_HISTOGRAM = f"""{_CTES},
extent AS (
    SELECT CASE WHEN min(r) = max(r) THEN 0.5e0 ELSE 0 END AS margin,
        min(r) - margin AS lo, max(r) + margin AS hi, CAST(unnest(range(100)) AS INT) AS bin
    FROM quote_returns HAVING count(*) > 0
),
bins AS (
    SELECT bin, lo + bin * ((hi - lo) / 100) AS lower_edge,
        CASE bin WHEN 99 THEN hi ELSE lo + (bin + 1) * ((hi - lo) / 100) END AS upper_edge
    FROM extent
)
SELECT bins.*, count(r) AS return_count
FROM bins LEFT JOIN quote_returns ON r >= lower_edge AND (r < upper_edge OR bin = 99)
GROUP BY ALL
"""

RETURN_DENSITY = f"""{_CTES},
extent AS (
    SELECT min(r) AS lo, max(r) AS hi, count(*) AS n, stddev_samp(r) * pow(n, -0.2e0) AS h,
        CAST(unnest(range(200)) AS INT) AS point
    FROM quote_returns HAVING lo < hi
),
grid AS (SELECT *, lo + point * (hi - lo) / 199 AS x FROM extent),
curve AS (
    SELECT *, (SELECT avg(exp(-pow((x - r) / h, 2) / 2)) FROM quote_returns) / (h * sqrt(2 * pi()))
        AS density
    FROM grid
)
SELECT point, x AS log_return, density, density * n * (hi - lo) / 100 AS scaled_count FROM curve
"""

CORRELATION_MATRIX = CTES + "UNION ALL".join(f"""
    SELECT '{a}' AS measure_a, '{b}' AS measure_b, count(*) AS pair_rows,
        CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM typed WHERE {a} IS NOT NULL AND {b} IS NOT NULL
    """ for a in MEASURES for b in MEASURES)

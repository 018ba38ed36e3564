"""DuckDB reference SQL for the DataFrames in ``inputs``, as a shared ``WITH`` clause.

The CTEs favour readability over speed and, where possible, use a different approach from Spark's.
"""

from swellcast.functions.cells import MISSING_MARKERS, WHITE_SPACE
from swellcast.schema import (
    BAR_COLUMNS,
    LABEL,
    MEASURES,
    ROLLING_WINDOW_SIZES,
    STORE_COLUMNS,
)

_WHITESPACE_PATTERN = r"[ \t\n\v\f\r]*"
_NUMBER_PATTERN = rf"^{_WHITESPACE_PATTERN}([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?){_WHITESPACE_PATTERN}$"
_TIMESTAMP_PATTERN = (
    rf"^{_WHITESPACE_PATTERN}(\d{{4}}-\d\d-\d\d)"
    r"(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?)"
    rf"(?:Z|([+-])((?:0\d|1[0-7]):[0-5]\d|18:00))?)?{_WHITESPACE_PATTERN}$"
)
_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'

FEATURES = [
    name
    for name in STORE_COLUMNS
    if name not in ("timestamp", "crypto_name", "date", LABEL)
]


def expand_template(
    template: str, values: list = MEASURES, separator: str = ", "
) -> str:
    """Substitute each value for ``$`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("$", str(value)) for value in values)


def risk_band(volatility: str) -> str:
    """Return a SQL expression that maps ``volatility`` to its risk band."""
    return f"""CASE WHEN {volatility} < 0.02e0 THEN 'Calm seas'
        WHEN {volatility} < 0.05e0 THEN 'Keep watch' ELSE 'High alert' END"""


def _parse_date(column: str) -> str:
    date_text = f"regexp_extract({column}, '{_TIMESTAMP_PATTERN}', 1)"
    return f"CASE WHEN {date_text} >= '0001' THEN TRY_CAST({date_text} AS DATE) END"


def _parse_time_interval(group_index: int) -> str:
    time_text = f"coalesce(nullif(regexp_extract(timestamp, '{_TIMESTAMP_PATTERN}', {group_index}), ''), '00:00')"
    return f"(CAST('1970-01-01 ' || left({time_text}, 15) AS TIMESTAMP) - TIMESTAMP '1970-01-01')"


def typed(relation: str) -> str:
    """Return a query that casts the nine bar columns of ``relation`` to their schema types."""
    numeric_casts = ", ".join(
        f"TRY_CAST(regexp_extract({name}, '{_NUMBER_PATTERN}', 1) AS DOUBLE) AS {name}"
        for name in MEASURES
    )
    offset_sign = f"CASE regexp_extract(timestamp, '{_TIMESTAMP_PATTERN}', 3) WHEN '-' THEN -1 ELSE 1 END"
    return f"""
    SELECT * REPLACE ({expand_template("CASE WHEN isfinite($) THEN $ END AS $")})
    FROM (
        SELECT * REPLACE (
            {numeric_casts},
            {_parse_date("date")} AS date,
            {_parse_date("timestamp")} + {_parse_time_interval(2)} - {offset_sign} * {_parse_time_interval(4)} AS timestamp,
            CASE WHEN trim(crypto_name, '{WHITE_SPACE}') <> ''
                AND crypto_name NOT IN ({expand_template("'$'", MISSING_MARKERS)}) THEN crypto_name
            END AS crypto_name
        )
        FROM {relation}
    )"""


def exponential_average(column: str, alpha: str) -> str:
    """Return an EMA expression over the ``asset`` window, seeded with the first non-null value."""
    values = f"list({column}) FILTER ({column} IS NOT NULL) OVER asset"
    return f"list_reduce({values}, lambda past, x: (1 - {alpha}) * past + {alpha} * x)"


# Source relations for `build_ctes`; each has a `row_id` column that defines the row order.
HISTORY = "raw_bars"
HISTORY_THEN_FEED = f"""(
    SELECT [0, row_id] AS row_id, {expand_template("$", BAR_COLUMNS)} FROM raw_bars
    UNION ALL
    SELECT [1, update_id], {expand_template("$", BAR_COLUMNS)} FROM bar_updates
)"""
CSV_ROWS = "(SELECT [file_id, line_no] AS row_id, * FROM csv_cells)"

_CSV_CTES = f"""
csv_lines AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT file_id,
            regexp_split_to_array(regexp_replace(content, '^\\x{{FEFF}}', ''), '\\r?\\n|\\r$')
                AS lines
        FROM bar_files
    )
),
csv_fields AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
        CASE WHEN regexp_full_match(line, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*') THEN [
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1)
        ] END AS fields
    FROM csv_lines WHERE line <> ''
),
csv_headers AS (
    SELECT file_id, [
        regexp_replace(trim(field, '{WHITE_SPACE}'), '^marketCap$', 'market_cap')
        FOR field IN fields
    ] AS header
    FROM csv_fields
    WHERE is_header
        AND {expand_template("len([name FOR name IN header IF name = '$']) = 1", BAR_COLUMNS, " AND ")}
),
csv_data AS (
    SELECT *, coalesce(len(fields) <= len(header), false) AS readable
    FROM csv_fields JOIN csv_headers USING (file_id) WHERE NOT is_header
),
csv_cells AS (
    SELECT file_id, line_no, {expand_template("fields[list_position(header, '$')] AS $", BAR_COLUMNS)}
    FROM csv_data WHERE readable
)"""

NEIGHBOUR_WINDOWS = """
    WINDOW asset AS (PARTITION BY crypto_name ORDER BY date NULLS LAST),
        earlier AS (asset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
        later AS (asset ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"""


def interpolated(relation: str, axis: str) -> str:
    """Return a query that linearly interpolates null measures in ``relation`` along ``axis``."""
    point = f"CASE WHEN $ IS NOT NULL THEN {{x: {axis}, y: $}} END IGNORE NULLS"
    interpolation = f"$_a.y + ($_b.y - $_a.y) * ({axis} - $_a.x) / ($_b.x - $_a.x)"
    return f"""
    SELECT {expand_template(f"coalesce($, {interpolation}, $_a.y, $_b.y) AS $")}, timestamp, crypto_name, date
    FROM (
        SELECT *, {expand_template(f"last_value({point}) OVER earlier AS $_a")},
            {expand_template(f"first_value({point}) OVER later AS $_b")}
        FROM {relation} {NEIGHBOUR_WINDOWS}
    )"""


_ROLLING = expand_template(
    """avg(close) OVER w$ AS close_ma_$, stddev_samp(close) OVER w$ AS close_std_$,
    stddev_samp(log_return) OVER w$ AS return_std_$, avg(volume) OVER w$ AS volume_ma_$""",
    ROLLING_WINDOW_SIZES,
)

_FEATURE_CTES = f"""
moves AS (
    SELECT *,
        lag(close) OVER asset AS previous_close,
        CASE WHEN previous_close IS NOT NULL
            THEN ln(greatest(close, 1e-9)) - ln(greatest(previous_close, 1e-9))
        END AS log_return,
        CASE WHEN previous_close IS NOT NULL THEN greatest(close - previous_close, 0) END AS gain,
        CASE WHEN previous_close IS NOT NULL THEN greatest(previous_close - close, 0) END AS loss,
        CASE WHEN high + low + previous_close IS NOT NULL
            THEN greatest(high - low, abs(high - previous_close), abs(low - previous_close))
        END AS true_range,
        volume / (market_cap + 1e-9) AS volume_to_market_cap,
        CAST(row_number() OVER asset - 1 AS INT) AS days_since_listing
    FROM bars WINDOW asset AS (PARTITION BY crypto_name ORDER BY date)
),
features AS (
    SELECT *,
        close / nullif(previous_close, 0) - 1 AS pct_change_close,
        {_ROLLING},
        {exponential_average("close", "2e0 / 13")} AS ema_12,
        {exponential_average("close", "2e0 / 27")} AS ema_26,
        ema_12 - ema_26 AS macd,
        CASE WHEN days_since_listing >= 14 THEN 100 - 100 / (
            1 + {exponential_average("gain", "1e0 / 14")} / ({exponential_average("loss", "1e0 / 14")} + 1e-9)
        ) END AS rsi_14,
        avg(true_range) OVER w14 AS atr_14,
        4 * stddev_samp(close) OVER w20 / nullif(avg(close) OVER w20 + 1e-9, 0)
            AS bollinger_bandwidth_20,
        close / nullif(lag(close, 3) OVER asset, 0) - 1 AS momentum_3,
        close / nullif(lag(close, 7) OVER asset, 0) - 1 AS momentum_7,
        volume / nullif(high - low + 1e-6, 0) AS liquidity_ratio,
        CASE WHEN days_since_listing > 0 AND min(volume) OVER w7 = max(volume) OVER w7 THEN 0
            ELSE (volume - volume_ma_7) / (stddev_samp(volume) OVER w7 + 1e-9)
        END AS volume_zscore_7,
        high - low AS price_range,
        (high - low) / nullif(close + 1e-9, 0) AS normalized_range,
        close - open AS body_size,
        return_std_7 / (return_std_30 + 1e-9) AS volatility_ratio,
        avg(volume_to_market_cap) OVER w5 AS liquidity_trend_5,
        CASE WHEN count(log_return) OVER next_week = 7
            THEN stddev_samp(log_return) OVER next_week
        END AS {LABEL},
        CAST(date - DATE '0001-01-01' + 1 AS INT) AS date_ordinal,
        CAST(isodow(date) - 1 AS INT) AS day_of_week,
        CAST(weekofyear(date) AS INT) AS week_of_year,
        CAST(month(date) AS INT) AS month,
        CAST(year(date) AS INT) AS year,
        ln(market_cap + 1e-9) AS log_market_cap
    FROM moves
    WINDOW asset AS (PARTITION BY crypto_name ORDER BY date),
        {expand_template("w$ AS (asset ROWS $ - 1 PRECEDING)", [3, 5, 7, 14, 20, 30])},
        next_week AS (asset ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING)
),
store AS (SELECT {expand_template("$", STORE_COLUMNS)} FROM features WHERE {LABEL} IS NOT NULL),
labels AS (SELECT crypto_name, date, {LABEL} FROM store),
classes AS (
    SELECT *, quantile_cont({LABEL}, 0.8) OVER () AS label_threshold,
        CAST({LABEL} >= label_threshold AS INT) AS high_volatility
    FROM labels
),
split AS (
    SELECT *, row_number() OVER (ORDER BY date, crypto_name) - 1 AS row_index,
        CASE WHEN row_index < floor(count(*) OVER () * (1 - 0.2e0)) THEN 'train' ELSE 'test' END
            AS subset
    FROM store
)"""

_FORECAST_CTES = f"""
finite_forecasts AS (
    SELECT DISTINCT * REPLACE (
        {expand_template("CASE WHEN isfinite($) THEN $ END AS $", ["close", "market_cap"])},
        CASE WHEN isfinite(predicted_volatility) THEN predicted_volatility END
            AS predicted_volatility
    )
    FROM forecasts
),
standing AS (
    SELECT * FROM finite_forecasts QUALIFY row_number() OVER (
        PARTITION BY crypto_name, date ORDER BY scored_at DESC, forecast_id DESC
    ) = 1
),
settings AS (
    SELECT view_id, CASE WHEN isfinite(threshold) THEN threshold ELSE 0.05e0 END AS threshold,
        CASE WHEN focus_mode IN ('Large caps', 'Smaller caps') THEN focus_mode
            ELSE 'All assets'
        END AS focus_mode
    FROM dashboard_views
)"""


def build_ctes(relation: str = HISTORY) -> str:
    """Build the shared ``WITH`` clause, using ``relation`` as the source of raw bars."""
    return f"""
WITH {_CSV_CTES},
typed AS ({typed(relation)}),
stripped AS (SELECT * REPLACE (trim(crypto_name, '{WHITE_SPACE}') AS crypto_name) FROM typed),
first_quotes AS (
    SELECT * FROM stripped WHERE crypto_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY crypto_name, date ORDER BY row_id) = 1
),
masked AS (
    SELECT * REPLACE ({expand_template("CASE WHEN $ > 0 THEN $ END AS $", ["volume", "market_cap"])}),
        row_number() OVER (PARTITION BY crypto_name ORDER BY date NULLS LAST) AS place
    FROM first_quotes
),
bars AS ({interpolated("masked", "place")} WHERE date IS NOT NULL),
{_FEATURE_CTES},
{_FORECAST_CTES}
"""


CTES = build_ctes()

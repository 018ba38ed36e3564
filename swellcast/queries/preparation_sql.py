"""DuckDB reference SQL for the queries in ``preparation``."""

from swellcast.queries.inputs_sql import (
    CSV_ROWS,
    HISTORY_THEN_FEED,
    NEIGHBOUR_WINDOWS,
    CTES,
    risk_band,
    expand_template,
    interpolated,
    build_ctes,
)

CSV_INGEST = f"{build_ctes(CSV_ROWS)} SELECT * EXCLUDE (row_id) FROM typed"

TYPED_BARS = f"{CTES} SELECT * FROM typed"

CLEAN_BARS = f"{CTES} SELECT * FROM bars"

_FORWARD_BACKWARD_FILL_TEMPLATE = "coalesce(last_value($ IGNORE NULLS) OVER earlier, first_value($ IGNORE NULLS) OVER later)"
FILL_FORWARD_BACKWARD = f"""{CTES}
SELECT crypto_name, date, {expand_template(f"{_FORWARD_BACKWARD_FILL_TEMPLATE} AS $")}
FROM masked {NEIGHBOUR_WINDOWS} QUALIFY date IS NOT NULL
"""

INTERPOLATE_BY_DATE = f"""{CTES}
SELECT crypto_name, date, {expand_template("$")}
FROM ({interpolated("masked WHERE date IS NOT NULL", "(date - DATE '1970-01-01')")})
"""

DEDUP_KEEP_FIRST = f"""{CTES}
SELECT crypto_name, date, min(kept.row_id) AS kept_row_id, count(*) AS row_count,
    count(*) FILTER ({expand_template("quote.$ IS DISTINCT FROM kept.$", separator=" OR ")})
        AS conflicting_rows
FROM stripped AS quote JOIN first_quotes AS kept USING (crypto_name, date)
GROUP BY ALL
"""

REJECTED_ROWS = f"""{CTES}
SELECT quote.row_id,
    CASE WHEN crypto_name IS NULL THEN 'no_name' WHEN date IS NULL THEN 'bad_date'
        ELSE 'duplicate'
    END AS reason,
    kept.row_id AS kept_row_id
FROM stripped AS quote LEFT JOIN first_quotes AS kept USING (crypto_name, date)
WHERE quote.row_id IS DISTINCT FROM kept.row_id
"""

_CELL_TEMPLATE = "{measure: '$', quoted: first_quotes.$, usable: masked.$}"
REPAIR_AUDIT = f"""{CTES},
cells AS (
    SELECT masked.crypto_name, masked.date, place, unnest([{expand_template(_CELL_TEMPLATE)}], recursive := true)
    FROM masked JOIN first_quotes USING (row_id)
),
sides AS (
    SELECT *,
        count(usable) OVER (series ORDER BY place) AS values_before,
        count(usable) OVER (series ORDER BY place DESC) AS values_after
    FROM cells WINDOW series AS (PARTITION BY crypto_name, measure)
),
runs AS (
    SELECT *,
        CASE WHEN usable IS NULL THEN sign(values_before) + sign(values_after) END AS sides_known,
        count(*) FILTER (usable IS NULL) OVER (PARTITION BY crypto_name, measure, values_before)
            AS run_length
    FROM sides WHERE date IS NOT NULL
)
SELECT crypto_name, measure, count(*) AS bars,
    count(*) FILTER (quoted IS NULL) AS unreadable,
    count(*) FILTER (quoted IS NOT NULL AND usable IS NULL) AS non_positive,
    count(*) FILTER (sides_known = 2) AS interpolated,
    count(*) FILTER (sides_known = 1) AS edge_filled,
    count(*) FILTER (sides_known = 0) AS left_null,
    max(run_length) AS longest_bad_run
FROM runs GROUP BY ALL
"""

ASSET_COVERAGE = f"""{CTES},
gaps AS (
    SELECT *, date - lag(date) OVER (PARTITION BY crypto_name ORDER BY date) - 1 AS gap
    FROM features
),
assets AS (
    SELECT crypto_name, min(date) AS first_date, max(date) AS last_date, count(*) AS bars,
        count(future_volatility_7d) AS labelled_bars,
        max(date) - min(date) + 1 - count(*) AS missing_days,
        coalesce(max(gap), 0) AS longest_gap_days
    FROM gaps GROUP BY ALL
)
SELECT crypto_name,
    CASE WHEN labelled_bars > 0
        THEN row_number() OVER (PARTITION BY labelled_bars > 0 ORDER BY crypto_name)
    END AS list_position,
    * EXCLUDE (crypto_name)
FROM assets
"""

SUSPECT_BARS = f"""{CTES},
surrounded AS (
    SELECT *, CASE WHEN close > 0 THEN close END AS price,
        lag(price IGNORE NULLS) OVER asset AS before, lead(price IGNORE NULLS) OVER asset AS after,
        list(close) OVER (asset ROWS 6 PRECEDING) AS week
    FROM first_quotes WHERE date IS NOT NULL
    WINDOW asset AS (PARTITION BY crypto_name ORDER BY date)
),
checks AS (
    SELECT crypto_name, date, open, high, low, close,
        open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 AS non_positive_price,
        high < low AS inverted_range,
        low <= high AND NOT (open BETWEEN low AND high AND close BETWEEN low AND high)
            AS outside_range,
        (price > 3 * before AND price > 3 * after) OR (3 * price < before AND 3 * price < after)
            AS price_spike,
        len([other FOR other IN week IF other = close]) = 7 AS stale_close
    FROM surrounded
)
SELECT crypto_name, date, finding, open, high, low, close
FROM checks UNPIVOT (
    applies FOR finding
    IN (non_positive_price, inverted_range, outside_range, price_spike, stale_close)
)
WHERE applies
"""

SOURCE_RECONCILIATION = f"""
WITH gaps AS (
    SELECT crypto_name, date, ours.row_id, ours.close AS a, theirs.close AS b,
        CASE WHEN a = b THEN 0 ELSE abs(a - b) / greatest(abs(a), abs(b)) END AS gap
    FROM ({build_ctes(CSV_ROWS)} SELECT * FROM first_quotes WHERE date IS NOT NULL) AS theirs
    LEFT JOIN ({CTES} SELECT * FROM first_quotes) AS ours USING (crypto_name, date)
)
SELECT crypto_name, count(row_id) AS shared_days, count(*) - count(row_id) AS new_days,
    count(b) FILTER (row_id IS NOT NULL AND a IS NULL) AS mended_closes,
    count(gap) AS compared_closes, count(*) FILTER (gap > 1e-3) AS differing_closes,
    max(gap) AS largest_gap, max(date) FILTER (gap > 1e-3) AS last_differing_date
FROM gaps GROUP BY crypto_name
"""

LABEL_RESTATEMENTS = f"""
SELECT *, {risk_band("published_volatility")} <> {risk_band("future_volatility_7d")} AS band_changed
FROM ({CTES} SELECT crypto_name, date, future_volatility_7d AS published_volatility FROM labels)
JOIN ({build_ctes(HISTORY_THEN_FEED)} SELECT * FROM labels) USING (crypto_name, date)
WHERE abs(future_volatility_7d - published_volatility) > 1e-9
"""

FEATURE_STORE_BUILD = f"{CTES} SELECT * FROM store"

FEATURE_STORE_FROM_CSV = f"{build_ctes(CSV_ROWS)} SELECT * FROM store"

FEATURE_STORE_UPSERT = f"{build_ctes(HISTORY_THEN_FEED)} SELECT * FROM store"

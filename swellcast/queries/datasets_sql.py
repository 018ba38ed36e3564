"""DuckDB reference SQL for the queries in ``datasets``."""

from swellcast.queries.inputs_sql import FEATURES, CTES, expand_template
from swellcast.schema import LABEL

# Add a placeholder row with a null label per feature, so it appears even with an empty training set.
_CTES = f"""{CTES},
training_values AS (
    SELECT {LABEL} AS label, unnest(
        [{expand_template("{feature: '$', value: CAST($ AS DOUBLE)}", FEATURES)}], recursive := true
    )
    FROM split WHERE subset = 'train'
    UNION ALL BY NAME
    SELECT unnest([{expand_template("'$'", FEATURES)}]) AS feature
)
"""

CHRONOLOGICAL_SPLIT = f"{CTES} SELECT crypto_name, date, row_index, subset FROM split"

TIME_SERIES_FOLDS = f"""{CTES},
folds AS (
    SELECT CAST(unnest(range(5)) AS INT) AS fold, count(*) AS n, count(*) // 6 AS size
    FROM split WHERE subset = 'train'
),
members AS (
    SELECT fold, crypto_name, date, row_index, {LABEL} AS label,
        row_index >= n - (5 - fold) * size AS validates
    FROM folds JOIN split ON row_index < n - (4 - fold) * size
)
SELECT fold,
    count(*) FILTER (NOT validates) AS train_rows,
    count(*) FILTER (validates) AS valid_rows,
    max(date) FILTER (NOT validates) AS train_last_date,
    min(date) FILTER (validates) AS valid_first_date,
    arg_min(crypto_name, row_index) FILTER (validates) AS valid_first_name,
    max(date) FILTER (validates) AS valid_last_date,
    avg(label) FILTER (NOT validates) AS train_mean_label,
    avg(label) FILTER (validates) AS valid_mean_label
FROM members GROUP BY fold
"""

ONE_HOT_ASSETS = f"""{CTES},
vocabulary AS (
    SELECT crypto_name, CAST(row_number() OVER (ORDER BY crypto_name) - 1 AS INT) AS hot_slot
    FROM split WHERE subset = 'train' GROUP BY crypto_name
)
SELECT crypto_name, date, subset, hot_slot,
    (SELECT CAST(count(*) AS INT) FROM vocabulary) AS slot_count
FROM split LEFT JOIN vocabulary USING (crypto_name)
"""

TRAINING_STATISTICS = f"""{_CTES}
SELECT feature, count(value) AS present_rows, count(label) - count(value) AS missing_rows,
    coalesce(avg(value), 0) AS mean,
    CASE WHEN min(value) < max(value) THEN stddev_pop(value) ELSE 1 END AS scale,
    coalesce(median(value), 0) AS median
FROM training_values GROUP BY feature
"""

_OVER_TRAIN_ROWS = "FILTER (subset = 'train') OVER ()"
_STANDARDIZED = f"""($ - coalesce(avg($) {_OVER_TRAIN_ROWS}, 0))
    / CASE WHEN min($) {_OVER_TRAIN_ROWS} < max($) {_OVER_TRAIN_ROWS} THEN stddev_pop($) {_OVER_TRAIN_ROWS} ELSE 1 END AS $"""
STANDARDIZED_FEATURES = f"""{CTES}
SELECT crypto_name, date, subset, {expand_template(_STANDARDIZED, FEATURES)} FROM split
"""

FEATURE_LABEL_CORRELATION = f"""{_CTES}
SELECT feature, count(value) AS pair_rows,
    CASE WHEN min(value) < max(value) AND count(DISTINCT label) FILTER (value IS NOT NULL) > 1
        THEN corr(value, label)
    END AS correlation
FROM training_values GROUP BY feature
"""

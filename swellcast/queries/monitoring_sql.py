"""DuckDB reference SQL for the queries in ``monitoring``."""

from swellcast.queries.inputs_sql import CTES, risk_band, exponential_average
from swellcast.schema import LABEL

_CANDIDATE_CTES = """
WITH attempts AS (
    SELECT *, fold BETWEEN 0 AND 4 AND isfinite(score)
        AND trial_id = max(trial_id) OVER (PARTITION BY search_id, family, candidate, fold)
        AS counts
    FROM search_trials
),
candidates AS (
    SELECT search_id, family, candidate,
        CAST(count(*) FILTER (counts) AS INT) AS scored_folds,
        CASE WHEN scored_folds = 5 THEN avg(score) FILTER (counts) END AS mean_score,
        CASE WHEN scored_folds = 5 THEN stddev_pop(score) FILTER (counts) END AS std_score,
        arg_max(scoring, trial_id) AS scoring, arg_max(params, trial_id) AS params
    FROM attempts GROUP BY search_id, family, candidate
),
ranked AS (
    SELECT *, CASE WHEN mean_score IS NOT NULL THEN CAST(row_number() OVER (
        PARTITION BY search_id, family ORDER BY round(mean_score, 9) DESC NULLS LAST, candidate
    ) AS INT) END AS rank
    FROM candidates
)
"""

CANDIDATE_RANKING = f"{_CANDIDATE_CTES} SELECT * EXCLUDE (scoring, params) FROM ranked"

MODEL_LEADERBOARD = f"""{_CANDIDATE_CTES}
SELECT search_id, family, candidate, scoring, mean_score AS cv_score,
    CASE WHEN scoring = 'neg_rmse' THEN -mean_score END AS cv_rmse, params AS best_params,
    row_number() OVER (
        PARTITION BY search_id
        ORDER BY round(mean_score, 9) DESC, family <> 'hist_gradient_boosting', family
    ) = 1 AS is_best
FROM ranked WHERE rank = 1
"""

_CTES = f"""{CTES},
per_release AS (
    SELECT * FROM finite_forecasts QUALIFY row_number() OVER (
        PARTITION BY model_name, crypto_name, date ORDER BY scored_at DESC, forecast_id DESC
    ) = 1
),
pairs AS (
    SELECT crypto_name, predicted_volatility AS prediction, {LABEL} AS label, return_std_30
    FROM standing JOIN store USING (crypto_name, date) WHERE prediction IS NOT NULL
)
"""

REGRESSION_METRICS = f"""{_CTES},
errors AS (
    SELECT model_name, {LABEL} AS label, predicted_volatility - label AS e
    FROM per_release JOIN labels USING (crypto_name, date) WHERE e IS NOT NULL
)
SELECT model_name, count(*) AS n, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
    CASE WHEN n = 1 THEN NULL
        WHEN count(DISTINCT label) = 1 THEN CAST(mae = 0 AS DOUBLE)
        ELSE 1 - avg(e * e) / var_pop(label)
    END AS r2
FROM errors GROUP BY model_name
"""

CLASSIFICATION_METRICS = f"""{_CTES},
cells AS (
    SELECT model_name, count(*) AS n,
        count(*) FILTER (high_volatility = 0 AND predicted_high = 0) AS tn,
        count(*) FILTER (high_volatility = 0 AND predicted_high = 1) AS fp,
        count(*) FILTER (high_volatility = 1 AND predicted_high = 0) AS fn,
        count(*) FILTER (high_volatility = 1 AND predicted_high = 1) AS tp
    FROM per_release JOIN classes USING (crypto_name, date)
    WHERE predicted_high IN (0, 1) GROUP BY model_name
)
SELECT model_name, n, [[tn, fp], [fn, tp]] AS confusion_matrix, (tp + tn) / n AS accuracy,
    list_avg([tp / nullif(tp + fn, 0), tn / nullif(tn + fp, 0)]) AS balanced_accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    (tp + fn) / n AS positive_rate,
    greatest(tp + fn, tn + fp) / n AS baseline_accuracy_majority
FROM cells
"""

RELEASE_COMPARISON = f"""{_CTES},
successions AS (
    SELECT model_name,
        lag(model_name) OVER (ORDER BY min(scored_at), model_name) AS previous_model_name
    FROM forecasts GROUP BY model_name
),
errors AS (
    SELECT model_name, crypto_name, date, abs(predicted_volatility - {LABEL}) AS e
    FROM per_release JOIN labels USING (crypto_name, date) WHERE e IS NOT NULL
)
SELECT model_name, previous_model_name, count(*) AS shared_bars, avg(e) AS mae,
    avg(previous_e) AS previous_mae, count(*) FILTER (e < previous_e) / count(*) AS closer_share
FROM successions JOIN errors USING (model_name)
JOIN errors AS earlier(previous_model_name, crypto_name, date, previous_e)
    USING (previous_model_name, crypto_name, date)
GROUP BY ALL
"""

VALUE_AT_RISK_BACKTEST = f"""{_CTES},
limits AS (
    SELECT model_name, ln(today.close / tomorrow.close) AS loss,
        unnest([0.95e0, 0.99e0]) AS confidence,
        unnest([1.6448536269514722e0, 2.3263478740408408e0]) * predicted_volatility AS loss_limit
    FROM per_release JOIN (FROM bars WHERE close > 0) AS today USING (crypto_name, date)
    JOIN (FROM bars WHERE close > 0) AS tomorrow
        ON (tomorrow.crypto_name, tomorrow.date) = (today.crypto_name, today.date + 1)
    WHERE predicted_volatility > 0
)
SELECT model_name, confidence, count(*) AS n, avg(loss_limit) AS mean_limit,
    count(*) FILTER (loss > loss_limit) AS breaches, breaches / n AS breach_rate,
    2 * list_sum([
        breaches * ln(nullif(breach_rate, 0) / (1 - confidence)),
        (n - breaches) * ln(nullif(1 - breach_rate, 0) / confidence)
    ]) AS likelihood_ratio,
    likelihood_ratio <= 3.841e0 AS calibrated
FROM limits GROUP BY model_name, confidence
"""

SERVING_SKEW = f"""{_CTES},
compared AS (
    SELECT model_name, bars.date IS NULL AS unknown_bar,
        unnest(['close', 'market_cap']) AS feature,
        unnest([per_release.close, per_release.market_cap]) AS served,
        unnest([bars.close, bars.market_cap]) AS kept
    FROM per_release LEFT JOIN bars USING (crypto_name, date)
),
gaps AS (
    SELECT *, CASE WHEN served = kept THEN 0
        ELSE abs(served - kept) / greatest(abs(served), abs(kept))
    END AS gap
    FROM compared
)
SELECT model_name, feature, count(*) AS forecast_count,
    count(*) FILTER (unknown_bar) AS unknown_bars,
    count(kept) FILTER (served IS NULL) AS missing_when_served, count(gap) AS compared_values,
    count(*) FILTER (gap > 0.001e0) AS differing_values, max(gap) AS largest_gap
FROM gaps GROUP BY model_name, feature
"""

ESTIMATOR_BENCHMARKS = f"""{CTES},
squares AS (
    SELECT *, log_return * log_return AS move,
        CASE WHEN 0 < low AND low <= open AND open <= high AND low <= close AND close <= high
            THEN [pow(ln(high / low), 2), pow(ln(close / open), 2)]
        END AS shape
    FROM store
),
estimates AS (
    SELECT crypto_name, date, {LABEL} AS label,
        return_std_7 AS last_week, return_std_30 AS last_month,
        sqrt({exponential_average("move", "0.06e0")}) AS exponential,
        sqrt(avg(shape[1]) OVER fortnight / ln(16)) AS parkinson,
        sqrt(avg(shape[1] / 2 - (ln(4) - 1) * shape[2]) OVER fortnight) AS garman_klass
    FROM squares
    WINDOW asset AS (PARTITION BY crypto_name ORDER BY date), fortnight AS (asset ROWS 13 PRECEDING)
),
tested AS (
    SELECT estimates.* FROM estimates JOIN split USING (crypto_name, date)
    WHERE subset = 'test' AND last_week + exponential + parkinson IS NOT NULL
),
figures AS (
    SELECT estimator, count(*) AS n, sqrt(avg(pow(estimate - label, 2))) AS rmse,
        avg(abs(estimate - label)) AS mae,
        CASE WHEN n > 1 THEN 1 - rmse * rmse / var_pop(label) END AS r2
    FROM tested UNPIVOT (
        estimate FOR estimator IN (last_week, last_month, exponential, parkinson, garman_klass)
    )
    GROUP BY estimator
)
SELECT CAST(row_number() OVER (ORDER BY mae, estimator) AS INT) AS rank, *,
    (SELECT count(*) FROM split WHERE subset = 'test') - n AS skipped_rows
FROM figures
"""

ASSET_FORECAST_SKILL = f"""{_CTES}
SELECT crypto_name, count(*) AS n, avg(prediction - label) AS bias,
    sqrt(avg(pow(prediction - label, 2))) AS rmse,
    sqrt(avg(pow(coalesce(return_std_30, 0) - label, 2))) AS naive_rmse,
    CASE WHEN naive_rmse >= 1e-12 THEN 1 - rmse / naive_rmse END AS skill
FROM pairs GROUP BY crypto_name
"""

RISK_BAND_CONFUSION = f"""{_CTES},
cells AS (
    SELECT predicted_band, unnest(names) AS realized_band
    FROM (
        SELECT ['Calm seas', 'Keep watch', 'High alert'] AS names, unnest(names) AS predicted_band
    )
),
banded AS (
    SELECT {risk_band("prediction")} AS predicted_band, {risk_band("label")} AS realized_band, label
    FROM pairs
)
SELECT predicted_band, realized_band, count(label) AS n,
    n / nullif(sum(n) OVER (PARTITION BY predicted_band), 0) AS share
FROM cells LEFT JOIN banded USING (predicted_band, realized_band)
GROUP BY predicted_band, realized_band
"""

ALERT_THRESHOLD_SWEEP = f"""{_CTES},
levels AS (SELECT threshold, count(*) AS view_count FROM settings GROUP BY threshold)
SELECT threshold, view_count,
    count(*) FILTER (prediction >= threshold) AS alerts,
    count(*) FILTER (label >= threshold) AS events,
    count(*) FILTER (prediction >= threshold AND label >= threshold) AS hits,
    coalesce(hits / nullif(alerts, 0), 0) AS precision,
    coalesce(hits / nullif(events, 0), 0) AS recall
FROM levels LEFT JOIN pairs ON greatest(prediction, label) >= threshold
GROUP BY threshold, view_count
"""

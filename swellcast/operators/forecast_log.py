"""Query the forecast log, which may contain multiple forecasts per bar and duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from swellcast.functions.formulas import nullify_non_finite
from swellcast.schema import ASSET, BAR_KEY, DATE, PREDICTED_CLASS, SCORE

# Deduplication sort key: for each bar, the forecast with the greatest key is kept.
RECENCY_COLUMNS = ["scored_at", "forecast_id"]


def _get_latest_per_key(
    log_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return ``columns`` from the latest row per key, replacing NaN and infinities with null.

    Uses an aggregation so that hot keys are partially aggregated in each task before the shuffle.
    """
    latest_expr = (
        f"max_by(struct({', '.join(columns)}), struct({', '.join(order_by)})) AS newest"
    )
    return nullify_non_finite(
        log_df.groupBy(*keys).agg(expr(latest_expr)).select(*keys, "newest.*"), columns
    )


def deduplicate_forecasts(
    log_df: DataFrame, columns: Sequence[str] = (SCORE,), per: Sequence[str] = ()
) -> DataFrame:
    """Keep the latest forecast per bar, across models unless ``per`` includes ``model_name``."""
    return _get_latest_per_key(log_df, [*per, *BAR_KEY], RECENCY_COLUMNS, columns)


def get_latest_forecasts_by_key(
    log_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` of the latest forecast for each key's latest date, even if unscored."""
    return _get_latest_per_key(log_df, keys, [DATE, *RECENCY_COLUMNS], columns)


def get_latest_forecasts(log_df: DataFrame) -> DataFrame:
    """Return the latest forecast for each asset."""
    return get_latest_forecasts_by_key(
        log_df, [ASSET], [DATE, "model_name", "close", "market_cap", SCORE]
    )


def join_scores_to_outcomes(
    log_df: DataFrame, outcomes: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Join deduplicated forecasts with a non-null score to ``outcomes`` on the bar key."""
    scores = deduplicate_forecasts(log_df, [SCORE], per).filter(f"{SCORE} IS NOT NULL")
    return scores.join(outcomes, BAR_KEY)


def join_classes_to_outcomes(
    log_df: DataFrame, outcomes: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Join deduplicated forecasts with a valid predicted class to ``outcomes`` on the bar key."""
    predictions = deduplicate_forecasts(log_df, [PREDICTED_CLASS], per).filter(
        f"{PREDICTED_CLASS} IN (0, 1)"
    )
    return predictions.join(outcomes, BAR_KEY)

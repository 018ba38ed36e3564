"""Evaluate logged hyperparameter searches and forecasts."""

from pyspark.sql import DataFrame, SparkSession

from swellcast.operators import (
    forecast_log,
    losses,
    metrics,
    plausibility,
    portfolio,
    releases,
    risk,
    trials,
)
from swellcast.operators.estimators import ESTIMATORS, rank_estimators
from swellcast.operators.indicators import (
    FORWARD_LABEL,
    RETURN_VOLATILITY,
    with_indicators,
)
from swellcast.operators.labels import filter_labelled
from swellcast.operators.splits import chronological_split
from swellcast.queries import inputs
from swellcast.runtime import materialize, scratch_path
from swellcast.schema import BAR_KEY, LABEL
from swellcast.sources import tables
from swellcast.sources.outputs import write_json, write_table

_RELEASE_KEY = [releases.RELEASE]


def _load_scores_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts_df = tables.forecasts(spark, data_dir)
    return forecast_log.join_scores_to_outcomes(
        forecasts_df, inputs.labels(spark, data_dir)
    )


def candidate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidates of each logged search by cross-validation score."""
    return trials.rank_candidates(tables.search_trials(spark, data_dir))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged search's best candidate per family and overall; also write JSON."""
    leaderboard_df = materialize(
        trials.leaderboard(tables.search_trials(spark, data_dir)), "leaderboard"
    )
    write_json(
        trials.search_outcomes(leaderboard_df), scratch_path(spark, "search-outcomes")
    )
    return leaderboard_df


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each release's error metrics against realized volatility and write them as JSON."""
    forecasts_df = tables.forecasts(spark, data_dir)
    labels_df = inputs.labels(spark, data_dir)
    metrics_df = metrics.regression_metrics(
        forecast_log.join_scores_to_outcomes(forecasts_df, labels_df, _RELEASE_KEY),
        _RELEASE_KEY,
    )
    return write_json(metrics_df, scratch_path(spark, "regression-metrics"))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each release's high-volatility classification metrics and write them as JSON."""
    forecasts_df = tables.forecasts(spark, data_dir)
    classes_df = inputs.labels_with_class(spark, data_dir)
    joined_df = forecast_log.join_classes_to_outcomes(
        forecasts_df, classes_df, _RELEASE_KEY
    )
    metrics_df = metrics.classification_metrics(joined_df, _RELEASE_KEY)
    return write_json(metrics_df, scratch_path(spark, "classification-metrics"))


def release_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each release with the previous one on the bars that both scored."""
    forecasts_df = tables.forecasts(spark, data_dir)
    labels_df = inputs.labels(spark, data_dir)
    return releases.compare_releases(forecasts_df, labels_df)


def value_at_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each release's daily value-at-risk limits against their expected breach rates."""
    forecasts_df = tables.forecasts(spark, data_dir)
    bars_df = inputs.bars(spark, data_dir)
    joined_df = forecast_log.join_scores_to_outcomes(
        forecasts_df, losses.compute_next_day_returns(bars_df), _RELEASE_KEY
    )
    return losses.backtest_value_at_risk(joined_df, _RELEASE_KEY)


def rebalancing_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest daily rebalancing on point-in-time forecasts against an equal-weight portfolio."""
    holdings_df = portfolio.compute_holdings(
        inputs.bars(spark, data_dir), tables.forecasts(spark, data_dir)
    )
    return portfolio.compute_cumulative_growth(
        write_table(holdings_df, scratch_path(spark, "weights"))
    )


def serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew in each release's logged input features."""
    forecasts_df = tables.forecasts(spark, data_dir)
    served_df = forecast_log.deduplicate_forecasts(
        forecasts_df, plausibility.LOGGED_INPUTS, _RELEASE_KEY
    )
    return plausibility.compute_serving_skew(
        served_df, inputs.bars(spark, data_dir), _RELEASE_KEY
    )


def estimator_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hold-out errors for five baseline estimators that require no training."""
    estimates_df = with_indicators(
        inputs.bars(spark, data_dir), ESTIMATORS, FORWARD_LABEL
    )
    labelled_df = filter_labelled(estimates_df).select(
        *BAR_KEY, LABEL, *ESTIMATORS.columns
    )
    return rank_estimators(
        chronological_split(materialize(labelled_df, "estimates")).test
    )


def asset_forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each asset's logged forecasts with a naive trailing-volatility baseline."""
    bars_df = inputs.bars(spark, data_dir)
    outcomes_df = filter_labelled(
        with_indicators(bars_df, RETURN_VOLATILITY, FORWARD_LABEL)
    )
    forecasts_df = tables.forecasts(spark, data_dir)
    return metrics.compute_forecast_skill(
        forecast_log.join_scores_to_outcomes(forecasts_df, outcomes_df)
    )


def risk_band_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of predicted versus realized risk bands."""
    return metrics.compute_band_confusion_matrix(
        _load_scores_with_labels(spark, data_dir)
    )


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert counts, precision and recall for each user-selected threshold."""
    thresholds_df = risk.threshold_usage(tables.dashboard_views(spark, data_dir))
    return metrics.sweep_thresholds(
        _load_scores_with_labels(spark, data_dir), thresholds_df
    )

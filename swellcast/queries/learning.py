"""Fit, tune, explain and serve models on the full history in a data directory.

Queries use all rows and limit cost through ``budget``. The default validates on all five folds and
selects the number of trees on later rows, up to its limit; ``FULL_BUDGET`` removes the limits.
"""

from pyspark.sql import DataFrame, SparkSession

from swellcast.functions.formulas import with_formulas
from swellcast.models import boosting, garch, search, validation
from swellcast.models.boosting import CLASSIFICATION, REGRESSION, Model, TreeParams
from swellcast.models.intervals import RangeModel
from swellcast.models.search import FULL_BUDGET, STANDARD_BUDGET, SearchBudget
from swellcast.models.term_structure import term_structure
from swellcast.models.validation import fit_validated
from swellcast.operators.indicators import FORWARD_LABEL, with_indicators
from swellcast.operators.labels import (
    compute_class_threshold,
    filter_labelled,
    with_class,
)
from swellcast.operators.metrics import compute_cutoff_curve
from swellcast.operators.splits import Split, chronological_split
from swellcast.plans import full_run, serving, training
from swellcast.plans.model_releases import ModelReleases
from swellcast.queries import inputs
from swellcast.runtime import materialize, scratch_path
from swellcast.schema import BAR_KEY, CLASS, LABEL, SCORE
from swellcast.sources import tables
from swellcast.sources.outputs import create_report_df
from swellcast.sources.store import read_store

_SEARCH_COLUMNS = """
    train_rows bigint, draws int, folds int, max_rounds int, candidate_scores array<double>
"""


def get_default_tree_params(budget: SearchBudget) -> TreeParams:
    """Return the default regressor hyperparameters, with boosting rounds capped by ``budget``."""
    return boosting.HISTOGRAM_TREES.limited_to(budget.max_rounds)


def _build_regression_split(spark: SparkSession, data_dir: str) -> Split:
    return chronological_split(inputs.store(spark, data_dir))


def _build_classification_split(spark: SparkSession, data_dir: str) -> Split:
    store = inputs.store(spark, data_dir)
    return chronological_split(with_class(store, compute_class_threshold(store)))


def _predict_hold_out(
    split: Split, params: TreeParams, budget: SearchBudget
) -> DataFrame:
    model = fit_validated(split.train, REGRESSION, params.limited_to(budget.max_rounds))
    return model.predict(split.test).selectExpr(
        *BAR_KEY, LABEL, SCORE, f"{model.rounds} AS rounds"
    )


def fit_and_save_regressor(store: DataFrame, budget: SearchBudget) -> str:
    """Fit the default regressor on the store's training split, save it and return its path."""
    path = scratch_path(store.sparkSession, "model")
    fit_validated(
        chronological_split(store).train, REGRESSION, get_default_tree_params(budget)
    ).save(path)
    return path


def _prepare_store_and_model(
    spark: SparkSession, data_dir: str, budget: SearchBudget
) -> tuple[DataFrame, Model]:
    store = inputs.store(spark, data_dir)
    return store, Model.load(spark, fit_and_save_regressor(store, budget))


def boosted_regression(
    spark: SparkSession, data_dir: str, budget: SearchBudget = STANDARD_BUDGET
) -> DataFrame:
    """Predict next week's volatility on the hold-out set with gradient-boosted trees."""
    return _predict_hold_out(
        _build_regression_split(spark, data_dir), boosting.HISTOGRAM_TREES, budget
    )


def subsampled_boosted_regression(
    spark: SparkSession, data_dir: str, budget: SearchBudget = STANDARD_BUDGET
) -> DataFrame:
    """Predict on the hold-out set with shallower trees, each fitted on a random 80% subsample."""
    return _predict_hold_out(
        _build_regression_split(spark, data_dir), boosting.SUBSAMPLED_TREES, budget
    )


def boosted_classification(
    spark: SparkSession, data_dir: str, budget: SearchBudget = STANDARD_BUDGET
) -> DataFrame:
    """Predict the high-volatility class and its probability on the hold-out set."""
    split = _build_classification_split(spark, data_dir)
    params = boosting.CLASSIFIER_TREES.limited_to(budget.max_rounds)
    model = fit_validated(split.train, CLASSIFICATION, params)
    return model.predict(split.test).selectExpr(
        *BAR_KEY, CLASS, *CLASSIFICATION.outputs, f"{model.rounds} AS rounds"
    )


def classifier_cutoffs(
    spark: SparkSession, data_dir: str, budget: SearchBudget = STANDARD_BUDGET
) -> DataFrame:
    """Evaluate false positives, false negatives and calibration at 20 probability cutoffs."""
    return compute_cutoff_curve(boosted_classification(spark, data_dir, budget))


def tune_regression(
    spark: SparkSession, data_dir: str, budget: SearchBudget = STANDARD_BUDGET
) -> DataFrame:
    """Report CV scores and best parameters per regression family, and flag the best family."""
    split = _build_regression_split(spark, data_dir)
    search_result = search.random_search(
        split.train, search.NEG_RMSE, search.REGRESSION_FAMILIES, budget
    )
    report_rows = [
        {
            "family": family.name,
            "train_rows": split.train_rows,
            **family.spending(),
            "candidate_scores": [-score for score in family.scores],
            "cv_rmse": -family.best_score,
            "best_params": family.best_params.as_map(),
            "is_best": family is search_result.winner,
        }
        for family in search_result.families
    ]
    result_schema = "cv_rmse double, best_params map<string, double>, is_best boolean"
    return create_report_df(
        spark, report_rows, f"family string, {_SEARCH_COLUMNS}, {result_schema}"
    )


def tune_classification(
    spark: SparkSession, data_dir: str, budget: SearchBudget = STANDARD_BUDGET
) -> DataFrame:
    """Tune the classifier and report its CV scores and best parameters."""
    split = _build_classification_split(spark, data_dir)
    family = search.random_search(
        split.train, search.BALANCED_ACCURACY, [search.CLASSIFIER_FAMILY], budget
    ).winner
    report_row = {
        "train_rows": split.train_rows,
        **family.spending(),
        "candidate_scores": family.scores,
        "cv_balanced_accuracy": family.best_score,
        "best_params": family.best_params.as_map(),
    }
    result_schema = "cv_balanced_accuracy double, best_params map<string, double>"
    return create_report_df(spark, [report_row], f"{_SEARCH_COLUMNS}, {result_schema}")


def resumable_search(
    spark: SparkSession, data_dir: str, budget: SearchBudget = SearchBudget(draws=20)
) -> DataFrame:
    """Fit candidates (20 by default) on five folds with early stopping; return one row per fit."""
    store_path = inputs.write_feature_store(spark, data_dir)
    output_path = scratch_path(spark, "search")
    return training.search_histogram_trees(spark, store_path, output_path, budget)


def scheduled_retraining(
    spark: SparkSession, data_dir: str, budget: SearchBudget = FULL_BUDGET
) -> DataFrame:
    """Train on the history, retrain per feed month, and promote each regressor that is no worse."""
    releases = ModelReleases(
        spark, scratch_path(spark, "releases"), get_default_tree_params(budget)
    )
    return releases.catch_up(
        tables.raw_bars(spark, data_dir), tables.bar_updates(spark, data_dir)
    )


def train_regressor(
    spark: SparkSession, data_dir: str, budget: SearchBudget = STANDARD_BUDGET
) -> DataFrame:
    """Run the regression job (tune, evaluate, save, compute importances) and return its metrics."""
    metrics_df = training.train_regressor(
        spark,
        inputs.write_feature_store(spark, data_dir),
        scratch_path(spark, "regressor"),
        budget,
    )
    leaderboard_expr = (
        "transform(leaderboard, entry -> struct(entry.model, entry.cv_rmse))"
    )
    return with_formulas(metrics_df, {"leaderboard": leaderboard_expr}).selectExpr(
        "* EXCEPT (rmse, mae, r2)", "rmse", "mae", "r2"
    )


def train_classifier(
    spark: SparkSession, data_dir: str, budget: SearchBudget = STANDARD_BUDGET
) -> DataFrame:
    """Run the classification job (label, tune, evaluate, save) and return its metrics."""
    metrics_df = training.train_classifier(
        spark,
        inputs.write_feature_store(spark, data_dir),
        scratch_path(spark, "classifier"),
        budget,
    )
    return metrics_df.drop("label", "budget")


def permutation_importance(
    spark: SparkSession, data_dir: str, budget: SearchBudget = STANDARD_BUDGET
) -> DataFrame:
    """Measure the drop in the regressor's hold-out score when each feature is permuted."""
    split = _build_regression_split(spark, data_dir)
    model = fit_validated(split.train, REGRESSION, get_default_tree_params(budget))
    return training.write_importances(
        model, split.test, scratch_path(spark, "importances")
    )


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, budget: SearchBudget = STANDARD_BUDGET
) -> DataFrame:
    """Predict five consecutive periods, each with a model fitted only on earlier rows."""
    return validation.walk_forward(
        _build_regression_split(spark, data_dir).train, get_default_tree_params(budget)
    )


def early_stopping_curve(
    spark: SparkSession, data_dir: str, budget: SearchBudget = STANDARD_BUDGET
) -> DataFrame:
    """Return training and validation loss per round, up to early stopping or the budget limit."""
    return validation.learning_curve(
        _build_regression_split(spark, data_dir).train, get_default_tree_params(budget)
    )


def quantile_forecast(
    spark: SparkSession, data_dir: str, budget: SearchBudget = STANDARD_BUDGET
) -> DataFrame:
    """Predict the 10th, 50th and 90th percentiles of next week's volatility per hold-out row."""
    split = _build_regression_split(spark, data_dir)
    quantiles_df = RangeModel.fit(split.train, get_default_tree_params(budget)).predict(
        split.test
    )
    return quantiles_df.select(*BAR_KEY, LABEL, "q10", "q50", "q90")


def volatility_term_structure(
    spark: SparkSession, data_dir: str, budget: SearchBudget = STANDARD_BUDGET
) -> DataFrame:
    """Forecast each asset's volatility over its next 3, 7, 14 and 30 bars."""
    return term_structure(inputs.bars(spark, data_dir), get_default_tree_params(budget))


def garch_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict on the hold-out set with a per-asset GARCH model that uses only closing prices."""
    states_df = filter_labelled(
        with_indicators(inputs.bars(spark, data_dir), garch.STATE, FORWARD_LABEL)
    )
    materialized_df = materialize(
        states_df.select(*BAR_KEY, LABEL, *garch.STATE.columns), "garch-states"
    )
    split = chronological_split(materialized_df)
    forecasts_df = garch.fit(split.train).predict(split.test)
    return forecasts_df.select(
        *BAR_KEY, LABEL, SCORE, "alpha", "beta", "fitted_returns"
    )


def batch_score(
    spark: SparkSession, data_dir: str, budget: SearchBudget = STANDARD_BUDGET
) -> DataFrame:
    """Score all bars, including unlabelled ones, with a saved and reloaded regressor."""
    features_df = inputs.materialize_features(spark, data_dir)
    model_path = fit_and_save_regressor(filter_labelled(features_df), budget)
    return serving.score_rows(features_df, model_path, scratch_path(spark, "scores"))


def risk_dashboard_refresh(
    spark: SparkSession, data_dir: str, budget: SearchBudget = STANDARD_BUDGET
) -> DataFrame:
    """Run the serving job to score and rank each asset's latest feature store row."""
    store_path = inputs.write_feature_store(spark, data_dir)
    model_path = fit_and_save_regressor(read_store(spark, store_path), budget)
    output_path = scratch_path(spark, "dashboard")
    return serving.refresh_dashboard(spark, store_path, model_path, output_path)


def scored_asset_history(
    spark: SparkSession, data_dir: str, budget: SearchBudget = STANDARD_BUDGET
) -> DataFrame:
    """Build each dashboard view's drill-down using a saved model instead of logged forecasts."""
    store, model = _prepare_store_and_model(spark, data_dir, budget)
    return serving.scored_view_histories(
        store, model, tables.dashboard_views(spark, data_dir)
    )


def scored_trend(
    spark: SparkSession, data_dir: str, budget: SearchBudget = STANDARD_BUDGET
) -> DataFrame:
    """Return each asset's last 180 labels and a saved model's predictions in long format."""
    return serving.scored_trend(*_prepare_store_and_model(spark, data_dir, budget))


def scored_recent_rows(
    spark: SparkSession, data_dir: str, budget: SearchBudget = STANDARD_BUDGET
) -> DataFrame:
    """Return the close, saved-model prediction and label for each asset's last 20 store rows."""
    return serving.scored_recent_rows(
        *_prepare_store_and_model(spark, data_dir, budget)
    )


def forecast_explanations(
    spark: SparkSession, data_dir: str, budget: SearchBudget = STANDARD_BUDGET
) -> DataFrame:
    """Return the three features with the largest effect on each dashboard asset's forecast."""
    store_path = inputs.write_feature_store(spark, data_dir)
    train_df = chronological_split(read_store(spark, store_path)).train
    model = fit_validated(train_df, REGRESSION, get_default_tree_params(budget))
    return serving.explain_latest(spark, store_path, model)


def full_run_with_restart(
    spark: SparkSession, data_dir: str, budget: SearchBudget = STANDARD_BUDGET
) -> DataFrame:
    """Stop the pipeline after profiling, resume it, rerun it as a no-op and return the run log."""
    source_path = tables.get_table_path(data_dir, "bar_files")
    output_path = scratch_path(spark, "full-run")
    run_options = {"source_is_table": True, "params": get_default_tree_params(budget)}
    for stop_after in ("profile", "score", "score"):
        run_log_df = full_run.run_all(
            spark, source_path, output_path, stop_after=stop_after, **run_options
        )
    return run_log_df

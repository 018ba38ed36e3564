"""Out-of-time model validation: early stopping, holdout metrics and walk-forward backtesting."""

import dataclasses
import functools
import math

from pyspark.sql import DataFrame

from swellcast.functions.formulas import double
from swellcast.models.asset_codes import AssetEncoding
from swellcast.models.boosting import (
    CLASSIFICATION,
    HISTOGRAM_TREES,
    REGRESSION,
    Model,
    Task,
    TreeParams,
    best_round,
    fit_model,
    choose_fit_parallelism,
    prepared_set,
    needs_single_fit,
    training_set,
)
from swellcast.models.calibration import best_sharpness
from swellcast.models.preparation import Preprocessor
from swellcast.operators.metrics import regression_metrics
from swellcast.operators.splits import (
    FOLDS,
    Split,
    TimeSeriesSplitter,
    build_expanding_folds,
)
from swellcast.runtime import run_concurrently
from swellcast.schema import BAR_KEY, LABEL, SCORE
from swellcast.sources.outputs import create_report_df

# Prevents a noisy validation period from reducing a model to a single tree.
MIN_ROUNDS = 5

_CURVE_SCHEMA = """
    round int, fit_rows bigint, valid_rows bigint, fit_loss double, valid_loss double,
    round_limit int, is_best boolean
"""


def _split_validation(train: DataFrame) -> Split:
    splitter = TimeSeriesSplitter(train)
    return splitter.holding_out(math.ceil(splitter.row_count / 10))


def _tune_rounds_and_sharpness(
    split: Split,
    task: Task,
    params: TreeParams,
    encoding: AssetEncoding,
    fewest_rounds: int,
) -> tuple[int, float]:
    """Fit on ``split.train`` and tune the tree count and sharpness on ``split.test``."""
    with training_set(split.train, task, encoding) as train_set:
        valid_df = train_set.preparation.vectorize(split.test)
        model, losses = train_set.fit_until_stalled(params, valid_df)
        params = params.limited_to(max(best_round(losses), fewest_rounds))
        if task is not CLASSIFICATION:
            return params.n_estimators, 1.0
        model = model if model.rounds >= params.n_estimators else train_set.fit(params)
        predictions = model.first_rounds(params.n_estimators).predict_vectors(valid_df)
        return params.n_estimators, best_sharpness(predictions)


def fit_validated(
    train: DataFrame,
    task: Task = REGRESSION,
    params: TreeParams = HISTOGRAM_TREES,
    encoding: AssetEncoding = AssetEncoding.MEAN_TARGET,
    fewest_rounds: int = MIN_ROUNDS,
) -> Model:
    """Tune the tree count on the latest 10% of rows, then fit on the full training set.

    The tree count ranges from ``fewest_rounds`` to ``params.n_estimators``. The same validation
    set is used to calibrate a classifier's probabilities.

    The final preprocessor does not depend on the tree count, so it is fitted concurrently with
    tuning. So is the final model, if it has few trees and there is enough memory for both fits;
    it is then truncated to the tuned count.
    """
    if params.n_estimators <= fewest_rounds and task is not CLASSIFICATION:
        return fit_model(train, task, params, encoding)
    spark = train.sparkSession
    split = _split_validation(train)
    tune = functools.partial(
        _tune_rounds_and_sharpness, split, task, params, encoding, fewest_rounds
    )

    def prefit_on_full_set() -> tuple[Preprocessor, Model | None]:
        fitted_preprocessor = Preprocessor.fit(train, task.target, encoding)
        parallelism = choose_fit_parallelism(
            spark,
            fitted_preprocessor.train_rows,
            values=fitted_preprocessor.vector_size,
        )
        if parallelism == 1 or not needs_single_fit(params):
            return fitted_preprocessor, None
        with prepared_set(train, task, fitted_preprocessor) as full_set:
            return fitted_preprocessor, full_set.fit(params)

    (rounds, sharpness), (preprocessor, model) = run_concurrently(
        spark, [tune, prefit_on_full_set]
    )
    if model is None:
        with prepared_set(train, task, preprocessor) as full_set:
            model = full_set.fit(params.limited_to(rounds))
    return dataclasses.replace(model.first_rounds(rounds), sharpness=sharpness)


def holdout_metrics(model: Model, split: Split) -> dict[str, float]:
    """Return a regressor's test metrics and the baseline MAE of predicting the training mean."""

    def compute_baseline_mae() -> float:
        mean_label = split.train.selectExpr(f"avg({LABEL})").first()[0]
        return split.test.selectExpr(
            f"avg(abs({LABEL} - {double(mean_label)}))"
        ).first()[0]

    metrics_df = regression_metrics(model.predict(split.test))
    baseline_mae, metrics = run_concurrently(
        metrics_df.sparkSession, [compute_baseline_mae, metrics_df.first]
    )
    return {
        "train_rows": split.train_rows,
        "test_rows": split.test_rows,
        "baseline_mae": baseline_mae,
        **metrics.asDict(),
    }


def walk_forward(
    train: DataFrame, params: TreeParams = HISTOGRAM_TREES, num_folds: int = FOLDS
) -> DataFrame:
    """Predict each fold's test rows with a model and preprocessor fitted on earlier rows only."""
    splits = build_expanding_folds(train, num_folds)
    fit_tasks = [
        functools.partial(fit_validated, split.train, REGRESSION, params)
        for split in splits
    ]
    spark = train.sparkSession
    # fit_validated may hold two copies of its training data at once.
    models = run_concurrently(
        spark, fit_tasks, choose_fit_parallelism(spark, 2 * splits[-1].train_rows)
    )
    predictions = (
        model.predict(split.test).selectExpr(
            *BAR_KEY,
            f"{fold} AS fold",
            f"{split.train_rows}L AS fold_train_rows",
            LABEL,
            SCORE,
        )
        for fold, (split, model) in enumerate(zip(splits, models))
    )
    return functools.reduce(DataFrame.unionByName, predictions)


def learning_curve(
    train: DataFrame, params: TreeParams = HISTOGRAM_TREES, expected_rounds: int = 0
) -> DataFrame:
    """Return the training and validation loss for each boosting round until early stopping.

    The latest 10% of rows form the validation set. ``expected_rounds``, such as the length of a
    curve on similar data, is only a hint to reduce the number of fits.
    """
    split = _split_validation(train)
    with training_set(split.train, REGRESSION) as train_set:
        valid_df = train_set.preparation.vectorize(split.test)
        model, valid_losses = train_set.fit_until_stalled(
            params, valid_df, expected_rounds
        )
        train_losses = model.loss_per_round(train_set.examples)
    best_num_trees = best_round(valid_losses)
    curve = [
        {
            "round": num_trees,
            "fit_rows": split.train_rows,
            "valid_rows": split.test_rows,
            "fit_loss": train_loss,
            "valid_loss": valid_loss,
            "round_limit": params.n_estimators,
            "is_best": num_trees == best_num_trees,
        }
        for num_trees, (train_loss, valid_loss) in enumerate(
            zip(train_losses, valid_losses), start=1
        )
    ]
    return create_report_df(train.sparkSession, curve, _CURVE_SCHEMA)

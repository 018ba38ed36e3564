"""Fits on blocks of bins give the models that MLlib does. All rows are made up for the tests."""

import dataclasses

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor

from swellcast.models import bins, boosting, histograms, validation
from swellcast.models.boosting import CLASSIFICATION, TreeParams, fit_model
from swellcast.models.explanation import explain_forecasts
from swellcast.operators.labels import with_class
from swellcast.operators.metrics import compute_cutoff_curve
from swellcast.runtime import materialize
from swellcast.schema import ASSET, LABEL
from tests.comparison import assert_same_rows

TREE_PARAMS = TreeParams(max_depth=3, n_estimators=3, learning_rate=0.5)


@pytest.fixture(scope="module")
def rows(spark):
    """Return more rows than are sampled for bin thresholds, with nulls, ties, zeros and a constant."""
    synthetic_df = spark.range(24_000, numPartitions=2).selectExpr(
        f"string(id % 30) AS {ASSET}",
        "date_add(DATE'2021-01-01', int(id DIV 30)) AS date",
        "if(id % 7 = 0, NULL, exp(randn(1))) AS close",
        "double(id * 53 % 11 - 4) AS market_cap",
        "1D AS constant",
        f"coalesce(close, 3) / 50 + abs(market_cap) / 90 + id % 30 / 700 + rand(2) / 20 AS {LABEL}",
    )
    return materialize(synthetic_df, "examples")


@pytest.fixture(scope="module")
def some(rows):
    return rows.filter("dayofmonth(date) = 1 AND month(date) < 4")


@pytest.fixture
def both_ways(monkeypatch):
    """Return a helper that runs a function with MLlib training, then with binned training only."""

    def run_both_trainers(func):
        monkeypatch.setattr(boosting, "TASK_ROWS", 5_000)
        mllib_result = func()
        monkeypatch.setattr(boosting, "UNBINNED_ROWS", 0)
        monkeypatch.setattr(bins, "FEWEST_TASK_ROWS", 8_000)
        for estimator in (GBTRegressor, GBTClassifier):
            monkeypatch.setattr(estimator, "fit", None)
        return mllib_result, func()

    return run_both_trainers


@pytest.mark.parametrize(
    "changes", [{"max_depth": 6}, {"max_bins": 300}, {"min_samples_leaf": 13_000}]
)
def test_regressor_predictions_match_mllib(rows, some, both_ways, monkeypatch, changes):
    monkeypatch.setattr(histograms, "CHECKPOINT_TREES", 1)
    params = dataclasses.replace(TREE_PARAMS, **changes)
    assert_same_rows(
        *both_ways(lambda: fit_model(rows, params=params).predict(some).toArrow())
    )


def test_feature_importances_and_explanations_match_mllib(rows, some, both_ways):
    mllib_model, binned_model = both_ways(lambda: fit_model(rows, params=TREE_PARAMS))
    expected = mllib_model.trees.featureImportances.toArray()
    assert binned_model.trees.featureImportances.toArray() == pytest.approx(expected)
    assert_same_rows(
        *(
            explain_forecasts(model, some).toArrow()
            for model in (mllib_model, binned_model)
        )
    )


def test_classifier_probabilities_match_mllib(rows, some, both_ways):
    train_df = with_class(rows, 0.15)
    models = both_ways(lambda: fit_model(train_df, CLASSIFICATION, TREE_PARAMS))
    assert_same_rows(*(model.predict(some).toArrow() for model in models))


def test_calibrated_classifier_cutoffs_match_mllib(rows, some, both_ways):
    train_df = with_class(rows, 0.15)
    test_df = with_class(some, 0.15)
    models = both_ways(
        lambda: validation.fit_validated(train_df, CLASSIFICATION, TREE_PARAMS)
    )
    assert_same_rows(
        *(compute_cutoff_curve(model.predict(test_df)).toArrow() for model in models)
    )


def test_multi_stage_merge_matches_mllib_without_leaking_cached_rdds(
    spark, rows, both_ways, monkeypatch
):
    monkeypatch.setattr(histograms, "DIRECT_MERGE_TASKS", 1)
    build_blocks = bins.binned_blocks
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    monkeypatch.setattr(
        boosting, "binned_blocks", lambda *args: build_blocks(*args).repartition(9)
    )

    def fit_and_predict():
        cached_before = set(get_cached_rdds())
        model = fit_model(rows, params=TREE_PARAMS)
        assert set(get_cached_rdds()) <= cached_before
        return model.predict(rows).toArrow()

    assert_same_rows(*both_ways(fit_and_predict))


def test_row_subsampling_matches_mllib(rows, some, both_ways):
    params = dataclasses.replace(TREE_PARAMS, subsample=0.8)
    assert_same_rows(
        *both_ways(lambda: fit_model(rows, params=params).predict(some).toArrow())
    )


def test_learning_curve_matches_mllib(rows, both_ways):
    assert_same_rows(
        *both_ways(lambda: validation.learning_curve(rows, TREE_PARAMS).toArrow())
    )

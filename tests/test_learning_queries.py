"""Tests that ML queries return the expected rows and beat simple baselines on held-out data."""

import numpy as np
import pytest

from swellcast.models.search import QUICK_BUDGET, SearchBudget
from swellcast.queries import dashboard, inputs, learning
from swellcast.schema import LABEL, SCORE
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def train_labels(split):
    """Return the training labels in chronological order."""
    return split.train.orderBy("date", "crypto_name").toPandas()[LABEL]


def _mae(rows, prediction):
    return (rows[LABEL] - prediction).abs().mean(skipna=False)


@pytest.mark.parametrize(
    "query", [learning.boosted_regression, learning.subsampled_boosted_regression]
)
def test_regressors_beat_mean_baseline(spark, data_dir, split, train_labels, query):
    rows = query(spark, data_dir, QUICK_BUDGET).toPandas()
    assert len(rows) == split.test_rows
    assert _mae(rows, rows[SCORE]) < _mae(rows, train_labels.mean())


def test_classifier_beats_random_baseline(spark, data_dir, split):
    rows = learning.boosted_classification(spark, data_dir, QUICK_BUDGET).toPandas()
    assert len(rows) == split.test_rows
    assert rows.probability.between(0, 1).all()
    assert (rows.predicted_high == (rows.probability > 0.5)).all()
    recalls = (
        (rows.predicted_high == rows.high_volatility)
        .groupby(rows.high_volatility)
        .mean()
    )
    assert recalls.mean() >= 0.55


def test_regression_tuning_flags_best_model_family(spark, data_dir, split):
    families = (
        learning.tune_regression(spark, data_dir, QUICK_BUDGET)
        .orderBy("cv_rmse")
        .collect()
    )
    assert [family.is_best for family in families] == [True, False]
    for family in families:
        assert (family.train_rows, len(family.candidate_scores)) == (
            split.train_rows,
            family.draws,
        )
        assert family.cv_rmse == min(family.candidate_scores) > 0


def test_classification_tuning_reports_best_candidate(spark, data_dir):
    (result,) = learning.tune_classification(spark, data_dir, QUICK_BUDGET).collect()
    assert result.cv_balanced_accuracy == max(result.candidate_scores) > 0.5
    assert 0.01 <= result.best_params["learning_rate"] <= 0.2


def test_permutation_importance_ranks_every_feature(spark, data_dir, split):
    importance_df = learning.permutation_importance(spark, data_dir, QUICK_BUDGET)
    rows = importance_df.orderBy("rank").toPandas()
    assert list(rows["rank"]) == list(range(1, 50))
    assert rows.importance.is_monotonic_decreasing and rows.importance.max() > 0
    assert set(rows.test_rows) == {split.test_rows}


def test_walk_forward_backtest_trains_each_fold_on_prior_rows(
    spark, data_dir, train_labels
):
    predictions_df = learning.walk_forward_backtest(spark, data_dir, QUICK_BUDGET)
    rows = predictions_df.orderBy("date", "crypto_name").toPandas()
    fold_size = len(train_labels) // 6
    assert list(rows[LABEL]) == list(train_labels[-5 * fold_size :])
    assert list(rows.fold) == list(np.repeat(range(5), fold_size))
    assert (
        rows.fold_train_rows == len(train_labels) - (5 - rows.fold) * fold_size
    ).all()
    fold_train_mean = (
        train_labels.expanding().mean().to_numpy()[rows.fold_train_rows - 1]
    )
    assert _mae(rows, rows[SCORE]) < _mae(rows, fold_train_mean)


def test_early_stopping_curve_has_decreasing_train_loss_and_flags_best_round(
    spark, data_dir, split
):
    losses_df = learning.early_stopping_curve(
        spark, data_dir, SearchBudget(max_rounds=20)
    )
    curve = losses_df.orderBy("round").toPandas()
    assert list(curve["round"]) == list(range(1, len(curve) + 1))
    assert set(curve.fit_rows + curve.valid_rows) == {split.train_rows}
    assert curve.fit_loss.is_monotonic_decreasing
    assert list(curve.index[curve.is_best]) == [curve.valid_loss.idxmin()]


def test_prediction_intervals_cover_most_labels(spark, data_dir, split, train_labels):
    rows = learning.quantile_forecast(spark, data_dir, QUICK_BUDGET).toPandas()
    assert len(rows) == split.test_rows
    assert rows.q50.between(rows.q10, rows.q90).all()
    assert 0.65 <= rows[LABEL].between(rows.q10, rows.q90).mean() <= 0.92
    assert _mae(rows, rows.q50) < _mae(rows, train_labels.median())


def test_batch_scoring_includes_unlabelled_bars(spark, odd_dir):
    rows = learning.batch_score(spark, odd_dir, QUICK_BUDGET).toPandas()
    assert len(rows) == inputs.bars(spark, odd_dir).count()
    assert rows[LABEL].count() == inputs.labels(spark, odd_dir).count()
    assert np.isfinite(rows[SCORE]).all()


def test_scored_asset_history_matches_dashboard_rows(spark, odd_dir):
    scored = learning.scored_asset_history(spark, odd_dir, QUICK_BUDGET).toArrow()
    assert np.isfinite(scored[SCORE].to_numpy()).all()
    expected_df = dashboard.asset_history(spark, odd_dir).drop(SCORE)
    assert_same_rows(scored.drop_columns(SCORE), expected_df.toArrow())


def test_higher_cutoff_trades_recall_for_precision(spark, data_dir, split):
    cutoffs_df = learning.classifier_cutoffs(spark, data_dir, QUICK_BUDGET)
    curve = cutoffs_df.toPandas().set_index("cutoff").sort_index()
    assert set(curve.n) == {split.test_rows}
    assert curve.recall[0] == 1 and curve.recall.is_monotonic_decreasing
    assert curve.precision[0.5] > 2 * curve.precision[0]


def test_term_structure_covers_all_assets_and_horizons_and_beats_baseline(
    spark, data_dir
):
    rows = learning.volatility_term_structure(spark, data_dir, QUICK_BUDGET).toPandas()
    latest_dates = (
        inputs.bars(spark, data_dir).toPandas().groupby("crypto_name").date.max()
    )
    expected = [
        (*key, horizon) for key in latest_dates.items() for horizon in (3, 7, 14, 30)
    ]
    assert sorted(zip(rows.crypto_name, rows.date, rows.horizon)) == expected
    assert rows[SCORE].between(0, 100).all()
    assert (rows.test_mae < rows.baseline_mae).all()


def test_garch_forecasts_beat_mean_baseline(spark, data_dir, split, train_labels):
    rows = learning.garch_forecast(spark, data_dir).toPandas()
    assert len(rows) == split.test_rows
    assert (
        rows[SCORE].isna().sum() == split.test.where("days_since_listing = 0").count()
    )
    non_null_rows = rows.dropna()
    assert _mae(non_null_rows, non_null_rows[SCORE]) < _mae(
        non_null_rows, train_labels.mean()
    )


def test_explanations_rank_top_features_for_latest_row_per_asset(
    spark, data_dir, store
):
    rows = (
        learning.forecast_explanations(spark, data_dir, QUICK_BUDGET)
        .orderBy("rank")
        .toPandas()
    )
    latest_dates = store.toPandas().groupby("crypto_name").date.max()
    assert len(rows) == 3 * len(latest_dates) and list(rows.date) == list(
        latest_dates[rows.crypto_name]
    )
    for _, attributions in rows.groupby("crypto_name"):
        assert list(attributions["rank"]) == [1, 2, 3]
        assert attributions.effect.abs().is_monotonic_decreasing


def test_scored_recent_rows_and_trend_match_dashboard_rows(spark, odd_dir):
    scored = learning.scored_recent_rows(spark, odd_dir, QUICK_BUDGET).toArrow()
    assert np.isfinite(scored[SCORE].to_numpy()).all()
    expected_df = dashboard.recent_scores(spark, odd_dir).drop(SCORE)
    assert_same_rows(scored.drop_columns(SCORE), expected_df.toArrow())

    trend_df = learning.scored_trend(spark, odd_dir, QUICK_BUDGET)
    is_realized = f"series = '{LABEL}'"
    realized = (
        dashboard.predicted_vs_realized(spark, odd_dir).where(is_realized).toArrow()
    )
    assert_same_rows(trend_df.where(is_realized).toArrow(), realized)
    assert trend_df.dropna().count() == 2 * len(realized)


def test_regression_report_metrics_are_consistent(spark, data_dir, split, train_labels):
    (report,) = learning.train_regressor(spark, data_dir, QUICK_BUDGET).collect()
    test_set = split.test.toPandas()
    assert (report.train_rows, report.test_rows) == (split.train_rows, split.test_rows)
    assert (
        report.mae
        < report.baseline_mae
        == pytest.approx(_mae(test_set, train_labels.mean()))
    )
    assert report.r2 == pytest.approx(1 - report.rmse**2 / test_set[LABEL].var(ddof=0))
    best = min(report.leaderboard, key=lambda entry: entry.cv_rmse)
    assert (report.best_model, report.cv_rmse, -report.cv_neg_rmse) == (
        *best,
        best.cv_rmse,
    )


def test_confusion_matrix_counts_every_test_row(spark, data_dir, split):
    (report,) = learning.train_classifier(spark, data_dir, QUICK_BUDGET).collect()
    (tn, fp), (fn, tp) = report.confusion_matrix
    assert tn + fp + fn + tp == split.test_rows
    assert fn + tp == (split.test.toPandas()[LABEL] >= report.label_threshold).sum()
    assert report.balanced_accuracy == pytest.approx(
        (tp / (tp + fn) + tn / (tn + fp)) / 2
    )


def test_dashboard_ranks_every_stored_asset(spark, odd_dir):
    rows = (
        learning.risk_dashboard_refresh(spark, odd_dir, QUICK_BUDGET)
        .orderBy("rank")
        .toPandas()
    )
    latest_dates = (
        inputs.labels(spark, odd_dir).toPandas().groupby("crypto_name").date.max()
    )
    assert dict(zip(rows.crypto_name, rows.date)) == latest_dates.to_dict()
    assert list(rows["rank"]) == list(range(1, len(rows) + 1))
    assert rows[SCORE].is_monotonic_decreasing


def test_restart_completes_remaining_stages_in_second_run(spark, tiny_dir):
    status_df = learning.full_run_with_restart(spark, tiny_dir, QUICK_BUDGET).orderBy(
        "position"
    )
    assert [row.completed_in_run for row in status_df.collect()] == [1, 1, 2, 2]

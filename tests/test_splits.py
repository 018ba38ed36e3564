"""Tests for chronological splits and statistics fitted on the training set."""

import pytest

from swellcast.operators import feature_statistics, labels, splits
from tests.builders import column, day, table

SCHEMA = "crypto_name string, date date, future_volatility_7d double"


def _make_panel(spark, num_rows):
    """Build a panel with four assets per day, labelling each row with its chronological position."""
    rows = [
        ("BZaé"[position % 4], day(position // 4), float(position))
        for position in range(num_rows)
    ]
    return table(spark, SCHEMA, reversed(rows))


def _collect_positions(df):
    return column(df, "future_volatility_7d")


def test_training_row_count_uses_double_precision():
    assert splits.training_row_count(72_560, 0.2) == 58_048
    assert splits.training_row_count(90, 0.3) == 62


def test_split_boundary_can_fall_within_a_date(spark):
    split = splits.chronological_split(_make_panel(spark, 23))
    assert (split.train_rows, split.test_rows) == (18, 5)
    assert (_collect_positions(split.train), _collect_positions(split.test)) == (
        [*range(18)],
        [*range(18, 23)],
    )


def test_expanding_folds_train_on_all_rows_before_test_window(spark):
    folds = splits.build_expanding_folds(_make_panel(spark, 20))
    for fold, start in zip(folds, [5, 8, 11, 14, 17], strict=True):
        assert _collect_positions(fold.train) == [*range(start)]
        assert _collect_positions(fold.test) == [*range(start, start + 3)]


def test_too_few_rows_for_folds_raises_descriptive_error(spark):
    with pytest.raises(ValueError, match="5 training rows are too few for 5 folds"):
        splits.build_expanding_folds(_make_panel(spark, 5))


def test_class_threshold_is_interpolated(spark):
    df = _make_panel(spark, 4)
    threshold = labels.compute_class_threshold(df)
    assert threshold == pytest.approx(2.4)
    assert column(labels.with_class(df, threshold), "high_volatility") == [0, 0, 0, 1]


@pytest.mark.parametrize("quantile", [0.5, 1, 0.2, float("nan")])
def test_high_volatility_must_be_minority_class(spark, quantile):
    with pytest.raises(ValueError, match="strictly between"):
        labels.compute_class_threshold(_make_panel(spark, 4), quantile)


def test_constant_and_all_null_features_get_unit_scale(spark):
    rows = [(value, 0.1, None) for value in (1, 2, 3, 4, None)]
    train_df = table(spark, "varied int, constant double, empty double", rows)
    scalings = feature_statistics.fit_scaling(train_df, train_df.columns)
    assert scalings["varied"] == pytest.approx((4, 2.5, 1.118034))
    assert scalings["constant"] == pytest.approx((5, 0.1, 1))
    assert scalings["empty"] == (0, 0, 1)


def test_unseen_asset_has_null_one_hot_index(spark):
    vocabulary = feature_statistics.build_asset_vocabulary(_make_panel(spark, 3))
    encoded_df = feature_statistics.with_one_hot_index(
        _make_panel(spark, 4), vocabulary
    )
    assert column(encoded_df, "hot_slot", "crypto_name") == [0, 1, 2, None]
    assert set(column(encoded_df, "slot_count")) == {3}

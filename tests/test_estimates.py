"""Test that approximate queries match exact results within their documented error bounds."""

import numpy as np
import pytest

from swellcast.operators import profiling
from swellcast.queries import datasets, inputs


def _assert_within_ranks(values, estimates, rank_error):
    """Assert that ``estimates``, indexed by percentile, are monotonic and within ``rank_error``."""
    tolerance = rank_error + 1 / len(values)
    for percentile, estimate in estimates.items():
        assert (values < estimate).mean() <= percentile / 100 + tolerance
        assert (values <= estimate).mean() >= percentile / 100 - tolerance
    assert estimates.sort_index().is_monotonic_increasing


def test_label_thresholds(spark, data_dir, store):
    labels = store.toPandas().future_volatility_7d
    actual = (
        datasets.approx_label_threshold(spark, data_dir).toPandas().set_index("percent")
    )
    assert sorted(actual.index) == list(range(55, 100, 5))
    assert set(actual.label_count) == {len(labels)}
    _assert_within_ranks(labels, actual.threshold, 0.001)


def test_feature_quantiles(spark, data_dir, store):
    features_pdf = store.toPandas()
    actual = (
        datasets.approx_feature_quantiles(spark, data_dir)
        .toPandas()
        .set_index("percent")
    )
    assert len(actual) == 48 * 99
    for feature, estimates in actual.groupby("feature"):
        values = features_pdf[feature].dropna().to_numpy()
        assert set(estimates.value_count) == {len(values)}
        _assert_within_ranks(values, estimates.quantile_value, 0.002)


def test_feature_drift(spark, data_dir, split):
    split_pdfs = split.train.toPandas(), split.test.toPandas()
    actual = datasets.feature_drift(spark, data_dir).collect()
    assert len(actual) == 48
    for row in actual:
        train, test = (np.sort(pdf[row.feature].dropna()) for pdf in split_pdfs)
        points = np.concatenate([train, test])
        train_cdf, test_cdf = (
            values.searchsorted(points, "right") / len(values)
            for values in (train, test)
        )
        assert (row.train_values, row.test_values) == (len(train), len(test))
        assert (row.train_mean, row.test_mean) == pytest.approx(
            (train.mean(), test.mean())
        )
        assert row.distance == pytest.approx(abs(train_cdf - test_cdf).max(), abs=0.01)


def test_monthly_coverage(spark, data_dir):
    typed_df = inputs.typed(spark, data_dir)
    bars = typed_df.select("crypto_name", "date").toPandas().dropna()
    by_month = bars.groupby(bars.date.map(lambda date: date.replace(day=1)))
    actual = profiling.estimate_monthly_coverage(typed_df).collect()
    assert len(actual) == by_month.ngroups
    for row in actual:
        month_bars = by_month.get_group(row.month_start)
        exact_counts = month_bars.crypto_name.nunique(), len(
            month_bars.drop_duplicates()
        )
        assert row.row_count == len(month_bars)
        assert (row.asset_estimate, row.bar_estimate) == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )


def test_sample_is_uniform_and_independent_of_partitioning(spark, data_dir):
    typed_df = inputs.typed(spark, data_dir)
    population = typed_df.toPandas()
    sample = profiling.volume_cap_sample(typed_df).toPandas()
    assert sample.row_id.nunique() == len(sample) == 5000
    repartitioned_sample = profiling.volume_cap_sample(
        typed_df.repartition(5, "close")
    ).toPandas()
    assert set(repartitioned_sample.row_id) == set(sample.row_id)
    shares = [
        pdf.crypto_name.value_counts(normalize=True) for pdf in (population, sample)
    ]
    assert shares[0].sub(shares[1], fill_value=0).abs().max() < 0.035
    assert (sample.row_id < population.row_id.median()).mean() == pytest.approx(
        0.5, abs=0.035
    )


def test_samples_all_rows_when_table_is_smaller_than_sample_size(spark, tiny_dir):
    typed_df = inputs.typed(spark, tiny_dir)
    assert profiling.volume_cap_sample(typed_df).count() == typed_df.count()

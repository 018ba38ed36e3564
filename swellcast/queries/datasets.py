"""Train/test splits of the feature store, and feature statistics."""

from pyspark.sql import DataFrame, SparkSession

from swellcast.operators import feature_statistics, hindsight, splits
from swellcast.operators.cleaning import cast_bar_columns
from swellcast.operators.features import get_numeric_feature_names, build_store_rows
from swellcast.operators.quantiles import approximate_percentiles
from swellcast.queries import inputs
from swellcast.runtime import scratch_path
from swellcast.schema import BAR_KEY, LABEL
from swellcast.sources import tables
from swellcast.sources.outputs import write_table


def _split_feature_store(
    spark: SparkSession, data_dir: str
) -> tuple[splits.Split, list[str]]:
    store_df = inputs.store(spark, data_dir)
    return splits.chronological_split(store_df), get_numeric_feature_names(store_df)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature store row's chronological index and train/test assignment."""
    return splits.with_row_index(
        inputs.materialize_labels(spark, data_dir).select(*BAR_KEY)
    )


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe five expanding-window cross-validation folds of the training set."""
    split = splits.chronological_split(inputs.materialize_labels(spark, data_dir))
    return splits.describe_folds(splits.build_expanding_folds(split.train))


def lookahead_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each row's features and label became known, and if that is in the test period."""
    return hindsight.audit_lookahead(inputs.typed(spark, data_dir))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's features as of each day of the update feed, with the eventual label."""
    updates_df = cast_bar_columns(tables.bar_updates(spark, data_dir))
    features_df = hindsight.point_in_time_features(
        inputs.typed(spark, data_dir), updates_df
    )
    return write_table(features_df, scratch_path(spark, "point-in-time"))


def one_hot_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's one-hot asset index, using a vocabulary built from the training set."""
    split = splits.chronological_split(
        inputs.materialize_labels(spark, data_dir).select(*BAR_KEY)
    )
    vocabulary = feature_statistics.build_asset_vocabulary(split.train)
    return feature_statistics.with_one_hot_index(split.with_subset(), vocabulary)


def training_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, scale and median of each numeric feature on the training set."""
    split, feature_cols = _split_feature_store(spark, data_dir)
    return feature_statistics.training_statistics(split.train, feature_cols)


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the numeric features of all rows, using statistics from the training set."""
    split, feature_cols = _split_feature_store(spark, data_dir)
    scaling_params = feature_statistics.fit_scaling(split.train, feature_cols)
    scaled_df = feature_statistics.standardize(split.with_subset(), scaling_params)
    return scaled_df.selectExpr(*BAR_KEY, "subset", *feature_cols)


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's correlation with the label on the training set."""
    split, feature_cols = _split_feature_store(spark, data_dir)
    return feature_statistics.compute_label_correlation(split.train, feature_cols)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each numeric feature's distribution drift between the training and test sets."""
    split, feature_cols = _split_feature_store(spark, data_dir)
    return feature_statistics.compute_distribution_drift(
        feature_statistics.compute_distributions(split.train, feature_cols),
        feature_statistics.compute_distributions(split.test, feature_cols),
    )


def approx_label_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 55th to 95th label percentiles in one pass, as candidate class thresholds."""
    labels_df = inputs.labels(spark, data_dir)
    percentiles_df = approximate_percentiles(
        labels_df, [LABEL], range(55, 100, 5), rank_error=0.001
    )
    return percentiles_df.drop("feature").toDF("percent", "threshold", "label_count")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1st to 99th percentiles of each numeric feature in one pass."""
    store_df = build_store_rows(inputs.bars(spark, data_dir))
    return approximate_percentiles(
        store_df, get_numeric_feature_names(store_df), range(1, 100), rank_error=0.002
    )

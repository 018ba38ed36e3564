"""Shared query inputs built from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from swellcast.operators.cleaning import clean_bars, cast_bar_columns
from swellcast.operators.features import compute_bar_features, build_store_rows
from swellcast.operators.labels import (
    compute_bar_labels,
    compute_class_threshold,
    with_class,
)
from swellcast.operators.series import tune_partitions_for_quotes
from swellcast.runtime import materialize, scratch_path
from swellcast.sources import tables
from swellcast.sources.store import write_store


def typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw bars and cast their columns, without cleaning them."""
    return cast_bar_columns(tables.raw_bars(spark, data_dir))


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the raw bars."""
    return clean_bars(typed(spark, data_dir))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature store's keys and labels; ``close`` is the only measure read."""
    return compute_bar_labels(bars(spark, data_dir))


def materialize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize :func:`labels` for queries that read them multiple times."""
    labels_df = labels(spark, data_dir)
    with tune_partitions_for_quotes(labels_df):
        return materialize(labels_df, "labels")


def materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize all bars with their indicators, including unlabelled bars."""
    features_df = compute_bar_features(bars(spark, data_dir))
    with tune_partitions_for_quotes(features_df):
        return materialize(features_df, "features")


def labels_with_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels with their high-volatility class."""
    labels_df = materialize_labels(spark, data_dir)
    return with_class(labels_df, compute_class_threshold(labels_df))


def store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the feature store for queries that read it multiple times."""
    return write_store(
        build_store_rows(bars(spark, data_dir)), scratch_path(spark, "store")
    )


def write_feature_store(spark: SparkSession, data_dir: str) -> str:
    """Write the feature store and return its path for downstream jobs."""
    path = scratch_path(spark, "store")
    write_store(build_store_rows(bars(spark, data_dir)), path)
    return path

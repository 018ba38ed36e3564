"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from swellcast.schema import BAR_COLUMNS

_RAW_BAR_SCHEMA = ", ".join(f"{name} string" for name in BAR_COLUMNS)

UPDATE_SCHEMA = f"update_id bigint, received_at timestamp, {_RAW_BAR_SCHEMA}"
FILE_SCHEMA = "file_id bigint, file_name string, content string"
FORECAST_SCHEMA = """
    forecast_id bigint, model_name string, scored_at timestamp, crypto_name string, date date,
    close double, market_cap double, predicted_volatility double, predicted_high int
"""
TRIAL_SCHEMA = """
    trial_id bigint, search_id bigint, scoring string, family string, candidate int, fold int,
    params struct<
        learning_rate: double, max_depth: int, max_leaf_nodes: int, min_samples_leaf: int,
        l2_regularization: double, max_bins: int, n_estimators: int, subsample: double
    >,
    score double
"""
VIEW_SCHEMA = "view_id bigint, threshold double, focus_mode string, crypto_name string, horizon int"


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of ``table_name`` in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the price history as string columns, with ``row_id`` giving the source file order.

    The schema is inferred from the files: an explicit one would read a missing column as nulls.
    """
    return spark.read.parquet(get_table_path(data_dir, "raw_bars"))


def bar_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incremental updates to the history, with ``update_id`` as the sequence number."""
    return spark.read.schema(UPDATE_SCHEMA).parquet(
        get_table_path(data_dir, "bar_updates")
    )


def read_file_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table that holds one whole CSV file per row."""
    return spark.read.schema(FILE_SCHEMA).parquet(path)


def bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered CSV exports."""
    return read_file_table(spark, get_table_path(data_dir, "bar_files"))


def forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the prediction log of all model releases. A bar may have been scored many times."""
    return spark.read.schema(FORECAST_SCHEMA).parquet(
        get_table_path(data_dir, "forecasts")
    )


def search_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hyperparameter search log: one row per attempt to fit a candidate on a fold."""
    return spark.read.schema(TRIAL_SCHEMA).parquet(
        get_table_path(data_dir, "search_trials")
    )


def dashboard_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user settings for each view of the risk dashboard."""
    return spark.read.schema(VIEW_SCHEMA).parquet(
        get_table_path(data_dir, "dashboard_views")
    )

"""Read and write the feature store, which has this layout::

store/year=2024/    one partition per year
store/_latest/      a copy of each asset's latest row, ignored when reading the store
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from swellcast.functions.formulas import quoted
from swellcast.operators.features import get_latest_stored_rows
from swellcast.operators.series import tune_partitions_for_quotes
from swellcast.runtime import broadcast_if_small
from swellcast.schema import (
    ASSET,
    BAR_KEY,
    DATE,
    LABEL,
    STORE_COLUMNS,
    YEAR,
    require_columns,
)
from swellcast.sources.folders import Folder
from swellcast.sources.keyed_table import KeyedTable
from swellcast.sources.outputs import write_parquet

_LATEST_DIR = "_latest"


def write_store(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the store at ``path`` and read it back.

    Each task writes its assets to one file per year, which needs no extra shuffle. Partition
    pruning then lets a split or fold read only the years it needs.
    """
    require_columns(df, STORE_COLUMNS, "feature store")
    with tune_partitions_for_quotes(df):
        write_parquet(
            df.sortWithinPartitions(YEAR, DATE, ASSET), path, partition_by=YEAR
        )
    store = _read_with_schema_of(df, path)
    write_parquet(
        get_latest_stored_rows(_get_latest_rows(store), 1), f"{path}/{_LATEST_DIR}"
    )
    return store


def _get_latest_rows(store: DataFrame) -> DataFrame:
    """Return the rows for each asset's latest date, using a semi join to avoid sorting wide rows."""
    latest_dates_df = store.groupBy(col(ASSET).alias("_name")).agg(
        F.max(DATE).alias("_last")
    )
    is_latest = expr(f"{ASSET} <=> _name AND {DATE} <=> _last")
    return store.join(broadcast_if_small(latest_dates_df), is_latest, "left_semi")


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature store, whether written in one batch or maintained by upserts."""
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"No feature store at {path}; build it first.")
    keyed_table = KeyedTable(spark, path, BAR_KEY)
    if keyed_table.latest_version() is not None:
        return keyed_table.read().filter(f"{LABEL} IS NOT NULL")
    latest_df = _read_latest_table(spark, path)
    return (
        spark.read.parquet(path)
        if latest_df is None
        else _read_with_schema_of(latest_df, path)
    )


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """Read each asset's latest row, scanning the full store only if ``_latest`` is missing."""
    latest_df = _read_latest_table(spark, path)
    return (
        get_latest_stored_rows(read_store(spark, path), 1)
        if latest_df is None
        else latest_df
    )


def _read_latest_table(spark: SparkSession, path: str) -> DataFrame | None:
    folder = Folder(spark, f"{path}/{_LATEST_DIR}")
    return spark.read.parquet(f"{folder.path}/*.parquet") if folder.exists() else None


def _read_with_schema_of(df: DataFrame, path: str) -> DataFrame:
    """Read the store with the schema and column order of ``df``; Spark would put the year last."""
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.selectExpr(*map(quoted, df.columns))


def describe_store(store: DataFrame) -> DataFrame:
    """Return a one-row summary of the store's row count, column count and date range."""
    return store.selectExpr(
        "count(*) AS row_count",
        f"{len(store.columns)} AS column_count",
        f"min({DATE}) AS first_date",
        f"max({DATE}) AS last_date",
    )

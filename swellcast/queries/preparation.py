"""Ingestion, cleaning, data-quality audits and the feature store."""

from pyspark.sql import DataFrame, SparkSession

from swellcast.operators import cleaning, labels, plausibility, quality
from swellcast.plans.feature_store import (
    MaintainedStore,
    build_store,
    build_store_from_csv,
)
from swellcast.plans.ingest import ingest_csv, quarantine_raw_rows
from swellcast.queries import inputs
from swellcast.runtime import scratch_path
from swellcast.schema import BAR_COLUMNS, BAR_KEY, MEASURES
from swellcast.sources import csv_files, tables
from swellcast.streaming.replay import with_delivery

UPSERT_BATCHES = 2


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all CSV files and return the accepted, typed rows keyed by file and line number."""
    return ingest_csv(
        spark, tables.bar_files(spark, data_dir), scratch_path(spark, "ingest")
    )


def typed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all raw rows to the bar schema without cleaning. Unparseable values become null."""
    return inputs.typed(spark, data_dir).select("row_id", *BAR_COLUMNS)


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first quote per asset and date, and interpolate missing values by row position."""
    return inputs.bars(spark, data_dir)


def fill_forward_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars with missing values forward-filled and leading nulls backward-filled."""
    bars = cleaning.clean_bars(
        inputs.typed(spark, data_dir), fill=cleaning.carry_values
    )
    return bars.select(*BAR_KEY, *MEASURES)


def interpolate_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing values by elapsed days, for histories with calendar gaps."""
    bars = cleaning.clean_bars(
        inputs.typed(spark, data_dir), fill=cleaning.interpolate_by_date
    )
    return bars.select(*BAR_KEY, *MEASURES)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row kept per asset and date, and the number of conflicting duplicates."""
    return quality.summarize_duplicate_quotes(inputs.typed(spark, data_dir))


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows dropped during cleaning, with the rejection reason."""
    raw_df = tables.raw_bars(spark, data_dir)
    rejected_df = quarantine_raw_rows(raw_df, scratch_path(spark, "rejects"))
    return rejected_df.select("row_id", "reason", "kept_row_id")


def repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values imputed during cleaning, per asset and measure."""
    return quality.audit_imputation(inputs.typed(spark, data_dir))


def asset_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's list position, date range, bar count and calendar gaps."""
    return quality.compute_asset_coverage(inputs.bars(spark, data_dir))


def suspect_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes that pass cleaning but have invalid prices, price spikes or stale closes."""
    return plausibility.find_suspect_bars(
        cleaning.first_quotes(inputs.typed(spark, data_dir))
    )


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per asset, where the CSV files extend, fill in or conflict with the raw history."""
    csv_bars = csv_files.get_accepted_rows(
        csv_files.parse_contents(tables.bar_files(spark, data_dir))
    )
    return plausibility.reconcile_sources(
        cleaning.first_quotes(inputs.typed(spark, data_dir)),
        cleaning.first_quotes(csv_bars, csv_files.FILE_ORDER),
    )


def label_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labels restated by late-arriving bars. Models may have used the original values."""
    history = tables.raw_bars(spark, data_dir).selectExpr(
        "false AS fed", "row_id", *BAR_COLUMNS
    )
    updates = tables.bar_updates(spark, data_dir).selectExpr(
        "true", "update_id", *BAR_COLUMNS
    )
    bars = cleaning.clean_bars(
        cleaning.cast_bar_columns(history.union(updates)), ["fed", "row_id"]
    )
    return labels.find_restatements(
        inputs.labels(spark, data_dir), labels.compute_bar_labels(bars)
    )


def feature_store_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature store from the raw history, write it and read it back."""
    return build_store(tables.raw_bars(spark, data_dir), scratch_path(spark, "store"))


def feature_store_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature store from the CSV files, write it and read it back."""
    files = tables.bar_files(spark, data_dir)
    return build_store_from_csv(spark, files, scratch_path(spark, "store"))


def feature_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history into the feature store, upsert the feed in batches and return the result."""
    store = MaintainedStore(spark, scratch_path(spark, "store"))
    store.load_history(tables.raw_bars(spark, data_dir))
    updates = with_delivery(
        tables.bar_updates(spark, data_dir), "update_id", UPSERT_BATCHES
    )
    for batch_id in range(UPSERT_BATCHES):
        store.apply(updates.filter(f"delivery = {batch_id}"))
    return store.read()

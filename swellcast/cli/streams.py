"""Streaming commands that watch an inbox directory and resume from the previous run."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from swellcast.cli.arguments import Command
from swellcast.models.boosting import HISTOGRAM_TREES
from swellcast.plans.quote_history import extra_inputs
from swellcast.schema import require_columns
from swellcast.sources.csv_files import CsvFormat
from swellcast.sources.feeds import parquet_feed
from swellcast.sources.folders import Folder
from swellcast.sources.store import read_store
from swellcast.sources.tables import FORECAST_SCHEMA, UPDATE_SCHEMA
from swellcast.streaming import bar_feed, forecast_feed
from swellcast.streaming.file_feed import CsvFolderIngestJob
from swellcast.streaming.job import BarStreamJob, StreamJob
from swellcast.streaming.retraining import DriftRetraining

_STREAM_ARGUMENTS = ["inbox", "folder", "--interval"]


def _run_stream(job: StreamJob, stream_df: DataFrame, options: Namespace) -> DataFrame:
    job.start(stream_df, options.interval).awaitTermination()
    return job.result()


def _run_bar_stream(job: StreamJob, options: Namespace) -> DataFrame:
    """Run a job on the bar feed, checking that the feed has the history's extra input columns.

    Declaring them in the read schema alone would not guarantee that they are present.
    """
    schema = StructType.fromDDL(UPDATE_SCHEMA)
    if isinstance(job, BarStreamJob):
        history_df = job.spark.read.parquet(options.history)
        extra_columns = extra_inputs(history_df)
        if extra_columns and any(Folder(job.spark, options.inbox).size()):
            inbox_df = job.spark.read.parquet(options.inbox, recursiveFileLookup=True)
            require_columns(inbox_df, extra_columns, "feed of bars")
        schema = StructType(
            [*schema, *(history_df.schema[name] for name in extra_columns)]
        )
        job.load_history(history_df)
    return _run_stream(job, parquet_feed(job.spark, options.inbox, schema), options)


def _run_forecast_stream(job: StreamJob, options: Namespace) -> DataFrame:
    return _run_stream(
        job, parquet_feed(job.spark, options.inbox, FORECAST_SCHEMA), options
    )


def _stream_csv(spark: SparkSession, options: Namespace) -> DataFrame:
    """Ingest CSV files as they arrive and maintain a per-file ingestion log."""
    csv_format = CsvFormat(options.date_format, tuple(options.extra_column))
    job = CsvFolderIngestJob(spark, options.folder, options.inbox, csv_format)
    job.follow(options.interval).awaitTermination()
    return job.result()


def _stream_bars(spark: SparkSession, options: Namespace) -> DataFrame:
    """Upsert incoming bars, keeping the first quote per asset and day."""
    return _run_bar_stream(bar_feed.BarUpsert(spark, options.folder), options)


def _stream_indicators(spark: SparkSession, options: Namespace) -> DataFrame:
    """Update each asset's latest indicators as bars arrive."""
    return _run_bar_stream(bar_feed.LiveIndicators(spark, options.folder), options)


def _stream_labels(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish each label once its seven bars have arrived, and correct it for late data."""
    return _run_bar_stream(bar_feed.MaturedLabels(spark, options.folder), options)


def _stream_scores(spark: SparkSession, options: Namespace) -> DataFrame:
    """Score each asset's latest bar as bars arrive."""
    return _run_bar_stream(
        bar_feed.LiveScores(spark, options.folder, options.model), options
    )


def _stream_feature_store(spark: SparkSession, options: Namespace) -> DataFrame:
    """Update the feature store and a saved model's per-bar scores as bars arrive."""
    return _run_bar_stream(
        bar_feed.ScoredStore(spark, options.folder, options.model), options
    )


def _stream_retraining(spark: SparkSession, options: Namespace) -> DataFrame:
    """Maintain a feature store and a model, retraining when inputs or errors drift."""
    params = HISTOGRAM_TREES.limited_to(options.max_rounds)
    return _run_bar_stream(DriftRetraining(spark, options.folder, params), options)


def _stream_feed_health(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count late, unusable and corrupt bars by arrival date."""
    return _run_bar_stream(bar_feed.FeedHealth(spark, options.folder), options)


def _stream_risk_board(spark: SparkSession, options: Namespace) -> DataFrame:
    """Update each asset's risk band as forecasts arrive, and flag new threshold breaches."""
    job = forecast_feed.RiskBoardJob(spark, options.folder, options.threshold)
    return _run_forecast_stream(job, options)


def _stream_forecast_errors(spark: SparkSession, options: Namespace) -> DataFrame:
    """Track each release's weekly error against feature store labels as forecasts arrive."""
    job = forecast_feed.ForecastErrorsJob(
        spark, options.folder, read_store(spark, options.store)
    )
    return _run_forecast_stream(job, options)


COMMANDS: dict[str, Command] = {
    "stream-csv": (
        _stream_csv,
        [*_STREAM_ARGUMENTS, "--date-format", "--extra-column"],
    ),
    "stream-bars": (_stream_bars, ["history", *_STREAM_ARGUMENTS]),
    "stream-indicators": (_stream_indicators, ["history", *_STREAM_ARGUMENTS]),
    "stream-labels": (_stream_labels, ["history", *_STREAM_ARGUMENTS]),
    "stream-scores": (_stream_scores, ["history", "model", *_STREAM_ARGUMENTS]),
    "stream-store": (_stream_feature_store, ["history", "model", *_STREAM_ARGUMENTS]),
    "stream-retraining": (
        _stream_retraining,
        ["history", *_STREAM_ARGUMENTS, "--max-rounds"],
    ),
    "stream-health": (_stream_feed_health, _STREAM_ARGUMENTS),
    "stream-risk-board": (_stream_risk_board, [*_STREAM_ARGUMENTS, "--threshold"]),
    "stream-errors": (_stream_forecast_errors, ["store", *_STREAM_ARGUMENTS]),
}

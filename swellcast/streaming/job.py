"""Base classes and shared settings for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from swellcast.runtime import scratch_scope

# Deduplication state retains every id ever seen, so it must be on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count would cost a second lookup for every id.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming job that maintains tables under ``folder`` with exactly-once semantics.

    Batch ``n`` writes version ``n + 1`` of each table based on the earlier versions; version 0 is
    reserved for the initial load. Writes are therefore idempotent: a batch replayed after a restart
    overwrites only its own previous attempt.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, with Spark-managed state."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        """Write one transformed micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``, or process available data and stop if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._run_batch)
        )
        with _apply_default_settings(stream_df.sparkSession, STATE_SETTINGS):
            return writer.start()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.write_batch(batch_df, batch_id + 1)


class BarStreamJob(StreamJob):
    """A streaming job that is bootstrapped from historical bars and then consumes bar updates."""

    @abstractmethod
    def load_history(self, raw_df: DataFrame) -> None:
        """Initialize the tables from raw rows with ``row_id``, unless already initialized."""

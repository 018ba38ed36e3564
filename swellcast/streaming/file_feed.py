"""Ingest CSV exports as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from swellcast.sources import csv_files
from swellcast.sources.csv_files import PLAIN_CSV, CsvFormat
from swellcast.sources.feeds import BATCH_FILES, file_feed
from swellcast.sources.outputs import write_parquet
from swellcast.streaming.job import StreamJob


class CsvContentIngestJob(StreamJob):
    """Appends each incoming file to the Parquet tables ``lines`` and ``ledger``.

    The stream has one row per file: ``file_id``, ``file_name`` and ``content``. Both tables are
    partitioned by ``batch``, and ``lines`` also by ``status`` (accepted, or the rejection reason).
    """

    def __init__(
        self, spark: SparkSession, folder: str, csv_format: CsvFormat = PLAIN_CSV
    ) -> None:
        super().__init__(spark, folder)
        self.csv_format = csv_format

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        self._append(csv_files.parse_contents(batch_df, self.csv_format), version)

    def lines(self) -> DataFrame:
        """Return all lines parsed so far."""
        return self.spark.read.parquet(f"{self.folder}/lines", mergeSchema=True).drop(
            "batch"
        )

    def result(self) -> DataFrame:
        """Return the ingestion ledger, with one row per file."""
        return self.spark.read.parquet(f"{self.folder}/ledger").drop("batch")

    def _append(self, parsed_df: DataFrame, version: int) -> None:
        lines = csv_files.write_lines(parsed_df, f"{self.folder}/lines/batch={version}")
        # Write the ledger last so that it never lists a file whose rows have not been written.
        write_parquet(
            csv_files.build_file_ledger(lines), f"{self.folder}/ledger/batch={version}"
        )


class CsvFolderIngestJob(CsvContentIngestJob):
    """A :class:`CsvContentIngestJob` for files in a directory, each read in parallel splits.

    Batch 0 is refreshed with the directory's empty and hidden files, which the stream skips.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        inbox: str,
        csv_format: CsvFormat = PLAIN_CSV,
    ) -> None:
        super().__init__(spark, folder, csv_format)
        self.inbox = inbox

    def follow(
        self, interval: str | None = None, batch_files: int = BATCH_FILES
    ) -> StreamingQuery:
        """Start streaming from ``inbox``, with at most ``batch_files`` files per micro-batch."""
        self._note_unread_files()
        return self.start(file_feed(self.spark, self.inbox, batch_files), interval)

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        if paths := [path for (path,) in batch_df.collect()]:
            self._append(
                csv_files.parse_files(self.spark, paths, self.csv_format), version
            )
        self._note_unread_files()

    def _note_unread_files(self) -> None:
        self._append(csv_files.parse_skipped_files(self.spark, self.inbox), 0)

"""Ingest raw data and quarantine invalid records with a rejection reason."""

from pyspark.sql import DataFrame, SparkSession

from swellcast.operators.profiling import summarize_dataset
from swellcast.operators.quality import find_rejected_rows
from swellcast.sources.csv_files import (
    PLAIN_CSV,
    CsvFormat,
    get_accepted_rows,
    parse_source,
    write_lines,
)
from swellcast.sources.outputs import write_json, write_table


def ingest_csv(
    spark: SparkSession,
    source: str | DataFrame,
    output: str,
    csv_format: CsvFormat = PLAIN_CSV,
) -> DataFrame:
    """Read CSV exports into one typed table and return it.

    ``source`` is a folder of files or a table of file contents. Writes ``rows_summary`` and
    ``lines`` under ``output``. Typed rows go to ``lines/status=accepted``; quarantined records go
    to sibling partitions, one per rejection reason.
    """
    accepted_df = get_accepted_rows(
        write_lines(parse_source(spark, source, csv_format), f"{output}/lines")
    )
    write_json(summarize_dataset(accepted_df), f"{output}/rows_summary")
    return accepted_df


def quarantine_raw_rows(raw_df: DataFrame, output: str) -> DataFrame:
    """Write and return the raw rows rejected by cleaning, with their original values.

    Writes ``quarantine`` and ``row_counts`` under ``output``.
    """
    rejected_df = write_table(find_rejected_rows(raw_df), f"{output}/quarantine")
    rows_read = raw_df.count()
    counts_df = rejected_df.selectExpr(
        f"{rows_read}L AS rows_read",
        f"{rows_read}L - count(*) AS rows_kept",
        "count(*) AS rows_rejected",
    )
    write_json(counts_df, f"{output}/row_counts")
    return rejected_df

"""Writers for job outputs. Reruns overwrite previous output, but never unrelated files."""

import json
import logging
import time
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from swellcast.sources.folders import Folder

log = logging.getLogger(__name__)


@contextmanager
def _timed_writer(rows: DataFrame, path: str) -> Iterator[DataFrameWriter]:
    if Folder(rows.sparkSession, path).is_foreign():
        raise FileExistsError(
            f"{path} is not the output of an earlier run; choose another folder."
        )
    start = time.monotonic()
    yield rows.write.mode("overwrite")
    log.info("Wrote %s in %.1f s", path, time.monotonic() - start)


def write_parquet(
    rows: DataFrame,
    path: str,
    options: Mapping[str, str] | None = None,
    partition_by: str | None = None,
) -> None:
    """Write a Parquet table, disabling dictionary encoding for doubles, which rarely repeat."""
    dictionary_cols = [name for name, dtype in rows.dtypes if dtype != "double"]
    dictionary_options = {
        f"parquet.enable.dictionary#{name}": "true" for name in dictionary_cols
    }
    write_options = {
        "parquet.enable.dictionary": "false",
        **dictionary_options,
        **(options or {}),
    }
    with _timed_writer(rows, path) as writer:
        writer.options(**write_options).parquet(path, partitionBy=partition_by)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and read it back, so downstream steps do not recompute it."""
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_json(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows as JSON Lines, including null fields, and read them back."""
    with _timed_writer(rows, path) as writer:
        writer.json(path, ignoreNullFields=False)
    return rows.sparkSession.read.schema(rows.schema).json(path)


def write_csv(rows: DataFrame, path: str, sort_col: str) -> None:
    """Sort a small report by ``sort_col``, drop that column and write one CSV with a header."""
    sorted_df = rows.repartition(1).sortWithinPartitions(sort_col).drop(sort_col)
    with _timed_writer(sorted_df, path) as writer:
        writer.csv(path, header=True, escape='"')


def create_report_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side records without using Python workers."""
    records_json = lit(json.dumps(list(records), default=str))
    parsed = from_json(records_json, f"array<struct<{schema}>>", {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(inline(parsed))

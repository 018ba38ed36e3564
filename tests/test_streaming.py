"""Tests for streaming jobs under restarts, late-arriving data and market regime changes."""

import random

import pytest
from swellcast.operators.cleaning import clean_bars, cast_bar_columns
from swellcast.operators.features import compute_current_features
from swellcast.queries import inputs
from swellcast.sources import csv_files
from swellcast.streaming.file_feed import CsvFolderIngestJob
from tests.builders import column, make_csv_text, quote
from tests.settings import configured


def test_csv_files_are_ingested_exactly_once_or_rejected(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = CsvFolderIngestJob(spark, str(tmp_path), str(input_dir))
    # The last line of c.csv in the second batch is intentionally malformed.
    file_batches = [
        {
            "a [1].csv": make_csv_text([quote("A", 0, 1)]),
            "b.csv": make_csv_text([quote("A", 1, 2)]),
        },
        {
            "c.csv": make_csv_text([quote("B", 0, 3)]) + '"',
            "d.csv": "",
            "_e.csv": make_csv_text([]),
        },
    ]
    for batch in file_batches:
        for name, content in batch.items():
            (input_dir / name).write_text(content)
        job.follow(batch_files=1).awaitTermination()
    ingest_log_df = job.result().select("accepted", "row_count", "rejected_lines")
    assert sorted(ingest_log_df.collect()) == [(False, 0, 0)] * 2 + [
        (True, 1, 0)
    ] * 2 + [(True, 1, 1)]
    assert column(csv_files.get_accepted_rows(job.lines()), "close") == [1, 2, 3]
    reasons = column(csv_files.rejected_lines(job.lines()), "reason")
    assert reasons == ["broken_quoting", "empty_file", "hidden_file"]


def test_large_input_file_is_split_across_tasks(spark, tmp_path, monkeypatch):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.csv").write_text(
        make_csv_text(quote("A", n, n) for n in range(300))
    )
    partition_counts = []
    original_parse = csv_files._parse_splits

    def count_partitions_and_parse(text_df, csv_format):
        partition_counts.append(
            text_df.selectExpr("spark_partition_id()").distinct().count()
        )
        return original_parse(text_df, csv_format)

    monkeypatch.setattr(csv_files, "_parse_splits", count_partitions_and_parse)
    job = CsvFolderIngestJob(spark, str(tmp_path), f"{tmp_path}/inbox")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        job.follow().awaitTermination()
    assert partition_counts[0] > 3
    assert column(csv_files.get_accepted_rows(job.lines()), "close", "line_no") == list(
        range(300)
    )


def _market(days):
    """Generate quotes for 100 assets around one price, with 1% noise rising to 25% from day 100."""
    rng = random.Random(days.start)
    sigma_by_day = {day: 0.01 if day < 100 else 0.25 for day in days}
    return [
        quote(f"Coin {asset}", day, rng.lognormvariate(0, sigma), volume=500)
        for day, sigma in sigma_by_day.items()
        for asset in range(100)
    ]

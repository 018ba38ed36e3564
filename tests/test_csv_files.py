"""Tests for reading CSV exports. The malformed files are synthetic."""

import pytest

from swellcast.plans.ingest import ingest_csv
from swellcast.schema import BAR_COLUMNS
from swellcast.sources import csv_files, tables
from tests.builders import make_csv_text, day, quote, table
from tests.comparison import assert_same_rows
from tests.settings import configured

EDGE_CASE_CSV = "\r\n".join(
    [
        "\ufeff",
        'Unnamed: 0, date ,"crypto_name",open,high,low,close,volume,marketCap,timestamp',
        '0,2021-01-01,"Comma, ""Inc""",1,2,3,"4",5,6,',
        "",
        "1,2021-01-02,Short",
        '2,2021-01-03,"Open quote,1,2,3,4,5,6,',
        "3,2021-01-04,Long,1,2,3,4,5,6,,",
        "",
    ]
)


def _parse(spark, contents, csv_format=csv_files.PLAIN_CSV):
    rows = [
        (file_id, f"{file_id:03}.csv", content)
        for file_id, content in enumerate(contents)
    ]
    return csv_files.parse_contents(table(spark, tables.FILE_SCHEMA, rows), csv_format)


def test_resolves_columns_by_name_and_rejects_malformed_lines(spark):
    parsed_df = _parse(spark, [EDGE_CASE_CSV])
    accepted_df = csv_files.get_accepted_rows(parsed_df).select(
        "line_no", "crypto_name", "close", "market_cap"
    )
    assert sorted(accepted_df.collect()) == [
        (3, 'Comma, "Inc"', 4, 6),
        (5, "Short", None, None),
    ]
    rejected_df = csv_files.rejected_lines(parsed_df).select("line_no", "reason")
    assert sorted(rejected_df.collect()) == [
        (6, "broken_quoting"),
        (7, "too_many_fields"),
    ]


def test_header_must_contain_each_bar_column_exactly_once(spark):
    valid_csv = make_csv_text([quote("A", 0, 1)])
    contents = [
        None,
        "\n",
        valid_csv.replace("low", "Low"),
        "marketCap," + valid_csv,
        make_csv_text([]),
        valid_csv,
    ]
    parsed_df = _parse(spark, contents)
    ledger_df = (
        csv_files.build_file_ledger(parsed_df)
        .orderBy("file_id")
        .select("accepted", "row_count")
    )
    assert ledger_df.collect() == [(False, 0)] * 4 + [(True, 0), (True, 1)]
    reasons = dict(
        csv_files.rejected_lines(parsed_df).select("file_id", "reason").collect()
    )
    assert reasons == {
        0: "empty_file",
        1: "empty_file",
        2: "bad_header",
        3: "bad_header",
    }


def test_parse_folder_matches_parse_contents_across_input_splits(spark, tmp_path):
    long_csv = make_csv_text(quote("A", index, index) for index in range(300))
    contents = [
        EDGE_CASE_CSV,
        "\n" * 2500 + long_csv + "\n" * 2500 + "1,2",
        "no,header\n1,2",
    ]
    for file_id, content in enumerate(contents):
        (tmp_path / f"{file_id:03}.csv").write_bytes(content.encode())
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        actual_df = csv_files.parse_folder(spark, str(tmp_path))
    expected_df = _parse(spark, contents).drop("file_name")
    assert_same_rows(actual_df.drop("file_name").toArrow(), expected_df.toArrow())


def test_every_csv_file_in_folder_is_loaded_or_rejected(spark, tmp_path):
    valid_csv = make_csv_text([quote("A", 0, 1)])
    input_dir = tmp_path / "in box"
    (input_dir / ".partial").mkdir(parents=True)
    contents = {
        "a.csv": "\n\n",
        "b.csv": valid_csv,
        "c.csv": "",
        "_d.csv": valid_csv,
        ".partial/e.csv": valid_csv,
    }
    for name, content in {**contents, "_SUCCESS": ""}.items():
        (input_dir / name).write_text(content)
    assert ingest_csv(spark, str(input_dir), str(tmp_path)).count() == 1
    lines = (
        spark.read.parquet(f"{tmp_path}/lines").orderBy("file_id", "line_no").collect()
    )
    assert [
        (line.file_id, line.file_name.split("/")[-1], line.status) for line in lines
    ] == [
        (0, "e.csv", "hidden_file"),
        (1, "_d.csv", "hidden_file"),
        (2, "a.csv", "empty_file"),
        (3, "b.csv", "header"),
        (3, "b.csv", "accepted"),
        (4, "c.csv", "empty_file"),
    ]


def test_ingestion_reads_each_file_once(spark, tmp_path):
    read_count = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            read_count.add(len(batch))
            yield batch

    files_df = table(spark, tables.FILE_SCHEMA, [(0, "a.csv", EDGE_CASE_CSV)])
    ingested_df = ingest_csv(
        spark, files_df.mapInArrow(count_reads, files_df.schema), str(tmp_path)
    )
    assert (ingested_df.count(), read_count.value) == (2, 1)


def test_supports_custom_date_format_and_extra_columns(spark):
    header, *lines = make_csv_text(
        [quote("A", 0, 1, date="02/01/2021"), quote("A", 2, 1)]
    ).splitlines()
    extended_csv = f"{header},note,funding rate\n{lines[0]},x,0.25\n{lines[1]},y,1e999"
    csv_format = csv_files.CsvFormat("dd/MM/yyyy", ("funding rate",))
    accepted_df = csv_files.get_accepted_rows(
        _parse(spark, [extended_csv, make_csv_text([quote("A", 3, 1)])], csv_format)
    )
    assert accepted_df.columns == [*csv_files.FILE_ORDER, *BAR_COLUMNS, "funding rate"]
    rates = dict(accepted_df.select("date", "funding rate").collect())
    assert rates == {day(1): 0.25, day(2): None, day(3): None}


def test_rejects_extra_columns_with_reserved_names():
    with pytest.raises(ValueError, match="close, status"):
        csv_files.CsvFormat(extra_columns=("status", "flows", "close"))

"""Read CSV exports whose headers and column order vary between files.

Spark's CSV source applies one column order to all files, silently repairs malformed quoting and
does not track line numbers. These exports need per-file headers, a reason for every rejection,
and file order to deduplicate bars, so their lines are parsed with string functions instead.
Fields may be quoted, with embedded quotes escaped by doubling, and never span lines.

All readers return one row per non-empty line: ``file_id``, ``file_name``, ``line_no`` (1-based,
counting empty lines), the raw ``line``, its ``status``, the nine typed bar columns and any
requested extra columns.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from swellcast.functions.cells import parse_number, stripped
from swellcast.functions.formulas import finite_or_null, quoted, with_formulas
from swellcast.operators.cleaning import cast_bar_columns
from swellcast.operators.ordering import with_running_sums
from swellcast.runtime import broadcast_if_small, materialize, partition_for_work
from swellcast.schema import ASSET, BAR_COLUMNS, DATE, require_columns
from swellcast.sources.folders import Folder
from swellcast.sources.outputs import create_report_df, write_parquet

FILE_ORDER = ["file_id", "line_no"]

# Alternative header names for the bar columns.
HEADER_ALIASES = {"marketCap": "market_cap"}

# Line status values.
ACCEPTED = "accepted"
HEADER = "header"
EMPTY_FILE = "empty_file"
HIDDEN_FILE = "hidden_file"
BAD_HEADER = "bad_header"
BROKEN_QUOTING = "broken_quoting"
TOO_MANY_FIELDS = "too_many_fields"

# Chunk size used to distribute a file's lines across tasks.
LINES_PER_CHUNK = 1000

_BYTE_ORDER_MARK = "\ufeff"
_SPLIT_KEY = ["file_name", "split_start"]
_LINE_DETAIL_COLUMNS = ["file_name", "line", "status"]
_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^",]*+)'


@dataclass(frozen=True)
class CsvFormat:
    """Parsing options for files that go beyond the nine standard columns and ISO dates."""

    # Additional date format, as a Spark datetime pattern such as dd/MM/yyyy.
    date_pattern: str | None = None
    # Extra numeric columns to keep as model features. They are null in files that lack them.
    extra_columns: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        reserved = {*BAR_COLUMNS, *HEADER_ALIASES, *FILE_ORDER, *_LINE_DETAIL_COLUMNS}
        if conflicts := sorted(reserved.intersection(self.extra_columns)):
            raise ValueError(
                f"These names cannot be extra columns: {', '.join(conflicts)}"
            )


PLAIN_CSV = CsvFormat()


def _strip_carriage_return(line: str) -> str:
    return rf"if(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"


def _fields(line: str) -> str:
    """Build SQL that splits a line into fields, keeping quotes. Malformed quoting yields null."""
    return rf"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
        WHEN {line} RLIKE r'\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z'
            THEN regexp_extract_all(concat({line}, ','), r'({_FIELD_PATTERN}),')
    END"""


def _unquote(field: str) -> str:
    inner = f"substring({field}, 2, length({field}) - 2)"
    return f"""if(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""


def _with_header_layout(files: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Replace ``header`` with its field count (``width``) and column indices (``places``).

    ``places`` covers the bar and extra columns. It is null unless the header contains each bar
    column exactly once.
    """
    alias_cases = " ".join(
        f"WHEN '{alias}' THEN '{name}'" for alias, name in HEADER_ALIASES.items()
    )
    raw_names = (
        f"transform({_fields('header')}, field -> {stripped(_unquote('field'))})"
    )
    canonical_names = (
        f"transform({raw_names}, name -> CASE name {alias_cases} ELSE name END)"
    )
    required = f"slice(wanted, 1, {len(BAR_COLUMNS)})"
    is_valid_header = (
        f"forall({required}, bar -> size(filter(names, name -> name = bar)) = 1)"
    )
    column_indices = "transform(wanted, name -> int(array_position(names, name)) - 1)"
    return with_formulas(
        files.withColumn("wanted", lit([*BAR_COLUMNS, *csv_format.extra_columns])),
        {"names": canonical_names},
        {
            "width": "size(names)",
            "places": f"if({is_valid_header}, {column_indices}, NULL)",
        },
    ).drop("header", "names", "wanted")


def _parse_lines(lines: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Validate and parse lines that have a header layout, ``header_line_no`` and ``is_hidden``."""
    status = f"""CASE
        WHEN line IS NULL THEN if(is_hidden, '{HIDDEN_FILE}', '{EMPTY_FILE}')
        WHEN places IS NULL THEN '{BAD_HEADER}'
        WHEN line_no = header_line_no THEN '{HEADER}'
        WHEN fields IS NULL THEN '{BROKEN_QUOTING}'
        WHEN size(fields) > width THEN '{TOO_MANY_FIELDS}'
        ELSE '{ACCEPTED}'
    END"""
    extra_columns = csv_format.extra_columns
    field_exprs = (
        f"{_unquote(f'get(fields, places[{index}])')} AS {quoted(name)}"
        for index, name in enumerate([*BAR_COLUMNS, *extra_columns])
    )
    raw_df = (
        lines.filter("line IS DISTINCT FROM ''")
        # The generator blocks pushdown of status filters, which would split each line twice.
        .selectExpr("*", f"explode(array({_fields('line')})) AS fields").selectExpr(
            "file_id",
            "file_name",
            "line_no",
            "line",
            f"{status} AS status",
            *field_exprs,
        )
    )
    typed_df = cast_bar_columns(raw_df, csv_format.date_pattern)
    return with_formulas(
        typed_df,
        {name: finite_or_null(parse_number(quoted(name))) for name in extra_columns},
    )


def parse_contents(files: DataFrame, csv_format: CsvFormat = PLAIN_CSV) -> DataFrame:
    """Parse a batch or streaming DataFrame of ``file_id``, ``file_name`` and ``content``.

    Parsing a line costs far more than shuffling it, so files are first split into chunks to spread
    large ones across tasks. An empty file produces one row with a null ``line``.
    """
    require_columns(files, ["file_id", "file_name", "content"], "CSV deliveries")
    text = (
        f"if(startswith(content, '{_BYTE_ORDER_MARK}'), substring(content, 2), content)"
    )
    chunks = f"""transform(
        sequence(1, size(lines), {LINES_PER_CHUNK}), start -> slice(lines, start, {LINES_PER_CHUNK})
    )"""
    files_with_header = with_formulas(
        files.selectExpr("file_id", "file_name", rf"split({text}, '\n', -1) AS lines"),
        {"header": r"get(filter(lines, line -> line NOT IN ('', '\r')), 0)"},
        {
            "header": _strip_carriage_return("header"),
            "header_line_no": "array_position(lines, header)",
            "runs": f"nvl2(header, {chunks}, NULL)",
        },
    )
    lines = (
        _with_header_layout(files_with_header, csv_format)
        .selectExpr("* EXCEPT (lines, runs)", "posexplode_outer(runs) AS (run, lines)")
        .transform(partition_for_work, "file_id", "run")
        .selectExpr("* EXCEPT (lines)", "posexplode_outer(lines) AS (place, line)")
    )
    line_exprs = {
        "line_no": f"run * {LINES_PER_CHUNK}L + place + 1",
        "line": _strip_carriage_return("line"),
    }
    return _parse_lines(
        with_formulas(lines, line_exprs, {"is_hidden": "false"}), csv_format
    )


def _get_split_metadata(lines: DataFrame) -> DataFrame:
    """Return each split's file ID, header and offset (``shift``) from row IDs to line numbers."""
    non_empty_id = "if(line != '', id, NULL)"
    file_window = "PARTITION BY file_name ORDER BY split_start"
    over_whole_file = (
        f"OVER ({file_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    splits = (
        lines.groupBy(*_SPLIT_KEY)
        .agg(
            expr("count(*) AS line_count"),
            expr("max(id) AS last_id"),
            expr(f"min({non_empty_id}) AS first_text_id"),
            expr(f"min_by(line, {non_empty_id}) AS first_text"),
        )
        .transform(
            with_formulas, {"shift": f"sum(line_count) OVER ({file_window}) - last_id"}
        )
        .selectExpr(
            *_SPLIT_KEY,
            "shift",
            f"first(first_text, true) {over_whole_file} AS header",
            f"first(first_text_id + shift, true) {over_whole_file} AS header_line_no",
            f"int(row_number() OVER ({file_window}) = 1) AS files",
        )
    )
    splits_with_file_count = with_running_sums(splits, _SPLIT_KEY, ["files"])
    return splits_with_file_count.selectExpr("* EXCEPT (files)", "files - 1 AS file_id")


def _read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS id",
        f"{_strip_carriage_return('value')} AS line",
        "false AS is_hidden",
    )


def _list_skipped_files(spark: SparkSession, path: str) -> DataFrame:
    """Return an empty placeholder line for each file at ``path`` that Spark silently skips.

    Spark skips zero-byte files and hidden files, which have a path component starting with ``_`` or
    ``.``. Hidden files are only reported if they are CSVs, to exclude markers and checksums.
    """
    skipped = []
    for file in Folder(spark, path).files():
        is_hidden = any(
            name[0] == "." or name[0] == "_" and "=" not in name for name in file.names
        )
        if file.uri.lower().endswith(".csv") if is_hidden else not file.size:
            skipped.append({"file_name": file.uri, "is_hidden": is_hidden})
    return create_report_df(
        spark, skipped, "file_name string, is_hidden boolean"
    ).selectExpr(
        "file_name", "0L AS split_start", "0L AS id", "'' AS line", "is_hidden"
    )


def parse_folder(
    spark: SparkSession, path: str, csv_format: CsvFormat = PLAIN_CSV
) -> DataFrame:
    """Parse the CSV files at ``path``, assigning ``file_id`` in file name order.

    Every file appears in the output: an empty or hidden file produces a row with a null ``line``.
    """
    return _parse_splits(
        _read_lines(spark, [path]).union(_list_skipped_files(spark, path)), csv_format
    )


def parse_files(
    spark: SparkSession, paths: Sequence[str], csv_format: CsvFormat = PLAIN_CSV
) -> DataFrame:
    """Parse the given files, using a deterministic hash of each file name as its ``file_id``."""
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
    return _with_hashed_ids(
        _parse_splits(_read_lines(spark, escaped_paths), csv_format)
    )


def parse_skipped_files(spark: SparkSession, path: str) -> DataFrame:
    """Return a row with a hashed ID for each empty or hidden file, which streaming reads skip."""
    files = _list_skipped_files(spark, path).selectExpr(
        "0L AS file_id",
        "file_name",
        "is_hidden",
        *(f"string(NULL) AS {name}" for name in ("line", "header")),
        *(f"bigint(NULL) AS {name}" for name in ("line_no", "header_line_no")),
    )
    return _with_hashed_ids(
        _parse_lines(_with_header_layout(files, PLAIN_CSV), PLAIN_CSV)
    )


def _with_hashed_ids(parsed_df: DataFrame) -> DataFrame:
    return with_formulas(parsed_df, {"file_id": "xxhash64(file_name)"})


def _parse_splits(text: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Parse lines read in parallel from file splits.

    One metadata row per split provides its line number offset and header, which avoids shuffling
    the lines themselves.
    """
    # IDs are consecutive within a split but nondeterministic, so materialize them for stable reads.
    lines = materialize(text, "csv-lines")
    splits = materialize(
        _with_header_layout(_get_split_metadata(lines), csv_format), "csv-splits"
    )
    line_exprs = {
        "line_no": "nvl2(header_line_no, id + shift, NULL)",
        "line": "if(header_line_no IS NULL AND id + shift = 1, NULL, line)",
    }
    joined_df = lines.join(broadcast_if_small(splits), _SPLIT_KEY)
    return _parse_lines(with_formulas(joined_df, line_exprs), csv_format)


def parse_source(
    spark: SparkSession, source: str | DataFrame, csv_format: CsvFormat = PLAIN_CSV
) -> DataFrame:
    """Parse CSV files from a directory path or a DataFrame of file contents."""
    if isinstance(source, str):
        return parse_folder(spark, source, csv_format)
    return parse_contents(source, csv_format)


def write_lines(parsed_df: DataFrame, path: str) -> DataFrame:
    """Write the lines to Parquet, partitioned by status, and read them back to avoid reparsing.

    The raw text is set to null for accepted lines.
    """
    lines = with_formulas(parsed_df, {"line": f"if(status = '{ACCEPTED}', NULL, line)"})
    write_parquet(lines, path, partition_by="status")
    return parsed_df.sparkSession.read.schema(lines.schema).parquet(path)


def get_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted, typed rows, including duplicates, keyed by file and line number."""
    return parsed_df.filter(f"status = '{ACCEPTED}'").drop(*_LINE_DETAIL_COLUMNS)


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return rejected lines with their text and ``reason``, including all lines of rejected files."""
    rejected_df = parsed_df.filter(f"status NOT IN ('{ACCEPTED}', '{HEADER}')")
    return rejected_df.selectExpr(
        "file_id", "file_name", "line_no", "status AS reason", "line"
    )


def build_file_ledger(parsed_df: DataFrame) -> DataFrame:
    """Return each file's acceptance status, date range, and row, reject and asset counts."""
    is_accepted = f"status = '{ACCEPTED}'"
    return parsed_df.groupBy("file_id").agg(
        expr(f"any(status = '{HEADER}') AS accepted"),
        expr(f"count_if({is_accepted}) AS row_count"),
        expr(
            f"count_if(status IN ('{BROKEN_QUOTING}', '{TOO_MANY_FIELDS}')) AS rejected_lines"
        ),
        expr(f"count(DISTINCT if({is_accepted}, {ASSET}, NULL)) AS asset_count"),
        expr(f"min(if({is_accepted}, {DATE}, NULL)) AS first_date"),
        expr(f"max(if({is_accepted}, {DATE}, NULL)) AS last_date"),
    )

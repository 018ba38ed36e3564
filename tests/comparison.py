"""Compare query results, ignoring row order and floating-point rounding error."""

import datetime
import math
from pathlib import Path

import duckdb
import pyarrow as pa

TABLES = [
    "raw_bars",
    "bar_updates",
    "bar_files",
    "forecasts",
    "search_trials",
    "dashboard_views",
]

RELATIVE_TOLERANCE = 1e-7

# Absolute tolerances for columns that lose precision by subtracting nearly equal numbers.
ABSOLUTE_TOLERANCES = {
    "correlation": 1e-9,
    "daily_return": 1e-12,
    "density": 1e-12,
    "future_volatility": 1e-12,
    "future_volatility_7d": 1e-12,
    "log_return": 1e-12,
    "market_beta_30": 1e-9,
    "market_correlation_30": 1e-9,
    "market_return": 1e-12,
    "mean": 1e-9,
    "median": 1e-9,
    "rsi_14": 1e-9,
    "scaled_count": 1e-9,
    "std_score": 1e-12,
    "volatility": 1e-12,
    "volume_zscore_7": 1e-6,
    **{f"return_std_{window}": 1e-12 for window in (3, 7, 14, 30)},
}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(name)
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return value


def _sorted_rows(table: pa.Table) -> list[dict]:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    rows = table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()
    return [
        {name: _normalize_value(value) for name, value in row.items()} for row in rows
    ]


def _get_absolute_tolerance(col_name: str, row: dict) -> float:
    if col_name == "macd":
        return 1e-12 * abs(row["ema_26"])
    return ABSOLUTE_TOLERANCES.get(col_name, 0.0)


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, abs_tol: float = 0.0
) -> None:
    """Assert that both tables have the same columns and rows, reporting the first mismatch."""
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        for name, value in expected_row.items():
            if isinstance(value, float) and isinstance(row[name], float):
                tol = max(abs_tol, _get_absolute_tolerance(name, expected_row))
                matches = math.isclose(
                    row[name], value, rel_tol=RELATIVE_TOLERANCE, abs_tol=tol
                )
            else:
                matches = row[name] == value and type(row[name]) is type(value)
            assert matches, f"{name} is {row[name]!r}, not {value!r}, in {expected_row}"

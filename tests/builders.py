"""Builders for small test DataFrames. All names and prices are synthetic."""

import datetime
import math
import random

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swellcast.models.boosting import TreeParams
from swellcast.schema import BAR_COLUMNS, MEASURES

FIRST_DAY = datetime.date(2021, 1, 1)

SMALL_TREE_PARAMS = TreeParams(max_depth=3, n_estimators=3)

RAW_BAR_SCHEMA = ", ".join(f"{name} string" for name in BAR_COLUMNS)
TYPED_BAR_SCHEMA = ", ".join(f"{name} double" for name in MEASURES) + (
    ", timestamp timestamp, crypto_name string, date date"
)


def day(number):
    """Return the date ``number`` days after ``FIRST_DAY``."""
    return FIRST_DAY + datetime.timedelta(days=number)


def table(spark, schema, rows):
    """Create a DataFrame from tuples or dicts, filling missing columns with null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(struct)))


def column(df, col_name, *order_by):
    """Collect a column's values, sorted by ``order_by`` or by the column itself."""
    return [row[col_name] for row in df.orderBy(*order_by or [col_name]).collect()]


def random_walk(length, volatility=0.03, seed=0):
    """Generate prices whose log returns have standard deviation ``volatility``."""
    rng, log_price = random.Random(seed), 0.0
    return [
        100 * math.exp(log_price := log_price + rng.gauss(0, volatility))
        for _ in range(length)
    ]


def quote(asset, number, close, **overrides):
    """Build an asset's daily quote as a dict of strings; ``overrides`` replace the defaults."""
    defaults = {
        "open": 10,
        "high": 12,
        "low": 9,
        "volume": 500 + number,
        "market_cap": 9000,
    }
    values = {
        **defaults,
        "close": close,
        "crypto_name": asset,
        "date": day(number),
        **overrides,
    }
    return {
        name: None if value is None else str(value) for name, value in values.items()
    }


def make_raw_bars(spark, quotes):
    """Create raw price history from quotes, assigning ``row_id`` in input order."""
    rows = [{"row_id": row_id, **record} for row_id, record in enumerate(quotes)]
    return table(spark, f"row_id bigint, {RAW_BAR_SCHEMA}", rows)


def make_bar_updates(spark, updates):
    """Create a batch of bar updates from ``(update_id, quote)`` pairs."""
    rows = [{"update_id": update_id, **record} for update_id, record in updates]
    return table(spark, f"update_id bigint, {RAW_BAR_SCHEMA}", rows)


def make_clean_bars(spark, **closes_by_asset):
    """Create clean bars on consecutive days from a list of closing prices per asset."""
    rows = [
        {"crypto_name": asset, "date": day(day_offset), "close": close}
        for asset, closes in closes_by_asset.items()
        for day_offset, close in enumerate(closes)
    ]
    return table(spark, TYPED_BAR_SCHEMA, rows)


def make_csv_text(quotes):
    """Format quotes as CSV text with a header row."""
    lines = [
        ",".join(record.get(name) or "" for name in BAR_COLUMNS) for record in quotes
    ]
    return "\n".join([",".join(BAR_COLUMNS), *lines]) + "\n"

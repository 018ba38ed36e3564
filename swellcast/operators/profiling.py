"""Profile typed but uncleaned rows. Asset names are not normalized and duplicates are kept."""

import itertools
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from swellcast.functions.aggregates import pearson
from swellcast.functions.formulas import (
    to_select_exprs,
    double,
    finite_or_null,
    with_formulas,
)
from swellcast.operators.cleaning import drop_missing_dates, drop_missing_assets
from swellcast.operators.ordering import get_top_n
from swellcast.operators.quote_returns import QuoteSeries
from swellcast.schema import ASSET, BAR_COLUMNS, BAR_KEY, DATE, MEASURES
from swellcast.sources.outputs import create_report_df

REPORT_LENGTH = 5

# Beyond this many bandwidths a Gaussian kernel underflows to 0 in double precision.
KERNEL_REACH = 39

# HyperLogLog sketches with 2**14 registers estimate distinct counts with a standard error of 0.8%.
SKETCH_PRECISION = 14


def summarize_dataset(typed_df: DataFrame) -> DataFrame:
    """Return a single row with the row count, distinct asset count and date range."""
    return typed_df.selectExpr(
        "count(*) AS row_count",
        f"count(DISTINCT {ASSET}) AS asset_count",
        f"min({DATE}) AS first_date",
        f"max({DATE}) AS last_date",
    )


def profile_missing_values(
    typed_df: DataFrame, top_n: int = REPORT_LENGTH
) -> DataFrame:
    """Return the bar columns with the highest null percentage, rounded to two decimals."""
    null_counts = ", ".join(
        f"'{name}', count_if({name} IS NULL)" for name in BAR_COLUMNS
    )
    # Decimal division represents ties exactly, so half-even rounding is applied correctly.
    percentage = (
        "CAST(100 * missing_rows AS decimal(19)) / CAST(row_count AS decimal(19))"
    )
    null_stats = (
        typed_df.selectExpr("count(*) AS row_count", f"map({null_counts}) AS missing")
        .filter("row_count > 0")
        .selectExpr("row_count", "explode(missing) AS (column_name, missing_rows)")
        .selectExpr(
            "* EXCEPT (row_count)", f"double(bround({percentage}, 2)) AS missing_pct"
        )
    )
    return get_top_n(null_stats, [desc("missing_pct"), "column_name"], top_n)


def get_top_mean_volatility(
    quotes: QuoteSeries, top_n: int = REPORT_LENGTH
) -> DataFrame:
    """Return the assets with the highest mean trailing volatility."""
    means = (
        quotes.trailing_volatility()
        .groupBy(ASSET)
        .agg(
            expr(f"{finite_or_null('avg(volatility)')} AS mean_volatility"),
            expr("count(*) AS window_count"),
        )
    )
    return get_top_n(means, [desc("mean_volatility"), ASSET], top_n)


def get_top_market_caps(
    typed_df: DataFrame,
    order_cols: Sequence[str] = ("row_id",),
    top_n: int = REPORT_LENGTH,
) -> DataFrame:
    """Return the top assets by latest reported market cap. Null dates count as the latest."""
    sort_key = f"struct({DATE} IS NULL, {DATE}, {', '.join(order_cols)})"
    latest_caps = (
        drop_missing_assets(typed_df)
        .filter("market_cap IS NOT NULL")
        .groupBy(ASSET)
        .agg(expr(f"max_by(market_cap, {sort_key}) AS market_cap"))
    )
    return get_top_n(latest_caps, [desc("market_cap"), ASSET], top_n)


def get_top_asset_prices(
    typed_df: DataFrame,
    order_cols: Sequence[str] = ("row_id",),
    top_n: int = REPORT_LENGTH,
) -> DataFrame:
    """Return the daily mean close of the ``top_n`` assets by market cap, without imputation."""
    top_assets = get_top_market_caps(typed_df, order_cols, top_n).select(ASSET)
    return (
        typed_df.join(broadcast(top_assets), ASSET, "left_semi")
        .groupBy(*BAR_KEY)
        .agg(expr("avg(close) AS mean_close"), expr("count(close) AS quote_count"))
        .filter(f"{DATE} IS NOT NULL AND quote_count > 0")
    )


class ReturnStats(NamedTuple):
    """Count, minimum, maximum and sample standard deviation of the returns."""

    size: int
    low: float
    high: float
    deviation: float


def compute_return_stats(returns: DataFrame) -> ReturnStats:
    """Compute the ``log_return`` statistics shared by the histogram and the density estimate."""
    agg_exprs = (
        f"{name}(log_return)" for name in ("count", "min", "max", "stddev_samp")
    )
    return ReturnStats(*returns.selectExpr(*agg_exprs).first())


def return_histogram(
    returns: DataFrame, stats: ReturnStats, bins: int = 100
) -> DataFrame:
    """Count returns in equal-width bins, min to max, keeping empty bins. The last bin is closed."""
    spark = returns.sparkSession
    if not stats.size:
        schema = "bin int, lower_edge double, upper_edge double, return_count bigint"
        return create_report_df(spark, [], schema)
    margin = 0.5 if stats.low == stats.high else 0.0
    low = stats.low - margin
    high = stats.high + margin
    width = double((high - low) / bins)

    def bin_edge_expr(index: str) -> str:
        return (
            f"if({index} = {bins}, {double(high)}, {double(low)} + ({index}) * {width})"
        )

    # Floating-point division can be off by one bin, so correct it against the reported edges.
    estimated_bin = f"int((log_return - {double(low)}) / {width})"
    correction = f"int(log_return >= {bin_edge_expr('guess + 1')}) - int(log_return < {bin_edge_expr('guess')})"
    all_bins = spark.range(bins, numPartitions=1).selectExpr(
        "int(id) AS bin", "0 AS returns"
    )
    edges = {"lower_edge": bin_edge_expr("bin"), "upper_edge": bin_edge_expr("bin + 1")}
    return (
        with_formulas(returns, {"guess": estimated_bin})
        .selectExpr(f"least(guess + {correction}, {bins - 1}) AS bin", "1 AS returns")
        .unionByName(all_bins)
        .groupBy("bin")
        .agg(expr("sum(returns) AS return_count"))
        .selectExpr("bin", *to_select_exprs(edges), "return_count")
    )


def return_density(
    returns: DataFrame, stats: ReturnStats, points: int = 200, bins: int = 100
) -> DataFrame:
    """Estimate a Gaussian kernel density with Scott's bandwidth, also scaled to histogram counts.

    Each return is exploded only to the grid points within its kernel's cutoff, which keeps the sums
    exact. More returns mean a narrower bandwidth and fewer grid points per return.
    """
    spark = returns.sparkSession
    if not stats.size or stats.low == stats.high:
        schema = "point int, log_return double, density double, scaled_count double"
        return create_report_df(spark, [], schema)
    span = stats.high - stats.low
    bandwidth = stats.deviation * stats.size**-0.2
    step = span / (points - 1)
    grid_value = f"{double(stats.low)} + point * {double(span)} / {points - 1}"
    grid_position = f"(log_return - {double(stats.low)}) / {double(step)}"
    radius = double(KERNEL_REACH * bandwidth / step)
    first_point = f"greatest(int({grid_position} - {radius}), 0)"
    last_point = f"least(int({grid_position} + {radius}), {points - 1})"
    kernel = f"exp(-power(({grid_value} - log_return) / {double(bandwidth)}, 2) / 2)"
    grid = spark.range(points, numPartitions=1).selectExpr(
        "int(id) AS point", "0D AS kernel"
    )
    normalizer = stats.size * bandwidth * math.sqrt(2 * math.pi)
    return (
        returns.selectExpr(
            "log_return", f"explode(sequence({first_point}, {last_point})) AS point"
        )
        .selectExpr("point", f"{kernel} AS kernel")
        .unionByName(grid)
        .groupBy("point")
        .agg(expr(f"sum(kernel) / {double(normalizer)} AS density"))
        .selectExpr(
            "point",
            f"{grid_value} AS log_return",
            "density",
            f"density * {double(stats.size * span / bins)} AS scaled_count",
        )
    )


def volume_cap_sample(
    typed_df: DataFrame,
    order_cols: Sequence[str] = ("row_id",),
    size: int = 5000,
    seed: int = 42,
) -> DataFrame:
    """Uniformly sample exactly ``size`` rows, or all if fewer, regardless of storage order.

    Selects the rows with the lowest seeded hash of the unique key ``order_cols``. Hashes too high
    to be selected are filtered out during the scan, so few rows reach the final sort.
    """
    hash_expr = f"shiftrightunsigned(xxhash64({seed}, {', '.join(order_cols)}), 1)"
    hashed = typed_df.selectExpr(
        *order_cols, ASSET, "market_cap", "volume", f"{hash_expr} AS draw"
    )
    # Oversample so that the probability of fewer than `size` candidates is below 1e-200.
    fraction = (2 * size + 1000) / max(typed_df.count(), 1)
    candidates = hashed.filter(f"draw <= {double(fraction * 2**63)}")
    return candidates.orderBy("draw", *order_cols).limit(size).drop("draw")


def compute_correlation_matrix(typed_df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each ordered pair of measures, dropping nulls pairwise."""
    pairs = list(itertools.combinations_with_replacement(MEASURES, 2))
    stack_args = ", ".join(f"{index}, {a}, {b}" for index, (a, b) in enumerate(pairs))
    correlations = (
        typed_df.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)")
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("pair")
        .agg(expr("count(*) AS pair_rows"), expr(f"{pearson('a', 'b')} AS correlation"))
    )
    cells = [
        {"pair": index, "measure_a": a, "measure_b": b}
        for index, pair in enumerate(pairs)
        for a, b in sorted({pair, pair[::-1]})
    ]
    return (
        create_report_df(
            typed_df.sparkSession, cells, "pair int, measure_a string, measure_b string"
        )
        .join(broadcast(correlations), "pair", "left")
        .selectExpr(
            "measure_a",
            "measure_b",
            "coalesce(pair_rows, 0) AS pair_rows",
            "correlation",
        )
    )


def estimate_monthly_coverage(typed_df: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct asset and bar counts per month."""

    def approx_distinct_expr(*columns: str) -> str:
        sketch = f"hll_sketch_agg(xxhash64({', '.join(columns)}), {SKETCH_PRECISION})"
        return f"hll_sketch_estimate({sketch})"

    return (
        drop_missing_dates(drop_missing_assets(typed_df))
        .groupBy(expr(f"trunc({DATE}, 'month') AS month_start"))
        .agg(
            expr("count(*) AS row_count"),
            expr(f"{approx_distinct_expr(ASSET)} AS asset_estimate"),
            expr(f"{approx_distinct_expr(*BAR_KEY)} AS bar_estimate"),
        )
    )

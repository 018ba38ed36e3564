"""Data profiling report: summary metrics and chart data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from swellcast.operators import profiling
from swellcast.operators.quote_returns import QuoteSeries
from swellcast.runtime import run_concurrently, materialize
from swellcast.schema import ASSET
from swellcast.sources.outputs import write_table


def build_report_metrics(typed_df: DataFrame, quotes: QuoteSeries) -> DataFrame:
    """Combine the summary, missing-value and volatility metrics into one table."""
    summary_df = profiling.summarize_dataset(typed_df).selectExpr("""stack(4,
            'summary', 1, 'row_count', double(row_count), NULL,
            'summary', 2, 'asset_count', double(asset_count), NULL,
            'summary', 3, 'first_date', NULL, first_date,
            'summary', 4, 'last_date', NULL, last_date
        ) AS (section, position, item, number_value, date_value)""")
    missing_df = profiling.profile_missing_values(typed_df).selectExpr(
        "'missing'", "rank", "column_name", "missing_pct", "NULL"
    )
    volatility_df = profiling.get_top_mean_volatility(quotes).selectExpr(
        "'volatility'", "rank", ASSET, "mean_volatility", "NULL"
    )
    return summary_df.union(missing_df).union(volatility_df)


def write_profile(
    typed_df: DataFrame, output: str, order_by: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Profile a materialized table of typed, uncleaned rows and return the report metrics.

    Writes ``figures``, ``price_trends``, ``return_histogram``, ``return_density``,
    ``volume_cap_sample`` and ``correlations`` under ``output``.
    """
    quotes = QuoteSeries(typed_df, order_by)

    def write_output(name: str, df: DataFrame) -> DataFrame:
        return write_table(df, f"{output}/{name}")

    def write_return_distribution() -> None:
        returns_df = materialize(quotes.log_returns(), "returns")
        return_stats = profiling.compute_return_stats(returns_df)
        write_output(
            "return_histogram", profiling.return_histogram(returns_df, return_stats)
        )
        write_output(
            "return_density", profiling.return_density(returns_df, return_stats)
        )

    metrics_df, *_ = run_concurrently(
        typed_df.sparkSession,
        [
            lambda: write_output("figures", build_report_metrics(typed_df, quotes)),
            write_return_distribution,
            lambda: write_output(
                "price_trends", profiling.get_top_asset_prices(typed_df, order_by)
            ),
            lambda: write_output(
                "volume_cap_sample", profiling.volume_cap_sample(typed_df, order_by)
            ),
            lambda: write_output(
                "correlations", profiling.compute_correlation_matrix(typed_df)
            ),
        ],
    )
    return metrics_df

"""Exploratory data analysis (EDA) queries over the uncleaned history."""

from pyspark.sql import DataFrame, SparkSession

from swellcast.operators import profiling
from swellcast.operators.quote_returns import QuoteSeries
from swellcast.plans.profile import write_profile
from swellcast.queries import inputs
from swellcast.runtime import materialize, scratch_path


def _materialize_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        QuoteSeries(inputs.typed(spark, data_dir)).log_returns(), "returns"
    )


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the EDA report and its chart tables, and return the summary statistics."""
    typed_df = materialize(inputs.typed(spark, data_dir), "typed")
    return write_profile(typed_df, scratch_path(spark, "profile"))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, asset count and date range of the raw data."""
    return profiling.summarize_dataset(inputs.typed(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five columns with the highest percentage of missing values."""
    return profiling.profile_missing_values(inputs.typed(spark, data_dir))


def top_mean_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five assets by mean volatility over a rolling seven-quote window."""
    return profiling.get_top_mean_volatility(QuoteSeries(inputs.typed(spark, data_dir)))


def top_market_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five assets by latest reported market cap."""
    return profiling.get_top_market_caps(inputs.typed(spark, data_dir))


def top_asset_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closing-price history of the top five assets by market cap."""
    return profiling.get_top_asset_prices(inputs.typed(spark, data_dir))


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of quote-to-quote log returns with 100 equal-width bins."""
    returns = _materialize_returns(spark, data_dir)
    return profiling.return_histogram(returns, profiling.compute_return_stats(returns))


def return_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the kernel density of log returns at 200 points, also scaled to histogram counts."""
    returns = _materialize_returns(spark, data_dir)
    return profiling.return_density(returns, profiling.compute_return_stats(returns))


def volume_cap_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 5,000-row sample for a scatter plot of volume against market cap."""
    return profiling.volume_cap_sample(inputs.typed(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlations of the six measures."""
    return profiling.compute_correlation_matrix(inputs.typed(spark, data_dir))


def approx_monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of assets and bars per month."""
    return profiling.estimate_monthly_coverage(inputs.typed(spark, data_dir))

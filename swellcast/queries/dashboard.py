"""Risk dashboard queries, built from the forecast log and user settings."""

from pyspark.sql import DataFrame, SparkSession

from swellcast.operators import drilldown, forecast_log, market_history, risk
from swellcast.operators.cleaning import clean_bars, trim_asset_names
from swellcast.operators.labels import filter_labelled, with_label
from swellcast.queries import inputs
from swellcast.runtime import materialize
from swellcast.schema import BAR_KEY, LABEL, SCORE
from swellcast.sources import tables


def _standing(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_log.deduplicate_forecasts(tables.forecasts(spark, data_dir))


def _materialize_latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        forecast_log.get_latest_forecasts(tables.forecasts(spark, data_dir)), "latest"
    )


def _load_forecast_history(
    spark: SparkSession, data_dir: str, count: int, views: DataFrame | None = None
) -> DataFrame:
    """Load each asset's last ``count`` labelled bars with forecasts, filtered to ``views`` if given."""
    typed_df, forecasts_df = inputs.typed(spark, data_dir), tables.forecasts(
        spark, data_dir
    )
    if views is not None:
        typed_df, forecasts_df = (
            drilldown.viewed_assets(df, views)
            for df in (trim_asset_names(typed_df), forecasts_df)
        )
    recent_df = drilldown.recent_history(
        filter_labelled(with_label(clean_bars(typed_df))), count
    )
    return drilldown.with_logged_score(
        recent_df, forecast_log.deduplicate_forecasts(forecasts_df)
    )


def most_volatile_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten assets by current volatility, with risk bands. No model is required."""
    return risk.most_volatile_now(inputs.bars(spark, data_dir))


def latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's latest forecast and its risk band."""
    latest_df = forecast_log.get_latest_forecasts(tables.forecasts(spark, data_dir))
    return risk.with_risk_icon(risk.with_risk_band(latest_df))


def market_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's summary metrics from all assets' latest forecasts."""
    return risk.market_snapshot(_materialize_latest_forecasts(spark, data_dir))


def focus_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assets in each focus mode: all assets, large caps and smaller caps."""
    return risk.focus_sets(_materialize_latest_forecasts(spark, data_dir))


def watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten riskiest assets per focus mode, with formatted display values."""
    return risk.watchlist(focus_sets(spark, data_dir))


def alert_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assets at or above the alert threshold per focus mode, with a breach count."""
    return risk.alert_breaches(focus_sets(spark, data_dir))


def view_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the assets that breach each view's alert threshold within its focus mode."""
    views = tables.dashboard_views(spark, data_dir)
    return risk.view_alert_counts(focus_sets(spark, data_dir), views)


def asset_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent rows for each view's selected asset, with forecasts and actuals."""
    views = tables.dashboard_views(spark, data_dir)
    history_df = _load_forecast_history(
        spark, data_dir, drilldown.LONGEST_HISTORY, views
    )
    return drilldown.view_histories(history_df, views)


def predicted_vs_realized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's last 180 forecasts and actuals in long format, for a trend chart."""
    return drilldown.trend_series(
        _load_forecast_history(spark, data_dir, drilldown.DEFAULT_HISTORY)
    )


def recent_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's last twenty labelled bars with close, forecast and realised volatility."""
    history_df = _load_forecast_history(spark, data_dir, drilldown.TABLE_ROWS)
    return history_df.select(*BAR_KEY, "position", "close", SCORE, LABEL)


def daily_market_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market snapshot as of each historical date."""
    return market_history.compute_daily_snapshots(_standing(spark, data_dir))


def turbulence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each asset's periods of consecutive forecasts at or above the alert threshold."""
    return market_history.find_high_volatility_periods(_standing(spark, data_dir))

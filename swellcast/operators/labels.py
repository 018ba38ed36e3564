"""Model labels: forward volatility and the binary high-volatility class."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from swellcast.functions.dates import calendar_fields
from swellcast.functions.display import risk_band
from swellcast.functions.formulas import double, with_formulas
from swellcast.operators.indicators import (
    FORWARD_LABEL,
    forward_volatility,
    with_indicators,
)
from swellcast.operators.quantiles import exact_quantile
from swellcast.schema import ASSET, BAR_KEY, CLASS, DATE, LABEL

HIGH_QUANTILE = 0.8

# Short- and long-term volatility forecast horizons, in bars.
HORIZONS = (3, 7, 14, 30)

# Absolute tolerance for floating-point error when comparing labels.
LABEL_TOLERANCE = 1e-9


def with_label(bars: DataFrame) -> DataFrame:
    """Add the label: the volatility of the seven bars after each bar."""
    return with_indicators(bars, FORWARD_LABEL)


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null label."""
    return df.filter(f"{LABEL} IS NOT NULL")


def compute_bar_labels(bars: DataFrame) -> DataFrame:
    """Return the asset, date and label of every bar that has a label."""
    return filter_labelled(with_label(bars)).selectExpr(*BAR_KEY, LABEL)


def compute_horizon_labels(
    bars: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Return one row per bar and horizon with a non-null forward volatility."""
    families = [forward_volatility(f"ahead_{horizon}", horizon) for horizon in horizons]
    stack_args = ", ".join(f"{horizon}, ahead_{horizon}" for horizon in horizons)
    return (
        with_indicators(bars, *families)
        .selectExpr(
            *BAR_KEY,
            f"stack({len(horizons)}, {stack_args}) AS (horizon, future_volatility)",
        )
        .filter("future_volatility IS NOT NULL")
    )


def find_changed_labels(current_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Return the current rows whose label was added, updated or nulled since ``previous_df``."""
    previous_labels = previous_df.selectExpr(*BAR_KEY, f"{LABEL} AS _before")
    within_tolerance = f"abs({LABEL} - _before) <= {double(LABEL_TOLERANCE)}"
    is_unchanged = f"coalesce({within_tolerance}, {LABEL} <=> _before)"
    return (
        current_df.join(previous_labels, BAR_KEY, "left")
        .filter(f"NOT {is_unchanged}")
        .drop("_before")
    )


def find_restatements(published_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return the published labels that differ or are missing in ``current_df``.

    ``band_changed`` indicates whether the correction moves a label into another risk band.
    """
    published_labels = published_df.selectExpr(
        *BAR_KEY, f"{LABEL} AS published_volatility"
    )
    is_unchanged = f"abs({LABEL} - published_volatility) <= {double(LABEL_TOLERANCE)}"
    band_changed = f"{risk_band('published_volatility')} != {risk_band(LABEL)}"
    return (
        published_labels.join(current_df.select(*BAR_KEY, LABEL), BAR_KEY, "left")
        .filter(f"({is_unchanged}) IS NOT TRUE")
        .selectExpr("*", f"{band_changed} AS band_changed")
    )


def validate_quantile(quantile: float) -> None:
    """Raise ``ValueError`` unless ``quantile`` makes high volatility the minority class."""
    if not 0.5 < quantile < 1:
        raise ValueError(
            f"quantile must lie strictly between 0.5 and 1, got {quantile}"
        )


def compute_class_threshold(
    df: DataFrame, quantile: float = HIGH_QUANTILE
) -> float | None:
    """Return the exact ``quantile`` of the labels, or None if there are no labels.

    All input rows are used, so any test period in ``df`` leaks into the threshold.
    """
    validate_quantile(quantile)
    return exact_quantile(df, LABEL, quantile)


def with_class(df: DataFrame, threshold: float | None) -> DataFrame:
    """Add ``label_threshold`` and ``high_volatility`` (1 if label >= threshold, else 0)."""
    with_threshold_df = df.withColumn("label_threshold", lit(threshold).cast("double"))
    return with_formulas(with_threshold_df, {CLASS: f"int({LABEL} >= label_threshold)"})


def compute_seasonality(labelled_df: DataFrame) -> DataFrame:
    """Compute the mean label and high-volatility rate by weekday, ISO week, month and year."""
    fields = calendar_fields(DATE)
    stack_args = ", ".join(f"'{name}', {formula}" for name, formula in fields.items())
    group_cols = ["calendar_field", "field_value"]
    return (
        labelled_df.selectExpr(
            ASSET,
            LABEL,
            CLASS,
            f"stack({len(fields)}, {stack_args}) AS ({', '.join(group_cols)})",
        )
        .groupBy(*group_cols)
        .agg(
            expr("count(*) AS row_count"),
            expr(f"count(DISTINCT {ASSET}) AS asset_count"),
            expr(f"avg({LABEL}) AS mean_volatility"),
            expr(f"avg({CLASS}) AS share_high"),
        )
    )

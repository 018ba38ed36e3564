"""Build the feature table: clean bars with all indicators and the label."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType

from swellcast.functions.formulas import quoted, with_formulas
from swellcast.operators.indicators import (
    FORWARD_LABEL,
    INPUT_FAMILIES,
    with_indicators,
)
from swellcast.operators.labels import filter_labelled
from swellcast.operators.series import is_in_last_n
from swellcast.runtime import broadcast_if_small, materialize
from swellcast.schema import (
    ASSET,
    CLASS,
    DATE,
    LABEL,
    PREDICTED_CLASS,
    SCORE,
    STORE_COLUMNS,
)

# Numeric columns that contain or leak the target, and so are never model inputs.
OUTCOME_COLUMNS = {
    LABEL,
    CLASS,
    "label_threshold",
    SCORE,
    PREDICTED_CLASS,
    "probability",
}


def _reorder_store_columns(df: DataFrame) -> DataFrame:
    """Reorder columns to match the feature store schema, with any extra columns last."""
    positions = {name: index for index, name in enumerate(STORE_COLUMNS)}
    ordered_columns = sorted(
        df.columns, key=lambda name: positions.get(name, len(positions))
    )
    return df.selectExpr(*map(quoted, ordered_columns))


def get_latest_bars(bars: DataFrame, count: int) -> DataFrame:
    """Return each asset's latest ``count`` rows, reusing the sort of adjacent window operations."""
    return (
        with_formulas(bars, {"_recent": is_in_last_n(count)})
        .filter("_recent")
        .drop("_recent")
    )


def get_latest_stored_rows(store_df: DataFrame, count: int) -> DataFrame:
    """Like :func:`get_latest_bars`, but for a stored table: drop older rows before the shuffle."""
    rank_expr = f"row_number() OVER (PARTITION BY {ASSET} ORDER BY {DATE} DESC)"
    return (
        with_formulas(store_df, {"_age": rank_expr})
        .filter(f"_age <= {count}")
        .drop("_age")
    )


def drop_older_rows(store_df: DataFrame, count: int) -> DataFrame:
    """Drop rows older than each asset's latest ``count`` rows, sorting only the key columns.

    Rows that tie on the cutoff date or have a null date are kept.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {ASSET} ORDER BY {DATE} DESC) AS _age"
    ranked_df = store_df.selectExpr(ASSET, DATE, rank_expr).toDF(
        "_name", "_oldest", "_age"
    )
    cutoffs_df = materialize(
        ranked_df.filter(f"_age = {count}").drop("_age"), "oldest-dates"
    )
    is_before_cutoff = expr(f"{ASSET} <=> _name AND {DATE} < _oldest")
    return store_df.join(broadcast_if_small(cutoffs_df), is_before_cutoff, "left_anti")


def compute_bar_features(bars: DataFrame, tail: str | None = None) -> DataFrame:
    """Add all indicators and the label to each bar. The label is null on an asset's latest bars.

    ``tail`` keeps only the end of each series, as in :func:`with_indicators`.
    """
    return _reorder_store_columns(
        with_indicators(bars, *INPUT_FAMILIES, FORWARD_LABEL, tail=tail)
    )


def build_store_rows(bars: DataFrame) -> DataFrame:
    """Build feature store rows, keeping only labelled bars. Warm-up rows keep their nulls."""
    return filter_labelled(compute_bar_features(bars))


def compute_current_features(bars: DataFrame, tail: str = is_in_last_n(1)) -> DataFrame:
    """Compute all model inputs for each asset's latest bar, or for the bars matching ``tail``."""
    return _reorder_store_columns(with_indicators(bars, *INPUT_FAMILIES, tail=tail))


def get_numeric_feature_names(df: DataFrame) -> list[str]:
    """Return the names of all numeric columns, excluding outcome columns."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in OUTCOME_COLUMNS
    ]

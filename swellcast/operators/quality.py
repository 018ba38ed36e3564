"""Data quality audits of the rows dropped and the values imputed during cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from swellcast.functions.formulas import with_formulas
from swellcast.operators.cleaning import (
    drop_missing_dates,
    first_quotes,
    nullify_non_positive_amounts,
    drop_missing_assets,
    trim_asset_names,
    cast_bar_columns,
)
from swellcast.operators.ordering import with_global_row_number
from swellcast.operators.series import OVER_ASSET_BY_DATE, OVER_CUMULATIVE
from swellcast.operators.skew import broadcast_or_salted_join
from swellcast.runtime import materialize
from swellcast.schema import ASSET, BAR_KEY, DATE, LABEL_HORIZON, MEASURES

# Reason a typed row is rejected; null if it has both an asset and a date.
REJECTION_REASON = f"""CASE
    WHEN {ASSET} IS NULL THEN 'no_name' WHEN {DATE} IS NULL THEN 'bad_date'
END"""


def summarize_duplicate_quotes(typed_df: DataFrame) -> DataFrame:
    """Return the retained row ID, row count and conflicting row count per asset and day.

    Identical rows are aggregated first, to avoid joining the retained row back to the quotes.
    """
    return (
        trim_asset_names(drop_missing_dates(drop_missing_assets(typed_df)))
        .groupBy(*BAR_KEY, *MEASURES)
        .agg(expr("min(row_id) AS first_id"), expr("count(*) AS copies"))
        .groupBy(*BAR_KEY)
        .agg(
            expr("min(first_id) AS kept_row_id"),
            expr("sum(copies) AS row_count"),
            expr("sum(copies) - min_by(copies, first_id) AS conflicting_rows"),
        )
    )


def find_rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows dropped by cleaning, unmodified, with ``reason`` and ``kept_row_id``."""
    normalized = trim_asset_names(
        cast_bar_columns(raw_df.selectExpr("*", "struct(*) AS original"))
    )
    duplicate_keys = (
        drop_missing_dates(drop_missing_assets(normalized))
        .groupBy(*BAR_KEY)
        .agg(expr("min(row_id) AS kept_row_id"), expr("count(*) AS copies"))
        .filter("copies > 1")
    )
    reason = (
        f"coalesce({REJECTION_REASON}, if(row_id > kept_row_id, 'duplicate', NULL))"
    )
    return (
        broadcast_or_salted_join(
            normalized,
            materialize(duplicate_keys, "repeated-bars"),
            BAR_KEY,
            "row_id",
            "left",
        )
        .selectExpr("original.*", f"{reason} AS reason", "kept_row_id")
        .filter("reason IS NOT NULL")
    )


def audit_imputation(typed_df: DataFrame) -> DataFrame:
    """Report invalid values per asset and measure: cause, imputation method and longest run."""
    null_flags = {f"{name}_unreadable": f"{name} IS NULL" for name in MEASURES}
    quotes = with_formulas(
        first_quotes(typed_df),
        {"at": f"row_number() {OVER_ASSET_BY_DATE}", **null_flags},
    )
    quotes = with_formulas(
        nullify_non_positive_amounts(quotes),
        {
            f"{name}_known_at": f"max(nvl2({name}, at, NULL)) {OVER_CUMULATIVE}"
            for name in MEASURES
        },
    )

    has_date = f"{DATE} IS NOT NULL"
    measure_stats = ", ".join(f"""struct(
            '{name}' AS measure,
            count_if({has_date} AND {name}_unreadable) AS unreadable,
            count_if({has_date} AND {name} IS NULL) AS bad,
            max({name}_known_at) - min({name}_known_at) + 1 - count({name}) AS enclosed,
            max(if({has_date}, at - coalesce({name}_known_at, 0), 0)) AS longest_run
        )""" for name in MEASURES)
    return (
        quotes.groupBy(ASSET)
        .agg(expr(f"count({DATE}) AS bars"), expr(f"array({measure_stats}) AS tallies"))
        .filter("bars > 0")
        .selectExpr(ASSET, "bars", "inline(tallies)")
        .selectExpr(
            ASSET,
            "measure",
            "bars",
            "unreadable",
            "bad - unreadable AS non_positive",
            "coalesce(enclosed, 0) AS interpolated",
            "coalesce(bad - enclosed, 0) AS edge_filled",
            "if(enclosed IS NULL, bad, 0) AS left_null",
            "bigint(longest_run) AS longest_bad_run",
        )
    )


def compute_asset_coverage(bars: DataFrame) -> DataFrame:
    """Return each asset's date range, bar counts, date gaps and position among stored assets."""
    gap_days = f"datediff({DATE}, lag({DATE}) {OVER_ASSET_BY_DATE}) - 1"
    coverage = (
        with_formulas(bars, {"gap": gap_days})
        .groupBy(ASSET)
        .agg(
            expr(f"min({DATE}) AS first_date"),
            expr(f"max({DATE}) AS last_date"),
            expr("count(*) AS bars"),
            expr(f"greatest(count(close) - {LABEL_HORIZON}, 0) AS labelled_bars"),
            expr("coalesce(sum(gap), 0) AS missing_days"),
            expr("bigint(coalesce(max(gap), 0)) AS longest_gap_days"),
        )
    )
    numbered = with_global_row_number(
        coverage, [expr("labelled_bars = 0"), ASSET], "position", start=1
    )
    return numbered.selectExpr(
        ASSET,
        "if(labelled_bars > 0, position, NULL) AS list_position",
        *coverage.columns[1:],
    )

"""Cast, deduplicate and impute raw quotes to produce one bar per asset and day."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, trim, try_to_date

from swellcast.functions import cells
from swellcast.functions.formulas import (
    to_select_exprs,
    finite_or_null,
    quoted,
    with_formulas,
)
from swellcast.operators.series import (
    OVER_ASSET_BY_DATE,
    repartition_by_asset,
    last_non_null,
    next_non_null,
)
from swellcast.schema import (
    AMOUNTS,
    ASSET,
    BAR_COLUMNS,
    BAR_KEY,
    DATE,
    MEASURES,
    require_columns,
)

FillStrategy = Callable[[DataFrame], DataFrame]


def cast_bar_columns(raw_df: DataFrame, date_pattern: str | None = None) -> DataFrame:
    """Cast the nine bar columns to their types, without dropping rows or changing other columns.

    Malformed and non-finite values become null instead of failing the job. Columns that are
    already typed are also accepted. Dates may be in ISO format or match ``date_pattern`` (a Spark
    pattern such as ``dd/MM/yyyy``).
    """
    require_columns(raw_df, BAR_COLUMNS, "price bars")
    if date_pattern:
        date_str = col(DATE).cast("string")
        iso_date = try_to_date(trim(date_str), date_pattern).cast("string")
        raw_df = raw_df.withColumn(DATE, coalesce(iso_date, date_str))
    cast_exprs = {name: cells.parse_number(f"string({name})") for name in MEASURES}
    cast_exprs[ASSET] = cells.parse_name(f"string({ASSET})")
    cast_exprs[DATE] = cells.parse_date(f"string({DATE})")
    if dict(raw_df.dtypes)["timestamp"] != "timestamp":
        cast_exprs["timestamp"] = cells.parse_timestamp("string(timestamp)")
    return with_formulas(
        raw_df, cast_exprs, {name: finite_or_null(name) for name in MEASURES}
    )


def trim_asset_names(df: DataFrame) -> DataFrame:
    """Trim whitespace from asset names. Case and Unicode form are not normalized."""
    return with_formulas(df, {ASSET: cells.stripped(ASSET)})


def drop_missing_assets(df: DataFrame) -> DataFrame:
    """Drop rows with a null asset."""
    return df.filter(f"{ASSET} IS NOT NULL")


def drop_missing_dates(df: DataFrame) -> DataFrame:
    """Drop rows with a null date."""
    return df.filter(f"{DATE} IS NOT NULL")


def first_quotes(
    typed_df: DataFrame, order_by: Sequence[str] = ("row_id",), per: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on trimmed asset name and date, keeping the first row by ``order_by``.

    Uses an aggregation rather than a window, so heavily quoted assets are partially aggregated
    before the shuffle. Null dates are grouped together. Rows that tie on ``order_by`` must be
    exact duplicates. Columns in ``per`` are added to the deduplication key.
    """
    sort_key = order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"
    value_columns = [
        quoted(name) for name in typed_df.columns if name not in (*BAR_KEY, *per)
    ]
    return (
        trim_asset_names(drop_missing_assets(typed_df))
        .groupBy(*BAR_KEY, *per)
        .agg(*(expr(f"min_by({name}, {sort_key}) AS {name}") for name in value_columns))
    )


def get_measure_columns(quotes: DataFrame) -> list[str]:
    """Return the measure columns present in ``quotes``. Jobs may drop those they do not need."""
    return [name for name in MEASURES if name in quotes.columns]


def nullify_non_positive_amounts(quotes: DataFrame) -> DataFrame:
    """Replace non-positive volumes and market caps with null. Prices are unchanged."""
    amount_columns = [name for name in get_measure_columns(quotes) if name in AMOUNTS]
    return with_formulas(
        quotes, {name: f"if({name} > 0, {name}, NULL)" for name in amount_columns}
    )


def _interpolate(quotes: DataFrame, axis_expr: str) -> DataFrame:
    neighbour_exprs, fill_exprs = {}, {}
    for name in get_measure_columns(quotes):
        left = f"_{name}_left"
        left_pos = f"_{name}_left_at"
        right = f"_{name}_right"
        neighbour_exprs |= {
            left: last_non_null(name),
            left_pos: last_non_null(f"nvl2({name}, _at, NULL)"),
            right: next_non_null(f"nvl2({name}, struct(_at, {name} AS value), NULL)"),
        }
        delta = f"({right}.value - {left}) * (_at - {left_pos}) / ({right}._at - {left_pos})"
        fill_exprs[name] = f"coalesce({name}, {left} + {delta}, {left}, {right}.value)"
    neighbours_df = quotes.selectExpr("*", f"{axis_expr} AS _at").selectExpr(
        "*", *to_select_exprs(neighbour_exprs)
    )
    return with_formulas(neighbours_df, fill_exprs).drop("_at", *neighbour_exprs)


def interpolate_by_position(quotes: DataFrame) -> DataFrame:
    """Linearly interpolate by row position; leading and trailing nulls take the nearest value.

    An asset's null-date row sorts last and can serve as the right endpoint of an interpolation.
    """
    return _interpolate(quotes, f"row_number() {OVER_ASSET_BY_DATE}")


def interpolate_by_date(quotes: DataFrame) -> DataFrame:
    """Linearly interpolate nulls by elapsed days. Rows with a null date are dropped first."""
    return _interpolate(drop_missing_dates(quotes), f"unix_date({DATE})")


def carry_values(quotes: DataFrame) -> DataFrame:
    """Forward-fill nulls, then backfill any leading nulls."""
    fill_exprs = {
        name: f"coalesce({last_non_null(name)}, {next_non_null(name)})"
        for name in get_measure_columns(quotes)
    }
    return with_formulas(quotes, fill_exprs)


def impute_quotes(
    quotes: DataFrame, fill: FillStrategy = interpolate_by_position
) -> DataFrame:
    """Nullify invalid amounts in deduplicated quotes, impute nulls and drop null-date rows.

    Imputation looks ahead, so an imputed value can change when more quotes arrive. A measure that
    is null for all of an asset's rows stays null.
    """
    return drop_missing_dates(fill(nullify_non_positive_amounts(quotes)))


def clean_bars(
    typed_df: DataFrame,
    order_by: Sequence[str] = ("row_id",),
    fill: FillStrategy = interpolate_by_position,
) -> DataFrame:
    """Deduplicate and impute typed rows to produce one bar per asset and day.

    ``order_by`` defines the source order. Extra columns, such as external signals, come from the
    retained row and are not imputed.
    """
    extra_columns = [
        quoted(name)
        for name in typed_df.columns
        if name not in (*BAR_COLUMNS, *order_by)
    ]
    quotes = first_quotes(typed_df, order_by).selectExpr(*BAR_COLUMNS, *extra_columns)
    return impute_quotes(repartition_by_asset(quotes), fill)

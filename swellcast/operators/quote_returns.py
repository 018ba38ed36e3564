"""Compute returns between consecutive quotes in uncleaned data.

Before deduplication an asset can have any number of rows, even on a single day, so its series may
not fit in one task. Skewed assets are range-partitioned into slices, each overlapping the last few
rows before it. Window functions then give exactly the same results as on the full series.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, lit

from swellcast.functions.formulas import finite_or_null, with_formulas
from swellcast.operators.cleaning import drop_missing_assets
from swellcast.operators.indicators import log_price
from swellcast.operators.ordering import SLICE, range_partition
from swellcast.operators.skew import TASK_ROWS, detect_skewed_keys
from swellcast.schema import ASSET, DATE

VOLATILITY_QUOTES = 7


class QuoteSeries:
    """Each asset's typed rows, ordered by date (nulls last), then by the unique key ``order_cols``.

    Asset names are not normalized and duplicates are kept.
    """

    def __init__(
        self,
        typed_df: DataFrame,
        order_cols: Sequence[str] = ("row_id",),
        task_rows: int = TASK_ROWS,
    ) -> None:
        self._order = list(order_cols)
        self._sequence = f"ORDER BY {DATE} NULLS LAST, {', '.join(order_cols)}"
        quotes = drop_missing_assets(typed_df).selectExpr(
            ASSET,
            DATE,
            *order_cols,
            "close",
            "close AS standing_close",
            "false AS borrowed",
        )
        self._rows = quotes.withColumn(SLICE, lit(-1))
        is_skewed = detect_skewed_keys(quotes, [ASSET], task_rows)
        if is_skewed is not None:
            sort_keys = [ASSET, asc_nulls_last(DATE), *order_cols]
            sliced = range_partition(quotes.filter(is_skewed), sort_keys).drop("_place")
            non_skewed = self._rows.filter(~is_skewed)
            self._rows = non_skewed.unionByName(sliced).unionByName(
                self._borrowed_rows(sliced)
            )

    def _borrowed_rows(self, sliced: DataFrame) -> DataFrame:
        """Return each slice's overlap: copies of the preceding rows, with forward-filled closes.

        The last few rows with a close and the last few without one from each slice are sufficient,
        regardless of how old the last close is or how short the slices are.
        """
        reverse_row_number = f"""row_number() OVER (
            PARTITION BY {ASSET}, {SLICE}, close IS NULL
            ORDER BY {DATE} DESC NULLS FIRST, {", ".join(f"{name} DESC" for name in self._order)}
        )"""
        boundary_rows = with_formulas(sliced, {"age": reverse_row_number}).filter(
            f"age <= {VOLATILITY_QUOTES + 1}"
        )
        asset_window = f"PARTITION BY {ASSET} {self._sequence}"
        row_struct = f"struct({DATE}, {', '.join(self._order)}, close, standing_close)"
        tail = f"collect_list({row_struct}) OVER ({asset_window} ROWS {VOLATILITY_QUOTES - 1} PRECEDING)"
        return (
            with_formulas(
                boundary_rows,
                {"standing_close": f"last(close, true) OVER ({asset_window})"},
            )
            .selectExpr(
                ASSET,
                SLICE,
                f"lead({SLICE}) OVER ({asset_window}) AS next_slice",
                f"{tail} AS tail",
            )
            .filter(f"next_slice > {SLICE}")
            .selectExpr(
                ASSET, f"next_slice AS {SLICE}", "true AS borrowed", "inline(tail)"
            )
        )

    def _over(self, frame: str = "") -> str:
        return f"OVER (PARTITION BY {ASSET}, {SLICE} {self._sequence} {frame})"

    def log_returns(self) -> DataFrame:
        """Compute the ``log_return`` for each pair of consecutive rows that both have a close."""
        log_close = log_price("close")
        return (
            with_formulas(
                self._rows,
                {"log_return": f"{log_close} - lag({log_close}) {self._over()}"},
            )
            .filter("NOT borrowed AND log_return IS NOT NULL")
            .select("log_return")
        )

    def trailing_volatility(self) -> DataFrame:
        """Compute ``volatility`` per asset as the rolling sample stddev of seven simple returns.

        Missing closes are forward-filled.
        """
        window = self._over(f"ROWS {VOLATILITY_QUOTES - 1} PRECEDING")
        filled_close = (
            f"last(standing_close, true) {self._over('ROWS UNBOUNDED PRECEDING')}"
        )
        simple_return = finite_or_null(
            f"try_divide(standing_close, lag(standing_close) {self._over()}) - 1"
        )
        is_full_window = f"count(change) {window} = {VOLATILITY_QUOTES}"
        df = with_formulas(
            self._rows,
            {"standing_close": filled_close},
            {"change": simple_return},
            {"volatility": f"if({is_full_window}, stddev(change) {window}, NULL)"},
        )
        return df.filter("NOT borrowed AND volatility IS NOT NULL").select(
            ASSET, "volatility"
        )

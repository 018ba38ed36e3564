"""Categorical encoding of asset names for tree models.

The encodings are kept in lookup DataFrames because they grow with the number of assets.
"""

from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from swellcast.functions.formulas import double, with_formulas
from swellcast.operators.feature_statistics import build_asset_vocabulary
from swellcast.operators.series import OVER_ASSET_BY_DATE, OVER_CUMULATIVE
from swellcast.runtime import materialize
from swellcast.schema import ASSET, DATE

CODE_COLUMN = "_asset_code"
CODE_SCHEMA = f"{ASSET} string, {CODE_COLUMN} double"

# Smoothing weight, in rows, used to shrink each asset's mean target towards the global mean.
PRIOR_ROWS = 50

_MONTH = f"trunc({DATE}, 'month')"


class AssetEncoding(Enum):
    """Supported strategies for encoding assets."""

    # One feature for any number of assets. One split separates low- from high-volatility assets.
    MEAN_TARGET = "mean_target"
    # One sparse indicator per training asset, all zero for unseen assets. Training time and memory
    # scale linearly with the number of assets, since MLlib bins every indicator of every row.
    ONE_HOT = "one_hot"


@dataclass(frozen=True)
class AssetCodes:
    """Encoded values for the training assets, with a fallback for unseen assets."""

    table: DataFrame
    unseen_code: float
    # One-hot encoding only: the number of indices. Unseen assets get the index after the last.
    slot_count: int | None = None
    # Target encoding only: each asset's code per month, based on its totals before that month.
    by_month: DataFrame | None = None

    def joined_to(self, df: DataFrame, fitting: bool) -> DataFrame:
        """Join the asset codes. When ``fitting``, use prior-month codes to avoid target leakage."""
        if fitting and self.by_month is not None:
            with_month = with_formulas(df, {"_month": _MONTH})
            return with_month.join(self.by_month, [ASSET, "_month"], "left")
        return df.join(self.table, ASSET, "left")

    @property
    def formula(self) -> str:
        """SQL expression for the asset code of a row returned by :meth:`joined_to`."""
        return f"coalesce({CODE_COLUMN}, {double(self.unseen_code)})"


def running_totals(train: DataFrame, target: str) -> DataFrame:
    """Materialize the cumulative row count and ``target`` sum per asset at each month end.

    ``_month`` is the asset's next month with data, so it is null for the asset's final totals.
    """
    monthly_totals = train.groupBy(ASSET, expr(f"{_MONTH} AS {DATE}")).agg(
        expr(f"sum({target}) AS total"), expr("count(*) AS size")
    )
    totals = monthly_totals.selectExpr(
        ASSET,
        f"lead({DATE}) {OVER_ASSET_BY_DATE} AS _month",
        f"sum(total) {OVER_CUMULATIVE} AS total",
        f"sum(size) {OVER_CUMULATIVE} AS size",
    )
    return materialize(totals, "asset-totals")


def asset_codes(
    encoding: AssetEncoding, totals: DataFrame, global_mean: float
) -> AssetCodes:
    """Build the asset codes from the output of :func:`running_totals`."""
    final_totals = totals.filter("_month IS NULL")
    if encoding is AssetEncoding.ONE_HOT:
        return _one_hot_codes(final_totals)
    code_expr = f"(total + {double(PRIOR_ROWS * global_mean)}) / (size + {PRIOR_ROWS}) AS {CODE_COLUMN}"
    by_month = totals.selectExpr(ASSET, "_month", code_expr)
    return AssetCodes(
        final_totals.selectExpr(ASSET, code_expr), global_mean, by_month=by_month
    )


def _one_hot_codes(assets: DataFrame) -> AssetCodes:
    slot_count = assets.count()
    table = build_asset_vocabulary(assets).selectExpr(
        ASSET, f"double(hot_slot) AS {CODE_COLUMN}"
    )
    return AssetCodes(table, float(slot_count), slot_count)

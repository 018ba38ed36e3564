"""Per-asset GARCH(1,1) models (Bollerslev, 1986), a standard baseline for the boosted trees.

The next bar's variance is a weighted average of the current squared return (weight ``alpha``), the
current variance (``beta``) and the asset's expanding mean squared return (the remaining weight).
The recurrence unrolls into an exponentially decaying sum that depends only on ``beta``. A few
window sums therefore cover the whole parameter grid, and one aggregation fits all assets.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from swellcast.functions.formulas import double, with_formulas
from swellcast.operators.indicators import IndicatorFamily
from swellcast.operators.series import (
    OVER_PRECEDING,
    OVER_ASSET_BY_DATE,
    OVER_CUMULATIVE,
)
from swellcast.operators.smoothing import BAR_NUMBER, DecayingSum
from swellcast.runtime import materialize
from swellcast.schema import ASSET, LABEL_HORIZON, SCORE

# Candidate (alpha, beta) pairs, restricted to stationary models.
ALPHAS = (0.02, 0.05, 0.1, 0.15, 0.25)
BETAS = (0.5, 0.7, 0.8, 0.85, 0.9, 0.94, 0.97)
GRID = [(alpha, beta) for alpha in ALPHAS for beta in BETAS if alpha + beta < 0.995]

# Weight of the prior, in number of returns, that shrinks each asset's fit toward the pooled fit.
PRIOR_RETURNS = 30

# A non-positive close has no logarithm, so treat the price as unchanged until the next valid close.
_LOG_RETURN = f"coalesce(ln(close) - last(ln(close), true) {OVER_PRECEDING}, 0D)"
_RETURN_INPUTS = {
    "_move": f"nvl2(lag(close) {OVER_ASSET_BY_DATE}, {_LOG_RETURN}, NULL)"
}
_SQUARED_RETURN = "_move * _move"
_DECAYING_SUMS = [
    DecayingSum(f"_squares_{i}", _SQUARED_RETURN, beta) for i, beta in enumerate(BETAS)
]


def _excess_over_mean(decaying_sum: DecayingSum) -> str:
    """Build a SQL expression for the sum minus its value if all squared returns were the mean."""
    decay = double(decaying_sum.decay)
    return f"{decaying_sum.value} - _mean_square * (1 - power({decay}, _bar)) / (1 - {decay})"


# Model state at each bar. Only the training target, `next_square`, looks ahead.
STATE = IndicatorFamily(
    inputs=_RETURN_INPUTS | BAR_NUMBER,
    sums=_DECAYING_SUMS,
    frames={
        "_mean_square": f"avg({_SQUARED_RETURN}) {OVER_CUMULATIVE}",
        "_next": f"lead({_SQUARED_RETURN}) {OVER_ASSET_BY_DATE}",
    },
    columns={
        "mean_square": "_mean_square",
        "next_square": "_next",
        **{
            f"excess_{i}": _excess_over_mean(decaying_sum)
            for i, decaying_sum in enumerate(_DECAYING_SUMS)
        },
    },
)


def _next_variance(alpha: str, beta: float) -> str:
    return f"mean_square + {alpha} * excess_{BETAS.index(beta)}"


@dataclass(frozen=True)
class GarchModels:
    """Per-asset ``alpha``, ``beta`` and ``fitted_returns``, plus the best pooled parameters."""

    assets: DataFrame
    pooled: dict[str, float]

    def predict(self, df: DataFrame, horizon: int = LABEL_HORIZON) -> DataFrame:
        """Add each asset's parameters and its volatility forecast for the next ``horizon`` bars.

        Assets with no training returns fall back to the pooled parameters and 0 ``fitted_returns``.
        The forecast is null on an asset's first bar, before any return has been observed.
        """
        cases = " ".join(
            f"WHEN {double(b)} THEN {_next_variance('alpha', b)}" for b in BETAS
        )
        mean_decay = (
            f"(1 - power(alpha + beta, {horizon})) / ({horizon} * (1 - alpha - beta))"
        )
        variance = f"mean_square + (CASE beta {cases} END - mean_square) * {mean_decay}"
        joined_df = df.join(self.assets, ASSET, "left").fillna(
            {**self.pooled, "fitted_returns": 0}
        )
        return with_formulas(joined_df, {SCORE: f"sqrt({variance})"})


def fit(train_df: DataFrame, prior_returns: float = PRIOR_RETURNS) -> GarchModels:
    """Fit each asset with nonzero returns by a likelihood grid search on :data:`STATE` rows."""
    stack_args = ", ".join(
        f"{double(alpha)}, {double(beta)}, {_next_variance(double(alpha), beta)}"
        for alpha, beta in GRID
    )
    losses_df = materialize(
        train_df.filter("mean_square > 0 AND next_square IS NOT NULL")
        .selectExpr(
            ASSET,
            "next_square",
            f"stack({len(GRID)}, {stack_args}) AS (alpha, beta, var)",
        )
        .groupBy(ASSET, "alpha", "beta")
        .agg(
            expr("sum(ln(var) + next_square / var) AS loss"),
            expr("count(*) AS returns"),
        ),
        "garch-losses",
    )
    mean_loss = expr("sum(loss) / sum(returns) AS usual")
    pooled_losses_df = losses_df.groupBy("alpha", "beta").agg(mean_loss)
    penalized_loss = f"loss + {double(prior_returns)} * usual"
    asset_params_df = (
        losses_df.join(broadcast(pooled_losses_df), ["alpha", "beta"])
        .groupBy(ASSET)
        .agg(
            expr(
                f"min(struct({penalized_loss}, alpha, beta, returns AS fitted_returns)) AS best"
            )
        )
        .select(ASSET, "best.alpha", "best.beta", "best.fitted_returns")
    )
    pooled_params = (
        pooled_losses_df.orderBy("usual", "alpha", "beta").drop("usual").first()
        or GRID[0]
    )
    return GarchModels(asset_params_df, dict(zip(("alpha", "beta"), pooled_params)))

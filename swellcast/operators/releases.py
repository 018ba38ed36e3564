"""Compare each model release with the previous one.

Releases score different periods and assets, so their overall errors are not directly comparable.
Each pair of releases is evaluated only on the bars that both of them scored.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from swellcast.operators.forecast_log import join_scores_to_outcomes
from swellcast.operators.metrics import ERROR
from swellcast.operators.ordering import with_global_row_number
from swellcast.operators.skew import broadcast_or_salted_join
from swellcast.runtime import materialize
from swellcast.schema import BAR_KEY

RELEASE = "model_name"


def get_release_order(forecast_log: DataFrame) -> DataFrame:
    """Assign each release a zero-based ``position``, ordered by its first forecast time."""
    first_scored = forecast_log.groupBy(RELEASE).agg(expr("min(scored_at) AS debut"))
    return with_global_row_number(first_scored, ["debut", RELEASE], "position").drop(
        "debut"
    )


def compare_releases(forecast_log: DataFrame, labels: DataFrame) -> DataFrame:
    """Return both MAEs and the win rate for each release that shares bars with its predecessor.

    Each error is emitted once for its own release and once for the next, which avoids a cross
    product of all the releases that scored a bar.
    """
    release_order = materialize(get_release_order(forecast_log), "releases")
    labelled_scores = join_scores_to_outcomes(forecast_log, labels, per=[RELEASE])
    errors = materialize(
        labelled_scores.selectExpr(RELEASE, *BAR_KEY, f"abs({ERROR}) AS error"),
        "errors",
    )
    stack_expr = "stack(2, position, error, NULL, position + 1, NULL, error) AS (position, new, old)"
    predecessors = release_order.selectExpr(
        "position + 1 AS position", f"{RELEASE} AS previous_{RELEASE}"
    )
    metrics = (
        broadcast_or_salted_join(errors, release_order, [RELEASE], ", ".join(BAR_KEY))
        .selectExpr(*BAR_KEY, stack_expr)
        .groupBy("position", *BAR_KEY)
        .agg(expr("max(new) AS new"), expr("max(old) AS old"))
        .filter("new IS NOT NULL AND old IS NOT NULL")
        .groupBy("position")
        .agg(
            expr("count(*) AS shared_bars"),
            expr("avg(new) AS mae"),
            expr("avg(old) AS previous_mae"),
            expr("avg(int(new < old)) AS closer_share"),
        )
    )
    return (
        release_order.join(predecessors, "position")
        .join(metrics, "position")
        .drop("position")
    )

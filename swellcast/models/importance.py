"""Permutation importance: the drop in a regressor's R-squared when one feature is permuted."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit, posexplode

from swellcast.functions.aggregates import varies
from swellcast.functions.formulas import double, with_formulas
from swellcast.models.boosting import REGRESSION, SEED, Model
from swellcast.models.preparation import SLOTS
from swellcast.models.variants import UNCHANGED, score_leaf_changing_variants
from swellcast.operators.metrics import r_squared
from swellcast.operators.ordering import get_top_n
from swellcast.runtime import partition_for_work
from swellcast.schema import ASSET, BAR_KEY, DATE, LABEL, SCORE

REPEATS = 10

# Approximate size of a ring: a hash bucket within which feature values are cyclically shifted.
ROWS_PER_RING = 2000
# Number of rings one task can sort without running out of memory.
RINGS_PER_TASK = 200


def with_donors(
    encoded_df: DataFrame, rings: int, repeats: int, seed: int
) -> DataFrame:
    """Replicate each encoded row per ``repeat`` and add another row's slots as ``donor``.

    For each repeat, a seeded hash buckets and orders the rows into rings, and each row takes the
    next row's slots. Donors are thus sampled uniformly from the whole table, each row is a donor
    exactly once, large assets cannot skew ring sizes, and task retries are deterministic.
    """
    bucketed_df = with_formulas(
        encoded_df.selectExpr(
            *BAR_KEY, LABEL, SLOTS, f"explode(sequence(1, {repeats})) AS repeat"
        ),
        {"seat": f"xxhash64({seed}, repeat, {ASSET}, {DATE})"},
        {"ring": f"pmod(seat, {rings})"},
    )
    window = "OVER (PARTITION BY repeat, ring ORDER BY seat)"
    donor_formula = {
        "donor": f"coalesce(lead({SLOTS}) {window}, first({SLOTS}) {window})"
    }
    min_tasks = math.ceil(rings * repeats / RINGS_PER_TASK)
    return with_formulas(
        partition_for_work(bucketed_df, "repeat", "ring", fewest_tasks=min_tasks),
        donor_formula,
    )


def permutation_importance(
    model: Model, test_df: DataFrame, repeats: int = REPEATS, seed: int = SEED
) -> DataFrame:
    """Return one ranked row per feature with the mean and standard deviation of its R-squared drop.

    All features and repeats are scored in one job; rows that reach the same leaves keep their
    score. Features are encoded independently, so permuting encoded and raw values is equivalent.
    """
    if model.task is not REGRESSION:
        raise ValueError(
            f"Importances need a regressor, not a {model.task.name} model."
        )
    row_count, variance = test_df.selectExpr(
        "count(*)", f"if({varies(LABEL)}, var_pop({LABEL}), 0D)"
    ).first()
    if not row_count:
        raise ValueError("There are no test rows to measure importances on.")

    def build_r2_expr(sse: str) -> str:
        return r_squared(f"({sse}) / {row_count}", double(variance), str(row_count))

    feature_names = model.preparation.input_names
    paired_df = with_donors(
        model.preparation.encode(test_df),
        math.ceil(row_count / ROWS_PER_RING),
        repeats,
        seed,
    )
    baseline_sse = f"errors[{UNCHANGED}]"
    permuted_sse = f"{baseline_sse} + coalesce(errors[input], 0D)"
    original_error = f"if(input = {UNCHANGED}, 0D, power(own_score - {LABEL}, 2D))"
    importances_df = (
        score_leaf_changing_variants(model, paired_df, "donor")
        .groupBy("repeat", "input")
        .agg(expr(f"sum(power({SCORE} - {LABEL}, 2D) - {original_error}) AS error"))
        .groupBy("repeat")
        .agg(expr("map_from_entries(collect_list(struct(input, error))) AS errors"))
        .select("errors", posexplode(lit(feature_names)).alias("input", "feature"))
        .selectExpr(
            "feature",
            f"{build_r2_expr(baseline_sse)} AS r2",
            f"r2 - {build_r2_expr(permuted_sse)} AS drop",
        )
        .groupBy("feature")
        .agg(
            expr("avg(drop) AS importance"),
            expr("stddev_pop(drop) AS std"),
            expr("max(r2) AS r2"),
        )
    )
    return get_top_n(
        importances_df, [desc("importance"), "feature"], len(feature_names)
    ).selectExpr(
        "feature",
        "importance",
        "std",
        "rank",
        "max(r2) OVER () AS baseline_r2",
        f"{row_count}L AS test_rows",
    )

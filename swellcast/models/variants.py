"""Rescore rows with one input replaced at a time, for feature importances and explanations."""

import dataclasses
import json
import math
from collections.abc import Iterator, Mapping, Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    explode,
    explode_outer,
    expr,
    flatten,
    from_json,
    lit,
    transform,
)

from swellcast.functions.formulas import with_formulas
from swellcast.models.boosting import Model
from swellcast.models.preparation import SLOTS, Preprocessor
from swellcast.runtime import scratch_path, scratch_scope
from swellcast.schema import SCORE

# Sentinel input index for the baseline variant, in which no input is replaced.
UNCHANGED = -1

_FILLED = "_filled"
_FILLED_REPLACEMENTS = "_filled_replacements"


def used_input_indices(model: Model) -> list[int]:
    """Return the indices into ``input_names`` of the inputs used in at least one tree split."""
    (vector_indices,) = model.trees.featureImportances.toArray().nonzero()
    return sorted({model.preparation.slot_behind(index) for index in vector_indices})


def score_variants(
    model: Model, encoded_df: DataFrame, input_indices: Sequence[int], replacements: str
) -> DataFrame:
    """Score each row unchanged, and once per input with that slot taken from ``replacements``."""
    imputed_df = _with_imputed_features(model.preparation, encoded_df, replacements)
    variants = imputed_df.withColumn("input", explode(lit([UNCHANGED, *input_indices])))
    return _score_with_replacements(model, variants, replacements)


def score_leaf_changing_variants(
    model: Model, encoded_df: DataFrame, replacements: str
) -> DataFrame:
    """Like :func:`score_variants`, but skip variants that reach the same leaves as the original.

    Their score would equal the original row's, which is added to every variant as ``own_score``.
    """
    leaf_model = dataclasses.replace(
        model, trees=model.trees.copy().setLeafCol("_leaves")
    )
    imputed_df = _with_imputed_features(model.preparation, encoded_df, replacements)
    vectors = model.preparation.as_vectors(
        imputed_df.withColumn("_own", col(SLOTS)), col(_FILLED)
    )
    baseline_df = leaf_model.predict_vectors(vectors)
    ranges = from_json(
        lit(json.dumps(_leaf_ranges(model))),
        "array<array<array<struct<slot: int, low: double, high: double>>>>",
        {"mode": "FAILFAST"},
    )
    leaf_bounds = transform(
        vector_to_array("_leaves"),
        lambda leaf, tree_id: ranges[tree_id][leaf.cast("int")],
    )

    def changes_leaf(bounds: Column) -> Column:
        old, new = (expr(slots)[bounds["slot"]] for slots in ("_own", replacements))
        is_out_of_bounds = (new <= bounds["low"]) | (new > bounds["high"])
        return (is_out_of_bounds & (new != old)) | (old.isNull() != new.isNull())

    inputs_to_score = array_union(
        lit([UNCHANGED]), F.filter(flatten(leaf_bounds), changes_leaf)["slot"]
    )
    variants = baseline_df.withColumn("input", explode_outer(inputs_to_score)).drop(
        "_leaves"
    )
    renamed_df = variants.withColumnsRenamed({"_own": SLOTS, SCORE: "own_score"})
    return _score_with_replacements(model, renamed_df, replacements)


def _leaf_ranges(model: Model) -> list[list[list[dict]]]:
    """Return the ``(low, high]`` slot ranges on each leaf's path, per tree, from left to right."""
    spark = model.preparation.assets.table.sparkSession
    trees = [{} for _ in range(model.rounds)]
    # MLlib does not expose tree nodes to Python, so read them from the saved model.
    with scratch_scope(spark):
        path = scratch_path(spark, "trees")
        model.trees.write().session(spark).save(path)
        for tree_id, node in (
            spark.read.parquet(f"{path}/data").select("treeID", "nodeData").collect()
        ):
            trees[tree_id][node.id] = node
    return [
        list(_subtree_leaf_ranges(nodes[0], nodes, {}, model.preparation))
        for nodes in trees
    ]


def _subtree_leaf_ranges(
    node: Row,
    nodes: Mapping[int, Row],
    ranges: Mapping[int, tuple[float, float]],
    preprocessor: Preprocessor,
) -> Iterator[list[dict]]:
    if node.leftChild < 0:
        yield [
            {"slot": slot, "low": low, "high": high}
            for slot, (low, high) in ranges.items()
        ]
        return
    vector_index = node.split.featureIndex
    numeric_count = len(preprocessor.fills)
    slot = preprocessor.slot_behind(vector_index)
    low, high = ranges.get(slot, (-math.inf, math.inf))
    if slot == numeric_count and preprocessor.assets.slot_count:
        # One-hot codes are unordered, so use an empty range that excludes every replacement.
        left = right = (math.inf, -math.inf)
    elif slot < numeric_count <= vector_index:
        # A split on a missing-value indicator does not narrow the value's range.
        left = right = (low, high)
    else:
        (threshold,) = node.split.leftCategoriesOrThreshold
        left = (low, min(high, threshold))
        right = (max(low, threshold), high)
    for child_id, bounds in ((node.leftChild, left), (node.rightChild, right)):
        yield from _subtree_leaf_ranges(
            nodes[child_id], nodes, {**ranges, slot: bounds}, preprocessor
        )


def _with_imputed_features(
    preprocessor: Preprocessor, encoded_df: DataFrame, replacements: str
) -> DataFrame:
    """Impute and flag missing features and replacements once per row rather than per variant."""
    arrays = {_FILLED: col(SLOTS), _FILLED_REPLACEMENTS: expr(replacements)}
    return encoded_df.withColumns(
        {name: preprocessor.numbers(slots) for name, slots in arrays.items()}
    )


def _replace_element(target: str, source: str, index: str) -> str:
    """Build SQL that replaces ``target[index]`` with ``source[index]``, if within bounds."""
    return f"""if({index} >= 0 AND {index} < size({target}), concat(
        slice({target}, 1, {index}),
        slice({source}, {index} + 1, 1),
        slice({target}, {index} + 2, size({target}))
    ), {target})"""


def _score_with_replacements(
    model: Model, variants: DataFrame, replacements: str
) -> DataFrame:
    preprocessor = model.preparation
    flag_positions = preprocessor.flag_positions
    numeric_count = len(preprocessor.fills)
    positions_sql = ", ".join(
        str(flag_positions.get(slot, -1))
        for slot in range(len(preprocessor.input_names))
    )
    replaced_df = with_formulas(
        variants,
        {"_flag": f"get(array({positions_sql}), input)"},
        {"_number": f"if(input < {numeric_count}, input, -1)"},
        {_FILLED: _replace_element(_FILLED, _FILLED_REPLACEMENTS, "_number")},
        {_FILLED: _replace_element(_FILLED, _FILLED_REPLACEMENTS, "_flag")},
    )
    asset_code = expr(
        f"if(input = {numeric_count}, {replacements}[{numeric_count}], {SLOTS}[{numeric_count}])"
    )
    predictions = model.predict_vectors(
        preprocessor.as_vectors(replaced_df, col(_FILLED), asset_code)
    )
    return predictions.drop("_flag", "_number", _FILLED, _FILLED_REPLACEMENTS)

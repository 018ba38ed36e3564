"""Local feature attributions for individual forecasts, complementing global feature importance."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from swellcast.functions.formulas import double_array, with_formulas
from swellcast.models.boosting import REGRESSION, Model
from swellcast.models.preparation import SLOTS
from swellcast.models.variants import UNCHANGED, score_variants, used_input_indices
from swellcast.schema import BAR_KEY, SCORE

DEFAULT_TOP_FEATURES = 3


def explain_forecasts(
    model: Model, df: DataFrame, count: int = DEFAULT_TOP_FEATURES
) -> DataFrame:
    """Return each row's top ``count`` features by absolute effect, with ``rank`` starting at 1.

    A feature's ``effect`` is the decrease in the forecast when its ``value`` is replaced with the
    training median, ``typical_value``. For the asset feature, the baseline is an unseen asset.
    Missing features have a null ``value``. Every row gets ``count`` features, even if some have
    zero effect.
    """
    if model.task is not REGRESSION:
        raise ValueError(
            f"Explanations need a regressor, not a {model.task.name} model."
        )
    preprocessor = model.preparation
    feature_names = preprocessor.input_names
    baseline = double_array(preprocessor.typical_slots)
    input_indices = sorted(
        {*used_input_indices(model), *range(min(count, len(feature_names)))}
    )
    encoded_df = preprocessor.encode(df).selectExpr(*BAR_KEY, SLOTS, f"{SLOTS} AS own")
    is_numeric = f"input < {len(preprocessor.fills)}"
    variants_df = score_variants(model, encoded_df, input_indices, baseline).selectExpr(
        *BAR_KEY,
        "input",
        f"{SCORE} AS variant",
        f"if({is_numeric}, get(own, input), NULL) AS value",
        f"if({is_numeric}, get({baseline}, input), NULL) AS typical_value",
    )
    bar_partition = f"PARTITION BY {', '.join(BAR_KEY)}"
    effects_df = with_formulas(
        variants_df,
        {SCORE: f"max(if(input = {UNCHANGED}, variant, NULL)) OVER ({bar_partition})"},
        {"effect": f"{SCORE} - variant"},
    ).filter(f"input != {UNCHANGED}")
    rank_formula = {
        "rank": f"row_number() OVER ({bar_partition} ORDER BY abs(effect) DESC, input)"
    }
    feature_col = lit(feature_names)[col("input")].alias("feature")
    top_df = with_formulas(effects_df, rank_formula).filter(f"rank <= {count}")
    return top_df.select(
        *BAR_KEY, SCORE, "rank", feature_col, "value", "typical_value", "effect"
    )

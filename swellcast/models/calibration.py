"""Temperature scaling of a classifier's probabilities (Guo et al., 2017).

MLlib's first tree only produces probabilities between 0.12 and 0.88, and a small learning rate
widens that range slowly. Scaling the log odds by the sharpness (inverse temperature) corrects most
of this underconfidence. It preserves both the ranking and the predicted class at a 0.5 threshold.
"""

from pyspark.sql import DataFrame

from swellcast.functions.formulas import double
from swellcast.schema import CLASS

# 0.25 to 8 in steps of 9%, ordered so that the smallest adjustment wins ties.
SHARPNESS_GRID = tuple(2 ** (step / 8) for step in sorted(range(-16, 25), key=abs))


def sharpen_probability(probability: str, sharpness: str) -> str:
    """Build a SQL expression for ``probability`` with its log odds scaled by ``sharpness``."""
    positive, negative = (
        f"pow({p}, {sharpness})" for p in (probability, f"1 - {probability}")
    )
    return f"{positive} / ({positive} + {negative})"


def best_sharpness(scored_df: DataFrame) -> float:
    """Return the sharpness that minimizes log loss, or 1 if there are no rows.

    ``scored_df`` must be held-out data with a class label and an uncalibrated ``probability``.
    """
    true_class_df = scored_df.selectExpr(
        f"if({CLASS} = 1, probability, 1 - probability) AS truth"
    )
    scaled_exprs = (
        sharpen_probability("truth", double(sharpness)) for sharpness in SHARPNESS_GRID
    )
    losses_df = true_class_df.selectExpr(
        *(f"-sum(ln(greatest({p}, 1e-15D)))" for p in scaled_exprs)
    )
    losses = [loss or 0.0 for loss in losses_df.first()]
    return SHARPNESS_GRID[losses.index(min(losses))]

"""Model evaluation metrics, computed from rows that pair a prediction with its label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from swellcast.functions.aggregates import varies
from swellcast.functions.display import BANDS, risk_band
from swellcast.functions.formulas import ratio_or_zero, with_formulas
from swellcast.operators.thresholds import totals_at_or_above
from swellcast.schema import ASSET, CLASS, LABEL, PREDICTED_CLASS, SCORE
from swellcast.sources.outputs import create_report_df

ERROR = f"({SCORE} - {LABEL})"
MEAN_SQUARED_ERROR = f"avg({ERROR} * {ERROR})"


def r_squared(mean_squared_error: str, label_variance: str, pairs: str) -> str:
    """Return SQL for R-squared, which is null for fewer than two pairs.

    With constant labels, the result is 1 for a perfect fit and 0 otherwise.
    """
    return f"""CASE
        WHEN {pairs} < 2 THEN NULL
        WHEN {label_variance} > 0 THEN 1 - try_divide({mean_squared_error}, {label_variance})
        ELSE double({mean_squared_error} = 0)
    END"""


def regression_metrics(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``rmse``, ``mae`` and ``r2`` per group."""
    r2 = r_squared(
        MEAN_SQUARED_ERROR, f"if({varies(LABEL)}, var_pop({LABEL}), 0D)", "count(*)"
    )
    return pairs.groupBy(*by).agg(
        expr("count(*) AS n"),
        expr(f"sqrt({MEAN_SQUARED_ERROR}) AS rmse"),
        expr(f"avg(abs({ERROR})) AS mae"),
        expr(f"{r2} AS r2"),
    )


def classification_metrics(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix ``[[TN, FP], [FN, TP]]`` and derived metrics per group.

    Division by zero yields 0. Balanced accuracy is the mean recall of the classes present, and
    the majority baseline is the accuracy of always predicting the more frequent class.
    """
    cells = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    counts = pairs.groupBy(*by).agg(
        expr("count(*) AS n"),
        *(
            expr(
                f"count_if({CLASS} = {actual} AND {PREDICTED_CLASS} = {predicted}) AS {name}"
            )
            for name, (actual, predicted) in cells.items()
        ),
    )
    return _compute_confusion_metrics(counts, by)


def _compute_confusion_metrics(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Derive classification metrics from ``n``, ``tn``, ``fp``, ``fn`` and ``tp``."""
    recall = "try_divide(tp, tp + fn)"
    specificity = "try_divide(tn, tn + fp)"
    positive_rate = ratio_or_zero("tp + fn", "n")
    return counts.selectExpr(
        *by,
        "n",
        "array(array(tn, fp), array(fn, tp)) AS confusion_matrix",
        f"{ratio_or_zero('tp + tn', 'n')} AS accuracy",
        f"coalesce(({recall} + {specificity}) / 2, {recall}, {specificity}) AS balanced_accuracy",
        f"{ratio_or_zero('tp', 'tp + fp')} AS precision",
        f"{ratio_or_zero('tp', 'tp + fn')} AS recall",
        f"{ratio_or_zero('2 * tp', '2 * tp + fp + fn')} AS f1",
        f"{positive_rate} AS positive_rate",
        f"greatest({positive_rate}, 1 - {positive_rate}) AS baseline_accuracy_majority",
    )


def compute_forecast_skill(pairs: DataFrame) -> DataFrame:
    """Compute each asset's RMSE skill score against a naive ``return_std_30`` baseline."""
    naive_error = f"(coalesce(return_std_30, 0D) - {LABEL})"
    errors = pairs.groupBy(ASSET).agg(
        expr("count(*) AS n"),
        expr(f"avg({ERROR}) AS bias"),
        expr(f"sqrt({MEAN_SQUARED_ERROR}) AS rmse"),
        expr(f"sqrt(avg({naive_error} * {naive_error})) AS naive_rmse"),
    )
    return with_formulas(
        errors, {"skill": "if(naive_rmse >= 1e-12D, 1 - rmse / naive_rmse, NULL)"}
    )


def compute_band_confusion_matrix(pairs: DataFrame) -> DataFrame:
    """Count the rows for all nine combinations of predicted and realized risk band."""
    band_cols = ["predicted_band", "realized_band"]
    zero_counts = create_report_df(
        pairs.sparkSession,
        [
            {"predicted_band": a, "realized_band": b, "n": 0}
            for a in BANDS
            for b in BANDS
        ],
        "predicted_band string, realized_band string, n int",
    )
    return (
        pairs.selectExpr(risk_band(SCORE), risk_band(LABEL), "1")
        .toDF(*band_cols, "n")
        .unionByName(zero_counts)
        .groupBy(*band_cols)
        .agg(expr("sum(n) AS n"))
        .selectExpr(
            "*", "try_divide(n, sum(n) OVER (PARTITION BY predicted_band)) AS share"
        )
    )


def sweep_thresholds(pairs: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Compute alert, event and hit counts, precision and recall per distinct ``threshold``."""
    # A row is a hit (true positive) exactly when least(score, label) >= threshold.
    unpivoted_df = pairs.selectExpr(f"""stack(3,
            {SCORE}, 1, 0, 0,
            {LABEL}, 0, 1, 0,
            least({SCORE}, {LABEL}), 0, 0, 1
        ) AS (value, alerts, events, hits)""")
    return with_formulas(
        thresholds.join(totals_at_or_above(unpivoted_df, thresholds), "threshold"),
        {
            "precision": ratio_or_zero("hits", "alerts"),
            "recall": ratio_or_zero("hits", "events"),
        },
    )


def compute_cutoff_curve(predictions: DataFrame, num_bins: int = 20) -> DataFrame:
    """Compute classification metrics per ``cutoff``, treating probability >= cutoff as positive.

    The cutoffs are 0, 1/num_bins, and so on. ``mean_probability`` and ``observed_rate`` cover the
    bin between one cutoff and the next, and show whether the predicted probabilities are well
    calibrated.
    """
    all_bins = predictions.sparkSession.range(num_bins, numPartitions=1).selectExpr(
        "int(id) AS step"
    )
    bin_index = f"least(int(probability * {num_bins}), {num_bins - 1})"
    bin_stats = (
        predictions.selectExpr(f"{bin_index} AS step", "probability", CLASS)
        .unionByName(all_bins, allowMissingColumns=True)
        .groupBy("step")
        .agg(
            expr(f"count_if({CLASS} = 1) AS high"),
            expr(f"count_if({CLASS} = 0) AS low"),
            expr("avg(probability) AS mean_probability"),
        )
    )
    over_bins_desc = "OVER (ORDER BY step DESC)"
    counts = bin_stats.selectExpr(
        f"step / {num_bins} AS cutoff",
        "mean_probability",
        "try_divide(high, high + low) AS observed_rate",
        "sum(high + low) OVER () AS n",
        f"sum(low) OVER () - sum(low) {over_bins_desc} AS tn",
        f"sum(low) {over_bins_desc} AS fp",
        f"sum(high) OVER () - sum(high) {over_bins_desc} AS fn",
        f"sum(high) {over_bins_desc} AS tp",
    )
    return _compute_confusion_metrics(
        counts, ["cutoff", "mean_probability", "observed_rate"]
    )

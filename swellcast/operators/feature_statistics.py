"""Feature statistics for scaling, encoding, feature screening and drift monitoring."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from swellcast.functions.aggregates import pearson, varies
from swellcast.functions.formulas import (
    to_select_exprs,
    double,
    finite_or_null,
    quoted,
    with_formulas,
)
from swellcast.operators.ordering import with_global_row_number
from swellcast.operators.quantiles import (
    column_values,
    even_shares,
    exact_quantiles,
    sketch_quantiles,
    slot_to_column_name,
)
from swellcast.runtime import run_concurrently
from swellcast.schema import ASSET, LABEL
from swellcast.sources.outputs import create_report_df

# Quantile steps per stored distribution. Keeps the Kolmogorov-Smirnov distance accurate to 0.008.
DISTRIBUTION_STEPS = 500

# An all-null feature defaults to a mean of 0, and a constant feature to a scale of 1.
_SCALING_AGGREGATES = {
    "present_rows": "count(*)",
    "mean": finite_or_null("avg(value)"),
    "scale": f"if({varies('value')}, nullif({finite_or_null('stddev_pop(value)')}, 0D), NULL)",
}
_DEFAULT_SCALING = {"present_rows": 0, "mean": 0.0, "scale": 1.0}

_STATISTICS_SCHEMA = """
    feature string, present_rows bigint, missing_rows bigint, mean double, scale double,
    median double
"""


class Scaling(NamedTuple):
    """A feature's non-missing count, mean and population standard deviation."""

    present_rows: int
    mean: float
    scale: float


def _with_feature_names(stats_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace slot indices with feature names, adding rows for features that have no values."""
    slots_df = stats_df.sparkSession.range(len(features), numPartitions=1).selectExpr(
        "int(id) AS slot"
    )
    names_df = slots_df.withColumn("feature", slot_to_column_name(features))
    return names_df.join(broadcast(stats_df), "slot", "left").drop("slot")


def _aggregate_by_feature(
    long_df: DataFrame, features: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Aggregate long-form values into one row per feature."""
    return _with_feature_names(
        long_df.groupBy("slot").agg(*map(expr, to_select_exprs(aggregates))), features
    )


def fit_scaling(train: DataFrame, features: Sequence[str]) -> dict[str, Scaling]:
    """Compute each feature's scaling parameters in a single pass."""
    stats_df = _aggregate_by_feature(
        column_values(train, features), features, _SCALING_AGGREGATES
    ).fillna(_DEFAULT_SCALING)
    scalings = {name: Scaling(*stats) for name, *stats in stats_df.collect()}
    return {name: scalings[name] for name in features}


def training_statistics(train: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's present and missing counts, mean, scale and exact median."""
    medians, scalings, row_count = run_concurrently(
        train.sparkSession,
        [
            lambda: exact_quantiles(train, features, 0.5),
            lambda: fit_scaling(train, features),
            train.count,
        ],
    )
    stats = [
        {
            "feature": name,
            **scaling._asdict(),
            "missing_rows": row_count - scaling.present_rows,
            "median": medians[name] or 0.0,
        }
        for name, scaling in scalings.items()
    ]
    return create_report_df(train.sparkSession, stats, _STATISTICS_SCHEMA)


def standardize(df: DataFrame, scalings: Mapping[str, Scaling]) -> DataFrame:
    """Replace features with their centred and scaled values, without clipping."""
    # Multiplying by the reciprocal avoids a division-by-zero check, which keeps the generated code
    # for wide rows small enough for the JVM to compile.
    scale_exprs = {
        name: f"({quoted(name)} - {double(mean)}) * {double(1 / scale)}"
        for name, (_, mean, scale) in scalings.items()
    }
    return with_formulas(df, scale_exprs)


def build_asset_vocabulary(train: DataFrame) -> DataFrame:
    """Assign each distinct training asset a zero-based ``hot_slot`` index in code point order.

    The vocabulary stays a DataFrame because it grows with the number of assets.
    """
    indexed_df = with_global_row_number(
        train.select(ASSET).distinct(), [ASSET], "hot_slot"
    )
    return indexed_df.selectExpr(ASSET, "int(hot_slot) AS hot_slot")


def with_one_hot_index(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add the asset's one-hot index ``hot_slot`` (null if unseen) and the size ``slot_count``."""
    encoded_df = df.join(vocabulary, ASSET, "left")
    return with_formulas(encoded_df, {"slot_count": f"int({vocabulary.count()})"})


def compute_label_correlation(train: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's Pearson correlation with the label, over rows that have both."""
    long_df = column_values(train.filter(f"{LABEL} IS NOT NULL"), features, LABEL)
    aggregates = {"pair_rows": "count(*)", "correlation": pearson("value", LABEL)}
    return (
        _aggregate_by_feature(long_df, features, aggregates)
        .fillna({"pair_rows": 0})
        .drop("slot")
    )


def compute_distributions(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's ``value_count``, ``mean`` and ``grid`` of evenly spaced quantiles.

    The result has a fixed size, so it can be stored with a model as its drift baseline.
    """
    stats_df = sketch_quantiles(
        column_values(df, features),
        even_shares(DISTRIBUTION_STEPS),
        rank_error=1 / DISTRIBUTION_STEPS,
        totals={"total": "sum(value)"},
    )
    return _with_feature_names(stats_df, features).selectExpr(
        "feature",
        "coalesce(value_count, 0) AS value_count",
        "total / value_count AS mean",
        "quantiles AS grid",
    )


def compute_distribution_drift(train: DataFrame, test: DataFrame) -> DataFrame:
    """Compute each feature's Kolmogorov-Smirnov distance between ``train`` and ``test``.

    Both inputs are results of :func:`compute_distributions`.
    """
    # Scan both grids in sorted order, adding 1 per training quantile and -1 per test quantile. The
    # largest absolute running sum, measured after all ties at a value, gives the distance.
    steps_expr = """sort_array(concat(
        transform(train.grid, x -> struct(x + 0D AS value, 1 AS step)),
        transform(test.grid, x -> struct(x + 0D AS value, -1 AS step))
    ))"""
    max_gap_expr = f"""aggregate(
        {steps_expr},
        struct(double('-inf') AS value, 0 AS gap, 0 AS widest),
        (walk, next) -> struct(
            next.value AS value,
            walk.gap + next.step AS gap,
            greatest(walk.widest, if(next.value > walk.value, abs(walk.gap), 0)) AS widest
        ),
        walk -> walk.widest
    )"""
    return (
        train.alias("train")
        .join(test.alias("test"), "feature")
        .selectExpr(
            "feature",
            "train.value_count AS train_values",
            "test.value_count AS test_values",
            "train.mean AS train_mean",
            "test.mean AS test_mean",
            f"{max_gap_expr} / {DISTRIBUTION_STEPS + 1} AS distance",
        )
    )

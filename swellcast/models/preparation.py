"""Preprocess feature rows into vectors for tree models.

All steps are fitted on training data only. Nulls are imputed with the column median, since the mean
is unrepresentative when prices span many orders of magnitude. Columns with nulls in training also
get a missing-value flag, so trees can distinguish a new asset's incomplete window from an observed
value. Features are not standardized, since tree splits are scale-invariant.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_repeat,
    coalesce,
    col,
    concat,
    expr,
    lit,
    transform,
    when,
    zip_with,
)

from swellcast.functions.formulas import double_array, quoted
from swellcast.models.asset_codes import (
    CODE_SCHEMA,
    AssetCodes,
    AssetEncoding,
    asset_codes,
    running_totals,
)
from swellcast.operators.features import get_numeric_feature_names
from swellcast.operators.quantiles import exact_quantiles
from swellcast.runtime import run_concurrently
from swellcast.schema import ASSET, require_columns
from swellcast.sources.outputs import create_report_df, write_json, write_table

SLOTS = "_slots"
VECTOR = "_vector"

_SETTINGS_SCHEMA = """
    features array<struct<name: string, fill: double>>, flagged array<string>, unseen_code double,
    slot_count int, train_rows bigint, repeated_flags array<string>
"""


def _find_duplicate_missing_flags(
    train_df: DataFrame, non_null_counts: Mapping[str, int]
) -> list[str]:
    """Return features whose null mask matches the first feature with the same non-null count."""
    first_by_count, comparisons = {}, {}
    for name, count in non_null_counts.items():
        reference = first_by_count.setdefault(count, name)
        if reference != name:
            comparisons[name] = (
                f"every(isnull({quoted(name)}) = isnull({quoted(reference)}))"
            )
    if not comparisons:
        return []
    matches = train_df.selectExpr(*comparisons.values()).first()
    return [name for name, is_duplicate in zip(comparisons, matches) if is_duplicate]


@dataclass(frozen=True)
class Preprocessor:
    """Fitted transformations that convert feature rows to vectors.

    A vector holds the imputed values, a missing-value flag per ``flagged`` feature, then the asset
    encoding. ``repeated_flags`` duplicate an earlier flag on all training rows and are omitted:
    ties go to the first split, so they would be aggregated at every node but never selected.
    """

    fills: dict[str, float]
    flagged: list[str]
    assets: AssetCodes
    train_rows: int
    repeated_flags: list[str] = field(default_factory=list)

    @classmethod
    def fit(
        cls, train_df: DataFrame, target_expr: str, encoding: AssetEncoding
    ) -> Preprocessor:
        """Fit on ``train_df``; ``target_expr`` is the SQL expression for the training target."""
        features = get_numeric_feature_names(train_df)
        count_exprs = [f"count({quoted(name)})" for name in features]
        (train_rows, global_mean, *non_null_counts), medians, totals = run_concurrently(
            train_df.sparkSession,
            [
                train_df.selectExpr(
                    "count(*)", f"avg({target_expr})", *count_exprs
                ).first,
                lambda: exact_quantiles(train_df, features, 0.5),
                lambda: running_totals(train_df, target_expr),
            ],
        )
        if global_mean is None:
            raise ValueError("There are no labelled training rows to fit a model on.")
        fills = {name: medians[name] or 0.0 for name in features}
        partly_null = {
            name: count
            for name, count in zip(features, non_null_counts)
            if 0 < count < train_rows
        }
        assets = asset_codes(encoding, totals, global_mean)
        return cls(
            fills,
            list(partly_null),
            assets,
            train_rows,
            _find_duplicate_missing_flags(train_df, partly_null),
        )

    @property
    def input_names(self) -> list[str]:
        """Columns required for scoring, in slot order."""
        return [*self.fills, ASSET]

    @property
    def vector_size(self) -> int:
        """Length of the feature vector."""
        return (
            len(self.fills) + len(self._flagged_slots) + (self.assets.slot_count or 1)
        )

    @property
    def typical_slots(self) -> list[float]:
        """Baseline slot values: each feature's median, followed by the unseen-asset code."""
        return [*self.fills.values(), self.assets.unseen_code]

    def slot_behind(self, position: int) -> int:
        """Return the index of the source slot for a vector ``position``."""
        num_numeric = len(self.fills)
        slots = [*range(num_numeric), *self._flagged_slots]
        return slots[position] if position < len(slots) else num_numeric

    @property
    def flag_positions(self) -> dict[int, int]:
        """Mapping from each flagged slot to the vector position of its missing-value flag."""
        return {
            slot: position
            for position, slot in enumerate(self._flagged_slots, len(self.fills))
        }

    @property
    def _flagged_slots(self) -> list[int]:
        unique_flags = set(self.flagged).difference(self.repeated_flags)
        return [slot for slot, name in enumerate(self.fills) if name in unique_flags]

    def encode(self, df: DataFrame, fitting: bool = False) -> DataFrame:
        """Add a slots array with one nullable value per input. Columns are resolved by name."""
        require_columns(df, self.input_names, "model inputs")
        value_exprs = [f"double({quoted(name)})" for name in self.fills]
        slots_expr = (
            f"array({', '.join([*value_exprs, self.assets.formula])}) AS {SLOTS}"
        )
        return self.assets.joined_to(df, fitting).selectExpr(
            *map(quoted, df.columns), slots_expr
        )

    def numbers(self, slots: Column) -> Column:
        """Return the imputed numeric values and missing-value flags for a slots array."""
        # One expression per feature would make the generated method exceed the JVM's size limit.
        num_numeric = len(self.fills)
        fills = expr(double_array(self.fills.values())).cast("array<double>")
        flagged = expr(double_array(self._flagged_slots)).cast("array<int>")
        values = F.slice(slots, 1, num_numeric)
        imputed = concat(
            zip_with(values, fills, lambda value, fill: coalesce(value, fill)),
            transform(flagged, lambda slot: slots[slot].isNull().cast("double")),
        )
        # Higher-order functions are interpreted per element, so skip them for rows without nulls.
        # With no match, array_contains returns false for those rows and null for the others.
        is_complete = ~array_contains(slots, math.nan)
        with_zero_flags = concat(
            values, array_repeat(lit(0.0), len(self._flagged_slots))
        )
        return when(is_complete, with_zero_flags).otherwise(imputed)

    def as_vectors(
        self,
        encoded_df: DataFrame,
        numeric_values: Column | None = None,
        asset_code: Column | None = None,
    ) -> DataFrame:
        """Convert the slots from :meth:`encode` to an MLlib feature vector.

        ``numeric_values`` reuses precomputed :meth:`numbers`; ``asset_code`` overrides the asset.
        """
        slots, num_numeric = col(SLOTS), len(self.fills)
        numeric_values = (
            self.numbers(slots) if numeric_values is None else numeric_values
        )
        asset_code = slots[num_numeric] if asset_code is None else asset_code
        if not self.assets.slot_count:
            vector = array_to_vector(concat(numeric_values, array(asset_code)))
            return encoded_df.withColumn(VECTOR, vector).drop(SLOTS)
        # Set both sizes in metadata so the encoder and assembler need not scan the data for them.
        numeric_attrs = {"num_attrs": num_numeric + len(self._flagged_slots)}
        nominal_attrs = {"type": "nominal", "num_vals": self.assets.slot_count + 1}
        inputs_df = encoded_df.select(
            "*",
            array_to_vector(numeric_values).alias(
                "_numbers", metadata={"ml_attr": numeric_attrs}
            ),
            asset_code.alias("_code", metadata={"ml_attr": nominal_attrs}),
        )
        one_hot_df = (
            OneHotEncoder(inputCol="_code", outputCol="_hot")
            .fit(inputs_df)
            .transform(inputs_df)
        )
        assembler = VectorAssembler(inputCols=["_numbers", "_hot"], outputCol=VECTOR)
        return assembler.transform(one_hot_df).drop(SLOTS, "_numbers", "_code", "_hot")

    def vectorize(self, df: DataFrame, fitting: bool = False) -> DataFrame:
        """Encode the input columns and add them as an MLlib feature vector."""
        return self.as_vectors(self.encode(df, fitting))

    def save(self, path: str) -> None:
        """Write the feature names and fill values as JSON, and the asset codes as a table."""
        settings = {
            "features": [
                {"name": name, "fill": fill} for name, fill in self.fills.items()
            ],
            "flagged": self.flagged,
            "unseen_code": self.assets.unseen_code,
            "slot_count": self.assets.slot_count,
            "train_rows": self.train_rows,
            "repeated_flags": self.repeated_flags,
        }
        spark = self.assets.table.sparkSession
        write_json(
            create_report_df(spark, [settings], _SETTINGS_SCHEMA), f"{path}/inputs"
        )
        write_table(self.assets.table, f"{path}/assets")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preprocessor:
        """Load a preprocessor written by :meth:`save`."""
        settings = spark.read.schema(_SETTINGS_SCHEMA).json(f"{path}/inputs").first()
        codes_df = spark.read.schema(CODE_SCHEMA).parquet(f"{path}/assets")
        assets = AssetCodes(codes_df, settings.unseen_code, settings.slot_count)
        flagged = settings.flagged or []
        repeated_flags = settings.repeated_flags or []
        return cls(
            dict(settings.features),
            flagged,
            assets,
            settings.train_rows,
            repeated_flags,
        )

"""Gradient-boosted tree regression and classification for next week's volatility."""

from __future__ import annotations

import dataclasses
import logging
import math
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from swellcast.functions.formulas import double, with_formulas
from swellcast.models.asset_codes import AssetEncoding
from swellcast.models.bins import bin_thresholds, binned_blocks
from swellcast.models.calibration import sharpen_probability
from swellcast.models.histograms import MAX_TREE_DEPTH, fit_boosted_trees
from swellcast.models.preparation import VECTOR, Preprocessor
from swellcast.runtime import (
    cached,
    run_concurrently,
    ensure_checkpoint_dir,
    get_storage_memory,
)
from swellcast.schema import CLASS, LABEL, PREDICTED_CLASS, SCORE
from swellcast.sources.folders import Folder
from swellcast.sources.outputs import create_report_df, write_json

log = logging.getLogger(__name__)

SEED = 42

# Each task sends one histogram per tree node. With fewer rows per task, that overhead dominates.
TASK_ROWS = 20_000

# Above this row count, training on binned blocks is worth the overhead of Python tasks.
UNBINNED_ROWS = 500_000

# Limits for concurrent fits: total rows per core and fraction of storage memory.
ROWS_PER_CORE = 2_000_000
MEMORY_FRACTION = 0.8

# MLlib's memory use per row: one bin per feature, plus the label, weight and latest predictions.
VALUE_BYTES = 4
ROW_BYTES = 224
# Approximate feature vector size for a feature store row.
STORE_VALUES = 60

# Stop early when this many consecutive trees fail to reduce validation loss by the tolerance.
EARLY_STOPPING_PATIENCE = 10
TOLERANCE = 1e-7

# Overshoot the expected stopping round by this factor, since a fit that ends too soon must restart.
STOP_MARGIN = 1.25

_TARGET = "_target"
_OUTPUT = "_output"
_MANIFEST_SCHEMA = "task string, trees_id string, sharpness double"


@dataclass(frozen=True)
class Task:
    """A learning task, defined by SQL expressions for its target and output columns."""

    name: str
    target: str
    outputs: dict[str, str]


REGRESSION = Task("regression", f"log1p({LABEL})", {SCORE: f"expm1({_OUTPUT})"})
CLASSIFICATION = Task(
    "classification",
    f"double({CLASS})",
    {"probability": _OUTPUT, PREDICTED_CLASS: f"int({_OUTPUT} > 0.5D)"},
)
# A log target penalizes relative error, so a few outlier labels cannot dominate the fit.
TYPICAL_LEVEL = Task(
    "typical_level", f"ln({LABEL} + 1e-3D)", {"typical_level": f"exp({_OUTPUT})"}
)

_TASKS = {task.name: task for task in (REGRESSION, CLASSIFICATION, TYPICAL_LEVEL)}


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters for one boosting run. None means unlimited."""

    learning_rate: float = 0.05
    max_depth: int | None = 6
    max_leaf_nodes: int | None = None
    min_samples_leaf: int = 20
    max_bins: int = 64
    n_estimators: int = 800
    subsample: float = 1.0

    @property
    def depth(self) -> int:
        """Effective max depth. MLlib grows trees level-wise, so a leaf limit maps to a depth."""
        depth_for_leaves = (
            self.max_leaf_nodes and (self.max_leaf_nodes - 1).bit_length()
        )
        return min(limit for limit in (self.max_depth, depth_for_leaves, 30) if limit)

    def limited_to(self, max_rounds: int | None) -> TreeParams:
        """Return these parameters with ``n_estimators`` capped at ``max_rounds``."""
        if max_rounds is None:
            return self
        return dataclasses.replace(
            self, n_estimators=min(self.n_estimators, max_rounds)
        )

    def as_map(self) -> dict[str, float]:
        """Return the effective parameters for reporting, with any leaf limit shown as a depth."""
        values = {**dataclasses.asdict(self), "max_depth": self.depth}
        return {
            name: float(value)
            for name, value in values.items()
            if name != "max_leaf_nodes"
        }


HISTOGRAM_TREES = TreeParams()
SUBSAMPLED_TREES = TreeParams(max_depth=4, n_estimators=600, subsample=0.8)
CLASSIFIER_TREES = TreeParams(n_estimators=600)


@dataclass(frozen=True)
class Model:
    """A fitted tree ensemble and its preprocessor.

    A classifier's log odds are multiplied by ``sharpness``; see :mod:`calibration`.
    """

    task: Task
    preparation: Preprocessor
    trees: GBTRegressionModel | GBTClassificationModel
    sharpness: float = 1.0

    @property
    def rounds(self) -> int:
        """Number of fitted trees."""
        return self.trees.getNumTrees

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the task's output columns. Rows with nulls or unseen assets are also scored."""
        return self.predict_vectors(self.preparation.vectorize(rows))

    def predict_vectors(self, vectors: DataFrame) -> DataFrame:
        """Like :meth:`predict`, for rows already vectorized by the preprocessor."""
        scored_df = self.trees.transform(vectors)
        if self.task is CLASSIFICATION:
            scored_df = scored_df.withColumn(
                _OUTPUT, vector_to_array(scored_df[_OUTPUT])[1]
            )
            scored_df = with_formulas(
                scored_df,
                {_OUTPUT: sharpen_probability(_OUTPUT, double(self.sharpness))},
            )
        return with_formulas(scored_df, self.task.outputs).drop(VECTOR, _OUTPUT)

    def loss_per_round(self, examples_df: DataFrame) -> list[float]:
        """Return half the mean squared or logistic loss per round on :func:`as_examples` output."""
        loss_args = [] if self.task is CLASSIFICATION else ["squared"]
        return [
            loss / 2
            for loss in self.trees.evaluateEachIteration(examples_df, *loss_args)
        ]

    def first_rounds(self, rounds: int) -> Model:
        """Return the model truncated to ``rounds`` trees, avoiding a refit during validation."""
        if rounds >= self.rounds:
            return self
        # PySpark does not expose the MLlib constructor that takes trees and weights.
        java_model = self.trees._java_obj
        jvm = self.preparation.assets.table.sparkSession._jvm
        trees = java_model.trees()[:rounds]
        weights = java_model.treeWeights()[:rounds]
        java_class = getattr(jvm, java_model.getClass().getName())
        truncated = java_class(
            java_model.uid(), trees, weights, java_model.numFeatures()
        )
        return dataclasses.replace(
            self, trees=_set_output_columns(type(self.trees)(truncated))
        )

    def save(self, path: str) -> None:
        """Save the model. The manifest is written last and records the ensemble's UID."""
        spark = self.preparation.assets.table.sparkSession
        run_concurrently(
            spark,
            [
                lambda: self.trees.write()
                .session(spark)
                .overwrite()
                .save(f"{path}/trees"),
                lambda: self.preparation.save(path),
            ],
        )
        manifest = {
            "task": self.task.name,
            "trees_id": self.trees.uid,
            "sharpness": self.sharpness,
        }
        write_json(
            create_report_df(spark, [manifest], _MANIFEST_SCHEMA), f"{path}/manifest"
        )
        log.info("Saved a %s model to %s", self.task.name, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Model:
        """Load a saved model, raising an error if it is missing or partially written."""
        reader = spark.read.schema(_MANIFEST_SCHEMA)
        folder = Folder(spark, f"{path}/manifest")
        manifest = reader.json(folder.path).first() if folder.exists() else None
        if manifest is None:
            raise FileNotFoundError(f"No saved model at {path}; train one first.")
        task = _TASKS[manifest.task]
        model_class = (
            GBTClassificationModel if task is CLASSIFICATION else GBTRegressionModel
        )
        trees, preparation = run_concurrently(
            spark,
            [
                lambda: model_class.read().session(spark).load(f"{path}/trees"),
                lambda: Preprocessor.load(spark, path),
            ],
        )
        if trees.uid != manifest.trees_id:
            raise ValueError(
                f"The model at {path} was only partly replaced; train it again."
            )
        return cls(task, preparation, trees, manifest.sharpness or 1.0)


def _set_output_columns(
    trees: GBTRegressionModel | GBTClassificationModel,
) -> GBTRegressionModel | GBTClassificationModel:
    trees.setFeaturesCol(VECTOR)
    if isinstance(trees, GBTClassificationModel):
        return (
            trees.setProbabilityCol(_OUTPUT)
            .setRawPredictionCol("")
            .setPredictionCol("")
        )
    return trees.setPredictionCol(_OUTPUT)


def as_examples(vectors: DataFrame, task: Task) -> DataFrame:
    """Select the feature vector and target that MLlib needs for training or evaluation."""
    return vectors.selectExpr(VECTOR, f"{task.target} AS {_TARGET}")


def choose_fit_parallelism(
    spark: SparkSession, rows: int, most: int = 8, values: int = STORE_VALUES
) -> int:
    """Return the number of concurrent fits to run, each on ``rows`` vectors of size ``values``.

    A single fit leaves cores idle at the end of each tree level. Too many fits evict each other's
    cached rows to disk, forcing every level to read them again.
    """
    max_cached_rows = int(MEMORY_FRACTION * get_storage_memory(spark)) // (
        ROW_BYTES + VALUE_BYTES * values
    )
    row_capacity = min(
        max_cached_rows, ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return max(1, min(most, row_capacity // max(rows, 1)))


def early_stopping_round(validation_losses: Sequence[float]) -> int | None:
    """Return the round at which early stopping triggers, or None if it never does."""
    for num_trees in range(EARLY_STOPPING_PATIENCE + 1, len(validation_losses) + 1):
        baseline, *recent = validation_losses[
            num_trees - EARLY_STOPPING_PATIENCE - 1 : num_trees
        ]
        if min(recent) >= baseline - TOLERANCE:
            return num_trees
    return None


def best_round(validation_losses: Sequence[float]) -> int:
    """Return the smallest number of trees that minimizes validation loss."""
    return validation_losses.index(min(validation_losses)) + 1


def _tree_count_schedule(max_trees: int, expected_stop: int) -> Iterator[int]:
    """Yield increasing tree counts to try for early stopping, ending with ``max_trees``."""
    num_trees = 2 * EARLY_STOPPING_PATIENCE
    if expected_stop > num_trees:
        num_trees = math.ceil(expected_stop * STOP_MARGIN)
        if num_trees < max_trees:
            yield num_trees
        num_trees *= 2
    while 2 * num_trees < max_trees:
        yield num_trees
        num_trees *= 2
    yield max_trees


def needs_single_fit(params: TreeParams) -> bool:
    """Return whether ``n_estimators`` is small enough that early stopping takes only one fit."""
    return next(_tree_count_schedule(params.n_estimators, 0)) == params.n_estimators


@dataclass(frozen=True)
class TrainingSet:
    """Preprocessed training data that can be reused across fits."""

    task: Task
    preparation: Preprocessor
    examples: DataFrame
    # Source rows of the examples, set only when there are enough to train on binned blocks.
    rows_to_bin: DataFrame | None = None

    def fit(self, params: TreeParams, seed: int = SEED) -> Model:
        """Fit boosted trees. The first has weight 1 and replaces a constant initial prediction."""
        estimator_kwargs = {
            "featuresCol": VECTOR,
            "labelCol": _TARGET,
            "maxIter": params.n_estimators,
            "maxDepth": params.depth,
            "minInstancesPerNode": params.min_samples_leaf,
            "maxBins": params.max_bins,
            "subsamplingRate": params.subsample,
            "seed": seed,
        }
        if self.task is CLASSIFICATION:
            learner = GBTClassifier(stepSize=params.learning_rate, **estimator_kwargs)
        else:
            # MLlib fits each tree to twice the residual, so halve the step size to compensate.
            learner = GBTRegressor(
                stepSize=params.learning_rate / 2, **estimator_kwargs
            )
        df = self.rows_to_bin
        preparation = self.preparation
        if df is None or params.depth > MAX_TREE_DEPTH:
            trees = learner.fit(self.examples)
        else:
            thresholds = bin_thresholds(df, preparation, params.max_bins, seed)
            sampling_args = params.subsample, range(seed, seed + params.n_estimators)
            blocks = binned_blocks(
                df, preparation, self.task.target, thresholds, *sampling_args
            )
            trees = fit_boosted_trees(df.sparkSession, learner, blocks, thresholds)
        return Model(self.task, preparation, _set_output_columns(trees))

    def fit_until_stalled(
        self, params: TreeParams, validation_df: DataFrame, expected_stop: int = 0
    ) -> tuple[Model, list[float]]:
        """Fit up to ``n_estimators`` trees with early stopping on the vectorized ``validation_df``.

        Returns the model, which may extend past the stopping round, and the losses up to that
        round. MLlib has no warm start, so each attempt refits with double the number of trees.
        ``expected_stop`` skips fits that would end before that round, without affecting the losses.
        """
        examples_df = as_examples(validation_df, self.task)
        for num_trees in _tree_count_schedule(params.n_estimators, expected_stop):
            model = self.fit(params.limited_to(num_trees))
            losses = model.loss_per_round(examples_df)
            if stop_round := early_stopping_round(losses):
                break
        return model, losses[:stop_round]


def training_set(
    train: DataFrame, task: Task, encoding: AssetEncoding = AssetEncoding.MEAN_TARGET
) -> AbstractContextManager[TrainingSet]:
    """Fit a preprocessor on ``train`` and return a context manager for the training set."""
    return prepared_set(train, task, Preprocessor.fit(train, task.target, encoding))


@contextmanager
def prepared_set(
    train: DataFrame, task: Task, preparation: Preprocessor
) -> Iterator[TrainingSet]:
    """Like :func:`training_set`, using a preprocessor already fitted on ``train``."""
    ensure_checkpoint_dir(train.sparkSession)
    max_partitions = math.ceil(preparation.train_rows / TASK_ROWS)
    vectors = preparation.vectorize(train, fitting=True)
    if preparation.train_rows > UNBINNED_ROWS and not preparation.assets.slot_count:
        yield TrainingSet(
            task,
            preparation,
            as_examples(vectors, task),
            train.coalesce(max_partitions),
        )
        return
    # Vectors are only read for binning, so cache them on disk and leave memory for the binned data.
    with cached(
        as_examples(vectors, task).coalesce(max_partitions), on_disk=True
    ) as examples_df:
        yield TrainingSet(task, preparation, examples_df)


def fit_model(
    train: DataFrame,
    task: Task = REGRESSION,
    params: TreeParams = HISTOGRAM_TREES,
    encoding: AssetEncoding = AssetEncoding.MEAN_TARGET,
) -> Model:
    """Fit exactly ``params.n_estimators`` trees on all rows.

    The features are the asset and all numeric columns except the outcome columns.
    """
    with training_set(train, task, encoding) as dataset:
        return dataset.fit(params)

"""Bin training rows into blocks that use one byte per value instead of MLlib's object per row.

Bin thresholds and per-tree row samples are computed the same way as in MLlib, so trees split the
training rows identically in either representation.
"""

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, monotonically_increasing_id

from swellcast.functions.formulas import double, quoted
from swellcast.models.preparation import VECTOR, Preprocessor

# Minimum sample size for computing bin thresholds. All rows are still binned and used in training.
THRESHOLD_SAMPLE_ROWS = 10_000

# Number of Arrow batches concatenated into a block. A task holds one block at a time.
BATCHES_PER_BLOCK = 6

# Use one task per core if there are enough rows, and several if tasks would otherwise be too large.
FEWEST_TASK_ROWS = 200_000
MAX_ROWS_PER_TASK = 3_000_000


def _quantile_thresholds(
    values: np.ndarray, expected_rows: float, max_bins: int
) -> np.ndarray:
    """Return midpoints that split the sampled ``values`` into roughly equal-frequency bins."""
    unique_values, counts = np.unique(values[values != 0], return_counts=True)
    weights = dict(zip(unique_values.tolist(), counts.tolist()))
    # Infer the number of zeros as the expected sample size minus the nonzero count.
    zero_count = expected_rows - counts.sum()
    if zero_count > 100 * np.finfo(float).eps * counts.sum():
        weights[0.0] = float(zero_count)
    stride = target = expected_rows / max_bins
    thresholds, cum_weight = [], 0.0
    for lower, upper in itertools.pairwise(sorted(weights)):
        cum_weight += weights[lower]
        if len(weights) <= max_bins or abs(cum_weight - target) < abs(
            cum_weight + weights[upper] - target
        ):
            thresholds.append((lower + upper) / 2)
            target += stride
    return np.array(thresholds)


def _sample_like_mllib(df: DataFrame, share: float, seed: int) -> DataFrame:
    """Sample the same rows as MLlib, which DataFrame and Python RDD sampling cannot reproduce."""
    spark = df.sparkSession
    with_row_ids = df.withColumn("_row", monotonically_increasing_id())
    row_ids_jdf = with_row_ids.select("_row")._jdf
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sample = row_ids_jdf.javaRDD().sample(False, share, sample_seed)
    sampled_ids = DataFrame(
        spark._jsparkSession.createDataFrame(sample, row_ids_jdf.schema()), spark
    )
    return with_row_ids.join(broadcast(sampled_ids), "_row", "left_semi")


def bin_thresholds(
    train: DataFrame, preparation: Preprocessor, max_bins: int, seed: int
) -> list[np.ndarray]:
    """Compute the inclusive upper bound of every bin except the last, for each feature."""
    n_rows = preparation.train_rows
    fraction = min(max(max_bins**2, THRESHOLD_SAMPLE_ROWS) / n_rows, 1.0)
    sample = _sample_like_mllib(train, fraction, seed)
    vectors = preparation.vectorize(sample, fitting=True).select(
        vector_to_array(VECTOR)
    )
    values = np.stack(vectors.toArrow().column(0).to_numpy())
    return [
        _quantile_thresholds(column, fraction * n_rows, min(max_bins, n_rows))
        for column in values.T
    ]


def binned_blocks(
    train: DataFrame,
    preparation: Preprocessor,
    target: str,
    thresholds: list[np.ndarray],
    subsample: float,
    seeds: range,
) -> RDD:
    """Bin all of ``train`` into evenly partitioned blocks of ``(bins, targets, sample_masks)``.

    ``bins`` has one row per feature. ``sample_masks`` has one bitmask per seed, marking the rows
    sampled for that tree, and is empty if subsampling is disabled.
    """
    fill_values = list(preparation.fills.values())
    flag_indices = list(preparation.flag_positions)
    n_inputs = len(fill_values)
    bin_dtype = np.min_scalar_type(max(map(len, thresholds)))

    def bin_and_serialize(batches):
        for batch in filter(len, batches):
            inputs, (asset_code, targets, *mask_columns) = (
                batch.columns[:n_inputs],
                batch.columns[n_inputs:],
            )
            imputed = [col.fill_null(value) for col, value in zip(inputs, fill_values)]
            null_flags = [inputs[i].is_null() for i in flag_indices]
            *features, targets = map(
                np.asarray, [*imputed, *null_flags, asset_code, targets]
            )
            if not all(np.isfinite(col).all() for col in [*features, targets]):
                raise ValueError(
                    "Trees need finite inputs, and a finite label on every row."
                )
            bins = np.array(
                [edges.searchsorted(col) for edges, col in zip(thresholds, features)],
                bin_dtype,
            )
            sample_masks = np.array([np.asarray(col) for col in mask_columns], bool)
            arrays = {"bins": bins, "targets": targets, "draws": sample_masks}
            yield pa.record_batch(
                {name: [array.tobytes()] for name, array in arrays.items()}
            )

    def deserialize_batch(row):
        targets = np.frombuffer(row.targets)
        bins = np.frombuffer(row.bins, bin_dtype)
        sample_masks = np.frombuffer(row.draws, bool)
        return (
            bins.reshape(-1, len(targets)),
            targets,
            sample_masks.reshape(-1, len(targets)),
        )

    def build_blocks(partition):
        for group in itertools.batched(
            map(deserialize_batch, partition), BATCHES_PER_BLOCK
        ):
            bins, targets, sample_masks = map(np.hstack, zip(*group))
            yield bins, targets, np.packbits(sample_masks, axis=1)

    exprs = [f"double({quoted(name)})" for name in preparation.fills]
    exprs += [preparation.assets.formula, f"double({target})"]
    if subsample < 1:
        exprs += [f"rand({seed + 1}) < {double(subsample)}" for seed in seeds]
    projected = preparation.assets.joined_to(train, fitting=True).selectExpr(
        *(f"{expr} AS _{i}" for i, expr in enumerate(exprs))
    )
    n_rows = preparation.train_rows
    n_cores = train.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(n_rows / (n_cores * MAX_ROWS_PER_TASK))
    n_partitions = min(n_cores * tasks_per_core, math.ceil(n_rows / FEWEST_TASK_ROWS))
    serialized = projected.mapInArrow(
        bin_and_serialize, "bins binary, targets binary, draws binary"
    )
    return serialized.repartition(n_partitions).rdd.mapPartitions(build_blocks)

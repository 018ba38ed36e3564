"""Spark runtime utilities: sessions, shared scratch storage and concurrent actions."""

import contextvars
import functools
import math
import os
import statistics
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from urllib.parse import unquote

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from swellcast.sources.folders import Folder
from swellcast.sources.outputs import write_table

T = TypeVar("T")

# Broadcast narrow tables of up to this many rows to avoid a shuffle join.
BROADCAST_ROW_THRESHOLD = 1_000_000

_scratch_scope: contextvars.ContextVar[str | None] = contextvars.ContextVar(
    "scratch", default=None
)


def build_session(
    app_name: str = "swellcast", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the library's jobs. Any other session works too."""
    defaults = {
        "spark.ui.enabled": "false",
        # Wide feature plans generate more classes than the default 100-entry codegen cache holds.
        "spark.sql.codegen.cache.maxEntries": "4000",
        # The JIT skips larger methods, so those stages run faster without whole-stage codegen.
        "spark.sql.codegen.hugeMethodLimit": "8000",
        # Recording call sites costs several JVM calls per column expression.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def single_machine_settings(
    cores: int | None = None, memory: str = "6g"
) -> dict[str, str]:
    """Return local-mode session settings suitable for up to a few million bars."""
    cores = cores or os.cpu_count()
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
    }


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_storage_memory(spark: SparkSession) -> int:
    """Return the total on-heap storage memory across executors, in bytes."""
    # PySpark's status tracker does not list executors.
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    sizes = [executor.totalOnHeapStorageMemory() for executor in executors] or [0]
    # Assume equally sized executors. The driver is also listed, but only caches data in local mode.
    return statistics.median_low(sizes) * max(len(sizes) - 1, 1)


def estimate_input_bytes(rows: DataFrame, max_samples: int = 32) -> int:
    """Estimate the total input size of ``rows`` by sampling up to ``max_samples`` files."""
    files = sorted(rows.inputFiles())
    if not files:
        return 0
    sampled_files = files[:: math.ceil(len(files) / max_samples)]
    sizes = [
        Folder(rows.sparkSession, unquote(file)).size()[1] for file in sampled_files
    ]
    return sum(sizes) * len(files) // len(sampled_files)


def partition_for_work(rows: DataFrame, *keys: str, fewest_tasks: int = 1) -> DataFrame:
    """Repartition by ``keys`` for a stage that is compute-heavy relative to its input size.

    Adaptive query execution coalesces partitions by size. That helps when there are many, but
    leaves cores idle when there is only about one per core. Set ``fewest_tasks`` to the minimum
    partition count needed for each task to fit in memory; it overrides the session's setting.
    """
    spark = rows.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    cores = spark.sparkContext.defaultParallelism
    if fewest_tasks > min(num_partitions, 2 * cores):
        return rows.repartition(cores * math.ceil(fewest_tasks / cores), *keys)
    if num_partitions <= 2 * cores:
        return rows.repartition(num_partitions, *keys)
    return rows.repartition(*keys)


@contextmanager
def tasks_of(rows: DataFrame, task_bytes: int) -> Iterator[None]:
    """Temporarily limit each task to about ``task_bytes`` of the input files of ``rows``.

    A high-cardinality aggregation holds all of a task's rows, both before and after the shuffle.
    Task size is only configurable per session, so partition counts are raised and restored on exit.
    """
    spark = rows.sparkSession
    num_tasks = math.ceil(estimate_input_bytes(rows) / task_bytes)
    defaults = {
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": get_shuffle_partitions(
            spark
        ),
    }
    original_conf = {key: spark.conf.get(key, None) for key in defaults}
    to_override = {
        key: value
        for key, value in original_conf.items()
        if int(value or defaults[key]) < num_tasks
    }
    for key in to_override:
        spark.conf.set(key, num_tasks)
    try:
        yield
    finally:
        for key, value in to_override.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder, named by ``spark.checkpoint.dir``, that every executor can reach.

    It is also made the context's checkpoint folder, which long boosting runs need to cut their
    lineage. Only a single-machine session may leave the setting out.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="swellcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


@functools.cache
def _get_scratch_root(spark: SparkSession, parent: str) -> str:
    root = Folder(spark, f"{parent.rstrip('/')}/swellcast-{uuid.uuid4().hex}")
    root.create_until_exit()
    return root.path


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path, valid until the :func:`scratch_scope` or application exits."""
    root = _scratch_scope.get() or _get_scratch_root(
        spark, ensure_checkpoint_dir(spark)
    )
    return f"{root}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store a ``with`` block's scratch tables in a dedicated directory that is deleted on exit."""
    folder = Folder(spark, scratch_path(spark, "scope"))
    folder.create()
    token = _scratch_scope.set(folder.path)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        folder.remove_if_own()


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to a shared scratch table and return a DataFrame that reads it.

    Unlike a cache, the table survives executor loss, pins the result of sample-based partitioning,
    allows column pruning, and gives the optimizer accurate size statistics for join planning.
    """
    return write_table(rows, scratch_path(rows.sparkSession, prefix))


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_ROW_THRESHOLD
) -> DataFrame:
    """Count a materialized table and add a broadcast hint if it has at most ``max_rows`` rows."""
    return broadcast(df) if df.count() <= max_rows else df


@contextmanager
def cached(rows: DataFrame, on_disk: bool = False) -> Iterator[DataFrame]:
    """Persist ``rows``, which must be deterministic, for the duration of a ``with`` block.

    The cache is populated eagerly so that concurrent actions do not each compute the data.
    Use ``on_disk`` to avoid evicting other cached data from memory.
    """
    rows.persist(
        StorageLevel.DISK_ONLY if on_disk else StorageLevel.MEMORY_AND_DISK_DESER
    )
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], width: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=width) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
        return [future.result() for future in futures]

"""Utilities for handling data skew, where one key holds a large share of all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, desc, expr, xxhash64

from swellcast.runtime import BROADCAST_ROW_THRESHOLD, get_shuffle_partitions

# Up to this many rows, sorting in a single task is faster than distributing the sort.
TASK_ROWS = 100_000


def detect_skewed_keys(
    df: DataFrame, keys: Sequence[str], task_rows: int = TASK_ROWS
) -> Column | None:
    """Return a predicate matching keys with more than ``task_rows`` rows, or None if there are none.

    At most one key per shuffle partition is selected, largest first. Any remaining key is smaller
    than all of those, so it holds no more rows than an average partition.
    """
    key_hash = xxhash64(*keys)
    skewed_groups = (
        df.groupBy(key_hash.alias("group"))
        .count()
        .filter(f"count > {task_rows}")
        .orderBy(desc("count"))
        .take(get_shuffle_partitions(df.sparkSession))
    )
    return (
        key_hash.isin([row.group for row in skewed_groups]) if skewed_groups else None
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, salting the join keys to spread each key across all tasks.

    ``lookup_df`` must have one row per key. Each lookup row is replicated only for the salt values
    that occur with its key, so rare keys add no overhead.
    """
    num_salts = get_shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("_salt", expr(f"pmod(xxhash64({row_id}), {num_salts})"))
    salted_keys = [*join_keys, "_salt"]
    salted_lookup_df = (
        salted_df.select(*salted_keys).distinct().join(lookup_df, list(join_keys))
    )
    return salted_df.join(salted_lookup_df, salted_keys, how).drop("_salt")


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    row_id: str,
    how: str = "inner",
    max_broadcast_rows: int = BROADCAST_ROW_THRESHOLD,
) -> DataFrame:
    """Join a materialized lookup table by broadcast if it is small, else with :func:`salted_join`."""
    if lookup_df.count() <= max_broadcast_rows:
        return df.join(broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, row_id, how)

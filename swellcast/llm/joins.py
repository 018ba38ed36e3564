"""Join narrow lookup tables to wide rows using broadcast, salted or Bloom-filtered joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from swellcast.llm.bloom import BLOCK_BITS, BLOCK_BYTES, BlockedBloomFilter
from swellcast.llm.columns import OutputBuilder, temp_column_name
from swellcast.runtime import get_shuffle_partitions

# Session config key for the maximum size of a broadcast table, in uncompressed bytes.
BROADCAST_SETTING = "spark.swellcast.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20

# With fewer bits per key, a Bloom filter's false positive rate exceeds 1/3: not worth a scan.
_MIN_BITS_PER_KEY = 4


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the in-memory size of a value in a Spark row."""
    slot_bytes = lit(8).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            slot_bytes,
        )
    if isinstance(kind, ArrayType):
        array_bytes = aggregate(
            value,
            slot_bytes,
            lambda acc, item: acc + _estimate_bytes(item, kind.elementType),
        )
        return coalesce(slot_bytes + array_bytes, slot_bytes)
    if isinstance(kind, (StringType, BinaryType)):
        return coalesce(slot_bytes + octet_length(value), slot_bytes)
    return slot_bytes


def _broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check if a materialized table, including its arrays and strings, fits the broadcast limit."""
    size_bytes = df.agg(F.sum(_estimate_bytes(struct("*"), df.schema))).first()[0]
    return (size_bytes or 0) <= _broadcast_limit(df)


def _build_bloom_filter(df: DataFrame) -> BlockedBloomFilter | None:
    """Build a Bloom filter on a materialized table's ``key``, if a useful one can be broadcast."""
    max_blocks = _broadcast_limit(df) // BLOCK_BYTES
    if max_blocks < 1 or df.count() * _MIN_BITS_PER_KEY > max_blocks * BLOCK_BITS:
        return None
    return BlockedBloomFilter.build(df, col("key"), max_blocks=max_blocks)


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, spread: Column, how: str = "inner"
) -> DataFrame:
    """Hash-join ``df`` to a ``lookup`` with one row per ``key``, salting keys by ``spread``.

    A lookup row is replicated only for the salts that occur with its key, so a hot key is
    distributed across all tasks and a rare one needs no extra replication.
    """
    salt_column = temp_column_name()
    num_salts = 4 * get_shuffle_partitions(df.sparkSession)
    salted = df.withColumn(salt_column, pmod(xxhash64(spread), lit(num_salts)))
    replicated = salted.select(key, salt_column).distinct().join(lookup, key)
    return salted.join(replicated.hint("shuffle_hash"), [key, salt_column], how).drop(
        salt_column
    )


def lookup_join(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    build_outputs: OutputBuilder,
    spread: Column | None = None,
    sparse: bool = False,
) -> DataFrame:
    """Left-join ``df`` to a materialized ``lookup`` and add the columns ``build_outputs(match)``.

    ``lookup`` must be unique on its ``key`` column. ``match`` is the matching lookup row, or null
    if there is none. Null fields inside struct keys match each other. If ``lookup`` fits the
    broadcast limit, it is broadcast. Otherwise ``df`` is shuffled, and potentially skewed keys need
    a ``spread`` to salt by: any value that differs between rows with the same key.

    Set ``sparse`` if the rows are wide, cheap to scan twice and often unmatched, and both join keys
    have the same type. If ``lookup`` is too large to broadcast but a Bloom filter of its keys is
    not, only the rows that pass the filter are then shuffled.
    """
    key_column = temp_column_name()
    match_column = temp_column_name()
    payload = struct(*(name for name in lookup.columns if name != "key"))
    keyed_lookup = lookup.select(
        col("key").alias(key_column), payload.alias(match_column)
    )
    keyed_df = df.withColumn(key_column, key)

    def shuffle_join(left: DataFrame) -> DataFrame:
        if spread is not None:
            return salted_join(left, keyed_lookup, key_column, spread, "left")
        # A sort-merge join keeps the row order deterministic across task retries.
        return left.join(keyed_lookup.hint("merge"), key_column, "left")

    if fits_broadcast(lookup):
        joined = keyed_df.join(broadcast(keyed_lookup), key_column, "left")
    elif sparse and (bloom_filter := _build_bloom_filter(lookup)):
        joined = shuffle_join(
            bloom_filter.possible_hits(keyed_df, col(key_column))
        ).unionByName(
            bloom_filter.misses(keyed_df, col(key_column)), allowMissingColumns=True
        )
    else:
        joined = shuffle_join(keyed_df)
    return joined.withColumns(build_outputs(col(match_column))).drop(
        key_column, match_column
    )

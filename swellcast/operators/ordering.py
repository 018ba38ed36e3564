"""Global row numbers, ranks and running sums without a single-partition sort.

The table is range-partitioned on the sort order. Each partition is processed independently, and
only the per-partition totals are exchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from swellcast.functions.formulas import to_select_exprs, with_formulas
from swellcast.operators.skew import TASK_ROWS, detect_skewed_keys
from swellcast.runtime import materialize

Order = Sequence[Column | str]

SLICE = "_slice"


def get_top_n(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the top ``n`` rows, prepending a 1-based ``rank``. Only these go to a single task."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def range_partition(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition and sort ``df``, adding ``_slice`` (partition ID) and ``_place`` (row index).

    Range boundaries are sampled, so the result is materialized to give every consumer and retried
    task the same partitions. There is at most one ``_slice`` per shuffle partition.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # The lower 33 bits of this ID hold the row index within the partition.
    row_index = f"monotonically_increasing_id() & {2**33 - 1}"
    return materialize(
        with_formulas(sorted_df, {SLICE: "spark_partition_id()", "_place": row_index}),
        "slices",
    )


def _with_partition_offsets(
    partitioned_df: DataFrame, agg_exprs: dict[str, str]
) -> DataFrame:
    """Add each aggregate in ``agg_exprs``, summed over all preceding partitions."""
    over_preceding = (
        f"OVER (ORDER BY {SLICE} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    partition_offsets = with_formulas(
        partitioned_df.groupBy(SLICE).agg(*map(expr, to_select_exprs(agg_exprs))),
        {name: f"coalesce(sum({name}) {over_preceding}, 0)" for name in agg_exprs},
    )
    return partitioned_df.join(broadcast(partition_offsets), SLICE)


def _fits_one_task(row_count: int | None) -> bool:
    return row_count is not None and row_count <= TASK_ROWS


def with_global_row_number(
    df: DataFrame,
    order_by: Order,
    output_col: str,
    start: int = 0,
    row_count: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers beginning at ``start``. ``order_by`` must have no ties.

    Pass an upper bound as ``row_count`` to let small tables skip range partitioning.
    """
    if _fits_one_task(row_count):
        row_number = F.row_number().over(Window.orderBy(*order_by))
        return df.withColumn(output_col, row_number.cast("long") + (start - 1))
    partitioned_df = _with_partition_offsets(
        range_partition(df, order_by), {"_before": "count(*)"}
    )
    numbered_df = with_formulas(
        partitioned_df, {output_col: f"_before + _place + {start}"}
    )
    return numbered_df.drop(SLICE, "_place", "_before")


def with_running_sums(
    df: DataFrame, order_by: Order, columns: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Replace each of ``columns`` with its cumulative sum, including the current row."""
    if _fits_one_task(row_count):
        window = Window.orderBy(*order_by)
        return df.withColumns({name: F.sum(name).over(window) for name in columns})
    agg_exprs = {f"_before_{name}": f"sum({name})" for name in columns}
    partitioned_df = _with_partition_offsets(range_partition(df, order_by), agg_exprs)
    window = Window.partitionBy(SLICE).orderBy(*order_by)
    running_sums = {
        name: F.sum(name).over(window) + col(f"_before_{name}") for name in columns
    }
    return partitioned_df.withColumns(running_sums).drop(SLICE, "_place", *agg_exprs)


def with_rank_in_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    output_col: str,
    max_task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Add a 1-based row number per group, range-partitioning groups too large for one task.

    ``keys`` must not be null.
    """
    rank = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("long")
    )
    is_skewed = detect_skewed_keys(df, keys, max_task_rows)
    if is_skewed is None:
        return df.withColumn(output_col, rank)
    numbered_df = with_global_row_number(
        df.filter(is_skewed), [*keys, *order_by], output_col
    )
    group_offsets = numbered_df.groupBy(*keys).agg(F.min(output_col).alias("_first"))
    ranked_skewed_df = with_formulas(
        numbered_df.join(broadcast(group_offsets), list(keys)),
        {output_col: f"{output_col} - _first + 1"},
    )
    return (
        df.filter(~is_skewed)
        .withColumn(output_col, rank)
        .unionByName(ranked_skewed_df.drop("_first"))
    )

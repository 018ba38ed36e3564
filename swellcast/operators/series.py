"""SQL window clauses partitioned by asset and ordered by date.

These windows are only applied after deduplication. An asset then has at most one row per calendar
day, so its window partition is small regardless of the raw quote count. All clauses share the same
partitioning and ordering, so chaining them requires only one shuffle and sort.
Frames are measured in bars, not days.
"""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from swellcast.runtime import partition_for_work, estimate_input_bytes, tasks_of
from swellcast.schema import ASSET, DATE

# Target bytes of stored quotes per task. They expand about 40x as bars with all indicators.
TASK_BYTES = 8 << 20

_ASSET_WINDOW_SPEC = f"PARTITION BY {ASSET} ORDER BY {DATE} NULLS LAST"

OVER_ASSET_BY_DATE = f"OVER ({_ASSET_WINDOW_SPEC})"
OVER_CUMULATIVE = f"OVER ({_ASSET_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING)"
OVER_PRECEDING = (
    f"OVER ({_ASSET_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)
OVER_WHOLE_ASSET = f"OVER ({_ASSET_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"


def repartition_by_asset(quotes: DataFrame) -> DataFrame:
    """Repartition by asset, in a single shuffle shared by all the windows in this module.

    The partition count scales with the input size to keep per-task memory bounded.
    """
    min_partitions = math.ceil(estimate_input_bytes(quotes) / TASK_BYTES)
    return partition_for_work(quotes, ASSET, fewest_tasks=min_partitions)


def tune_partitions_for_quotes(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that sizes partitions for writing data derived from raw quotes.

    It sizes the scan and deduplication tasks as :func:`repartition_by_asset` does the window tasks.
    Quotes are narrower than bars with indicators, so these tasks take twice as much input.
    """
    return tasks_of(df, 2 * TASK_BYTES)


def trailing_window(length: int) -> str:
    """Build a window clause covering the current bar and up to ``length - 1`` preceding bars."""
    return f"OVER ({_ASSET_WINDOW_SPEC} ROWS {length - 1} PRECEDING)"


def last_non_null(expr: str) -> str:
    """Build SQL for the last non-null value of ``expr`` up to and including the current bar."""
    return f"last({expr}, true) {OVER_CUMULATIVE}"


def next_non_null(expr: str) -> str:
    """Build SQL for the first non-null value of ``expr`` after the current bar.

    ``lead`` runs in linear time; ``first`` over an unbounded following frame would be quadratic.
    """
    return f"lead({expr}) IGNORE NULLS {OVER_ASSET_BY_DATE}"


def is_in_last_n(n: int) -> str:
    """Build a SQL predicate that is true for the last ``n`` bars of each asset."""
    return f"lead(false, {n}, true) {OVER_ASSET_BY_DATE}"

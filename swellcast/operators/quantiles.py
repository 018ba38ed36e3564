"""Exact and approximate quantiles for arbitrarily large columns.

Spark's built-in ``percentile`` and ``median`` gather every distinct value in one task. This module
uses sketches to iteratively narrow the range containing the target ranks, until the remaining
values are few enough to collect. No pass shuffles rows, and each shrinks the range about 100x.

Large tables are first pruned to the few percent of values around each quantile, plus counts of the
rest. The pruning bounds are estimated from a sample and discarded unless the counts confirm them.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from swellcast.functions.formulas import (
    to_select_exprs,
    double_array,
    finite_or_null,
    quoted,
)
from swellcast.runtime import materialize, scratch_scope, get_shuffle_partitions

# Maximum number of values collected per column.
MAX_COLLECTED_VALUES = 20_000
GRID_STEPS = 1000

# Tables with more values than this are pruned before the search.
UNCUT_VALUES = 20_000_000
SAMPLE_ROWS = 30_000
# Fraction of values kept on each side of a quantile: five standard errors of its sample rank.
CUT_MARGIN = 2.5 / math.sqrt(SAMPLE_ROWS)

# With more shuffle partitions than this, sketches are merged in two stages instead of by one task.
DIRECT_MERGE_WIDTH = 200


def column_values(rows: DataFrame, columns: Sequence[str], *keep: str) -> DataFrame:
    """Unpivot to one row per finite ``value``, with its index in ``columns`` as ``slot``."""
    values = ", ".join(f"double({quoted(name)})" for name in columns)
    unpivoted = rows.selectExpr(*keep, f"posexplode(array({values})) AS (slot, value)")
    return unpivoted.filter(f"{finite_or_null('value')} IS NOT NULL")


def slot_to_column_name(columns: Sequence[str]) -> Column:
    """Map a ``slot`` from :func:`column_values` back to its column name."""
    return lit(list(columns))[col("slot")]


def even_shares(steps: int) -> list[float]:
    """Return the evenly spaced probabilities 0, 1/steps, ..., 1."""
    return [step / steps for step in range(steps + 1)]


def quantile_grid(value: str, steps: int) -> str:
    """Build a SQL aggregate for quantiles at :func:`even_shares`, within half a step in rank."""
    return (
        f"percentile_approx({value}, {double_array(even_shares(steps))}, {2 * steps})"
    )


def sketch_quantiles(
    values: DataFrame,
    probabilities: Iterable[float],
    rank_error: float,
    totals: Mapping[str, str],
) -> DataFrame:
    """Return ``value_count`` and ``quantiles`` at ``probabilities`` per slot of unpivoted values.

    ``totals`` defines extra aggregates, which must be counts or sums. The estimates come from KLL
    sketches, which are randomized; ``rank_error`` is nearly three times their 99% error bound.
    """
    totals = {"value_count": "count(value)", **totals}
    num_groups = math.ceil(
        get_shuffle_partitions(values.sparkSession) / DIRECT_MERGE_WIDTH
    )
    sketch = f"kll_sketch_agg_double(value, {math.ceil(8 / rank_error)})"
    agg_exprs = [
        expr(formula) for formula in to_select_exprs({"sketch": sketch, **totals})
    ]
    if num_groups == 1:
        sketches = values.groupBy("slot").agg(*agg_exprs)
    else:
        merge_exprs = {"sketch": "kll_merge_agg_double(sketch)"} | {
            n: f"sum({n})" for n in totals
        }
        sketches = (
            values.withColumn("group", spark_partition_id() % num_groups)
            .groupBy("slot", "group")
            .agg(*agg_exprs)
            .groupBy("slot")
            .agg(*map(expr, to_select_exprs(merge_exprs)))
        )
    estimates = f"kll_sketch_get_quantile_double(sketch, {double_array(probabilities)})"
    return sketches.selectExpr(
        "slot", *totals, f"CASE WHEN value_count > 0 THEN {estimates} END AS quantiles"
    )


class _RankSearch:
    """Search state for one column's quantile, tracking the open interval ``(low, high)``."""

    def __init__(self, quantile: float) -> None:
        self.share = Fraction(str(quantile))
        self.done = False
        self.result: float | None = None
        self._start_over()

    def advance(self, stats: Row | None) -> None:
        """Resolve the quantile from one pass's statistics, or narrow the range for the next."""
        if stats is None:
            self.done = True
            return
        position = self.share * (stats.total - 1)
        if not stats.below <= position <= stats.total - stats.above - 1:
            # The last sketch far exceeded its error bound, so the range excludes the quantile.
            self._start_over()
            return
        ranks = (
            math.floor(position) - stats.up_to_low,
            math.ceil(position) - stats.up_to_low,
        )
        lower, upper = (self._value_at(rank, stats) for rank in ranks)
        if lower is None or upper is None:
            self._narrow(*ranks, stats)
            return
        self.done = True
        self.result = float(
            Fraction(lower) + (Fraction(upper) - Fraction(lower)) * (position % 1)
        )

    def _start_over(self) -> None:
        self.low, self.high = -math.inf, math.inf
        self.most_inside = math.inf

    def _value_at(self, rank: int, stats: Row) -> float | None:
        if rank < 0:
            return self.low
        if rank >= stats.value_count:
            return self.high
        return stats.listed[rank] if "listed" in stats else None

    def _narrow(self, lower_rank: int, upper_rank: int, stats: Row) -> None:
        # A two-step margin covers the sketch error. The new bounds are actual column values and
        # are excluded from the open interval, so any number of ties is handled in one pass.
        low_index = max(lower_rank * GRID_STEPS // stats.value_count - 2, 0)
        high_index = min(
            (upper_rank + 1) * GRID_STEPS // stats.value_count + 3, GRID_STEPS
        )
        if lower_rank >= 0:
            self.low = stats.quantiles[low_index]
        if upper_rank < stats.value_count:
            self.high = stats.quantiles[high_index]
        self.most_inside = stats.value_count * (high_index - low_index + 4) / GRID_STEPS


def _summarize_search_ranges(
    weighted_values: DataFrame, searches: dict[str, _RankSearch], collect_values: bool
) -> dict[str, Row]:
    """Count the values outside each column's range, and collect or sketch those inside it.

    Each unpivoted row represents ``weight`` values; the weight must be 1 inside the range.
    """
    names = list(searches)
    low = f"{double_array(search.low for search in searches.values())}[slot]"
    high = f"{double_array(search.high for search in searches.values())}[slot]"
    values = weighted_values.selectExpr(
        "slot",
        "weight",
        f"value < {low} AS is_below",
        f"value <= {low} AS is_low",
        f"value > {high} AS is_above",
        f"if(value > {low} AND value < {high}, value, NULL) AS value",
    )
    count_exprs = {
        "total": "sum(weight)",
        "below": "sum(if(is_below, weight, 0))",
        "up_to_low": "sum(if(is_low, weight, 0))",
        "above": "sum(if(is_above, weight, 0))",
    }
    if collect_values:
        collect_exprs = {
            "value_count": "count(value)",
            "listed": "sort_array(collect_list(value))",
        }
        stats = values.groupBy("slot").agg(
            *map(expr, to_select_exprs(count_exprs | collect_exprs))
        )
    else:
        stats = sketch_quantiles(
            values, even_shares(GRID_STEPS), 2 / GRID_STEPS, count_exprs
        )
    return {names[row.slot]: row for row in stats.collect()}


def _search(
    get_values: Callable[[list[str]], DataFrame],
    searches: Mapping[str, _RankSearch],
    listed_values: int,
) -> None:
    """Advance each search until it finishes or its range extends beyond its initial bounds."""
    initial_bounds = {name: (state.low, state.high) for name, state in searches.items()}
    while pending := {
        name: state
        for name, state in searches.items()
        if not state.done
        and initial_bounds[name][0] <= state.low
        and state.high <= initial_bounds[name][1]
    }:
        to_sketch = {
            name: state
            for name, state in pending.items()
            if state.most_inside > listed_values
        }
        stats = _summarize_search_ranges(
            get_values(list(to_sketch or pending)), to_sketch or pending, not to_sketch
        )
        for name, search in (to_sketch or pending).items():
            search.advance(stats.get(name))


def _search_near_estimates(
    rows: DataFrame,
    searches: Mapping[str, _RankSearch],
    quantile: float,
    listed_values: int,
) -> None:
    """For a large table, resolve the searches whose quantiles lie near their sample estimates."""
    names, row_count = list(searches), rows.count()
    if row_count * len(names) <= UNCUT_VALUES:
        return
    sample = column_values(
        rows.sample(min(SAMPLE_ROWS / row_count, 1.0), seed=0), names
    )
    probabilities = max(quantile - CUT_MARGIN, 0), min(quantile + CUT_MARGIN, 1)
    for slot, _, bounds in sketch_quantiles(
        sample, probabilities, 2 / GRID_STEPS, totals={}
    ).collect():
        searches[names[slot]].low, searches[names[slot]].high = bounds
    low = f"{double_array(search.low for search in searches.values())}[slot]"
    high = f"{double_array(search.high for search in searches.values())}[slot]"
    values = column_values(rows, names)
    is_in_range = f"(value > {low} AND value < {high})"
    clamped = (
        f"if(value < {low}, double('-inf'), if(value > {high}, double('inf'), value))"
    )
    # Group only out-of-range values, into at most four groups per column. In-range values are
    # mostly distinct, so grouping them would make task memory grow with the table size.
    out_of_range = values.filter(f"NOT {is_in_range}").groupBy(
        "slot", expr(f"{clamped} AS value")
    )
    in_range = values.filter(is_in_range).selectExpr("*", "1L AS weight")
    weighted_values = in_range.unionByName(out_of_range.agg(expr("count(*) AS weight")))
    with scratch_scope(rows.sparkSession):
        pruned = materialize(weighted_values, "near-quantiles")

        def get_values(selected_cols: list[str]) -> DataFrame:
            slots = lit(
                [
                    selected_cols.index(name) if name in selected_cols else -1
                    for name in names
                ]
            )
            return pruned.withColumn("slot", slots[col("slot")]).filter("slot >= 0")

        _search(get_values, searches, listed_values)


def exact_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    quantile: float,
    listed_values: int = MAX_COLLECTED_VALUES,
) -> dict[str, float | None]:
    """Compute each column's exact, linearly interpolated quantile; None if it has no finite value.

    ``rows`` is scanned once per pass (twice for up to about two million values, five times for a
    trillion; large multi-column inputs are counted and scanned twice), so pass a materialized table
    rather than an expensive plan.
    """
    if not 0 <= quantile <= 1:
        raise ValueError(f"quantile must lie from 0 to 1, got {quantile}")
    searches = {name: _RankSearch(quantile) for name in columns}
    if len(searches) > 1:
        _search_near_estimates(rows, searches, quantile, listed_values)

    def get_values(selected_cols: list[str]) -> DataFrame:
        return column_values(rows, selected_cols).selectExpr("*", "1L AS weight")

    _search(get_values, searches, listed_values)
    return {name: search.result for name, search in searches.items()}


def exact_quantile(rows: DataFrame, column: str, quantile: float) -> float | None:
    """Compute :func:`exact_quantiles` for a single column."""
    return exact_quantiles(rows, [column], quantile)[column]


def approximate_percentiles(
    rows: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float,
) -> DataFrame:
    """Estimate percentiles in one pass, each within a relative rank error of ``rank_error``.

    Returns ``feature``, ``percent``, ``quantile_value`` and the exact ``value_count``. Columns
    without values produce no rows.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        sketch_quantiles(
            column_values(rows, columns), probabilities, rank_error, totals={}
        )
        .selectExpr(
            "slot", "value_count", "posexplode(quantiles) AS (place, quantile_value)"
        )
        .select(
            slot_to_column_name(columns).alias("feature"),
            expr(f"array({', '.join(map(str, percentiles))})[place] AS percent"),
            "quantile_value",
            "value_count",
        )
    )

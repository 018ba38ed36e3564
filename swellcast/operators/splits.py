"""Chronological train/test splits of a table with one row per asset and date.

Rows are ordered by date, then asset name, and split at exact row counts, so one date can appear in
both sets. Labels look seven bars ahead, so the last training labels overlap the following period.

Each split boundary is the key of the first row after it. Both sets are then plain filters that are
pushed down to the Parquet scan, and the full table is never sorted.
"""

import bisect
import datetime
import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from swellcast.functions.formulas import with_formulas
from swellcast.operators.ordering import with_global_row_number
from swellcast.schema import ASSET, DATE, LABEL, YEAR

TEST_SIZE = 0.2
FOLDS = 5


@dataclass(frozen=True)
class Split:
    """A chronological train/test split with exact row counts."""

    rows: DataFrame
    is_train: Column
    is_test: Column
    train_rows: int
    test_rows: int

    @property
    def train(self) -> DataFrame:
        """The training set (earlier rows)."""
        return self.rows.filter(self.is_train)

    @property
    def test(self) -> DataFrame:
        """The test set (later rows)."""
        return self.rows.filter(self.is_test)

    def with_subset(self) -> DataFrame:
        """Return both sets with a ``subset`` column of ``'train'`` or ``'test'``."""
        combined_df = self.rows.filter(self.is_train | self.is_test)
        return combined_df.withColumn(
            "subset", when(self.is_train, "train").otherwise("test")
        )


def training_row_count(row_count: int, test_size: float) -> int:
    """Return the number of training rows after holding out a ``test_size`` fraction."""
    if not 0 < test_size < 1:
        raise ValueError(
            f"test size must lie strictly between 0 and 1, got {test_size}"
        )
    return math.floor(row_count * (1 - test_size))


class TimeSeriesSplitter:
    """Finds split boundaries from per-date row counts, which are few enough to collect."""

    def __init__(self, df: DataFrame) -> None:
        date_counts = sorted(df.groupBy(DATE).count().collect())
        self._rows = df
        self._dates: list[datetime.date] = [date for date, _ in date_counts]
        self._counts: list[int] = [count for _, count in date_counts]
        self._starts = [0, *itertools.accumulate(self._counts)]
        self.row_count = self._starts[-1]

    def splits_at(self, positions: Sequence[int]) -> list[Split]:
        """Return a split per adjacent pair of positions: train before the first, test between them."""
        is_before = self._conditions_before(positions)
        return [
            Split(
                self._rows,
                self._in_years_of(0, start) & is_before[start],
                self._in_years_of(start, end) & is_before[end] & ~is_before[start],
                start,
                end - start,
            )
            for start, end in itertools.pairwise(positions)
        ]

    def holding_out(self, test_rows: int) -> Split:
        """Return the split that uses the last ``test_rows`` rows as its test set."""
        return self.splits_at([self.row_count - test_rows, self.row_count])[0]

    def _day_of(self, position: int) -> int:
        return bisect.bisect_right(self._starts, position) - 1

    def _in_years_of(self, start: int, end: int) -> Column:
        """Build a year predicate covering a row range, to enable partition pruning."""
        if YEAR not in self._rows.columns or start == end:
            return lit(True)
        first_date, last_date = (
            self._dates[self._day_of(position)] for position in (start, end - 1)
        )
        return col(YEAR).between(first_date.year, last_date.year)

    def _conditions_before(self, positions: Sequence[int]) -> dict[int, Column]:
        """Map each position ``n`` to a predicate that matches exactly the first ``n`` rows."""
        conditions = {position: lit(True) for position in positions}
        day_by_position = {
            pos: self._day_of(pos) for pos in positions if pos < self.row_count
        }
        # Only rows on boundary dates need row numbers.
        boundary_days = sorted(set(day_by_position.values()))
        row_counts = [self._counts[day] for day in boundary_days]
        day_offsets = dict(
            zip(boundary_days, itertools.accumulate(row_counts, initial=0))
        )
        position_by_row_number = {
            day_offsets[day] + position - self._starts[day]: position
            for position, day in day_by_position.items()
        }
        date, asset = col(DATE), col(ASSET)
        keys_df = self._rows.filter(
            date.isin([self._dates[day] for day in boundary_days])
        ).select(date, asset)
        numbered_df = with_global_row_number(
            keys_df, [date, asset], "number", row_count=sum(row_counts)
        )
        for boundary in numbered_df.filter(
            col("number").isin(list(position_by_row_number))
        ).collect():
            is_before = (date < boundary[DATE]) | (
                (date == boundary[DATE]) & (asset < boundary[ASSET])
            )
            conditions[position_by_row_number[boundary.number]] = is_before
        return conditions


def chronological_split(df: DataFrame, test_size: float = TEST_SIZE) -> Split:
    """Hold out the latest ``test_size`` fraction of a materialized table."""
    splitter = TimeSeriesSplitter(df)
    total_rows = splitter.row_count
    return splitter.holding_out(total_rows - training_row_count(total_rows, test_size))


def build_expanding_folds(train_df: DataFrame, num_folds: int = FOLDS) -> list[Split]:
    """Build expanding-window folds with equal-sized test sets from the end of a materialized table."""
    if num_folds < 2:
        raise ValueError(f"at least 2 folds are needed, got {num_folds}")
    splitter = TimeSeriesSplitter(train_df)
    total_rows = splitter.row_count
    fold_size = total_rows // (num_folds + 1)
    if fold_size == 0:
        raise ValueError(
            f"{total_rows} training rows are too few for {num_folds} folds"
        )
    return splitter.splits_at(
        [total_rows - i * fold_size for i in range(num_folds, -1, -1)]
    )


def with_row_index(df: DataFrame, test_size: float = TEST_SIZE) -> DataFrame:
    """Add a zero-based chronological ``row_index`` and a train/test ``subset`` column."""
    indexed_df = with_global_row_number(df, [DATE, ASSET], "row_index")
    train_rows = training_row_count(indexed_df.count(), test_size)
    return with_formulas(
        indexed_df, {"subset": f"if(row_index < {train_rows}, 'train', 'test')"}
    )


def describe_folds(folds: Sequence[Split]) -> DataFrame:
    """Compute the sizes, boundaries and mean labels of expanding folds in a single pass."""
    fold_index = when(folds[0].is_train, -1)
    for index, fold in enumerate(folds):
        fold_index = fold_index.when(fold.is_test, index)
    fold_stats_df = (
        folds[0]
        .rows.withColumn("fold", fold_index)
        .filter("fold IS NOT NULL")
        .groupBy("fold")
        .agg(
            expr("count(*) AS size"),
            expr(f"sum({LABEL}) AS label_sum"),
            expr(f"min(struct({DATE}, {ASSET})) AS first_row"),
            expr(f"max({DATE}) AS last_date"),
        )
    )
    train_window = (
        "OVER (ORDER BY fold ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return fold_stats_df.selectExpr(
        "fold",
        f"sum(size) {train_window} AS train_rows",
        "size AS valid_rows",
        f"max(last_date) {train_window} AS train_last_date",
        f"first_row.{DATE} AS valid_first_date",
        f"first_row.{ASSET} AS valid_first_name",
        "last_date AS valid_last_date",
        f"sum(label_sum) {train_window} / sum(size) {train_window} AS train_mean_label",
        "label_sum / size AS valid_mean_label",
    ).filter("fold >= 0")

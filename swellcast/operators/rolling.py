"""Rolling means and standard deviations over each asset's bars.

Spark recomputes a sliding frame for every row, so a 30-bar standard deviation costs 30 expensive
updates per bar, whereas a lag is nearly free. Windows are therefore built from lags:

1. A *segment* of up to seven bars is aggregated from each bar's difference from the latest one.
2. Longer windows combine segments: a 14-bar window is the segment ending at the current bar plus
   the same segment lagged by 7 bars. Its ``spread`` (sum of squared deviations from the mean) is
   the within-segment plus the between-segment sum of squares (Chan, Golub and LeVeque, 1979).

Using differences preserves precision for large values. For a constant series, the mean is exactly
that constant and the standard deviation is exactly 0.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from swellcast.operators.series import OVER_ASSET_BY_DATE, trailing_window

SEGMENT_BARS = 7


class _SegmentColumns(NamedTuple):
    """Column names for a segment's count, mean and sum of squared deviations."""

    n: str
    mean: str
    spread: str


def _sum(terms: Iterable[str]) -> str:
    return f"({' + '.join(terms) or '0D'})"


@dataclass(frozen=True)
class RollingWindows:
    """Windows of several ``lengths`` over one column. Allows partial windows and ignores nulls.

    Windows end at the current bar, or ``ahead`` bars after it. The expressions read the columns
    from :meth:`steps`; the optimizer prunes any that are unused.
    """

    column: str
    lengths: Sequence[int]
    ahead: int = 0

    def count(self, length: int) -> str:
        """Build SQL for the number of non-null values in the window."""
        return _sum(segment.n for segment in self._pieces(length))

    def mean(self, length: int) -> str:
        """Build SQL for the window mean; null if the window has no values."""
        latest = self._pieces(length)[0]
        return f"({latest.mean} + try_divide({self._distance(length)}, {self.count(length)}))"

    def deviation(self, length: int) -> str:
        """Build SQL for the window's sample standard deviation; null with fewer than two values."""
        latest, *earlier = segments = self._pieces(length)
        count = self.count(length)
        sum_squares = _sum(segment.spread for segment in segments)
        if earlier:
            squared_deltas = _sum(
                f"{segment.n} * power({segment.mean} - {latest.mean}, 2D)"
                for segment in earlier
            )
            sum_squares += (
                f" + ({squared_deltas} - power({self._distance(length)}, 2D) / {count})"
            )
        return f"CASE WHEN {count} > 1D THEN sqrt(greatest({sum_squares}, 0D) / ({count} - 1D)) END"

    def steps(self) -> list[dict[str, str]]:
        """Return intermediate columns in order: deltas, their means, current and lagged segments."""
        anchor = f"coalesce({self.column}, 0D)"
        base_exprs = {}
        mean_deltas = {}
        current_stats = {}
        lagged_stats = {}
        for size, offset in sorted(
            {span for length in self.lengths for span in self._spans(length)}
        ):
            segment, mean_delta = self._piece(size, 0), self._name("shift", size)
            deltas = {
                self._name("distance", lag): (
                    f"coalesce(lag({self.column}, {lag}) {OVER_ASSET_BY_DATE} - {anchor}, 0D)"
                )
                for lag in range(1, size)
            }
            squared_deltas = _sum(f"{delta} * {delta}" for delta in deltas)
            base_exprs |= {
                segment.n: f"double(count({self.column}) {trailing_window(size)})",
                **deltas,
            }
            mean_deltas[mean_delta] = f"{_sum(deltas)} / greatest({segment.n}, 1D)"
            current_stats[segment.mean] = f"{anchor} + {mean_delta}"
            current_stats[segment.spread] = (
                f"{squared_deltas} - {segment.n} * {mean_delta} * {mean_delta}"
            )
            if offset:
                lag_exprs = (
                    f"lag({stat}, {offset}, 0D) {OVER_ASSET_BY_DATE}"
                    for stat in segment
                )
                lagged_stats.update(zip(self._piece(size, offset), lag_exprs))
        return [base_exprs, mean_deltas, current_stats, lagged_stats]

    def _distance(self, length: int) -> str:
        """Build SQL summing the differences of the window's values from its latest segment mean."""
        latest, *earlier = self._pieces(length)
        return _sum(
            f"{segment.n} * ({segment.mean} - {latest.mean})" for segment in earlier
        )

    def _spans(self, length: int) -> list[tuple[int, int]]:
        """Return the size and lag offset of each segment in a window, latest first."""
        starts = range(0, length, SEGMENT_BARS)
        return [
            (min(SEGMENT_BARS, length - start), start - self.ahead) for start in starts
        ]

    def _pieces(self, length: int) -> list[_SegmentColumns]:
        return [self._piece(size, offset) for size, offset in self._spans(length)]

    def _piece(self, size: int, offset: int) -> _SegmentColumns:
        suffix = f"back_{offset}" if offset >= 0 else f"ahead_{-offset}"
        return _SegmentColumns(
            *(self._name(stat, size, suffix) for stat in _SegmentColumns._fields)
        )

    def _name(self, *parts: object) -> str:
        return "_".join(map(str, ["", self.column.lstrip("_"), *parts]))

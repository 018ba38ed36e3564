"""Exponentially decaying sums over each asset's bars, using only window functions.

A window cannot read its own previous output, but the recurrence ``s[t] = decay * s[t-1] + x[t]``
has the closed form ``decay**t * sum(x[j] / decay**j)``, which is a running sum. Those powers
would overflow on a long history, so the sum restarts in every block of bars, and the decayed totals
of the earlier blocks are added back. There is no truncation: every bar uses its full history.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from swellcast.functions.formulas import double, with_formulas
from swellcast.operators.series import (
    OVER_PRECEDING,
    OVER_ASSET_BY_DATE,
    OVER_CUMULATIVE,
)
from swellcast.schema import ASSET

BAR_NUMBER = {"_bar": f"row_number() {OVER_ASSET_BY_DATE} - 1"}

# A series may resume partway through an asset's history. Its first bar then holds the saved state
# in this column (its bar number and the value of every sum), so earlier bars are not needed.
CARRY = "_carry"
CARRIED_BAR_NUMBER = {
    "_bar": f"{BAR_NUMBER['_bar']} + coalesce(first({CARRY}._bar) {OVER_CUMULATIVE}, 0)"
}

BLOCK_BARS = 512

# With a smaller decay factor, the scaled terms could overflow a double within one block.
MIN_DECAY_FACTOR = 0.5


@dataclass(frozen=True)
class DecayingSum:
    """A running sum of ``term`` that is multiplied by ``decay`` at each bar. Nulls count as 0."""

    name: str
    term: str
    decay: float

    def __post_init__(self) -> None:
        if not MIN_DECAY_FACTOR <= self.decay <= 1:
            raise ValueError(
                f"decay must lie from {MIN_DECAY_FACTOR} to 1, got {self.decay}"
            )

    @property
    def value(self) -> str:
        """The SQL expression for the sum at each bar, using columns from :func:`with_block_sums`."""
        merge_expr = f"(past, block) -> past * {double(self.decay**BLOCK_BARS)} + block.{self.name}"
        return f"({self.name} + {self.name}_weight * aggregate(_earlier_blocks, 0D, {merge_expr}))"

    def continued(self) -> "DecayingSum":
        """Return a copy of this sum that resumes from the saved state where a bar has one."""
        return replace(self, term=f"coalesce({CARRY}.{self.name}, {self.term})")


def with_block_sums(bars: DataFrame, sums: Sequence[DecayingSum]) -> DataFrame:
    """Add per-block running sums and the totals of earlier blocks. Requires the ``_bar`` column."""
    offset = f"(_bar % {BLOCK_BARS})"
    block_window = (
        f"OVER (PARTITION BY {ASSET}, _block ORDER BY _bar ROWS UNBOUNDED PRECEDING)"
    )
    weights, partial_sums = {}, {}
    for spec in sums:
        weight = f"{spec.name}_weight"
        weights[weight] = f"power({double(spec.decay)}, {offset} + 1)"
        partial_sums[spec.name] = (
            f"{weight} * sum(coalesce({spec.term}, 0D) / {weight}) {block_window}"
        )
    block_totals = (
        f"if({offset} = {BLOCK_BARS - 1}, struct({', '.join(partial_sums)}), NULL)"
    )
    return with_formulas(
        bars,
        {"_block": f"_bar div {BLOCK_BARS}", **weights},
        partial_sums,
        {"_earlier_blocks": f"collect_list({block_totals}) {OVER_PRECEDING}"},
    )

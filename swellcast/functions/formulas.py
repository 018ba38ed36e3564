"""Helpers for defining columns as Spark SQL expression strings (formulas).

Wide projections use SQL strings because each takes a single JVM call, whereas the same
expression built from ``Column`` operators takes dozens.
"""

import math
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame


def with_formulas(rows: DataFrame, *steps: Mapping[str, str]) -> DataFrame:
    """Add or replace columns. Each step is ``{name: expr}`` and can use earlier steps' columns."""
    for exprs in filter(None, steps):
        if exprs.keys().isdisjoint(rows.columns):
            rows = rows.selectExpr("*", *to_select_exprs(exprs))
        else:
            projection = {name: quoted(name) for name in rows.columns}
            projection.update(zip(exprs, to_select_exprs(exprs)))
            rows = rows.selectExpr(*projection.values())
    return rows


def merged(groups: Iterable[Mapping[str, str]]) -> dict[str, str]:
    """Merge ``{name: expr}`` mappings. A duplicate name is computed once, from its last entry."""
    return {name: expr for group in groups for name, expr in group.items()}


def nullify_non_finite(rows: DataFrame, columns: Collection[str]) -> DataFrame:
    """Replace NaN and infinities with null in ``columns``, skipping non-double columns."""
    double_columns = [
        name for name, dtype in rows.dtypes if name in columns and dtype == "double"
    ]
    return with_formulas(
        rows, {name: finite_or_null(quoted(name)) for name in double_columns}
    )


def to_select_exprs(exprs: Mapping[str, str]) -> list[str]:
    """Convert a ``{name: expr}`` mapping to ``selectExpr`` arguments."""
    return [f"{expr} AS {quoted(name)}" for name, expr in exprs.items()]


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """Return an exact SQL literal for a double, including infinities."""
    text = repr(float(value))
    return f"({text}D)" if math.isfinite(value) else f"double('{text}')"


def double_array(values: Iterable[float]) -> str:
    """Return a SQL literal for an array of doubles."""
    return f"array({', '.join(map(double, values))})"


def finite_or_null(expr: str) -> str:
    """Wrap ``expr`` so that NaN and infinities become null."""
    # Spark orders NaN above infinity, so one comparison excludes NaN and both infinities.
    return f"CASE WHEN abs({expr}) < double('inf') THEN {expr} END"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 if the denominator is 0 or either is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"

"""Market risk history, computed from one effective forecast per asset and date."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from swellcast.functions.display import ALERT_LEVEL
from swellcast.functions.formulas import double, with_formulas
from swellcast.operators.quantiles import GRID_STEPS, quantile_grid
from swellcast.operators.series import OVER_ASSET_BY_DATE, OVER_CUMULATIVE, is_in_last_n
from swellcast.operators.thresholds import with_bucket
from swellcast.runtime import BROADCAST_ROW_THRESHOLD, materialize
from swellcast.schema import ASSET, DATE, SCORE

_BLOCK_KEY = ["level", "block"]


def find_high_volatility_periods(
    scores: DataFrame, threshold: float = ALERT_LEVEL
) -> DataFrame:
    """Return each asset's periods of consecutive scores at or above ``threshold``.

    A lower or null score ends a period; a day without a forecast row does not.
    """
    is_alert = f"coalesce({SCORE} >= {double(threshold)}, false)"
    return (
        with_formulas(
            scores,
            {
                "spell": f"count_if(NOT {is_alert}) {OVER_CUMULATIVE}",
                "last": is_in_last_n(1),
            },
        )
        .filter(is_alert)
        .groupBy(ASSET, "spell")
        .agg(
            expr(f"min({DATE}) AS start_date"),
            expr(f"max({DATE}) AS end_date"),
            expr("count(*) AS forecast_count"),
            expr(f"max({SCORE}) AS peak_volatility"),
            expr(f"min_by({DATE}, struct(-{SCORE}, {DATE})) AS peak_date"),
            expr("any(last) AS ongoing"),
        )
        .drop("spell")
    )


def compute_daily_snapshots(
    scores: DataFrame, threshold: float = ALERT_LEVEL
) -> DataFrame:
    """Compute a market snapshot per date, using each asset's latest score as of that date.

    Forward-filling the scores would produce assets * days rows. Instead, each score's validity
    span is split into a few aligned blocks of 1, 2, 4, ... days, as in a segment tree, and each day
    aggregates its enclosing block at every level. Totals per score bucket identify the buckets
    containing a day's exact median, so only the scores in those buckets are scanned.
    """
    epoch_day = f"unix_date({DATE})"
    span_exprs = {
        "since": epoch_day,
        "until": f"lead({epoch_day}) {OVER_ASSET_BY_DATE}",
        "score": SCORE,
    }
    spans = materialize(
        with_formulas(scores, span_exprs)
        .groupBy(*span_exprs)
        .agg(expr("count(*) AS assets")),
        "score-spans",
    )
    span_stats = spans.selectExpr(
        "coalesce(min(since), 0) AS origin",
        "coalesce(max(since) - min(since), 0) + 1 AS days",
        "count_if(until IS NULL) AS open_spans",
        f"coalesce({quantile_grid('score', GRID_STEPS)}, array()) AS grid",
    ).first()
    num_levels = span_stats.days.bit_length()
    # More buckets mean more totals per day but fewer scores each; the square root balances the two.
    stride = max(GRID_STEPS // (math.isqrt(span_stats.open_spans) + 1), 1)
    spans = with_formulas(
        with_bucket(spans, "score", sorted(set(span_stats.grid[::stride]))),
        {
            "since": f"since - {span_stats.origin}",
            "until": f"coalesce(until - {span_stats.origin}, {span_stats.days})",
        },
    )

    blocks = _split_into_blocks(spans)
    days = spans.selectExpr("since AS day").distinct()
    median_buckets = materialize(
        _find_median_buckets(days, blocks, num_levels, threshold), "median-ranges"
    )
    lookup_df = _with_enclosing_blocks(
        median_buckets.select("day", "bucket", "below", "scored"), num_levels
    )
    if 2 * span_stats.days * num_levels <= BROADCAST_ROW_THRESHOLD:
        lookup_df = broadcast(lookup_df)
    return (
        median_buckets.dropDuplicates(["day"])
        .join(_compute_daily_medians(blocks, lookup_df), "day", "left")
        .selectExpr(
            f"date_from_unix_date(day + {span_stats.origin}) AS {DATE}",
            "asset_count",
            "mean_volatility",
            "max_volatility",
            "median_volatility",
            "share_high",
        )
    )


def _split_into_blocks(spans: DataFrame) -> DataFrame:
    """Cover each span ``[since, until)`` exactly, with at most two aligned blocks of each size."""
    block_bounds = {
        "first": "shiftright(since - 1, level) + 1",
        "after": "shiftright(until, level)",
    }
    # Emit a block only if it cannot merge with its sibling into a block at the next level.
    unpaired_blocks = (
        "array(if(first % 2 = 1, first, NULL), if(after % 2 = 1, after - 1, NULL))"
    )
    return (
        spans.selectExpr(
            "*", "explode(sequence(0, int(ceil(log2(until - since))))) AS level"
        )
        .transform(with_formulas, block_bounds)
        .filter("first < after")
        .selectExpr(
            "level", f"explode({unpaired_blocks}) AS block", "bucket", "score", "assets"
        )
        .filter("block IS NOT NULL")
    )


def _with_enclosing_blocks(days: DataFrame, num_levels: int) -> DataFrame:
    day_levels = days.selectExpr(
        "*", f"explode(sequence(0, {num_levels - 1})) AS level"
    )
    return with_formulas(day_levels, {"block": "shiftright(day, level)"})


def _contains_median_rank(offset_col: str) -> str:
    return (
        f"{offset_col} <= scored div 2 AND {offset_col} + assets > (scored - 1) div 2"
    )


def _find_median_buckets(
    days: DataFrame, blocks: DataFrame, num_levels: int, threshold: float
) -> DataFrame:
    """Return the one or two buckets containing each day's median, with that day's aggregates."""
    agg_exprs = [
        *(
            expr(f"sum({name}) AS {name}")
            for name in ("assets", "scored", "total", "high")
        ),
        expr("max(peak) AS peak"),
    ]
    measure_exprs = {
        "scored": "nvl2(score, assets, 0)",
        "total": "score * assets",
        "high": f"if(score >= {double(threshold)}, assets, 0)",
        "peak": "score",
    }
    block_totals = (
        with_formulas(blocks, measure_exprs)
        .groupBy(*_BLOCK_KEY, "bucket")
        .agg(*agg_exprs)
    )
    over_day = "OVER (PARTITION BY day)"
    return (
        _with_enclosing_blocks(days, num_levels)
        .join(block_totals, _BLOCK_KEY)
        .groupBy("day", "bucket")
        .agg(*agg_exprs)
        .selectExpr(
            "day",
            "bucket",
            "assets",
            "sum(scored) OVER (PARTITION BY day ORDER BY bucket) - scored AS below",
            f"sum(scored) {over_day} AS scored",
            f"sum(assets) {over_day} AS asset_count",
            f"try_divide(sum(total) {over_day}, sum(scored) {over_day}) AS mean_volatility",
            f"max(peak) {over_day} AS max_volatility",
            f"sum(high) {over_day} / sum(assets) {over_day} AS share_high",
        )
        .filter(
            f"scored = 0 OR (bucket IS NOT NULL AND {_contains_median_rank('below')})"
        )
    )


def _compute_daily_medians(blocks: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Compute each day's exact median from the effective scores in its median buckets."""
    rank_offset = (
        "below + sum(assets) OVER (PARTITION BY day, bucket ORDER BY score) - assets"
    )
    return (
        blocks.join(lookup_df, [*_BLOCK_KEY, "bucket"])
        .groupBy("day", "bucket", "below", "scored", "score")
        .agg(expr("sum(assets) AS assets"))
        .transform(with_formulas, {"lower": rank_offset})
        .filter(_contains_median_rank("lower"))
        .groupBy("day")
        .agg(expr("min(score) / 2 + max(score) / 2 AS median_volatility"))
    )

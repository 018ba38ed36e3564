"""Lookahead bias audit for the feature store, and point-in-time correct features."""

import datetime
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, lit, struct

from swellcast.functions.dates import utc_date
from swellcast.functions.formulas import with_formulas
from swellcast.operators.cleaning import (
    first_quotes,
    nullify_non_positive_amounts,
    impute_quotes,
)
from swellcast.operators.features import compute_current_features
from swellcast.operators.labels import compute_bar_labels, filter_labelled, with_label
from swellcast.operators.series import (
    OVER_ASSET_BY_DATE,
    repartition_by_asset,
    next_non_null,
)
from swellcast.operators.splits import chronological_split
from swellcast.operators.stretches import OPEN_AFTER, is_firm, last_stretch
from swellcast.runtime import materialize, partition_for_work
from swellcast.schema import (
    ASSET,
    BAR_COLUMNS,
    BAR_KEY,
    DATE,
    LABEL,
    LABEL_HORIZON,
    MEASURES,
)

AS_OF = "as_of_day"

# Target number of asset recomputations per task. Each covers weeks or months of bars.
PERIODS_PER_TASK = 1500


def audit_lookahead(typed_df: DataFrame) -> DataFrame:
    """Return each store row's ``subset``, feature and label availability dates, and ``leaks`` flag.

    An imputed value is available only once the next quote for that measure arrives. A training row
    leaks if either date is later than the start of the test set.
    """
    known_on_exprs = {
        f"_{name}_known": f"nvl2({name}, {DATE}, coalesce({next_non_null(quote_date)}, {DATE}))"
        for name in MEASURES
        for quote_date in [f"nvl2({name}, {DATE}, NULL)"]
    }
    quotes = with_formulas(
        nullify_non_positive_amounts(repartition_by_asset(first_quotes(typed_df))),
        known_on_exprs,
        {
            "inputs_known_on": f"greatest({', '.join(known_on_exprs)})",
            "label_known_on": f"lead(_close_known, {LABEL_HORIZON}) {OVER_ASSET_BY_DATE}",
        },
    )
    date_cols = ["inputs_known_on", "label_known_on"]
    labelled_df = filter_labelled(with_label(impute_quotes(quotes))).select(
        *BAR_KEY, *date_cols
    )
    split = chronological_split(materialize(labelled_df, "known-on"))
    test_start = split.test.selectExpr(f"min({DATE})").first()[0]
    has_leakage = (col("subset") == "train") & (greatest(*date_cols) > test_start)
    return split.with_subset().select(
        *BAR_KEY, "subset", *date_cols, has_leakage.alias("leaks")
    )


def point_in_time_features(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Return each asset's latest-bar features as of each feed day, with the bar's final label.

    ``history`` holds typed rows with ``row_id``; ``feed`` holds typed rows with ``update_id`` and
    ``received_at``. An asset is recomputed only when its existing bars may have changed, not on
    plain appends, and only from a few weeks before the earliest bar that the feed changes.
    """
    feed = with_formulas(feed, {"known_from": utc_date("received_at")})
    # Safe to collect: there is at most one row per calendar day.
    feed_days = sorted(day for (day,) in feed.select("known_from").distinct().collect())
    versions = materialize(
        _build_quote_versions(history, feed, feed_days), "quote-versions"
    )
    final_quotes = repartition_by_asset(versions.filter("known_until IS NULL"))
    history_tail = last_stretch(final_quotes).filter("NOT arrived").drop(OPEN_AFTER)
    required_quotes = history_tail.unionByName(
        versions.filter("arrived"), allowMissingColumns=True
    )

    periods = materialize(_build_validity_periods(versions), "periods")
    snapshots = periods.groupBy(ASSET, "read_on").agg(F.min(DATE).alias("since"))
    # Use a composite asset key so that each snapshot is processed as a separate series.
    series = (
        required_quotes.join(snapshots, ASSET)
        .filter("known_from <= read_on AND (read_on < known_until) IS NOT FALSE")
        .withColumn(ASSET, struct(col(ASSET).alias("name"), "read_on", "since"))
        .drop("read_on", "since", "arrived", "known_from", "known_until")
    )
    series = partition_for_work(
        series, ASSET, fewest_tasks=math.ceil(snapshots.count() / PERIODS_PER_TASK)
    )
    latest_df = compute_current_features(
        impute_quotes(series), tail=f"{DATE} >= {ASSET}.since"
    )
    features = with_formulas(
        latest_df, {"read_on": f"{ASSET}.read_on"}, {ASSET: f"{ASSET}.name"}
    )
    start, end = col("start"), col("end")
    days_in_period = F.filter(
        lit(feed_days).cast("array<date>"),
        lambda day: (day >= start) & (end.isNull() | (day < end)),
    )
    return (
        periods.join(compute_bar_labels(impute_quotes(final_quotes)), BAR_KEY, "left")
        .join(features, [*BAR_KEY, "read_on"])
        .select(explode(days_in_period).alias(AS_OF), *latest_df.columns, LABEL)
    )


def _build_validity_periods(versions: DataFrame) -> DataFrame:
    """Return the periods ``[start, end)`` during which each asset's quotes were unchanged.

    ``date`` is the latest bar's date. Features only look backward and imputation never crosses a
    firm bar, so appending later bars does not change a firm bar's features. Consecutive periods
    separated only by such appends can share one snapshot of the quotes, as of ``read_on``.
    """
    bar_struct = (
        f"nvl2({DATE}, struct({DATE}, known_from, {is_firm(versions)} AS firm), NULL)"
    )
    changes = (
        nullify_non_positive_amounts(versions)
        .groupBy(ASSET, col("known_from").alias("start"))
        .agg(F.min(DATE).alias("earliest"), expr(f"max({bar_struct}) AS latest"))
    )
    window_spec = f"PARTITION BY {ASSET} ORDER BY start"
    shares_next_snapshot = (
        f"newest.firm AND lead(earliest) OVER ({window_spec}) > newest.{DATE}"
    )
    return with_formulas(
        changes,
        {
            "end": f"lead(start) OVER ({window_spec})",
            "newest": f"max(latest) OVER ({window_spec})",
        },
        {"closes_run": f"if({shares_next_snapshot}, NULL, start)"},
        {"read_on": f"min(closes_run) OVER ({window_spec} DESC)"},
    ).select(ASSET, f"newest.{DATE}", "start", "end", "read_on")


def _build_quote_versions(
    history: DataFrame, feed: DataFrame, feed_days: Sequence[datetime.date]
) -> DataFrame:
    """Return every quote version that took effect, valid over ``[known_from, known_until)``."""
    first_day = lit(min(feed_days, default=None)).cast("date").alias("known_from")
    history_quotes = first_quotes(history).select(
        *BAR_COLUMNS, first_day, lit(False).alias("arrived")
    )
    # Historical quotes are never superseded, so only feed quotes with new keys need ranking.
    history_keys = history_quotes.select(*BAR_KEY).toDF("_name", "_date")
    new_quotes = (
        first_quotes(feed, ["update_id"], per=["known_from"])
        .join(history_keys, expr(f"{ASSET} = _name AND {DATE} <=> _date"), "left_anti")
        .selectExpr(*BAR_COLUMNS, "known_from", "update_id", "true AS arrived")
    )
    over_bar_key = f"OVER (PARTITION BY {', '.join(BAR_KEY)} ORDER BY known_from)"
    flagged_df = with_formulas(
        new_quotes, {"_wins": f"update_id = min(update_id) {over_bar_key}"}
    )
    validity_exprs = {"known_until": f"lead(known_from) {over_bar_key}"}
    versions = with_formulas(flagged_df.filter("_wins"), validity_exprs).drop(
        "_wins", "update_id"
    )
    return history_quotes.unionByName(versions, allowMissingColumns=True)

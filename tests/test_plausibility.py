"""Tests for quote plausibility checks and source reconciliation. Invalid prices are synthetic."""

from swellcast.operators import plausibility
from swellcast.operators.cleaning import first_quotes, cast_bar_columns
from tests.builders import day, quote, make_raw_bars


def _make_quotes_df(spark, rows):
    return first_quotes(cast_bar_columns(make_raw_bars(spark, rows)))


def _collect_findings(spark, rows):
    return sorted(
        plausibility.find_suspect_bars(_make_quotes_df(spark, rows))[
            "date", "finding"
        ].collect()
    )


def _make_close_only_quotes(closes):
    return [
        quote("A", *entry, open=None, high=None, low=None)
        for entry in enumerate(closes)
    ]


def test_flags_inconsistent_ohlc_prices(spark):
    rows = [quote("A", 0, 10), quote("A", 1, 13), quote("A", 2, 10, high=8)]
    rows += [quote("A", 3, 10, low=0), quote("A", 0, 99), quote("A", 4, 99, date="?")]
    assert _collect_findings(spark, rows) == [
        (day(1), "outside_range"),
        (day(2), "inverted_range"),
        (day(3), "non_positive_price"),
    ]


def test_flags_transient_spikes_but_not_level_shifts(spark):
    rows = _make_close_only_quotes([10, 100, None, 11, 1, 12, 90, 91, 900])
    assert _collect_findings(spark, rows) == [
        (day(1), "price_spike"),
        (day(4), "price_spike"),
    ]


def test_flags_stale_close_from_seventh_consecutive_identical_value(spark):
    rows = _make_close_only_quotes([5] * 8 + [None] + [5] * 6)
    assert _collect_findings(spark, rows) == [
        (day(6), "stale_close"),
        (day(7), "stale_close"),
    ]


def test_reconciliation_reports_new_days_and_backfilled_and_mismatched_closes(spark):
    primary_df = _make_quotes_df(
        spark, _make_close_only_quotes([100, None, 80, 0]) + [quote("Only ours", 0, 1)]
    )
    secondary_df = _make_quotes_df(
        spark, _make_close_only_quotes([100.05, 7, 100, 0, 3])
    )
    (row,) = plausibility.reconcile_sources(primary_df, secondary_df).collect()
    assert row.asDict() == {
        "crypto_name": "A",
        "shared_days": 4,
        "new_days": 1,
        "mended_closes": 1,
        "compared_closes": 3,
        "differing_closes": 1,
        "largest_gap": 0.2,
        "last_differing_date": day(2),
    }

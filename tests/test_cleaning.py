"""Tests for cleaning raw quotes into bars. The corrupted values are synthetic."""

import pytest

from swellcast.operators import cleaning
from swellcast.plans.ingest import quarantine_raw_rows
from swellcast.queries import inputs
from swellcast.schema import MissingColumnsError
from tests.builders import column, quote, make_raw_bars
from tests.comparison import assert_same_rows


def _clean(spark, quotes, **options):
    return cleaning.clean_bars(
        cleaning.cast_bar_columns(make_raw_bars(spark, quotes)), **options
    )


@pytest.mark.parametrize(
    ("fill", "expected"),
    [
        (cleaning.interpolate_by_position, [10, 10, 20, 30, 40, 40]),
        (cleaning.interpolate_by_date, [10, 10, 13, 37, 40, 40]),
        (cleaning.carry_values, [10, 10, 10, 10, 40, 40]),
    ],
)
def test_imputes_missing_values(spark, fill, expected):
    closes = {0: None, 1: 10, 2: "oops", 10: "inf", 11: 40, 12: None}
    bars = _clean(
        spark, [quote("A", *entry) for entry in reversed(closes.items())], fill=fill
    )
    assert column(bars, "close", "date") == expected


def test_deduplicates_on_trimmed_name_keeping_first_quote_even_if_null(spark):
    quotes = [
        quote(" A\xa0", 0, None),
        quote("A", 0, 99),
        quote("A", 1, 5),
        quote("a", 0, 7),
    ]
    assert column(_clean(spark, quotes), "close", "crypto_name", "date") == [5, 5, 7]


def test_undated_row_is_used_for_interpolation_then_dropped(spark):
    quotes = [quote("A", 0, 30, date="bad"), quote("A", 0, 10), quote("A", 1, None)]
    assert column(_clean(spark, [*quotes, quote(None, 2, 1)]), "close", "date") == [
        10,
        20,
    ]


def test_only_volume_and_market_cap_must_be_positive(spark):
    (bar,) = _clean(spark, [quote("A", 0, -1, volume=0, market_cap=-1)]).collect()
    assert (bar.close, bar.volume, bar.market_cap) == (-1, None, None)


def test_extra_columns_come_from_retained_row_and_are_not_imputed(spark):
    raw_df = make_raw_bars(
        spark, [quote("A", 0, 1), quote("A", 0, 2), quote("A", 1, 3), quote("A", 2, 4)]
    )
    extended_df = raw_df.selectExpr("*", "nullif(row_id, 2) * 1.5D AS `net flow`")
    bars = cleaning.clean_bars(cleaning.cast_bar_columns(extended_df))
    assert column(bars, "net flow", "date") == [0, None, 4.5]


def test_error_lists_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="volume, date"):
        cleaning.cast_bar_columns(make_raw_bars(spark, []).drop("volume", "date"))


def test_cleaning_is_idempotent(spark, tiny_dir):
    bars = inputs.bars(spark, tiny_dir)
    recleaned_df = cleaning.clean_bars(
        cleaning.cast_bar_columns(bars.selectExpr("*", "0 AS row_id"))
    )
    assert_same_rows(recleaned_df.toArrow(), bars.toArrow())


def test_quarantine_preserves_raw_values_and_row_counts_reconcile(spark, tmp_path):
    quotes = [
        quote("A", 0, 1),
        quote("A ", 0, "x"),
        quote("NA", 0, 3),
        quote("A", 0, 4, date="?"),
    ]
    rejected_df = quarantine_raw_rows(make_raw_bars(spark, quotes), str(tmp_path))
    assert sorted(
        rejected_df.select("row_id", "close", "reason", "kept_row_id").collect()
    ) == [
        (1, "x", "duplicate", 0),
        (2, "3", "no_name", None),
        (3, "4", "bad_date", None),
    ]
    counts = spark.read.json(f"{tmp_path}/row_counts").first()
    assert counts.asDict() == {"rows_read": 4, "rows_kept": 1, "rows_rejected": 3}

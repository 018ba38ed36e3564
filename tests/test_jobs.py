"""Tests for batch job outputs, reruns and failure recovery."""

import csv
import json
from pathlib import Path

import pytest
from swellcast.models.search import SearchBudget
from swellcast.operators.cleaning import clean_bars, cast_bar_columns
from swellcast.operators.metrics import regression_metrics
from swellcast.plans import full_run
from tests.builders import (
    SMALL_TREE_PARAMS,
    column,
    make_csv_text,
    quote,
    random_walk,
)
from tests.stops import InjectedFailure, stop

SMALL_BUDGET = SearchBudget(draws=1, folds=2, max_rounds=2)


def _make_random_walk_quotes(asset, length, seed=0):
    return [quote(asset, *entry) for entry in enumerate(random_walk(length, seed=seed))]


def _read_json(directory):
    (line,) = [
        line
        for part_file in Path(directory).glob("*.json")
        for line in part_file.open()
    ]
    return json.loads(line)


@pytest.fixture
def csv_folder(tmp_path):
    input_dir = tmp_path / "deliveries"
    input_dir.mkdir()
    for seed, asset in enumerate("AB"):
        (input_dir / f"{asset}.csv").write_text(
            make_csv_text(_make_random_walk_quotes(asset, 57, seed))
        )
    return input_dir


def test_full_run_reruns_only_stale_or_incomplete_stages(
    spark, csv_folder, tmp_path, monkeypatch
):
    output_dir = tmp_path / "output"

    def run_pipeline():
        status_df = full_run.run_all(
            spark, str(csv_folder), str(output_dir), params=SMALL_TREE_PARAMS
        )
        return (
            status_df.orderBy("position")
            .select("row_count", "completed_in_run")
            .collect()
        )

    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(full_run, "fit_regressor", stop)
        run_pipeline()
    assert run_pipeline() == [(100, 1), (114, 1), (80, 2), (2, 2)]
    assert run_pipeline() == [(100, 1), (114, 1), (80, 2), (2, 2)]
    next((output_dir / "score" / "watchlist").glob("*.parquet")).unlink()
    assert run_pipeline() == [(100, 1), (114, 1), (80, 2), (2, 4)]
    (csv_folder / "C.csv").write_text(make_csv_text(_make_random_walk_quotes("C", 17)))
    assert run_pipeline() == [(110, 5), (131, 5), (88, 5), (3, 5)]

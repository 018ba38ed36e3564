"""Test that every exact query returns the same rows as its DuckDB reference SQL."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from tests.comparison import TABLES, assert_same_rows, run_sql

MODULES = (
    "preparation indicators profiling datasets monitoring dashboard streams".split()
)

# Standardized values near zero lose precision because they subtract nearly equal numbers.
ABSOLUTE_TOLERANCES = {"standardized_features": 1e-6}

# These queries compute input statistics before building their plan, so they must handle empty input.
MEASURING_QUERIES = {
    "daily_market_snapshots",
    "eda_report",
    "market_snapshot",
    "quantile_label",
    "training_statistics",
    "view_alert_counts",
}


def _generate_cases():
    for module in MODULES:
        queries = importlib.import_module(f"swellcast.queries.{module}")
        statements = vars(importlib.import_module(f"swellcast.queries.{module}_sql"))
        for name, query in vars(queries).items():
            if (
                callable(query)
                and name.islower()
                and (sql := statements.get(name.upper()))
            ):
                extra_folders = ["empty_dir"] if name in MEASURING_QUERIES else []
                for folder in ["data_dir", "odd_dir", *extra_folders]:
                    yield pytest.param(query, sql, folder, id=f"{name}-{folder}")


@pytest.fixture(scope="module")
def empty_dir(tiny_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-tables")
    for name in TABLES:
        table = pq.read_table(f"{tiny_dir}/{name}.parquet")
        pq.write_table(table.slice(length=0), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected cases, run concurrently as one small query leaves most cores idle."""

    def run_query(query, path):
        return query(spark.newSession(), path).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (query, folder): pool.submit(run_query, query, request.getfixturevalue(folder))
        for query, folder in ((case["query"], case["folder"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "sql", "folder"), list(_generate_cases()))
def test_query_matches_reference_sql(results, request, query, sql, folder):
    expected = run_sql(sql, request.getfixturevalue(folder))
    tolerance = ABSOLUTE_TOLERANCES.get(query.__name__, 0.0)
    assert_same_rows(results[query, folder].result(), expected, tolerance)

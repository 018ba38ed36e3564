"""Tests for physical plan properties that determine how jobs scale to large inputs."""

import re
from types import SimpleNamespace

import pytest

from swellcast import runtime
from swellcast.operators.features import build_store_rows
from swellcast.queries import dashboard, indicators, inputs
from swellcast.schema import STORE_COLUMNS
from swellcast.sources import csv_files
from swellcast.sources.folders import Folder
from swellcast.sources.store import read_latest
from tests.builders import make_csv_text, quote
from tests.settings import configured

# The JVM interprets methods with more bytecode than this instead of JIT-compiling them.
HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def explain(spark, capsys):
    """Yield a function that returns a DataFrame's plan as if its tables were too large to broadcast."""

    def get_plan(df, mode="formatted"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, conf_overrides):
        yield get_plan


def _extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_feature_store_uses_two_shuffles_with_map_side_deduplication(
    spark, tiny_dir, explain
):
    operators = _extract_operators(
        explain(build_store_rows(inputs.bars(spark, tiny_dir)))
    )
    assert operators.count("Exchange") == 2
    assert operators.index("HashAggregate") < operators.index("Exchange")
    assert not [
        name for name in operators if re.search("Python|Pandas|Arrow|Join", name)
    ]


def test_indicator_scan_prunes_unused_columns(spark, tiny_dir, explain):
    (read_schema,) = re.findall(
        "ReadSchema: (.*)", explain(indicators.ema_macd(spark, tiny_dir))
    )
    assert set(re.findall(r"(\w+):", read_schema)) == {
        "row_id",
        "crypto_name",
        "date",
        "close",
    }


def test_csv_folder_parsing_does_not_shuffle_lines(spark, tmp_path, explain):
    (tmp_path / "bars.csv").write_text(make_csv_text([quote("A", 0, 1)]))
    parsed_df = csv_files.parse_folder(spark, str(tmp_path))
    assert "Exchange" not in _extract_operators(
        explain(csv_files.get_accepted_rows(parsed_df))
    )


def test_table_above_row_limit_is_not_broadcast(spark, explain):
    joined_dfs = [
        spark.range(9).join(runtime.broadcast_if_small(spark.range(3), n), "id")
        for n in (3, 2)
    ]
    assert ["Broadcast" in explain(df) for df in joined_dfs] == [True, False]


def test_split_filters_are_pushed_down_to_scan(split, explain):
    plan = explain(split.test)
    assert re.search(r"PushedFilters: .*\(date,", plan)
    assert "Exchange" not in _extract_operators(plan)
    for df in (split.train, split.test):
        assert re.search(r"PartitionFilters: .*year#\d+ [<>]", explain(df))


def test_partitioned_store_preserves_column_order(store):
    assert store.columns == STORE_COLUMNS and dict(store.dtypes)["year"] == "int"
    assert all("/year=" in file for file in store.inputFiles())


def test_read_latest_does_not_scan_full_store(spark, store_path, store):
    latest_df = read_latest(spark, store_path)
    assert not set(latest_df.inputFiles()) & set(store.inputFiles())
    assert latest_df.count() == store.select("crypto_name").distinct().count()


def test_unviewed_assets_are_filtered_before_windows_and_aggregates(
    spark, tiny_dir, explain
):
    operators = " ".join(
        _extract_operators(explain(dashboard.asset_history(spark, tiny_dir)))
    )
    assert operators.index("SortMergeJoin") < operators.index("Window")
    assert (
        explain(dashboard.asset_history(spark, tiny_dir), "simple").count("LeftSemi")
        == 2
    )


def test_broadcast_is_not_forced_for_unbounded_tables(
    spark, tiny_dir, model, store, explain
):
    for df in (model.predict(store), dashboard.asset_history(spark, tiny_dir)):
        assert not re.search("Broadcast|Cartesian|SinglePartition", explain(df))


def test_wide_plan_codegen_stays_within_huge_method_limit(
    spark, tiny_dir, model, store, explain
):
    scores_df = model.predict(store).select(
        "crypto_name", "date", "predicted_volatility"
    )
    for df in (build_store_rows(inputs.bars(spark, tiny_dir)), scores_df):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
        assert max(map(int, method_sizes)) <= HUGE_METHOD_LIMIT


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (file,) = runtime.materialize(
        spark.range(3, numPartitions=1), "numbers"
    ).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_scope_deletes_only_its_own_tables_on_exit(spark):
    outer_df = runtime.materialize(spark.range(3), "numbers")
    with runtime.scratch_scope(spark):
        (scoped_df,) = runtime.run_concurrently(
            spark, [lambda: runtime.materialize(outer_df, "copy")]
        )
    assert not any(Folder(spark, file).exists() for file in scoped_df.inputFiles())
    assert outer_df.count() == 3

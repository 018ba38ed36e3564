"""Tests for KeyedTable upserts on Parquet."""

import pyarrow.parquet as pq
import pytest

from swellcast.sources import keyed_table
from swellcast.sources.keyed_table import KeyedTable
from tests.builders import table


def _rows(spark, values):
    return table(spark, "key string, value int", values.items())


def _filled(spark, path, *batches, **options):
    target = KeyedTable(spark, str(path), ["key"], **options)
    for version, values in enumerate(batches):
        target.upsert(_rows(spark, values), version)
    return target


def test_last_write_wins_and_earlier_versions_stay_readable(spark, tmp_path):
    target = _filled(
        spark, tmp_path, {"a": 1, "b": 1, None: 1}, {"b": 2, None: 2}, {"b": 3, "c": 3}
    )
    assert dict(target.read().collect()) == {"a": 1, "b": 3, "c": 3, None: 2}
    assert target.read().count() == 4
    assert target.read(
        1, only=_rows(spark, {"b": 0, "c": 0}).select("key")
    ).collect() == [("b", 2)]


def test_lowest_option_keeps_minimum_row_per_key(spark, tmp_path):
    target = _filled(
        spark, tmp_path, {"a": 5, "b": 5}, {"a": 9, "b": 1}, {"b": 1}, lowest=["value"]
    )
    assert sorted(target.read_with_versions().collect()) == [("a", 5, 0), ("b", 1, 1)]


def test_retry_overwrites_latest_version_and_rejects_older_versions(spark, tmp_path):
    target = _filled(spark, tmp_path, {"a": 1}, {"b": 2})
    target.upsert(_rows(spark, {"c": 2}), 1)
    assert dict(target.read().collect()) == {"a": 1, "c": 2}
    with pytest.raises(ValueError, match="cannot write version 0"):
        target.upsert(_rows(spark, {}), 0)


def test_ignores_version_without_success_marker(spark, tmp_path):
    target = _filled(spark, tmp_path, {"a": 1}, {"a": 2})
    (tmp_path / "changes-1" / "_SUCCESS").unlink()
    assert target.latest_version() == 0
    assert target.read().collect() == [("a", 1)]


def test_compaction_merges_changes_and_retains_previous_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MOST_CHANGES", 1)
    target = _filled(spark, tmp_path, {"a": 1, "b": 1}, {"b": 2}, {"c": 3})
    assert dict(target.read().collect()) == {"a": 1, "b": 2, "c": 3}
    assert target.superseded_paths() == [
        f"{tmp_path}/snapshot-0",
        f"{tmp_path}/changes-1",
    ]
    assert dict(target.read(0).collect()) == {"a": 1, "b": 1}


def test_writer_deletes_only_its_own_superseded_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MOST_CHANGES", 1)
    _filled(spark, tmp_path, {"a": 0})
    new_writer = KeyedTable(spark, str(tmp_path), ["key"])
    for version in range(1, 6):
        new_writer.upsert(_rows(spark, {"b": version}), version)
    assert dict(new_writer.read().collect()) == {"a": 0, "b": 5}
    expected_dirs = {"snapshot-0", "snapshot-3", "changes-4", "snapshot-4", "changes-5"}
    assert {directory.name for directory in tmp_path.iterdir()} == expected_dirs


@pytest.mark.parametrize(("pushed_keys", "pushed"), [(2, True), (1, False)])
def test_pushes_down_filter_for_small_key_sets(
    spark, tmp_path, monkeypatch, capsys, pushed_keys, pushed
):
    monkeypatch.setattr(keyed_table, "PUSHED_KEYS", pushed_keys)
    target = _filled(spark, tmp_path, {"a": 1, "b'": 1, "c": 1, None: 1}, {"a": 2})
    df = target.read(only=_rows(spark, {"a": 0, "b'": 0, None: 0}).select("key"))
    df.explain("formatted")
    assert ("In(key," in capsys.readouterr().out) == pushed
    assert sorted(df.collect()) == [("a", 2), ("b'", 1)]


def test_clustered_snapshot_has_each_key_in_one_sorted_file(spark, tmp_path):
    target = KeyedTable(spark, str(tmp_path), ["key", "id"], clustered=True)
    target.upsert(spark.range(200).selectExpr("id % 20 AS key", "id"), 0)
    keys_per_file = [
        pq.read_table(file)["key"].to_pylist() for file in tmp_path.glob("*/*.parquet")
    ]
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert sum(len(set(keys)) for keys in keys_per_file) == 20

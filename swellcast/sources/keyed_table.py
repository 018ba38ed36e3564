"""Merge-on-read upserts on plain Parquet.

Parquet files are immutable, and rewriting the whole table for every batch costs far more than
writing the batch. Each upsert therefore writes only its own rows to a versioned directory::

    table/snapshot-0/   all rows as of version 0
    table/changes-1/    rows upserted in version 1
    table/changes-2/

Reads deduplicate by key with a join and a window. A directory is visible only once Spark has
written its success marker, and rewriting a version overwrites only that directory, so a job can be
stopped at any point and rerun. Changes are periodically compacted into a new snapshot.

A writer deletes the directories it created once they are two snapshots old, so a long-running
stream retains at most two copies of its table, and readers have a full compaction cycle to finish.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from swellcast.functions.formulas import quoted, with_formulas
from swellcast.runtime import broadcast_if_small, partition_for_work
from swellcast.sources.folders import Folder
from swellcast.sources.outputs import write_parquet

VERSION = "_version"

# Maximum number of change directories before they are compacted into a snapshot.
MOST_CHANGES = 20

# Up to this many key values are pushed down to the Parquet scan as a filter instead of joined.
PUSHED_KEYS = 1000

_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_VERSION_DIR_PATTERN = re.compile(r"(snapshot|changes)-(\d+)")


class KeyedTable:
    """A versioned table with one row per value of ``keys``. Key comparison is null-safe.

    By default, the last write wins. With ``lowest``, the row that sorts first by those columns wins
    regardless of when it was written, so a writer does not need to read the table first.

    With ``clustered``, snapshots are clustered by the first key. This costs a shuffle, but lets a
    lookup of a few key values skip unrelated Parquet pages.

    With ``tails``, the table must have two non-null keys, a series and a position within it, and a
    version that writes a row must also write all later rows of that series. Reads then need only
    the start position of each rewritten range and avoid a sort.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        lowest: Sequence[str] = (),
        clustered: bool = False,
        tails: bool = False,
    ) -> None:
        self.path = path
        self._spark = spark
        self._keys = list(keys)
        self._lowest = list(lowest)
        self._clustered = clustered
        self._tails = tails
        self._schema = None
        self._written: dict[str, Folder] = {}

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return max((version for version, _ in self._complete_folders()), default=None)

    def exists_before(self, version: int) -> bool:
        """Return whether a committed version earlier than ``version`` exists."""
        return bool(self._live_folders(version - 1))

    def upsert(self, df: DataFrame, version: int) -> None:
        """Write ``df``, which must have one row per key, as ``version``.

        A retry may rewrite the latest version, but does not change the table if that version
        already has a snapshot. Writing an older version raises ValueError.
        """
        latest, name = max(self._complete_folders(), default=(version, ""))
        if version < latest:
            raise ValueError(
                f"{self.path} is at version {latest}; cannot write version {version}"
            )
        prior_folders = self._live_folders(version - 1)
        if len(prior_folders) > MOST_CHANGES:
            self.compact(version - 1)
        # Write even if this version has a snapshot: a stream commits state only as it is consumed.
        prefix = (
            "changes" if prior_folders or name == f"snapshot-{version}" else "snapshot"
        )
        self._write(with_formulas(df, {VERSION: f"{version}L"}), f"{prefix}-{version}")

    def read(
        self, version: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest.

        ``only`` holds a subset of the key columns and filters the read to its non-null values. The
        filter is applied before versions are merged, so excluded rows are never sorted.
        """
        return self.read_with_versions(version, only).drop(VERSION)

    def read_with_versions(
        self, version: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but include the version that wrote each row as ``_version``."""
        folders = self._live_folders(version)
        if not folders:
            raise FileNotFoundError(f"No complete version of a table at {self.path}")
        if only is not None:
            return self._standing(
                _filter_by_keys(self._scan(folders), only), only.columns
            )
        snapshot_df = self._scan(folders[:1]).alias("old")
        if len(folders) == 1:
            return snapshot_df
        if self._tails:
            return self._before_later_tails(folders)
        # The snapshot holds most of the table, and only its rows with changed keys need sorting.
        changes_df = self._scan(folders[1:])
        changed_keys = broadcast_if_small(changes_df.select(*self._keys)).alias("new")
        join_on = expr(" AND ".join(f"old.{key} <=> new.{key}" for key in self._keys))
        if self._lowest:
            changes_df = changes_df.unionByName(
                snapshot_df.join(changed_keys, join_on, "left_semi")
            )
        unchanged_df = snapshot_df.join(changed_keys, join_on, "left_anti")
        return unchanged_df.unionByName(self._standing(changes_df, self._keys))

    def contenders(self, version: int, only: DataFrame) -> DataFrame:
        """Like :meth:`read`, but skip deduplication so callers can rank the rows with others."""
        return _filter_by_keys(self._scan(self._live_folders(version)), only).drop(
            VERSION
        )

    def changes(self, version: int) -> DataFrame:
        """Return the rows upserted in ``version``."""
        names = [
            name
            for dir_version, name in self._complete_folders()
            if dir_version == version
        ]
        if not names:
            raise FileNotFoundError(f"{self.path} has no complete version {version}")
        return self._scan(names[:1]).filter(f"{VERSION} = {version}").drop(VERSION)

    def compact(self, version: int | None = None) -> None:
        """Merge all changes up to ``version`` into a single plain Parquet snapshot."""
        folders = self._live_folders(version)
        if len(folders) > 1:
            snapshot_name = folders[-1].replace("changes", "snapshot")
            self._write(self.read_with_versions(version), snapshot_name)
            names = [name for _, name in self._complete_folders()]
            for name in self._written.keys() & names[: names.index(folders[0])]:
                self._written.pop(name).remove_if_own()

    def superseded_paths(self) -> list[str]:
        """List paths superseded by the latest snapshot. Those from earlier runs are not deleted."""
        active = self._live_folders(None)
        return [
            f"{self.path}/{name}"
            for _, name in self._complete_folders()
            if name not in active
        ]

    def _complete_folders(self) -> list[tuple[int, str]]:
        """List (version, name) of committed directories, each snapshot after its merged changes."""
        names = Folder(self._spark, self.path).children_holding(_SUCCESS_MARKER)
        matches = filter(None, map(_VERSION_DIR_PATTERN.fullmatch, names))
        return sorted((int(match[2]), match[0]) for match in matches)

    def _live_folders(self, version: int | None) -> list[str]:
        """List the latest snapshot and subsequent change directories as of ``version``."""
        active = []
        for dir_version, name in self._complete_folders():
            if version is None or dir_version <= version:
                active = [name] if name.startswith("snapshot") else [*active, name]
        return active

    def _before_later_tails(self, folders: Sequence[str]) -> DataFrame:
        """Return the rows that are not in a range rewritten by a later version."""
        series_col, order_col = self._keys
        ranges_df = (
            self._scan(folders[1:]).groupBy(series_col, VERSION).agg(F.min(order_col))
        )
        starts_df = broadcast_if_small(ranges_df.toDF("_series", "_written", "_start"))
        stale = expr(
            f"{series_col} = _series AND {VERSION} < _written AND {order_col} >= _start"
        )
        return self._scan(folders).join(starts_df, stale, "left_anti")

    def _standing(self, df: DataFrame, cluster_by: Sequence[str]) -> DataFrame:
        """Deduplicate by key, leaving the result partitioned by ``cluster_by`` for reuse."""
        order_by = (
            ", ".join([*self._lowest, VERSION]) if self._lowest else f"{VERSION} DESC"
        )
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(self._keys)} ORDER BY {order_by})"
        ranked_df = with_formulas(
            partition_for_work(df, *cluster_by), {"_place": rank_expr}
        )
        return ranked_df.filter("_place = 1").drop("_place")

    def _scan(self, names: Sequence[str]) -> DataFrame:
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        df = reader.parquet(*(f"{self.path}/{name}" for name in names))
        self._schema = df.schema
        return df

    def _write(self, df: DataFrame, name: str) -> None:
        if self._clustered and name.startswith("snapshot"):
            df = partition_for_work(df, self._keys[0]).sortWithinPartitions(*self._keys)
        folder = self._written.setdefault(
            name, Folder(self._spark, f"{self.path}/{name}")
        )
        folder.create()
        write_parquet(df, folder.path, {_SUCCESS_MARKER_CONF: "true"})
        self._schema = df.schema


def _filter_by_keys(df: DataFrame, only: DataFrame) -> DataFrame:
    keys_df = only.dropna().distinct()
    if len(only.columns) == 1:
        values = [value for (value,) in keys_df.take(PUSHED_KEYS + 1)]
        if len(values) <= PUSHED_KEYS:
            return df.filter(col(only.columns[0]).isin(values))
    matched_df = df.join(broadcast_if_small(keys_df), only.columns, "left_semi")
    return matched_df.selectExpr(*map(quoted, df.columns))

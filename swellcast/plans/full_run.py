"""Resumable end-to-end pipeline from raw CSV files to the dashboard.

Every stage writes two entries to an append-only journal: one before it writes any output and one
on completion. A stage is skipped only if its latest entry marks it as finished and both its inputs
and its output size are unchanged.
"""

import json
import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from swellcast.functions.display import ALERT_LEVEL
from swellcast.models.boosting import HISTOGRAM_TREES, TreeParams
from swellcast.plans.feature_store import build_store_from_csv
from swellcast.plans.profile import write_profile
from swellcast.plans.serving import refresh_dashboard
from swellcast.plans.training import fit_regressor
from swellcast.sources.csv_files import (
    FILE_ORDER,
    PLAIN_CSV,
    CsvFormat,
    get_accepted_rows,
)
from swellcast.sources.folders import Folder
from swellcast.sources.outputs import create_report_df
from swellcast.sources.tables import read_file_table

log = logging.getLogger(__name__)

STAGE_NAMES = ["store", "profile", "train", "score"]

_RECORD_SCHEMA = "position int, stage string, row_count bigint, completed_in_run int"
_ENTRY_SCHEMA = """
    run int, stage string, finished boolean, inputs string, output_size array<bigint>,
    row_count bigint
"""


@dataclass(frozen=True)
class _Stage:
    """``work`` writes the stage's output and returns a row count; ``reads`` lists upstream stages."""

    work: Callable[[str], int]
    reads: list[str]
    settings: object = None


class _Journal:
    """Append-only log of all runs. Only the latest entry for each stage determines its state."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        entries = []
        if Folder(spark, path).exists():
            rows = (
                spark.read.schema(_ENTRY_SCHEMA)
                .json(path, mode="DROPMALFORMED")
                .collect()
            )
            entries = sorted(rows, key=lambda entry: (entry.run, entry.finished))
        self.last = {entry.stage: entry.asDict() for entry in entries}
        self.run = max((entry.run for entry in entries), default=0) + 1
        self.append(stage=None, finished=False)

    def append(self, **fields: Any) -> None:
        """Append an entry for the current run."""
        entry = {"run": self.run, **fields}
        create_report_df(self._spark, [entry], _ENTRY_SCHEMA).write.mode("append").json(
            self._path
        )
        self.last[entry["stage"]] = entry


def _hash_file_listing(spark: SparkSession, path: str) -> list[int]:
    """Fingerprint ``path`` to detect added, removed or modified files without opening them."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    hash_expr = "bit_xor(xxhash64(path, length, modificationTime))"
    return list(files_df.selectExpr("count(*)", hash_expr).first())


def run_all(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    source_is_table: bool = False,
    csv_format: CsvFormat = PLAIN_CSV,
    params: TreeParams = HISTOGRAM_TREES,
    threshold: float = ALERT_LEVEL,
    stop_after: str = STAGE_NAMES[-1],
) -> DataFrame:
    """Run the stages that are not up to date and return one row per finished stage.

    ``source`` is a folder of CSV files or, with ``source_is_table``, a Parquet table of their
    contents. Each stage writes to ``<output>/<stage name>``.
    """
    if stop_after not in STAGE_NAMES:
        raise ValueError(f"stop_after must be one of {STAGE_NAMES}, got {stop_after!r}")
    store_path = f"{output}/store/store"
    model_path = f"{output}/train/model"

    def build_store(folder: str) -> int:
        csv_source = read_file_table(spark, source) if source_is_table else source
        return build_store_from_csv(spark, csv_source, folder, csv_format).count()

    def profile_data(folder: str) -> int:
        accepted_df = get_accepted_rows(spark.read.parquet(f"{output}/store/lines"))
        write_profile(accepted_df, folder, FILE_ORDER)
        return accepted_df.count()

    def train_model(folder: str) -> int:
        return fit_regressor(spark, store_path, folder, params).first().train_rows

    def score_assets(folder: str) -> int:
        return refresh_dashboard(
            spark, store_path, model_path, folder, threshold
        ).count()

    stages = {
        "store": _Stage(
            build_store, [], [_hash_file_listing(spark, source), asdict(csv_format)]
        ),
        "profile": _Stage(profile_data, ["store"]),
        "train": _Stage(train_model, ["store"], asdict(params)),
        "score": _Stage(score_assets, ["store", "train"], threshold),
    }
    journal = _Journal(spark, f"{output}/journal")
    stage_results = []
    for position, name in enumerate(
        STAGE_NAMES[: STAGE_NAMES.index(stop_after) + 1], start=1
    ):
        entry = _run_stage_if_stale(
            name, stages[name], Folder(spark, f"{output}/{name}"), journal
        )
        stage_results.append(
            {**entry, "position": position, "completed_in_run": entry["run"]}
        )
    return create_report_df(spark, stage_results, _RECORD_SCHEMA)


def _run_stage_if_stale(
    name: str, stage: _Stage, folder: Folder, journal: _Journal
) -> dict[str, Any]:
    """Run the stage unless it is up to date, and return its latest journal entry."""
    # Rerunning a stage gives it a new run number, which invalidates its downstream stages.
    inputs = json.dumps(
        [stage.settings, [journal.last[upstream]["run"] for upstream in stage.reads]]
    )
    last_entry = journal.last.get(name, {})
    if last_entry.get("finished") and (
        last_entry["inputs"],
        *last_entry["output_size"],
    ) == (inputs, *folder.size()):
        log.info("Skipping the stage %s, which is up to date", name)
        return last_entry
    log.info("Running the stage %s", name)
    journal.append(stage=name, finished=False)
    row_count = stage.work(folder.path)
    journal.append(
        stage=name,
        finished=True,
        inputs=inputs,
        output_size=folder.size(),
        row_count=row_count,
    )
    return journal.last[name]

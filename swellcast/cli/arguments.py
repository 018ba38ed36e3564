"""Argument definitions shared by the CLI commands."""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from swellcast.functions.display import ALERT_LEVEL
from swellcast.models.asset_codes import AssetEncoding
from swellcast.operators.drilldown import DEFAULT_HISTORY
from swellcast.operators.labels import HIGH_QUANTILE
from swellcast.operators.splits import FOLDS, TEST_SIZE
from swellcast.queries.catalog import discover_queries

# A job function and the names of its CLI arguments.
Command = tuple[Callable[[SparkSession, argparse.Namespace], DataFrame], list[str]]

_QUERIES = discover_queries()
_QUERY_HELP = "\n".join(
    f"{name}\n  {query.__doc__}" for name, query in _QUERIES.items()
)

ARGUMENTS = {
    "source": {"help": "a CSV file of daily bars, or a folder of them"},
    "history": {"help": "a Parquet table of raw bars with row_id"},
    "updates": {"help": "a Parquet table of raw bars with update_id"},
    "inbox": {"help": "the folder into which deliveries are dropped"},
    "store": {"help": "a written feature store"},
    "model": {"help": "a saved model"},
    "output": {
        "help": "the folder to write to; a rerun replaces the job's tables in it"
    },
    "folder": {"help": "where the job keeps its tables; a rerun continues from them"},
    "asset": {"help": "the asset's name"},
    "name": {
        "choices": list(_QUERIES),
        "metavar": "name",
        "help": _QUERY_HELP.replace("%", "%%"),
    },
    "data_dir": {"help": "a folder with the Parquet input tables"},
    "--date-format": {"help": "how dates are written besides ISO, such as dd/MM/yyyy"},
    "--extra-column": {
        "action": "append",
        "default": [],
        "help": "a further numeric column to keep as a model input; may be repeated",
    },
    "--draws": {
        "type": int,
        "help": "candidates per model family (default: the family's own)",
    },
    "--folds": {"type": int, "default": FOLDS, "help": "time-ordered validation folds"},
    "--max-rounds": {
        "type": int,
        "help": "the most trees per model (default: the model's own)",
    },
    "--halving": {
        "action": "store_true",
        "help": "halve the candidates after each fold",
    },
    "--test-size": {
        "type": float,
        "default": TEST_SIZE,
        "help": "share of latest rows held out",
    },
    "--quantile": {
        "type": float,
        "default": HIGH_QUANTILE,
        "help": "where high volatility begins",
    },
    "--threshold": {"type": float, "default": ALERT_LEVEL, "help": "the alert level"},
    "--horizon": {
        "type": int,
        "default": DEFAULT_HISTORY,
        "help": "rows of history, 60 to 365",
    },
    "--encoding": {
        "type": AssetEncoding,
        "default": AssetEncoding.MEAN_TARGET,
        "help": "how assets are encoded: mean_target (default) or one_hot",
    },
    "--compact": {
        "action": "store_true",
        "help": "fold all changes into one snapshot afterwards",
    },
    "--interval": {
        "help": "run a batch this often, such as '5 minutes' (default: catch up, stop)"
    },
    "--save": {
        "help": "write the result into this folder, as a Parquet table of the query's name"
    },
    "--local": {
        "action": "store_true",
        "help": "set Spark up for a small input on this machine",
    },
    "--show": {
        "type": int,
        "default": 20,
        "help": "how many rows of the result to print",
    },
    "--quiet": {"action": "store_true", "help": "do not log the job's progress"},
}

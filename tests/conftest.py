"""Shared test fixtures."""

import os

import pytest

from swellcast.models.boosting import fit_model
from swellcast.operators.splits import chronological_split
from swellcast.queries import inputs
from swellcast.runtime import build_session, single_machine_settings
from swellcast.sources.store import read_store
from tests import odd_tables
from tests.builders import SMALL_TREE_PARAMS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        **single_machine_settings(),
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the session time zone, so run the tests in an unusual one.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("swellcast-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_data_dir(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def data_dir():
    """Return a data directory with enough history to train models."""
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Create a directory of synthetic tables with skew, duplicates, ties and missing values."""
    output_dir = tmp_path_factory.mktemp("odd-tables")
    odd_tables.write_all_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def store_path(spark, data_dir):
    return inputs.write_feature_store(spark, data_dir)


@pytest.fixture(scope="session")
def store(spark, store_path):
    return read_store(spark, store_path)


@pytest.fixture(scope="session")
def split(store):
    return chronological_split(store)


@pytest.fixture(scope="session")
def model(split):
    return fit_model(split.train, params=SMALL_TREE_PARAMS)


@pytest.fixture(scope="session")
def model_path(model, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("models") / "regressor")
    model.save(path)
    return path

"""Fixtures for the corpus operators."""

import pyarrow.parquet as pq
import pytest

from swellcast.llm import joins
from swellcast.llm.joins import BROADCAST_SETTING


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins to force the shuffle joins used for large tables."""
    spark.conf.set(BROADCAST_SETTING, "-1")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset(BROADCAST_SETTING)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def filters_only(monkeypatch):
    """Treat decision tables as too large to broadcast, but allow Bloom filters on their keys."""
    monkeypatch.setattr(joins, "fits_broadcast", lambda df: False)


@pytest.fixture(scope="session")
def stored_rows(data_dir):
    """Return a function that reads columns of a table in ``data_dir`` as a list of tuples."""

    def read_rows(table_name, *columns):
        table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
        return [tuple(row.values()) for row in table.to_pylist()]

    return read_rows

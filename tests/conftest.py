"""Shared pytest fixtures for Spark sessions and test data directories."""

import os
from pathlib import Path

import pytest

from driftload.sources.landing import FolderLanding
from driftload.sources.warehouse import Warehouse
from tests import odd_snapshot
from tests.support import start_session, create_large_data_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def large(spark):
    return create_large_data_session(spark)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_snapshot.build(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def landing_dir(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    return folder


@pytest.fixture
def landing(spark, landing_dir):
    return FolderLanding(spark, str(landing_dir))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))

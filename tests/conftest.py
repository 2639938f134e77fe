"""Shared fixtures: a Spark session and the sample, edge-case and empty datasets."""

import os

import pytest

from tests import awkward_tables
from tests.settings import TEST_SETTINGS
from tripmill.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Retry failed tasks once to mimic cluster behavior.
    return build_session("tripmill-tests", "local[*, 2]", TEST_SETTINGS)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of realistic sample tables with 40,000 trips."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write small tables with many edge cases and return their directory."""
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write empty versions of the edge-case tables and return their directory."""
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), with_rows=False)

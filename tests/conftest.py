"""Shared fixtures. ``TEST_DATA_DIR`` names the folder that holds the sample tables at each scale."""

import os
import random

import pytest

from deskroute.session import get_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import read_parquet_rows, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # A zone with daylight saving time and a half-hour offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


def _sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def tiny_dir():
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def reshuffled_dir(tiny_dir, tmp_path_factory):
    """Write the tiny dataset's tasks and submissions in random order with many extra duplicates."""
    rng, tables = random.Random(5), {}
    for name in ("tasks", "submissions"):
        rows = read_parquet_rows(f"{tiny_dir}/{name}.parquet")
        rows += rng.choices(rows[:20], k=len(rows) // 2)
        tables[name] = rng.sample(rows, len(rows))
    return write_inputs(tmp_path_factory.mktemp("reshuffled"), **tables)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def input_dir(request):
    """Run a test against both the sample tables and the edge-case tables."""
    return request.getfixturevalue(f"{request.param}_dir")

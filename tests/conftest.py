import os
from pathlib import Path

import pytest

from careroster.operators.skew import HOT_KEY_ROWS_SETTING
from careroster.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import session_settings, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic sample tables with a few thousand patients."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of small edge-case tables, skewed so that one account has a third of the rows."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory with an empty version of every input table."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def salted(spark):
    """Force salting by treating any key with more than three rows as a hot key."""
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "3"}):
        yield

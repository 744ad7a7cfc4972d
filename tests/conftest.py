import os
from pathlib import Path

import pytest

from millrace import build_session
from tests.helpers import Scratch
from tests.odd_rows import write_with_edge_case_rows


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"


@pytest.fixture(scope="session")
def data_dir(sample_dir, tmp_path_factory) -> str:
    """Return a directory of the sample tables with handwritten edge-case rows added."""
    folder = tmp_path_factory.mktemp("tables")
    write_with_edge_case_rows(sample_dir, folder)
    return str(folder)


@pytest.fixture
def scratch(spark, tmp_path) -> Scratch:
    return Scratch(spark, tmp_path)

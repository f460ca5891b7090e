import os
from pathlib import Path

import pytest

from logweir.session import build_session
from logweir.sources.topics import FolderTopic
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local SparkSession whose time zone has DST and a half-hour offset, to expose any reliance on UTC."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={temp_dir / 'derby.log'}",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the data folders sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """A data directory with one week of realistic logs."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """A data directory of edge cases: skew, ties, duplicates and unusual values."""
    return made_up.write_data_dir(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """A data directory of empty tables."""
    return made_up.write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    """An empty topic that reads each file added by `made_up.append_messages` as one micro-batch."""
    (tmp_path / "topic_messages.parquet").mkdir()
    return FolderTopic(
        spark, str(tmp_path / "topic_messages.parquet"), {"maxFilesPerTrigger": "1"}
    )


@pytest.fixture
def progress(tmp_path) -> str:
    """A fresh checkpoint location."""
    return str(tmp_path / "progress")

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.archives import write_edge_case_archive
from tests.feeding import FakeEventHub
from tillstream.messages import ITEMVIEW, TRANSACTION
from tillstream.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local Spark session with one task retry and a time zone far from UTC to expose time zone bugs."""
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.driver.memory": "8g",
        # On data this small, the optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.leafNodeDefaultParallelism": "3",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", "local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def archives(data_dir, tmp_path_factory) -> dict[str, str]:
    """Return paths to a typical archive and a small one with ties, boundary values, duplicates, nulls and hot keys."""
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_archive(edge_case_dir)
    return {"typical": str(data_dir / "sf0.01"), "awkward": str(edge_case_dir)}


@pytest.fixture
def purchase_hub(spark, tmp_path) -> FakeEventHub:
    return FakeEventHub(spark, TRANSACTION, tmp_path / "purchases")


@pytest.fixture
def view_hub(spark, tmp_path) -> FakeEventHub:
    return FakeEventHub(spark, ITEMVIEW, tmp_path / "views")


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return str(tmp_path / "checkpoint")

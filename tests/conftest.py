"""Shared fixtures. The local SparkSession uses a non-UTC time zone to verify that results do not depend on it."""

import os
from pathlib import Path

import pytest

from marketlens.session import create_session, local_mode_settings
from marketlens.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    settings = {
        **local_mode_settings(cores=8),
        "spark.driver.memory": "4g",
        # Disable the optimizing (C2) JIT compiler, whose overhead outweighs its benefit on small inputs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = create_session("marketlens-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))

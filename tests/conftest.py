import os
from pathlib import Path

import pytest

from crosscut.session import build_session

pytest.register_assert_rewrite("tests.helpers")

SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.log.level": "ERROR",
    # Disable the C2 JIT compiler: its overhead outweighs the speedup on small tables.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", 8, SETTINGS)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")

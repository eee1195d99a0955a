"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.skew import GROUP_ROWS_SETTING
from shelfcast.session import build_session
from shelfcast.sources.tables import without_nans
from tests import awkward
from tests.plan_checks import checking_stored_plans
from tests.settings import configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("shelfcast tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def stored_plans() -> Iterator[list[str]]:
    """Capture the query plan of every Parquet write, failing the test on a forbidden operator."""
    with checking_stored_plans() as plans:
        yield plans


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder of the sample data.")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to the two-store sample dataset."""
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the twenty-store sample dataset."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[[str, list[tuple]], DataFrame]:
    """Return a factory that builds an input DataFrame from rows, as if read from a data folder."""
    return lambda name, rows: without_nans(
        spark.createDataFrame(awkward.as_arrow(name, rows))
    )


@pytest.fixture
def crowded(spark: SparkSession) -> Iterator[None]:
    """Lower the skew threshold so groups of more than a few dozen rows count as skewed."""
    with configured(spark, GROUP_ROWS_SETTING, "35"):
        yield

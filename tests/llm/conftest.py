"""Fixtures that exercise large-table join strategies on small test tables."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shelfcast.llm import keys
from tests.settings import configured


@pytest.fixture
def salted_joins(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Disable broadcast joins and treat any key with more than ten rows as a hot key."""
    monkeypatch.setattr(keys, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(keys, "SALT_ROWS", 10)
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request: pytest.FixtureRequest) -> None:
    """Run a test once per join strategy."""
    if request.param == "salted":
        request.getfixturevalue("salted_joins")

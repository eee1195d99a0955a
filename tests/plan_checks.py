"""Check the physical plans of results and intermediate tables for forbidden operators."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter

FORBIDDEN_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")


def get_validated_plan(df: DataFrame) -> str:
    """Return the physical plan, rejecting cross joins, nested loop joins and row-at-a-time UDFs."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    for operator in FORBIDDEN_OPERATORS:
        assert operator not in plan, f"{operator} in\n{plan}"
    return plan


@contextmanager
def checking_stored_plans() -> Iterator[list[str]]:
    """Validate and record the physical plan of every Parquet write within the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def validate_and_write(writer, *args, **kwargs):
        plans.append(get_validated_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", validate_and_write):
        yield plans

"""Tests for reading Parquet input tables with their declared schemas."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from shelfcast.sources.schemas import TABLE_SCHEMAS
from shelfcast.sources.tables import check_parquet_columns, read_table
from tests import awkward

DAY = dt.date(2021, 3, 1)
SALES = [
    (70, DAY, 2, "TEA", 5.0, 1),
    (30, DAY, 1, "TEA", None, 0),
    (50, DAY, 2, "TEA", 5.0, 1),
]


@pytest.mark.parametrize(
    ("rows", "left_out", "ids"),
    [(SALES, [], [70, 30, 50]), (SALES, ["id"], [0, 1, 2]), ([], ["id"], [])],
)
def test_generates_sales_ids_only_when_id_column_is_missing(
    spark, tmp_path, rows, left_out, ids
):
    source_table = awkward.as_arrow("sales_history", rows).drop_columns(left_out)
    pq.write_table(source_table, tmp_path / "sales_history.parquet")
    check_parquet_columns(spark, str(tmp_path))
    history_df = read_table(spark, str(tmp_path), "sales_history")
    assert history_df.dtypes == list(TABLE_SCHEMAS["sales_history"].items())
    assert sorted(history_df.collect()) == sorted(
        (n, *row[1:]) for n, row in zip(ids, rows)
    )

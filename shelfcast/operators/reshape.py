"""Helpers for combining and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name. All inputs must have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def unpivot(
    df: DataFrame,
    id_cols: Sequence[str],
    values: Mapping[str, Column],
    key_col: str,
    value_col: str,
) -> DataFrame:
    """Expand each row into one ``key_col``/``value_col`` row per entry of ``values``."""
    entries = [
        F.struct(F.lit(key).alias(key_col), expression.alias(value_col))
        for key, expression in values.items()
    ]
    return df.select(*id_cols, F.inline(F.array(*entries)))


def aggregate_rows(
    df: DataFrame, row_specs: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Compute one row of named global aggregates per entry of ``row_specs``, in a single pass."""
    structs = [
        F.struct([expr.alias(name) for name, expr in spec.items()])
        for spec in row_specs
    ]
    return df.agg(F.array(structs).alias("rows")).select(F.inline("rows"))


def columns_of_type(df: DataFrame, data_type: str) -> list[str]:
    """Return the names of the columns with the given SQL type, in schema order."""
    return [name for name, column_type in df.dtypes if column_type == data_type]


def union_with_labels(
    dfs: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union DataFrames with the same column names, prepending each one's key as ``label_col``."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as metrics per boosting round."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )

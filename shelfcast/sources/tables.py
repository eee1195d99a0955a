"""Read input tables from a data folder using their declared schemas.

Tables are read from ``<name>.parquet``, falling back to ``<name>.csv``. Either may be a single
file or a folder of files.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from shelfcast.functions.values import nan_to_null
from shelfcast.operators.ordering import with_scan_index
from shelfcast.sources import files
from shelfcast.sources.csv_files import read_csv_text, cast_to_schema
from shelfcast.sources.schemas import TABLE_SCHEMAS, Schema, as_ddl, require_columns

# Alternative file names under which these tables are commonly delivered.
_CSV_ALIASES = {
    "sales_history": "train",
    "sales_horizon": "test",
    "store_transactions": "transactions",
    "oil_prices": "oil",
}


def without_nans(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all double columns, so downstream steps only handle nulls."""
    double_columns = [name for name, data_type in df.dtypes if data_type == "double"]
    return df.withColumns({name: nan_to_null(name) for name in double_columns})


def find_table(
    spark: SparkSession, data_dir: str, name: str, csv_only: bool = False
) -> str:
    """Return the path of a table in a data folder."""
    csv_names = [f"{name}.csv", f"{_CSV_ALIASES.get(name, name)}.csv"]
    for file_name in csv_names if csv_only else [f"{name}.parquet", *csv_names]:
        if files.exists(spark, f"{data_dir}/{file_name}"):
            return f"{data_dir}/{file_name}"
    raise FileNotFoundError(f"Found no file for the table {name} in {data_dir}.")


def _get_required_schema(schema: Schema, columns: Sequence[str]) -> Schema:
    """Return the schema a file must provide, omitting the optional ``id`` column if absent."""
    return {
        name: data_type
        for name, data_type in schema.items()
        if name != "id" or name in columns
    }


def _read_with_schema(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    if path.endswith(".csv"):
        raw_df = read_csv_text(spark, path)
        return cast_to_schema(
            raw_df, _get_required_schema(schema, raw_df.columns), path
        )
    if "id" in schema:
        schema = _get_required_schema(schema, spark.read.parquet(path).columns)
    return spark.read.schema(as_ddl(schema)).parquet(path)


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    csv_only: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Read an input table from Parquet or CSV. A missing ``id`` is generated, starting at 0.

    Downstream filters on double columns cannot be pushed down to the scan because NaN is replaced
    first. Pass such a predicate as ``where`` instead.
    """
    path = find_table(spark, data_dir, name, csv_only)
    schema = TABLE_SCHEMAS[name]
    df = _read_with_schema(spark, path, schema)
    if "id" in schema and "id" not in df.columns:
        df = with_scan_index(df, "id").select(*schema)
    return (
        without_nans(df)
        if where is None
        else without_nans(df.filter(where)).filter(where)
    )


def get_table_fingerprint(
    spark: SparkSession, data_dir: str, name: str
) -> dict[str, str | int]:
    """Return a table's path, size and modification time, used to detect a new delivery."""
    path = find_table(spark, data_dir, name)
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    return {
        "path": path,
        "bytes": files.get_size_bytes(spark, path),
        "modified": file_system.getFileStatus(hadoop_path).getModificationTime(),
    }


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def check_parquet_columns(spark: SparkSession, data_dir: str) -> None:
    """Raise if a Parquet table lacks a required column, which Spark would read as all nulls."""
    for name, schema in TABLE_SCHEMAS.items():
        path = f"{data_dir}/{name}.parquet"
        if files.exists(spark, path):
            actual_columns = spark.read.parquet(path).columns
            require_columns(
                path, actual_columns, _get_required_schema(schema, actual_columns)
            )


@dataclass(frozen=True)
class SalesInputs:
    """The sales history and the four lookup tables that enrich it."""

    TABLES = (
        "sales_history",
        "oil_prices",
        "stores",
        "holidays_events",
        "store_transactions",
    )

    history: DataFrame
    oil: DataFrame
    stores: DataFrame
    events: DataFrame
    transactions: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "SalesInputs":
        """Read all five tables from a data folder."""
        return cls(*read_tables(spark, data_dir, *cls.TABLES))
